"""Cluster near-duplicate documents using SimHash fingerprints and pivot-based filtering.

By the triangle inequality, if two fingerprints are within Hamming distance ``d``, their distances to any pivot differ
by at most ``d``. Pairs that exceed this threshold for any pivot are pruned, and only the remaining pairs are verified.

The pivot distance table also drives partitioning. Pivots are grouped into families whose members differ only within one
block of bits. Flipping a bit outside that block shifts all of the family's distances equally, so their *signature* (the
differences between them) is unchanged. Matching fingerprints therefore have equal signatures in all but at most ``d``
families and share at least one *cell*, a bucket keyed by omitting ``d`` families. Cells skewed by near-duplicates are
split recursively using new families over the unused bits, which bounds the number of rows a task compares.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, bit_count, col, lit, xxhash64

from feedgate.functions.columns import named
from feedgate.llm.components import connected_components
from feedgate.llm.frames import (
    document_key,
    join_stored,
    deduplicate_by_key,
    store,
    unique_column_name,
)
from feedgate.sources.folders import TemporaryFolder
from feedgate.sources.workspace import scratch_folder

_PIVOTS_PER_FAMILY = 12
# With three families per cell key, unrelated fingerprints rarely collide below 10^11 fingerprints.
_FAMILIES_PER_CELL = 3
# Sample one in this many fingerprints to detect oversized cells. Splitting a cell does not affect which pairs match.
_SAMPLE_STEP = 16
_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text: a bit is 1 if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. Text with fewer than ``shingle_words`` words forms
    a single shingle. Null text or text with no words has a fingerprint of zero.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py() or b"", shingle_words) for text in texts], pa.int64()
        )

    return simhash(text.cast("binary"))


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest ID in its connected component).

    All fingerprints within Hamming distance ``max_distance`` are connected, including those of null and empty texts.
    Duplicate rows are preserved, and ``component_id`` is null only if every ID in the component is null.
    """
    clustered_df = _cluster_documents(documents, shingle_words, max_distance)
    return clustered_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` cluster, choosing the smallest ID and retaining all columns."""
    key_col = unique_column_name(documents, "key")
    clustered_df = _cluster_documents(documents, shingle_words, max_distance)
    is_first = col("key") == col("first")
    duplicate_keys_df = store(
        clustered_df.filter(~is_first).select("key").toDF(key_col).distinct()
    )
    deduped_df = deduplicate_by_key(
        documents.withColumn(key_col, document_key()),
        key_col,
        clustered_df.filter(is_first).select("key"),
    )
    return join_stored(deduped_df, duplicate_keys_df, [key_col], "anti").select(
        *map(named, documents.columns)
    )


@dataclass(frozen=True)
class Pivots:
    """Pivot ``fingerprints`` for finding pairs within ``max_distance``, with one row and one bit block per family."""

    fingerprints: np.ndarray
    blocks: np.ndarray
    max_distance: int

    @classmethod
    def draw(cls, max_distance: int, open_bits: int = -1) -> Pivots:
        """Generate random pivots with a fixed seed, splitting the ``open_bits`` mask across the families."""
        n_families = max_distance + _FAMILIES_PER_CELL
        bits = [1 << bit for bit in range(64) if open_bits >> bit & 1]
        random = np.random.default_rng(_SEED).integers(
            2**64, size=(n_families, _PIVOTS_PER_FAMILY + 1), dtype=np.uint64
        )
        blocks = np.array(
            [sum(bits[family::n_families]) for family in range(n_families)], np.uint64
        )
        return cls(
            random[:, :1] ^ (random[:, 1:] & blocks[:, None]), blocks, max_distance
        )

    @property
    def choices(self) -> np.ndarray:
        """The combinations of families used to build a fingerprint's cell keys."""
        return np.array(list(combinations(range(len(self.blocks)), _FAMILIES_PER_CELL)))

    @property
    def left_open(self) -> np.ndarray:
        """The bitmask of the omitted families' blocks for each combination in ``choices``."""
        return (self.blocks.sum() - self.blocks[self.choices].sum(axis=1)).view(
            np.int64
        )

    def distances(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return Hamming distances indexed by fingerprint, family and pivot."""
        return np.bitwise_count(
            fingerprints.view(np.uint64)[:, None, None] ^ self.fingerprints
        ).astype(np.int8)

    def cells(self, fingerprints: np.ndarray) -> np.ndarray:
        """Compute each fingerprint's cell keys by hashing its signatures for each combination in ``choices``."""
        distances = self.distances(fingerprints)
        multipliers = np.random.default_rng(_SEED + 1).integers(
            2**63, size=self.fingerprints.shape
        )
        signatures = ((distances - distances[:, :, :1]) * multipliers).sum(axis=2)
        return signatures[:, self.choices].sum(axis=2)

    def spanning_links(
        self, cells: np.ndarray, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return at most one edge per fingerprint, connecting all matches within each cell. Cells must be complete."""
        distinct, nodes = np.unique(fingerprints, return_inverse=True)
        distances = self.distances(distinct).reshape(
            len(distinct), self.fingerprints.size
        )
        order = np.lexsort((distances[nodes, 0], cells))
        cells, nodes = cells[order], nodes[order]
        sort_key = distances[nodes, 0]
        parents = np.arange(len(distinct))
        rows = np.arange(len(nodes))
        for lag in count(1):
            rows = rows[rows + lag < len(nodes)]
            rows = rows[
                (cells[rows + lag] == cells[rows])
                & (sort_key[rows + lag] - sort_key[rows] <= self.max_distance)
            ]
            if not len(rows):
                break
            a, b = nodes[rows], nodes[rows + lag]
            is_candidate = (
                np.abs(distances[a] - distances[b]).max(axis=1) <= self.max_distance
            )
            a, b = a[is_candidate], b[is_candidate]
            is_match = (
                np.bitwise_count((distinct[a] ^ distinct[b]).view(np.uint64))
                <= self.max_distance
            )
            _union(parents, a[is_match], b[is_match])
        non_roots = np.flatnonzero(parents != np.arange(len(distinct)))
        return distinct[non_roots], distinct[_find_roots(parents, non_roots)]


def fingerprint_links(
    fingerprints: DataFrame,
    max_distance: int,
    cell_rows: int = 512,
    scratch: TemporaryFolder | None = None,
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all pairs within ``max_distance``."""
    pivots = Pivots.draw(max_distance)

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = np.empty((2, 0), np.int64)
        for batch in batches:
            rows = np.hstack(
                [pending, [batch["cell"].to_numpy(), batch["fingerprint"].to_numpy()]]
            )
            # Buffer the last cell, since it may continue in the next batch.
            complete, pending = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
            yield pa.record_batch(list(pivots.spanning_links(*complete)), ["a", "b"])
        yield pa.record_batch(list(pivots.spanning_links(*pending)), ["a", "b"])

    cells_df = assign_cells(fingerprints, max_distance, cell_rows, scratch)
    return (
        cells_df.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(find_edges, "a long, b long")
        .distinct()
    )


def assign_cells(
    fingerprints: DataFrame,
    max_distance: int,
    cell_rows: int,
    scratch: TemporaryFolder | None,
) -> DataFrame:
    """Assign each distinct ``fingerprint`` to all of its cells, splitting cells larger than about ``cell_rows``."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parent_cells, open_bits, values = (
                column.to_numpy() for column in batch.columns
            )
            for bits in np.unique(open_bits).tolist():
                pivots = Pivots.draw(max_distance, bits)
                row_mask = open_bits == bits
                cells = (
                    pivots.cells(values[row_mask])
                    + parent_cells[row_mask, None] * 0x100000001B3
                )
                columns = np.broadcast_arrays(
                    cells, pivots.left_open, values[row_mask, None]
                )
                yield pa.record_batch(
                    [column.ravel() for column in columns], batch.schema.names
                )

    def split_cells(df: DataFrame) -> DataFrame:
        columns = ["cell", "open_bits", "fingerprint"]
        return df.select(columns).mapInArrow(
            split_batches, ", ".join(f"{name} long" for name in columns)
        )

    root_cell = {"cell": lit(0).cast("long"), "open_bits": lit(-1).cast("long")}
    df, assigned_dfs = (
        fingerprints.select("fingerprint").distinct().withColumns(root_cell),
        [],
    )
    can_split = bit_count("open_bits") >= max_distance + _FAMILIES_PER_CELL
    while True:
        sample_by_cell = (
            split_cells(df.filter(xxhash64("fingerprint") % _SAMPLE_STEP == 0))
            .filter(can_split)
            .groupBy("cell")
        )
        skewed_df = store(
            sample_by_cell.count()
            .filter(col("count") * _SAMPLE_STEP > cell_rows)
            .select("cell"),
            scratch,
        )
        if not (n_skewed := skewed_df.count()):
            return reduce(DataFrame.unionByName, assigned_dfs, split_cells(df)).select(
                "cell", "fingerprint"
            )
        assigned_dfs.append(
            join_stored(split_cells(df), skewed_df, ["cell"], "anti", max_rows=n_skewed)
        )
        df = store(
            join_stored(
                split_cells(df), skewed_df, ["cell"], "semi", max_rows=n_skewed
            ),
            scratch,
        )


def _cluster_documents(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ID, ``key`` and fingerprint with its cluster's ``component_id`` and minimum key (``first``)."""
    simhash = fingerprint(col("text"), shingle_words).alias("fingerprint")
    fingerprints_df = store(
        documents.select("doc_id", document_key().alias("key"), simhash)
    )
    with scratch_folder(documents.sparkSession) as scratch:
        components = connected_components(
            fingerprint_links(fingerprints_df, max_distance, scratch=scratch)
        )
    members_df = components.relabel(
        fingerprints_df.withColumn("group", col("fingerprint")), "group"
    )
    clusters_df = store(
        members_df.groupBy("group").agg(
            F.min("doc_id").alias("component_id"), F.min("key").alias("first")
        )
    )
    return join_stored(members_df, clusters_df, ["group"])


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *[words[offset:] for offset in range(min(shingle_words, len(words)))],
            strict=False,
        ),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while ((ancestors := parents[roots]) != roots).any():
        parents[nodes] = roots = ancestors
    return roots


def _union(parents: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    while len(a):
        a = _find_roots(parents, a)
        b = _find_roots(parents, b)
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        a, b = a[a != b], b[a != b]
