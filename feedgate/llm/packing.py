"""Pack tokenised documents into training sequences by best-fit decreasing (Ding et al. 2024).

Only documents longer than the sequence length are split, and no tokens are dropped. Consecutive documents are grouped
into pools, and each pool's segments are assigned, longest first, to the best-fitting sequence. Pools are packed within
their input partition, which avoids a shuffle, bounds memory use and preserves curriculum order across pools.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    input_file_block_start,
    input_file_name,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_extract,
    shiftleft,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from feedgate.llm.tokenizer import Tokenizer
from feedgate.llm.words import concat_ranges, iter_slices, to_utf8_buffers

_SEQUENCES_SCHEMA = pa.schema(
    {
        "section": pa.int64(),
        "n_tokens": pa.int32(),
        "input_ids": pa.binary(),
        "position_ids": pa.binary(),
        "cu_seqlens": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
        "doc_offsets": pa.list_(pa.int64()),
    }
)
_TOKENS_PER_BATCH = 2**19
_ENCODE_BATCH_BYTES = 8 * 2**20


def pack(
    documents: DataFrame,
    tokenizer: Tokenizer,
    seq_length: int = 2048,
    pool_tokens: int = 2**22,
    section: Column | None = None,
) -> DataFrame:
    """Pack documents into one row per sequence of ``seq_length`` tokens. Decode Parquet output with ``as_matrix``.

    * ``input_ids``: token IDs as little-endian unsigned integers, padded with the EOS token after ``n_tokens``.
    * ``position_ids``: also little-endian unsigned integers; they restart at 0 in each segment and are 0 for padding.
    * ``cu_seqlens``: cumulative segment lengths, starting at 0.
    * ``doc_ids`` and ``doc_offsets``: each segment's source document and its token offset in that document.
    * ``section`` and a unique ``sequence_no``, which together define the training order.

    ``section`` is an integer expression, and pools never cross section boundaries. Every document ends with the EOS
    token, so null or empty text yields only that token. Null document IDs are preserved and rows are not deduplicated.
    """
    if seq_length < 1:
        raise ValueError("A sequence must hold at least one id.")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end_id = tokenizer.end_id
        for pool in _iter_pools(_tokenise_batches(batches, tokenizer), pool_tokens):
            yield from _sequences(pool, seq_length, end_id)

    section = lit(0) if section is None else zeroifnull(section)
    text = make_valid_utf8("text").alias("text")
    texts_df = documents.select(
        section.cast("long").alias("section"), col("doc_id").cast("long"), text
    )
    packed_df = texts_df.mapInArrow(
        pack_partition, from_arrow_schema(_SEQUENCES_SCHEMA)
    )
    return packed_df.select(
        "section",
        monotonically_increasing_id().alias("sequence_no"),
        *_SEQUENCES_SCHEMA.names[1:],
    )


def section_from_file_order() -> Column:
    """Derive ``section`` from the write order of Spark part files. Evaluates to null for other inputs."""
    part_number = regexp_extract(input_file_name(), r"/part-(\d+)[^/]*$", 1).try_cast(
        "long"
    )
    return shiftleft(part_number, 40) + input_file_block_start()


def as_matrix(column: pa.Array | pa.ChunkedArray, seq_length: int) -> np.ndarray:
    """Decode an ``input_ids`` or ``position_ids`` column into a matrix of shape ``(n_sequences, seq_length)``."""
    if not len(column):
        return np.empty((0, seq_length), "<u2")
    data, _ = to_utf8_buffers(
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return data.view(f"<u{len(data) // len(column) // seq_length}").reshape(
        -1, seq_length
    )


class FreeSpaceTree:
    """Max segment tree that indexes open sequences by free space for best-fit lookups."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._sequences: dict[int, list[int]] = defaultdict(list)

    def add(self, sequence_id: int, free_space: int) -> None:
        """Register a sequence with its remaining free space."""
        self._sequences[free_space].append(sequence_id)
        self._set(free_space, free_space)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fitting sequence for ``size`` as ``(sequence_id, free_space)``, or return None if none fits."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < size)
        free_space = node - self._leaves
        sequence_id = self._sequences[free_space].pop()
        if not self._sequences[free_space]:
            self._set(free_space, 0)
        return sequence_id, free_space

    def _set(self, free_space: int, value: int) -> None:
        node = self._leaves + free_space
        while node and self._largest[node] != value:
            self._largest[node] = value
            value = max(value, self._largest[node ^ 1])
            node //= 2


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return the zero-based sequence ID assigned to each segment. Sizes must be between 1 and ``capacity``."""
    tree, n_sequences = FreeSpaceTree(capacity), 0
    sequence_ids = np.empty(len(sizes), np.int64)
    order = np.argsort(-sizes, kind="stable")
    for segment, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        sequence_id, free_space = tree.take_tightest(size) or (n_sequences, capacity)
        n_sequences = max(n_sequences, sequence_id + 1)
        sequence_ids[segment] = sequence_id
        tree.add(sequence_id, free_space - size)
    return sequence_ids


class _TokenisedDocuments(NamedTuple):
    section: int
    doc_ids: pa.Array
    ids: np.ndarray
    sizes: np.ndarray


def _tokenise_batches(
    batches: Iterable[pa.RecordBatch], tokenizer: Tokenizer
) -> Iterator[_TokenisedDocuments]:
    encode = tokenizer.encoder()
    end_id = tokenizer.end_id
    for batch in batches:
        sections = batch["section"].to_numpy()
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(sections)) + 1).tolist(), len(batch)]
        ):
            rows = batch[start:end]
            for row_slice in iter_slices(rows["text"], _ENCODE_BATCH_BYTES):
                ids, sizes = encode(rows["text"][row_slice])
                ids_with_eos = np.insert(ids, np.cumsum(sizes), end_id)
                yield _TokenisedDocuments(
                    sections[start], rows["doc_id"][row_slice], ids_with_eos, sizes + 1
                )


def _iter_pools(
    chunks: Iterable[_TokenisedDocuments], pool_tokens: int
) -> Iterator[_TokenisedDocuments]:
    def concat_chunks(pool: list[_TokenisedDocuments]) -> _TokenisedDocuments:
        sections, doc_ids, ids, sizes = zip(*pool, strict=True)
        return _TokenisedDocuments(
            sections[0],
            pa.concat_arrays(doc_ids),
            np.concatenate(ids),
            np.concatenate(sizes),
        )

    for _, section_chunks in groupby(chunks, attrgetter("section")):
        pool, n_tokens = [], 0
        for chunk in section_chunks:
            if n_tokens >= pool_tokens:
                yield concat_chunks(pool)
                pool, n_tokens = [], 0
            pool.append(chunk)
            n_tokens += len(chunk.ids)
        yield concat_chunks(pool)


def _sequences(
    pool: _TokenisedDocuments, seq_length: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    segments_per_doc = -(-pool.sizes // seq_length)
    doc_indices = np.repeat(np.arange(len(segments_per_doc)), segments_per_doc)
    offsets = (
        concat_ranges(np.zeros_like(segments_per_doc), segments_per_doc) * seq_length
    )
    sizes = np.minimum(pool.sizes[doc_indices] - offsets, seq_length)
    starts = np.cumsum(sizes) - sizes
    sequence_ids = best_fit_decreasing(sizes, seq_length)

    order = np.argsort(sequence_ids, kind="stable")
    batch_ids = sequence_ids[order] // max(1, _TOKENS_PER_BATCH // seq_length)
    for segments in np.split(order, np.flatnonzero(np.diff(batch_ids)) + 1):
        lengths = sizes[segments]
        seq_starts = np.flatnonzero(np.diff(sequence_ids[segments], prepend=-1))
        bounds = np.append(seq_starts, len(segments)).astype(np.int32)
        n_tokens = np.add.reduceat(lengths, seq_starts)
        positions = concat_ranges(np.zeros_like(lengths), lengths).astype(
            "<u2" if seq_length <= 2**16 else "<u4"
        )
        ends = np.cumsum(lengths) - np.repeat(
            np.cumsum(n_tokens) - n_tokens, np.diff(bounds)
        )
        columns = [
            np.full(len(n_tokens), pool.section),
            n_tokens,
            _padded_rows(
                pool.ids[concat_ranges(starts[segments], lengths)],
                n_tokens,
                seq_length,
                end_id,
            ),
            _padded_rows(positions, n_tokens, seq_length, 0),
            pa.ListArray.from_arrays(
                bounds + np.arange(len(bounds), dtype=np.int32),
                np.insert(ends, seq_starts, 0),
            ),
            pa.ListArray.from_arrays(bounds, pool.doc_ids.take(doc_indices[segments])),
            pa.ListArray.from_arrays(bounds, offsets[segments]),
        ]
        yield pa.record_batch(columns, schema=_SEQUENCES_SCHEMA)


def _padded_rows(
    values: np.ndarray, n_tokens: np.ndarray, seq_length: int, pad_value: int
) -> pa.Array:
    matrix = np.full((len(n_tokens), seq_length), pad_value, values.dtype)
    matrix[np.arange(seq_length) < n_tokens[:, None]] = values
    return pa.array([row.tobytes() for row in matrix], pa.binary())
