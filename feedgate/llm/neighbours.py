"""Approximate nearest neighbours by cosine similarity, with adaptive dimension sampling (after Gao and Long 2023).

Unit vectors are transformed by a shared random rotation and assigned to the inverted list of their nearest centroid.
After rotation, a small subset of dimensions gives a representative estimate of a distance. Each probed list is
therefore scanned one block of dimensions at a time, and a candidate is pruned once its partial distance makes it
unlikely to beat the query's current k-th best. The remaining candidates are scored exactly on the original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from feedgate.llm.frames import join_stored, store
from feedgate.sources.folders import TemporaryFolder
from feedgate.sources.inputs import create_local_df
from feedgate.sources.workspace import scratch_folder

_MATCHES_SCHEMA = "query_id long, vec_id long, score double"
_KMEANS_PASSES = 8
_SAMPLES_PER_LIST = 16
_TRIAL_QUERIES = 512
# Number of queries and candidates that a task compares per batch.
_QUERY_STEP, _CANDIDATE_STEP = 256, 512
# Partial distances are single precision, so ties with the k-th best need this tolerance.
_ROUNDING_TOLERANCE = 1e-5


@dataclass(frozen=True)
class Index:
    """An inverted file (IVF) index: a ``rotation``, the rotated ``centroids`` and the ``probes`` per query."""

    rotation: np.ndarray
    centroids: np.ndarray
    probes: int

    @classmethod
    def fit(cls, sample: np.ndarray, n_lists: int, k: int, recall: float) -> Index:
        """Run k-means on a sample and choose the probe count that achieves ``recall`` against brute-force search."""
        rng = np.random.default_rng(0)
        rotation = np.linalg.qr(rng.normal(size=(sample.shape[1],) * 2))[0]
        points = (_l2_normalise(sample) @ rotation).astype(np.float32)
        centroids = points[:n_lists]
        for _ in range(_KMEANS_PASSES):
            sums = centroids * 1e-3
            np.add.at(sums, _nearest_indexes(points, centroids, 1)[:, 0], points)
            centroids = _l2_normalise(sums)
        non_empty, labels = np.unique(
            _nearest_indexes(points, centroids, 1)[:, 0], return_inverse=True
        )
        queries = points[-_TRIAL_QUERIES:]
        list_ranks = _nearest_indexes(
            queries, centroids[non_empty], len(non_empty)
        ).argsort(axis=1)
        required_probes = (
            np.take_along_axis(
                list_ranks,
                labels[_nearest_indexes(queries, points, k + 1)[:, 1:]],
                axis=1,
            )
            + 1
        )
        probes = (
            int(np.quantile(required_probes, recall, method="higher"))
            if required_probes.size
            else 1
        )
        # No list is empty, so probing k + 1 lists yields at least k candidates besides the query.
        return cls(
            rotation, centroids[non_empty], min(len(non_empty), max(probes, k + 1))
        )

    def rotated(self, vectors: np.ndarray) -> np.ndarray:
        """L2-normalise the vectors and apply the rotation."""
        return (_l2_normalise(vectors) @ self.rotation).astype(np.float32)

    def placement(self, vector: Column, n_lists: int) -> Column:
        """Return a struct of the ``rotated`` vector and its ``n_lists`` nearest ``lists``, nearest first."""

        @arrow_udf("rotated array<float>, lists array<int>")
        def rotate_and_assign(vectors: pa.Array) -> pa.Array:
            rotated = self.rotated(_to_matrix(vectors))
            list_ids = _nearest_indexes(rotated, self.centroids, n_lists).astype(
                np.int32
            )
            return pa.StructArray.from_arrays(
                [_to_list_array(rotated), _to_list_array(list_ids)],
                ["rotated", "lists"],
            )

        return rotate_and_assign(vector)


@dataclass(frozen=True)
class AdaptiveScan:
    """Finds the ``k`` nearest neighbours in one list, pruning candidates after every ``block_dims`` dimensions.

    After d of D dimensions, the partial distance for a true distance r exceeds
    r * sqrt(d / D) * (1 + ``confidence`` / sqrt(d)) with a probability that decays exponentially in ``confidence``
    squared.
    """

    k: int
    block_dims: int = 16
    confidence: float = 2.1

    def survivors(
        self, queries: np.ndarray, squared_radii: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune pairs of rotated vectors by the query's squared radius and return the remaining index pairs."""
        dims = queries.shape[1]
        block_ends = [*range(self.block_dims, dims, self.block_dims), dims]
        scales = [
            min(1.0, end / dims * (1 + self.confidence / math.sqrt(end)) ** 2)
            for end in block_ends
        ]
        blocks = zip(
            *[
                map(np.ascontiguousarray, np.hsplit(side, block_ends[:-1]))
                for side in (queries, candidates)
            ],
            scales,
        )
        left, right, scale = next(blocks)
        partial_dists = (
            (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
        )
        rows, columns = np.nonzero(
            partial_dists <= squared_radii[:, None] * scale + _ROUNDING_TOLERANCE
        )
        partial_dists = partial_dists[rows, columns]
        for left, right, scale in blocks:
            diffs = left.take(rows, axis=0) - right.take(columns, axis=0)
            partial_dists += np.einsum("ij,ij->i", diffs, diffs)
            within_bound = (
                partial_dists <= squared_radii[rows] * scale + _ROUNDING_TOLERANCE
            )
            rows = rows[within_bound]
            columns = columns[within_bound]
            partial_dists = partial_dists[within_bound]
        return rows, columns

    def search(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """Return each query's top ``k`` candidates among those whose cosine similarity may reach its ``floor``."""
        results = [
            np.empty(
                0, [("query_id", np.int64), ("vec_id", np.int64), ("score", float)]
            )
        ]
        for query_batch in _iter_chunks(queries, _QUERY_STEP):
            query_ids, rotated_queries, unit_queries = _unpack_vectors(query_batch)
            thresholds = query_batch["floor"].to_numpy().copy()
            best = results[0]
            for candidate_batch in _iter_chunks(candidates, _CANDIDATE_STEP):
                candidate_ids, rotated_candidates, unit_candidates = _unpack_vectors(
                    candidate_batch
                )
                rows, columns = self.survivors(
                    rotated_queries, 2 - 2 * thresholds, rotated_candidates
                )
                scored = np.empty(len(rows), best.dtype)
                scored["query_id"], scored["vec_id"] = rows, candidate_ids[columns]
                scored["score"] = _cosine_similarities(
                    unit_queries, rows, unit_candidates, columns
                )
                best = np.concatenate(
                    [best, scored[scored["vec_id"] != query_ids[rows]]]
                )
                best = best[
                    np.lexsort((best["vec_id"], -best["score"], best["query_id"]))
                ]
                ranks = np.arange(len(best)) - np.searchsorted(
                    best["query_id"], best["query_id"]
                )
                kth_best = best[ranks == self.k - 1]
                best = best[ranks < self.k]
                thresholds[kth_best["query_id"]] = np.maximum(
                    thresholds[kth_best["query_id"]], kth_best["score"]
                )
            best["query_id"] = query_ids[best["query_id"]]
            results.append(best)
        pairs = np.concatenate(results)
        return pa.table({name: pairs[name] for name in pairs.dtype.names})


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.97,
    sample_rows: int = 32_768,
    cell_rows: int = 8_192,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    The result has ``query_id``, a one-based ``rank``, ``vec_id`` and the exact cosine similarity as ``score``.

    Both inputs have ``vec_id`` and ``embedding``. Self-matches are excluded and ties go to the smaller id. If there are
    fewer than ``k`` candidates, all are returned. Rows are ignored if the id or vector is null, or if the vector is
    zero, has a null or non-finite component, or does not have the most common dimension. Duplicate ids keep the
    lexicographically smallest vector.

    The index is tuned for ``recall`` on at most ``sample_rows`` vectors, but contains every row. Each task processes
    about ``cell_rows`` vectors and as many queries at a time, regardless of skew in the list sizes.
    """
    spark = vectors.sparkSession
    with scratch_folder(spark) as scratch:
        vectors, queries = _clean_vectors(vectors, scratch), _clean_vectors(
            queries, scratch
        )
        dim_counts = vectors.groupBy(F.size("embedding").alias("dims")).count()
        most_common = dim_counts.orderBy(desc("count"), "dims").first()
        if most_common is None:
            return _top_k(create_local_df(spark, [], _MATCHES_SCHEMA), k)
        vectors, queries = (
            df.filter(F.size("embedding") == most_common.dims)
            for df in (vectors, queries)
        )
        # Downsample first so that each task does not send a full sample to the global limit.
        bucket = pmod(
            xxhash64("vec_id"),
            lit(max(1, most_common["count"] // (2 * sample_rows + 100))),
        )
        sample_df = (
            vectors.filter(bucket == 0).orderBy(xxhash64("vec_id")).limit(sample_rows)
        )
        sample = _to_matrix(sample_df.toArrow()["embedding"])
        n_lists = max(
            1, min(math.isqrt(most_common["count"]), len(sample) // _SAMPLES_PER_LIST)
        )
        index = Index.fit(sample, n_lists, k, recall)

        def assign_lists(df: DataFrame, n_nearest: int) -> DataFrame:
            assignment = index.placement(col("embedding"), n_nearest).alias("place")
            return store(
                df.select("vec_id", "embedding", assignment).select(
                    "vec_id", "embedding", "place.*"
                ),
                scratch,
            )

        indexed = (
            assign_lists(vectors, 1).withColumn("list", col("lists")[0]).drop("lists")
        )
        queries, scan = assign_lists(queries, index.probes), AdaptiveScan(k)
        # Scan the nearest list first so that its k-th best score gives the other lists a good pruning threshold.
        first_probes = queries.withColumns(
            {"lists": F.slice("lists", 1, 1), "floor": lit(-1.0)}
        )
        first_matches = store(
            _top_k(_scan_probed_lists(first_probes, indexed, scan, cell_rows), k),
            scratch,
        )
        thresholds = (
            first_matches.filter(col("rank") == k)
            .select("query_id", "score")
            .toDF("vec_id", "floor")
        )
        other_probe_cols = {
            "lists": F.slice("lists", 2, index.probes),
            "floor": coalesce("floor", lit(-1.0)),
        }
        other_matches = _scan_probed_lists(
            join_stored(queries, thresholds, ["vec_id"], "left").withColumns(
                other_probe_cols
            ),
            indexed,
            scan,
            cell_rows,
        )
        return store(
            _top_k(other_matches.unionByName(first_matches.drop("rank")), k)
        ).orderBy("query_id", "rank")


def _clean_vectors(df: DataFrame, scratch: TemporaryFolder) -> DataFrame:
    """Drop invalid vectors and deduplicate by id. Only vectors with duplicate ids are shuffled."""
    vectors = df.select(col("vec_id").cast("long"), "embedding").dropna(subset="vec_id")
    duplicate_ids = store(
        vectors.groupBy("vec_id").count().filter(col("count") > 1).select("vec_id"),
        scratch,
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_df = vectors.filter(is_finite & exists("embedding", lambda value: value != 0))
    if not (n_duplicate_ids := duplicate_ids.count()):
        return valid_df
    unique, duplicates = (
        join_stored(valid_df, duplicate_ids, ["vec_id"], how, max_rows=n_duplicate_ids)
        for how in ("anti", "semi")
    )
    return unique.unionByName(
        duplicates.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    )


def _scan_probed_lists(
    queries: DataFrame, indexed: DataFrame, scan: AdaptiveScan, cell_rows: int
) -> DataFrame:
    """Scan each query's ``lists``. Each list's queries and vectors are split into blocks, one cell per block pair."""
    probes = queries.withColumn("list", explode("lists")).drop("lists")

    def count_blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("list").agg(ceil(F.count("*") / cell_rows).alias(name))

    # Safe to broadcast: there is one row per list, and the sample size bounds the number of lists.
    grid = broadcast(
        count_blocks(probes, "query_blocks").join(
            count_blocks(indexed, "vector_blocks"), "list"
        )
    )

    def group_by_cell(df: DataFrame, salt_col: str, replica_col: str):
        salted = df.join(grid, "list").withColumn(
            salt_col, pmod(xxhash64("vec_id", "list"), salt_col)
        )
        replicated = salted.withColumn(
            replica_col, explode(sequence(lit(0).cast("long"), col(replica_col) - 1))
        )
        return replicated.toDF(*replicated.columns).groupBy(
            "list", "query_blocks", "vector_blocks"
        )

    cells = group_by_cell(probes, "query_blocks", "vector_blocks").cogroup(
        group_by_cell(indexed, "vector_blocks", "query_blocks")
    )
    return cells.applyInArrow(
        lambda query_block, vector_block: scan.search(query_block, vector_block),
        _MATCHES_SCHEMA,
    )


def _top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _iter_chunks(rows: pa.Table | np.ndarray, size: int) -> Iterator:
    return (rows[start : start + size] for start in range(0, len(rows), size))


def _unpack_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        table["vec_id"].to_numpy(),
        _to_matrix(table["rotated"]),
        _l2_normalise(_to_matrix(table["embedding"])),
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    # Scale first to avoid overflow and underflow when squaring.
    scaled = vectors.astype(float) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled**2).sum(axis=1, keepdims=True))


def _cosine_similarities(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Score pairs of unit vectors one by one, not by matrix product, so equal vectors score the same in any batch."""
    chunk_size = max(1, 2**20 // left.shape[1])
    scores = [
        (left[i] * right[j]).sum(axis=1)
        for i, j in zip(
            _iter_chunks(rows, chunk_size),
            _iter_chunks(columns, chunk_size),
            strict=True,
        )
    ]
    return np.concatenate([np.empty(0), *scores])


def _nearest_indexes(points: np.ndarray, targets: np.ndarray, count: int) -> np.ndarray:
    """Return the indexes of the ``count`` unit-length ``targets`` nearest to each point, nearest first."""
    count = min(count, len(targets))
    targets = targets.astype(np.float32)
    results = []
    for chunk in _iter_chunks(points, max(1, 2**21 // len(targets))):
        dists = -(chunk @ targets.T)
        nearest = (
            dists.argmin(axis=1)[:, None]
            if count == 1
            else np.argpartition(dists, count - 1, axis=1)[:, :count]
        )
        results.append(
            np.take_along_axis(
                nearest,
                np.take_along_axis(dists, nearest, axis=1).argsort(axis=1),
                axis=1,
            )
        )
    return np.concatenate(results)
