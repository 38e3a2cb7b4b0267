"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    crc32,
    explode,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from feedgate.operators.joins import salted_lookup_join
from feedgate.sources.folders import TemporaryFolder
from feedgate.sources.workspace import materialize

BROADCAST_BYTES = 32 * 2**20
_ROW_BYTES = 96
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def document_key() -> Column:
    """Return a key that distinguishes documents even with duplicate or null ids, and sorts by id with nulls last."""
    return struct(
        coalesce("doc_id", lit(2**63 - 1)).alias("id"), xxhash64("text").alias("digest")
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def evaluate_once(value: Column) -> Column:
    """Evaluate ``value`` once per row. The optimizer would inline a plain alias into every filter and lambda using it."""
    return explode(array(value))


def store(rows: DataFrame, scratch: TemporaryFolder | None = None) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back, cleaning up the upstream shuffle files."""
    with _shuffle_cleanup(rows.sparkSession):
        return materialize(rows, scratch)


def join_stored(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    payload_bytes: Column | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """Join to a materialized ``lookup_df``, broadcasting it if it fits in ``BROADCAST_BYTES`` and salting hot keys if not.

    ``payload_bytes`` is the per-row size of the lookup table's string and array columns, if any. For a table without
    such columns, passing ``max_rows`` avoids a count to estimate its size.
    """
    if payload_bytes is not None:
        size_bytes = (
            lookup_df.agg(F.sum(zeroifnull(payload_bytes) + _ROW_BYTES)).first()[0] or 0
        )
    else:
        size_bytes = _ROW_BYTES * (lookup_df.count() if max_rows is None else max_rows)
    return (
        rows.join(broadcast(lookup_df), list(on), how)
        if size_bytes <= BROADCAST_BYTES
        else salted_lookup_join(rows, lookup_df, on, how)
    )


def deduplicate_by_key(rows: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Keep one row per ``key``, shuffling only rows whose key is duplicated in ``keys_df``, a cheap copy of that column."""
    duplicate_keys_df = store(
        keys_df.toDF(key).groupBy(key).count().filter(col("count") > 1).select(key)
    )
    if not (n_duplicate_keys := duplicate_keys_df.count()):
        return rows
    unique_df, duplicates_df = (
        join_stored(rows, duplicate_keys_df, [key], how, max_rows=n_duplicate_keys)
        for how in ("anti", "semi")
    )
    return unique_df.union(duplicates_df.dropDuplicates([key]))


def is_in_fold(n_folds: int, fold_index: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold_index``; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold_index)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup.

    Only the call that enables the setting disables it, so concurrent jobs leave it at its original value.
    """
    was_enabled = spark.conf.get(_SHUFFLE_CLEANUP) == "true"
    if not was_enabled:
        spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        if not was_enabled:
            spark.conf.set(_SHUFFLE_CLEANUP, False)
