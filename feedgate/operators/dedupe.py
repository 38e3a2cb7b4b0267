"""Deduplicate rows or select the top N rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, spark_partition_id

from feedgate.functions.columns import named, hash_prefixed_key

# By default, Spark pushes window group limits up to this size down into each task.
_MAX_PUSHDOWN_LIMIT = 1_000


def top_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, numbered from 1 in ``rank_col``. Null counts as a key value.

    The limit is applied both before and after the shuffle by key, so a hot key sends at most ``n`` rows per task.
    """
    if n > _MAX_PUSHDOWN_LIMIT:
        partition_window = Window.partitionBy(
            rank_col, *hash_prefixed_key(*key)
        ).orderBy(*order_by)
        ranked = df.withColumn(rank_col, spark_partition_id()).withColumn(
            rank_col, row_number().over(partition_window)
        )
        df = ranked.filter(col(rank_col) <= n)
    window = Window.partitionBy(*hash_prefixed_key(*key)).orderBy(*order_by)
    return df.withColumn(rank_col, row_number().over(window)).filter(col(rank_col) <= n)


def keep_latest(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in descending ``order_by`` order (NaN first, nulls last).

    End ``order_by`` with a unique tiebreaker column to make the result deterministic.
    """
    return top_per_key(
        df, key, [named(name).desc_nulls_last() for name in order_by], 1, "_place"
    ).drop("_place")


def keep_earliest(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in ascending ``order_by`` order (nulls last)."""
    return top_per_key(
        df, key, [named(name).asc_nulls_last() for name in order_by], 1, "_place"
    ).drop("_place")
