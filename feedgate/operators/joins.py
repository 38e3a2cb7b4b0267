"""Null-safe and skew-aware joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from feedgate.functions.columns import all_of, named
from feedgate.operators.skew import find_hot_keys, max_useful_splits

_ROWS_PER_SALT = 10_000
_MIN_SALTS = 16


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared column names using null-safe equality. Supports inner, left, semi and anti joins."""
    right_aliases = {name: f"_right_{name}" for name in on}
    condition = all_of(
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def salted_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with one row per key, salting hot keys to avoid skew.

    Rows with hot keys, including identical rows, are distributed across salts, and the matching lookup rows are
    replicated once per salt. No broadcast hint is used; Spark broadcasts the lookup table if it is small enough.
    ``how`` can be any join type that drops unmatched lookup rows. If ``df`` is expensive to compute, pass a cheaper
    DataFrame with the same keys as ``keys_like`` for hot key detection.
    """
    hot_keys = find_hot_keys(df if keys_like is None else keys_like, on)
    if not hot_keys:
        return df.join(lookup, list(on), how)
    num_salts = min(
        max_useful_splits(df), _MIN_SALTS + hot_keys.hottest_rows // _ROWS_PER_SALT
    )
    # Use a hash instead of a random number so that a row gets the same salt when its task is retried.
    row_hash = F.hash(spark_partition_id(), *map(named, df.columns))
    salt = when(hot_keys.matches, pmod(row_hash, lit(num_salts))).otherwise(0)
    all_salts = explode(
        sequence(lit(0), when(hot_keys.matches, num_salts - 1).otherwise(0))
    )
    return (
        df.withColumn("_salt", salt)
        .join(lookup.withColumn("_salt", all_salts), [*on, "_salt"], how)
        .drop("_salt")
    )
