"""Data skew handling: size shuffle partitions by row count and detect hot keys too large for a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, count, desc, xxhash64

# Target number of rows for one task to sort or hash.
SHUFFLE_ROWS = 200_000
# Hot key threshold. A key with fewer rows is not worth splitting, however small the other partitions are.
HOT_KEY_ROWS = 50_000
_SAMPLES_PER_HOT_KEY = 200


@dataclass(frozen=True, eq=False)
class HotKeys:
    """Detected hot keys. ``matches`` is a non-null predicate for their rows. Both row counts are estimates."""

    matches: Column
    all_rows: int
    hottest_rows: int


def max_useful_splits(rows: DataFrame) -> int:
    """Return the split count at which each split is a quarter of a shuffle partition. More splits give no benefit."""
    spark = rows.sparkSession
    return 4 * max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def find_hot_keys(rows: DataFrame, key: Sequence[str]) -> HotKeys | None:
    """Use a sample to detect keys, including null, with at least ``HOT_KEY_ROWS`` rows. Return None if there are none.

    Only the largest ``max_useful_splits`` keys are kept, since any others are small relative to a partition. Sampling
    affects only load balancing: operators return the same result whichever keys they treat as hot.
    """
    # Cast so that a key has the same hash in another table that stores it as a wider or narrower type.
    key_hash = xxhash64(
        *[col(name).try_cast(rows.schema[name].dataType) for name in key]
    )
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / HOT_KEY_ROWS)
    counts_df = (
        rows.select(*key)
        .sample(fraction, seed=0)
        .groupBy(key_hash)
        .agg(ceil(count("*") / fraction).alias("n_rows"))
    )
    hot_counts = dict(
        counts_df.filter(col("n_rows") >= HOT_KEY_ROWS)
        .orderBy(desc("n_rows"))
        .take(max_useful_splits(rows))
    )
    return (
        HotKeys(
            key_hash.isin(list(hot_counts)),
            sum(hot_counts.values()),
            max(hot_counts.values()),
        )
        if hot_counts
        else None
    )


def repartition_by_key(rows: DataFrame, key: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition by ``key``, scaling the partition count with the estimated ``n_rows`` to keep partitions small."""
    if n_rows <= SHUFFLE_ROWS:
        return rows.repartition(*key)
    n_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_rows / SHUFFLE_ROWS),
    )
    return rows.repartition(n_partitions, *key)


def split_off_hot_keys(
    rows: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the non-skewed rows, shuffled by ``repartition_by_key``, and the unshuffled hot key rows or None."""
    if hot_keys := find_hot_keys(rows, key):
        return repartition_by_key(
            rows.filter(~hot_keys.matches), key, rows.count()
        ), rows.filter(hot_keys.matches)
    return repartition_by_key(rows, key, rows.count()), None
