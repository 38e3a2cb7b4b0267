"""Approximate aggregations using mergeable sketches, for metrics whose exact value would need a full-table shuffle.

Each task builds a partial sketch. Sketches are merged in two stages so that no single task has to merge them all.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    map_from_arrays,
    pmod,
    shiftright,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from feedgate.functions.columns import (
    explode_entries,
    unpivot_columns,
    named,
    col_or_null,
)
from feedgate.functions.dates import week_start
from feedgate.functions.money import is_finite
from feedgate.functions.text import strip_whitespace
from feedgate.operators.diff import union_sides

_MERGE_TASKS = 256
# Sketch sizes. The standard errors are 0.8% for distinct counts, 0.4% for overlaps and 0.03% for ranks, and a
# heavy hitter's count is off by at most 0.03% of all rows.
_HLL_BITS = 14
_THETA_BITS = 16
_KLL_SIZE = 4_096
_TRACKED_VALUES = 10_000
# A Bloom filter with 4 keys per 64-bit word and 6 bits set per key has a false positive rate of about 0.4%.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 6


def daily_summaries(
    df: DataFrame, day: Column, id_cols: Mapping[str, str]
) -> DataFrame:
    """Return each day's row count and an HLL sketch (a few KB) per id column. ``id_cols`` maps aliases to columns."""
    # Hash ids first because the sketch ignores empty strings.
    hashed_ids = {
        name: when(named(column).isNotNull(), xxhash64(named(column)))
        for name, column in id_cols.items()
    }
    hashed_df = df.select(
        day.alias("day"),
        _merge_task_id(),
        *[value.alias(name) for name, value in hashed_ids.items()],
    )
    return (
        hashed_df.groupBy("day", "_task")
        .agg(
            count("*").alias("n_rows"),
            *[hll_sketch_agg(name, _HLL_BITS).alias(name) for name in id_cols],
        )
        .groupBy("day")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *[hll_union_agg(name).alias(name) for name in id_cols],
        )
    )


def estimate_distinct_counts(daily_df: DataFrame) -> DataFrame:
    """Estimate distinct ids per day, per week and overall using only the output of ``daily_summaries``."""
    sketch_cols = [name for name in daily_df.columns if name not in ("day", "n_rows")]
    period_starts = {"day": col("day"), "week": week_start("day"), "all": None}
    periods_df = daily_df.select(
        "*",
        explode_entries(
            {"grain": grain, "period_start": start}
            for grain, start in period_starts.items()
        ),
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(f"est_{name}")
        for name in sketch_cols
    ]
    return periods_df.groupBy("grain", "period_start").agg(
        F.sum("n_rows").alias("n_rows"), *estimates
    )


def approximate_percentiles(
    df: DataFrame,
    group_by: Sequence[str],
    columns: Sequence[str],
    percentiles: Sequence[int],
) -> DataFrame:
    """Estimate percentiles of each group's finite values with KLL sketches. Each ``estimate`` is an observed value."""
    group_cols = [*group_by, "column_name"]
    unpivoted_df = df.select(
        *group_by,
        unpivot_columns({name: named(name).cast("double") for name in columns}),
    )
    sketches_df = (
        unpivoted_df.filter(is_finite(col("value")))
        .select("*", _merge_task_id())
        .groupBy(*group_cols, "_task")
        .agg(kll_sketch_agg_double("value", _KLL_SIZE).alias("sketch"))
        .groupBy(*group_cols)
        .agg(kll_merge_agg_double("sketch").alias("sketch"))
    )
    estimates = kll_sketch_get_quantile_double(
        "sketch", lit([percentile / 100 for percentile in percentiles])
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), estimates)).alias(
        "percentile", "estimate"
    )
    exploded_df = sketches_df.select(
        *group_cols, kll_sketch_get_n_double("sketch").alias("n_values"), by_percentile
    )
    return exploded_df.select(*group_cols, "percentile", "n_values", "estimate")


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Return values, including null, estimated to make up at least ``share`` (minimum 0.1%) of their column."""
    if share < 0.001:
        raise ValueError(
            "Shares below 0.1% are lost in the sketch's error; use value_distribution for them."
        )
    unpivoted_df = df.select(
        unpivot_columns({name: named(name).cast("string") for name in columns})
    ).select("*", _merge_task_id())
    accumulate = expr(f"approx_top_k_accumulate(value, {_TRACKED_VALUES})")
    combine = expr(f"approx_top_k_combine(sketch, {_TRACKED_VALUES})")
    heavy_hitters_df = (
        unpivoted_df.groupBy("column_name", "_task")
        .agg(count("*").alias("n_rows"), accumulate.alias("sketch"))
        .groupBy("column_name")
        .agg(F.sum("n_rows").alias("n_rows"), combine.alias("sketch"))
        .select(
            "column_name",
            "n_rows",
            expr(f"inline(approx_top_k_estimate(sketch, {int(2 / share)}))"),
        )
        .filter(col("count") >= col("n_rows") * share)
    )
    return heavy_hitters_df.select(
        "column_name", col("item").alias("value"), col("count").alias("est_rows")
    )


def estimate_overlap(
    baseline_df: DataFrame,
    current_df: DataFrame,
    column_sets: Mapping[str, Sequence[str]],
) -> DataFrame:
    """For each named column set, estimate the number of distinct whitespace-stripped values per version and in both."""

    def hash_column_sets(df: DataFrame) -> DataFrame:
        def hash_columns(columns: Sequence[str]) -> Column:
            return xxhash64(
                *[strip_whitespace(col_or_null(df, column)) for column in columns]
            )

        return df.select(
            explode_entries(
                {"subject": name, "hash": hash_columns(columns)}
                for name, columns in column_sets.items()
            )
        )

    partial_df = (
        union_sides(baseline_df, current_df, hash_column_sets)
        .select("*", _merge_task_id())
        .groupBy("subject", "is_current", "_task")
        .agg(theta_sketch_agg("hash", _THETA_BITS).alias("sketch"))
    )
    subjects_df = baseline_df.sparkSession.range(1).select(
        explode(lit(list(column_sets))).alias("subject")
    )
    sketches_df = (
        partial_df.unionByName(subjects_df, allowMissingColumns=True)
        .groupBy("subject")
        .agg(
            theta_union_agg(when(~col("is_current"), col("sketch")), _THETA_BITS).alias(
                "before"
            ),
            theta_union_agg(when(col("is_current"), col("sketch")), _THETA_BITS).alias(
                "after"
            ),
        )
    )
    n_baseline = theta_sketch_estimate("before")
    n_current = theta_sketch_estimate("after")
    n_shared = least(
        theta_sketch_estimate(theta_intersection("before", "after")),
        n_baseline,
        n_current,
    )
    return sketches_df.select(
        "subject",
        n_baseline.alias("est_baseline"),
        n_current.alias("est_current"),
        n_shared.alias("est_shared"),
    )


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a blocked Bloom filter of the non-null keys, using about two bytes per key.

    The filter is a table of 64-bit words, so it is built and probed in parallel and never has to fit in memory.
    """
    keys_df = df.filter(named(key).isNotNull())
    n_words = (
        keys_df.agg(approx_count_distinct(named(key))).first()[0] // _KEYS_PER_WORD + 1
    )
    filter_size = lit(n_words).cast("bigint")
    word_index, mask = _bloom_word_and_mask(named(key), filter_size)
    return keys_df.groupBy(word_index.alias("word")).agg(
        bit_or(mask).alias("bits"), filter_size.alias("words")
    )


def probe_bloom_filter(keys_df: DataFrame, key: str, bloom_df: DataFrame) -> DataFrame:
    """Add ``maybe_known`` to distinct keys by probing a ``build_bloom_filter`` table: few false positives, no false negatives."""
    word_index, mask = _bloom_word_and_mask(
        named(key), bloom_df.select("words").limit(1).scalar()
    )
    probed_df = keys_df.withColumn("word", word_index).join(
        bloom_df.select("word", "bits"), "word", "left"
    )
    return probed_df.select(
        *keys_df.columns,
        col("bits").bitwiseAND(mask).eqNullSafe(mask).alias("maybe_known"),
    )


def _bloom_word_and_mask(key: Column, n_words: Column) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bitmask for a key."""
    mask_hash = xxhash64(lit(1), key)
    one = lit(1).cast("bigint")
    offsets = [
        shiftright(mask_hash, 6 * index).bitwiseAND(63).cast("int")
        for index in range(_BITS_PER_KEY)
    ]
    bits = [call_function("shiftleft", one, offset) for offset in offsets]
    return pmod(xxhash64(key), n_words), reduce(
        lambda left, right: left.bitwiseOR(right), bits
    )


def _merge_task_id() -> Column:
    return (spark_partition_id() % _MERGE_TASKS).alias("_task")
