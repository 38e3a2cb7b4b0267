"""Deterministic sampling. Rows are selected by a hash of their unique id, independent of order and partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, least, lit, pmod, try_divide, xxhash64

from feedgate.operators.dedupe import top_per_key
from feedgate.operators.gate import run_suite
from feedgate.operators.joins import join_null_safe
from feedgate.operators.rules import Rule

_HASH_BUCKETS = 2**40


def estimate_failures(
    df: DataFrame, rules: Sequence[Rule], id_col: str, fraction: float, seed: int = 0
) -> DataFrame:
    """Validate a ``fraction`` of the rows and extrapolate each rule's failure count to the full table."""
    sample_df = df.filter(
        pmod(_sampling_hash(id_col, seed), lit(_HASH_BUCKETS))
        < round(fraction * _HASH_BUCKETS)
    )
    results_df = run_suite(sample_df, rules).select(
        "rule_name",
        df.agg(count("*")).scalar().alias("total_rows"),
        col("total_rows").alias("sample_rows"),
        col("failed").alias("sample_failed"),
    )
    scaled_failures = col("sample_failed").cast("double") * col("total_rows")
    return results_df.withColumn(
        "est_failed", try_divide(scaled_failures, "sample_rows")
    )


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_col: str, size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` rows per stratum. ``weight`` is the number of input rows each sampled row represents."""
    sample_df = top_per_key(
        df, strata, [_sampling_hash(id_col, seed), col(id_col)], size, "_place"
    ).drop("_place")
    counts_df = df.groupBy(*strata).agg(count("*").alias("stratum_rows"))
    weight = col("stratum_rows") / least("stratum_rows", lit(size))
    return join_null_safe(sample_df, counts_df, strata).withColumn("weight", weight)


def _sampling_hash(id_col: str, seed: int) -> Column:
    return xxhash64(lit(seed), id_col)
