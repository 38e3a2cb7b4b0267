"""Approximate jobs that use sketches and sampling when an exact computation is too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from feedgate import orders
from feedgate.functions.dates import to_calendar_date
from feedgate.operators import sampling, sketches
from feedgate.plans import feeds
from feedgate.sources.tables import store
from feedgate.sources.workspace import output_folder

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def approx_distinct_keys(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate distinct orders and customers per day, per week and overall."""
    id_columns = {"orders": "order_id", "customers": "customer_id"}
    sketches_df = sketches.daily_summaries(
        orders.normalized(feeds.landed(spark, data_dir)),
        to_calendar_date("received_at"),
        id_columns,
    )
    return sketches.estimate_distinct_counts(
        store(sketches_df, f"{output_folder(spark, root)}/daily_summaries")
    )


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantity, price and amount percentiles per sender, to help set thresholds for range rules."""
    return sketches.approximate_percentiles(
        feeds.read_typed(spark, data_dir),
        ["sender"],
        orders.NUMERIC_COLUMNS,
        PERCENTILES,
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters such as placeholder IDs: every ID in at least 0.2% of rows, and none in under 0.1%."""
    return sketches.find_heavy_hitters(
        orders.normalized(feeds.landed(spark, data_dir)),
        orders.ID_COLUMNS,
        share=0.0015,
    )


def approx_snapshot_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many orders, customers and full rows the two snapshots have in common."""
    key_columns = {
        "order_id": ["order_id"],
        "customer_id": ["customer_id"],
        "row": orders.FIELDS,
    }
    return sketches.estimate_overlap(
        *feeds.read_snapshots(spark, data_dir), key_columns
    )


def approx_known_orders(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write a Bloom filter of the baseline order IDs and flag possible matches in the current snapshot."""
    baseline_df, current_df = (
        orders.normalized(orders.select_fields(df))
        for df in feeds.read_snapshots(spark, data_dir)
    )
    bloom_filter_df = store(
        sketches.build_bloom_filter(baseline_df, "order_id"),
        f"{output_folder(spark, root)}/known_orders",
    )
    current_ids_df = (
        current_df.dropna(subset=["order_id"])
        .groupBy("order_id")
        .agg(count("*").alias("n_rows"))
    )
    return sketches.probe_bloom_filter(current_ids_df, "order_id", bloom_filter_df)


def sampled_gate_estimate(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Estimate failures per rule from a deterministic sample, as a quick check before the full quality gate."""
    return sampling.estimate_failures(
        feeds.read_typed(spark, data_dir), orders.standard_rules(), "row_id", fraction
    )


def sample_rows_for_audit(
    spark: SparkSession, data_dir: str, rows_per_stratum: int = 100
) -> DataFrame:
    """Draw deterministic, equal-sized samples of valid and quarantined rows per sender for manual audit."""
    validated_df = orders.checked(feeds.landed(spark, data_dir)).select(
        "row_id", "sender", "is_valid"
    )
    return sampling.stratified_sample(
        validated_df, ["sender", "is_valid"], "row_id", rows_per_stratum
    )
