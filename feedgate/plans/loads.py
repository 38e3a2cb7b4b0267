"""Jobs that populate the lakehouse layers with full loads, per-batch loads and incremental merges."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from feedgate import orders
from feedgate.lakehouse.batches import BatchLayers
from feedgate.lakehouse.full_load import append_to_bronze, load_files
from feedgate.lakehouse.incremental import IncrementalOrderTables
from feedgate.lakehouse.restatements import (
    RevalidatableOrderTables,
    ReversibleOrderTables,
)
from feedgate.lakehouse.snapshots import sync_export
from feedgate.operators.joins import join_null_safe
from feedgate.operators.marts import compare_marts
from feedgate.operators.quarantine import VALID
from feedgate.plans import feeds
from feedgate.sources.tables import partition_values
from feedgate.sources.workspace import materialize, output_folder


def load_files_to_gold(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the delivered files with a valid header through all layers. ``feedgate load`` does this for any directory."""
    return load_files(
        spark, feeds.unpack_deliveries(spark, data_dir), output_folder(spark, root)
    )


def write_batch_layers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write each batch separately to bronze, quarantine, silver and gold, and return a load summary."""
    layers = BatchLayers(spark, output_folder(spark, root))
    layers.load(feeds.landed(spark, data_dir))
    return layers.summary()


def rerun_corrected_batches(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load all batches, overwrite the redelivered ones, and report quarantine counts before and after."""
    layers = BatchLayers(spark, output_folder(spark, root))
    layers.load(feeds.landed(spark, data_dir), run=1)
    quarantine_df = layers.tables["quarantine"].read()
    counts_before_df = materialize(
        quarantine_df.groupBy("batch_id").agg(count("*").alias("quarantine_before"))
    )
    layers.load(feeds.landed(spark, data_dir, "order_redeliveries"), run=2)
    batches_df = layers.progress().select(
        "batch_id", (col("run") == 2).alias("redelivered")
    )
    return (
        batches_df.join(counts_before_df, "batch_id", "left")
        .fillna(0)
        .join(layers.summary(), "batch_id")
    )


def resume_stopped_load(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    stop_at: str = "2025-03-10",
) -> DataFrame:
    """Simulate an interrupted load, then resume it in a second run using only persisted state.

    The first run completes the batches that began arriving before ``stop_at`` and leaves the rest partially written.
    """
    root = output_folder(spark, root)
    feed_df = feeds.landed(spark, data_dir)
    before_stop_df, _ = feeds.split_at_time(feed_df, stop_at)
    BatchLayers(spark, root).load(
        feed_df, run=1, finish=partition_values(before_stop_df, "batch_id")
    )

    second_run = BatchLayers(spark, root)
    second_run.resume(feed_df, run=2)
    completed_df = second_run.progress().select(
        "batch_id", col("run").alias("completed_in_run")
    )
    return completed_df.join(second_run.summary(), "batch_id")


def upsert_silver_orders(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoffs: Sequence[str] = ("2025-02-24", "2025-03-17"),
) -> DataFrame:
    """Upsert the feed into silver in loads split at ``cutoffs``, and return each order with its first and last load."""
    tables = IncrementalOrderTables(spark, output_folder(spark, root))
    remaining_df = feeds.landed(spark, data_dir)
    for load_number, cutoff in enumerate(cutoffs, 1):
        increment_df, remaining_df = feeds.split_at_time(remaining_df, cutoff)
        tables.merge(increment_df, load_number)
    tables.merge(remaining_df, len(cutoffs) + 1)
    return tables.silver().select(*orders.FIELDS, "row_id", "first_load", "last_load")


def refresh_gold_revenue(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoff: str = "2025-03-31",
) -> DataFrame:
    """Build the mart from rows before ``cutoff``, refresh it with the remaining rows, and compare the two versions."""
    tables = IncrementalOrderTables(spark, output_folder(spark, root))
    mart_versions = []
    for load_number, increment_df in enumerate(
        feeds.split_at_time(feeds.landed(spark, data_dir), cutoff), 1
    ):
        tables.merge(increment_df, load_number)
        tables.refresh_gold()
        mart_versions.append(materialize(tables.gold.read()))
    return compare_marts(*mart_versions, by=["order_date", "status"])


def sync_snapshot_changes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the baseline snapshot's orders, merge in the current snapshot, and return the outcome for each order."""
    root = output_folder(spark, root)
    baseline_df, current_df = feeds.read_snapshots(spark, data_dir)
    sync_export(baseline_df, root)
    return sync_export(current_df, root)


def append_evolved_batch(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append both snapshots to one bronze table with schema evolution, and return that table."""
    root = output_folder(spark, root)
    baseline_df, current_df = feeds.read_snapshots(spark, data_dir)
    append_to_bronze(baseline_df, "baseline", root)
    return append_to_bronze(current_df, "current", root)


def regate_after_rule_change(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the feed, revalidate stored rows to allow SEK and reject future dates, and report changes per mart group."""
    tables = RevalidatableOrderTables(spark, output_folder(spark, root))
    group_keys = ["order_date", "status"]
    tables.load(feeds.landed(spark, data_dir))
    gold_before_df = materialize(tables.gold.read())
    reclassified_df = tables.regate(orders.revised_rules()).select(*group_keys, VALID)
    grouped = reclassified_df.unionByName(
        tables.clean.read().select(group_keys), allowMissingColumns=True
    ).groupBy(group_keys)
    change_counts_df = grouped.agg(
        count_if(VALID).alias("released_rows"),
        count_if(~col(VALID)).alias("withdrawn_rows"),
    )
    mart_diff_df = compare_marts(gold_before_df, tables.gold.read(), group_keys)
    return join_null_safe(change_counts_df, mart_diff_df, group_keys, "left").fillna(
        0, ["orders_before", "orders_after"]
    )


def roll_back_bad_batches(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    max_invalid_ratio: Fraction = Fraction(1, 4),
) -> DataFrame:
    """Load the feed, roll back batches exceeding ``max_invalid_ratio``, and report each affected order's outcome."""
    tables = ReversibleOrderTables(spark, output_folder(spark, root))
    tables.load(feeds.landed(spark, data_dir))
    rolled_back_df = tables.roll_back(tables.untrustworthy(max_invalid_ratio)).select(
        "order_id",
        col("batch_id").alias("withdrawn_batch_id"),
        col("row_id").alias("withdrawn_row_id"),
    )
    outcome = (
        when(col("row_id").isNull(), "removed").otherwise("restored").alias("outcome")
    )
    after_rollback_df = rolled_back_df.join(tables.silver.read(), "order_id", "left")
    return after_rollback_df.select(
        *rolled_back_df.columns, outcome, "row_id", *orders.FIELDS[1:]
    )
