"""Diff and drift jobs that compare the baseline (accepted) and current (proposed) snapshots, periods and days."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from feedgate import orders
from feedgate.operators import diff, drift
from feedgate.operators.marts import compare_marts
from feedgate.plans import feeds
from feedgate.sources.csv_files import read_export, write_export
from feedgate.sources.inputs import read_table
from feedgate.sources.workspace import scratch_folder, run_concurrently


def diff_feed_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``diff_report`` from CSV exports of both snapshots. ``feedgate diff`` does this for any two paths."""

    def round_trip_csv(snapshot_df: DataFrame) -> DataFrame:
        path = f"{scratch_folder(spark).path}/export"
        write_export(snapshot_df, path)
        return read_export(spark, path)

    return orders.diff_versions(
        *run_concurrently(
            spark,
            *[
                partial(round_trip_csv, df)
                for df in feeds.read_snapshots(spark, data_dir)
            ],
        )
    )


def diff_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the snapshots by row count, code distribution, blank counts and total amount."""
    return orders.diff_versions(*feeds.read_snapshots(spark, data_dir))


def diff_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each snapshot and the delta."""
    return diff.diff_row_count(*feeds.read_snapshots(spark, data_dir))


def diff_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each status and currency in both snapshots, flagging added and removed values."""
    return diff.diff_distribution(
        *feeds.read_snapshots(spark, data_dir), orders.CODE_COLUMNS
    )


def diff_blank_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank values per column in both snapshots, omitting columns with no blanks."""
    return diff.diff_blank_counts(*feeds.read_snapshots(spark, data_dir))


def diff_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total amount of each snapshot and the delta."""
    return diff.diff_total(*feeds.read_snapshots(spark, data_dir), "amount")


def diff_customer_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per customer in both snapshots, flagging added and removed customers."""
    return diff.diff_distribution(
        *feeds.read_snapshots(spark, data_dir), ["customer_id"]
    ).drop("column_name")


def diff_event_periods(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-01-16"
) -> DataFrame:
    """Build the diff report for the typed ``events`` table, comparing rows before ``cutoff`` with those at or after it."""
    periods = feeds.split_at_time(read_table(spark, data_dir, "events"), cutoff, "ts")
    return diff.diff_report(
        *periods, distributions_of=["event_type"], totals_of=["value"]
    )


def diff_rows_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders added, removed or changed in the current snapshot, with the columns that differ."""
    return diff.diff_rows(
        *feeds.read_snapshots(spark, data_dir), "order_id", orders.FIELDS
    )


def diff_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize what each redelivery would add to and remove from its batch, for review before the overwrite."""
    landed_df = feeds.landed(spark, data_dir)
    redelivered_df = feeds.landed(spark, data_dir, "order_redeliveries")
    return diff.diff_deliveries(
        landed_df, redelivered_df, "batch_id", orders.FIELDS, orders.checked
    )


def diff_revenue_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how accepting the current snapshot would change each metric in the daily revenue mart."""
    silver_dfs = [
        orders.silver(orders.select_fields(df), orders.CONTENT_ORDER)
        for df in feeds.read_snapshots(spark, data_dir)
    ]
    baseline_revenue = zeroifnull("revenue_before")
    current_revenue = zeroifnull("revenue_after")
    return compare_marts(
        *map(orders.gold, silver_dfs), by=["order_date", "status"]
    ).select(
        "order_date",
        "status",
        col("orders_before").alias("baseline_orders"),
        col("orders_after").alias("current_orders"),
        baseline_revenue.alias("baseline_revenue"),
        current_revenue.alias("current_revenue"),
        F.round(current_revenue - baseline_revenue, 2).alias("revenue_delta"),
    )


def diff_consecutive_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sender's status and currency counts between its consecutive delivery days."""
    return diff.diff_consecutive(
        feeds.read_with_arrival_day(spark, data_dir),
        ["sender"],
        "arrival_day",
        orders.CODE_COLUMNS,
    )


def category_drift_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each batch's status and currency distributions from the baseline snapshot."""
    baseline_df = orders.normalized(
        orders.select_fields(read_table(spark, data_dir, "snapshot_baseline"))
    )
    return drift.category_drift(
        orders.normalized(feeds.landed(spark, data_dir)),
        baseline_df,
        ["batch_id"],
        orders.CODE_COLUMNS,
    )


def numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure quantity, price and amount drift between the snapshots' valid rows, per currency."""
    baseline_df, current_df = (
        orders.get_valid_rows(orders.select_fields(df))
        for df in feeds.read_snapshots(spark, data_dir)
    )
    return drift.numeric_drift(
        baseline_df, current_df, ["currency"], orders.NUMERIC_COLUMNS
    )
