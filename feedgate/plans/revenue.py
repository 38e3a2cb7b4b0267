"""Deduplicate order versions and build revenue marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_add, trunc

from feedgate import orders
from feedgate.functions.dates import week_start
from feedgate.lakehouse.full_load import load_to_gold
from feedgate.operators import marts
from feedgate.operators.dedupe import keep_latest
from feedgate.operators.history import build_state_history
from feedgate.plans import feeds
from feedgate.sources.inputs import read_table
from feedgate.sources.tables import store
from feedgate.sources.workspace import output_folder


def gated_revenue(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write quarantine, silver and gold, and return daily revenue by status from each order's latest valid version."""
    return load_to_gold(
        feeds.landed(spark, data_dir), output_folder(spark, root)
    ).orderBy("order_date", "status")


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily revenue by status from the typed feed, including invalid and duplicate rows."""
    return orders.gold(feeds.read_typed(spark, data_dir)).orderBy(
        "order_date", "status"
    )


def dedupe_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row per order ID, valid or not, ranked by order date, then arrival time, then row ID."""
    return keep_latest(
        feeds.read_typed(spark, data_dir), orders.KEY, orders.ARRIVAL_ORDER
    ).select(*orders.FIELDS, "row_id")


def latest_event_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ``events`` to the latest row per user, ranked by timestamp, then event ID."""
    latest_df = keep_latest(
        read_table(spark, data_dir, "events"), ["user_id"], ["ts", "event_id"]
    )
    return latest_df.select("user_id", "event_id", "ts", "event_type", "value", "props")


def revenue_rollup_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up silver order revenue by currency, day and status, with day, month and currency subtotals."""
    silver_df = orders.silver(feeds.landed(spark, data_dir)).withColumn(
        "month_start", trunc("order_date", "month")
    )
    levels = {
        "currency": "currency",
        "month": "month_start",
        "day": "order_date",
        "status": "status",
    }
    return marts.revenue_rollup(silver_df, levels)


def revenue_as_known_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validated revenue mart as of the Monday after each week with deliveries, to audit restatements."""
    feed_df = feeds.landed(spark, data_dir).withColumn(
        "as_of", date_add(week_start("received_at"), 7)
    )
    as_of_dates_df = feed_df.select("as_of").distinct()
    return marts.revenue_as_of(
        orders.get_valid_rows(feed_df),
        as_of_dates_df,
        orders.KEY,
        orders.ARRIVAL_ORDER,
        ["order_date", "status"],
    )


def order_status_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write each order's status history with effective date ranges (SCD Type 2)."""
    feed_df = feeds.landed(spark, data_dir)
    history_df = build_state_history(
        orders.get_valid_rows(feed_df),
        orders.KEY,
        "status",
        orders.ARRIVAL_ORDER,
        orders.normalized(feed_df),
    )
    return store(history_df, f"{output_folder(spark, root)}/status_history")
