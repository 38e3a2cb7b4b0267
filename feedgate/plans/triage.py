"""Quarantine triage jobs: failure breakdowns, sources, downstream impact and repair priorities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, hour

from feedgate import orders
from feedgate.operators import triage
from feedgate.operators.changes import generate_realignments
from feedgate.operators.quarantine import REASONS_COLUMN
from feedgate.operators.repairs import plan_repairs
from feedgate.plans import feeds


def quarantine_reason_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined rows and orders for each combination of failed rules."""
    counts_df = triage.count_reason_combinations(
        feeds.read_typed(spark, data_dir),
        orders.standard_rules(),
        "order_id",
        "received_at",
    )
    return counts_df.withColumnRenamed("n_keys", "n_orders")


def top_failing_values(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the ``n`` most frequent raw values that fail each rule."""
    typed_df = orders.cast_fields(orders.with_raw(feeds.landed(spark, data_dir)))
    return triage.top_failing_values(typed_df, orders.standard_rules(), "raw", n)


def quarantine_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the latest ``n`` quarantined rows for each rule as examples."""
    latest_df = triage.get_latest_failures(
        feeds.read_typed(spark, data_dir),
        orders.standard_rules(),
        ["received_at", "row_id"],
        n,
    )
    preview_cols = ["row_id", "order_id", "status", "currency", "quantity", "amount"]
    return latest_df.select(
        "rule_name",
        "place",
        *preview_cols,
        array_join(REASONS_COLUMN, ",").alias("reasons"),
    )


def customer_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize quarantined rows per customer: row count, affected orders, top failing rule and last failure time."""
    typed_df = feeds.read_typed(spark, data_dir)
    scorecard_df = triage.build_scorecard(
        typed_df, orders.standard_rules(), "customer_id", "order_id", "received_at"
    )
    return scorecard_df.withColumnRenamed("keys_hit", "orders_hit")


def failure_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find senders, days and hours, alone or combined, with at least twice the overall quarantine rate."""
    df = orders.cast_fields(feeds.read_with_arrival_day(spark, data_dir)).withColumn(
        "arrival_hour", hour("received_at")
    )
    return triage.find_hotspots(
        df, orders.standard_rules(), ["sender", "arrival_day", "arrival_hour"]
    )


def stale_silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose latest row is quarantined, along with the older version still served to reports, if any."""
    df = feeds.read_typed(spark, data_dir)
    return triage.find_stale_keys(
        df, orders.standard_rules(), "order_id", orders.ARRIVAL_ORDER, "status"
    ).select(
        "order_id",
        col("held.row_id").alias("held_row_id"),
        "held.reasons",
        col("served.row_id").alias("served_row_id"),
        col("served.order_date").alias("served_date"),
        col("served.status").alias("served_status"),
    )


def suggest_value_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest typo corrections for unknown statuses and currencies by edit distance to the allowed values."""
    allowed_values = {"status": orders.STATUSES, "currency": orders.CURRENCIES}
    normalized_df = orders.normalized(feeds.landed(spark, data_dir))
    return triage.suggest_values(
        normalized_df, allowed_values, max_edits={"status": 2, "currency": 1}
    )


def realign_shifted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realign quarantined rows shifted by a missing field, and return the typed rows that now pass every rule."""
    candidates_df = generate_realignments(feeds.landed(spark, data_dir), orders.FIELDS)
    return orders.get_valid_rows(candidates_df).select(
        "row_id", "missing_field", *orders.FIELDS
    )


def plan_rule_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prioritize fixes for senders' rule failures by how many missing orders they restore to the mart."""
    plan_df = plan_repairs(
        feeds.read_typed(spark, data_dir), orders.standard_rules(), "order_id", "sender"
    )
    return plan_df.withColumnsRenamed(
        {"recovered_keys": "recovered_orders", "missing_keys": "missing_orders"}
    )
