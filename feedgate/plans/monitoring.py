"""Monitor the feed for failure spikes, activity gaps, late arrivals and outliers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff

from feedgate import orders
from feedgate.functions.dates import week_start
from feedgate.operators import monitoring, outliers
from feedgate.plans import feeds


def rule_failure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily failure rates per sender and rule, flagging spikes relative to the previous seven days."""
    typed_df = orders.cast_fields(feeds.read_with_arrival_day(spark, data_dir))
    return monitoring.failure_trend(
        typed_df, orders.standard_rules(), "sender", "arrival_day"
    )


def daily_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sender's daily row count with its weekday baseline. Row-level rules would miss an empty day."""
    return monitoring.volume_alerts(
        feeds.read_with_arrival_day(spark, data_dir), "sender", "arrival_day"
    )


def find_sender_silences(
    spark: SparkSession, data_dir: str, hours: int = 6
) -> DataFrame:
    """Find activity gaps longer than ``hours`` per sender, to detect outages that daily counts hide."""
    return monitoring.find_activity_gaps(
        feeds.landed(spark, data_dir), "sender", "received_at", timedelta(hours=hours)
    )


def late_arrival_profile(
    spark: SparkSession, data_dir: str, late_after_days: int = 3
) -> DataFrame:
    """Profile arrival lag in days per sender and week, to help decide when an order date can be finalized."""
    typed_df = orders.cast_fields(feeds.read_with_arrival_day(spark, data_dir))
    lag_df = typed_df.withColumns(
        {
            "week_start": week_start("received_at"),
            "lag": datediff("arrival_day", "order_date"),
        }
    )
    return monitoring.lag_profile(
        lag_df, ["sender", "week_start"], "lag", late_after_days
    )


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver orders whose amount is an interquartile range (IQR) outlier for its currency."""
    silver_df = orders.silver(feeds.landed(spark, data_dir)).select(
        "order_id", "currency", "amount"
    )
    return outliers.find_iqr_outliers(silver_df, ["currency"], "amount").select(
        *silver_df.columns, "q1", "q3", "side"
    )


def clipped_price_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unit price bounds per currency by iterative sigma clipping of log prices."""
    valid_df = orders.get_valid_rows(feeds.landed(spark, data_dir))
    bounds_df = outliers.clipped_log_bounds(
        valid_df, "currency", orders.CURRENCIES, "unit_price"
    )
    return bounds_df.withColumnsRenamed(
        {"lower": "lower_price", "upper": "upper_price"}
    )
