"""Profile the raw landed feed to guide the design of validation rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgate import orders
from feedgate.operators import profile
from feedgate.plans import feeds


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows for each distinct spelling of status and currency."""
    return profile.value_distribution(
        feeds.landed(spark, data_dir), orders.CODE_COLUMNS
    )


def blank_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and blank values per sender and field, including ``channel``, which no sender populates yet."""
    return profile.blank_counts(
        feeds.landed(spark, data_dir), [*orders.FIELDS, "channel"], by=["sender"]
    )


def lenient_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a control total of the raw amounts in each batch, skipping non-numeric values."""
    return profile.lenient_totals(
        feeds.landed(spark, data_dir), "amount", by=["batch_id"]
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blank count, distinct count, length range and most frequent value of each field."""
    return profile.profile_columns(feeds.landed(spark, data_dir), orders.FIELDS)


def profile_value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the format patterns of IDs, dates and numbers, each with an example and first-seen timestamp."""
    return profile.profile_formats(
        feeds.landed(spark, data_dir),
        [*orders.ID_COLUMNS, *orders.TYPES],
        "received_at",
    )
