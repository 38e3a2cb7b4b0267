"""Jobs that convert raw text to typed rows, as individual steps and end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedgate import orders
from feedgate.operators import cleaning
from feedgate.plans import feeds


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the fields of every landed row. Unparseable values become null instead of failing the job."""
    return feeds.read_typed(spark, data_dir)


def normalize_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID and code columns of every landed row after trimming and case normalization."""
    return orders.normalized(feeds.landed(spark, data_dir)).select(
        "row_id", *orders.ID_COLUMNS, *orders.CODE_COLUMNS
    )


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the date and numeric columns of every landed row, without deriving missing amounts."""
    return cleaning.cast_columns(feeds.landed(spark, data_dir), orders.TYPES).select(
        "row_id", *orders.TYPES
    )


def derive_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed row's stated amount and its final amount, which falls back to quantity times unit price."""
    parsed_df = cast_columns(spark, data_dir).withColumn("stated_amount", col("amount"))
    return orders.with_amounts(parsed_df).select(
        "row_id", "quantity", "unit_price", "stated_amount", "amount"
    )


def append_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the landed and redelivered rows by column name, keeping duplicates."""
    return cleaning.append_batches(
        feeds.landed(spark, data_dir),
        feeds.landed(spark, data_dir, "order_redeliveries"),
    )
