"""Input readers shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedgate import orders
from feedgate.functions.dates import to_calendar_date, timestamp_literal
from feedgate.sources import archive, csv_files
from feedgate.sources.inputs import read_table

FIXES_SCHEMA = "fix_id bigint, row_id bigint, column_name string, new_value string, fixed_at timestamp_ntz"
ARCHIVE_SCHEMA = (
    "file_id bigint, file_name string, delivered_at timestamp_ntz, csv_text string"
)


def landed(
    spark: SparkSession, data_dir: str, table_name: str = "order_feed"
) -> DataFrame:
    """Read raw rows from a landing table."""
    return read_table(spark, data_dir, table_name, orders.LANDED_SCHEMA)


def read_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed rows and cast their fields to the target types."""
    return orders.cast_fields(landed(spark, data_dir))


def read_with_arrival_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed rows and add an ``arrival_day`` column."""
    return landed(spark, data_dir).withColumn(
        "arrival_day", to_calendar_date("received_at")
    )


def split_at_time(
    df: DataFrame, cutoff: str, column: str = "received_at"
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows before ``cutoff`` and rows at or after it."""
    is_before_cutoff = col(column) < timestamp_literal(cutoff)
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)


def fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read manual corrections to individual fields of landed rows."""
    return read_table(spark, data_dir, "order_fixes", FIXES_SCHEMA)


def audits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the results of completed manual audits of landed rows against the sender's records."""
    return read_table(
        spark, data_dir, "row_audits", "row_id bigint, is_wrong boolean"
    ).dropna()


def read_snapshots(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw baseline (accepted) and current (proposed) snapshots of the orders export."""
    return read_table(spark, data_dir, "snapshot_baseline"), read_table(
        spark, data_dir, "snapshot_current"
    )


def read_archived_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of delivered CSV files, one row per file."""
    return read_table(spark, data_dir, "feed_files", ARCHIVE_SCHEMA)


def unpack_deliveries(spark: SparkSession, data_dir: str) -> str:
    """Unpack the delivered files into a scratch directory and return its path."""
    return archive.unpack(read_archived_files(spark, data_dir))


def delivered(spark: SparkSession, data_dir: str, with_file: bool = False) -> DataFrame:
    """Read raw rows from all delivered files, mapping columns by position."""
    return csv_files.read_by_position(
        spark, unpack_deliveries(spark, data_dir), orders.FIELDS, with_file
    )
