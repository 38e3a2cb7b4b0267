"""Read and inspect delivered CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgate import orders
from feedgate.operators import csv_records
from feedgate.operators.integrity import find_duplicate_texts
from feedgate.plans import feeds
from feedgate.sources.archive import replace_path_with_file_id
from feedgate.sources.csv_files import read_texts
from feedgate.sources.tables import store
from feedgate.sources.workspace import output_folder

OPTIONAL_FIELDS = ("channel", "note")


def read_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the lines of all delivered files by position into the eight string fields, plus ``file_id``."""
    return replace_path_with_file_id(feeds.delivered(spark, data_dir, with_file=True))


def read_snapshot_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each delivered file using its own header, so that column order does not matter."""
    files_df = replace_path_with_file_id(
        read_texts(spark, feeds.unpack_deliveries(spark, data_dir))
    )
    return csv_records.parse_records_by_header(
        csv_records.split_files(files_df, "text"), [*orders.FIELDS, *OPTIONAL_FIELDS]
    )


def check_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's header with the feed schema, to catch files that a positional read would mislabel."""
    return csv_records.check_headers(
        _read_archived_records(spark, data_dir).select("file_id", "header"),
        orders.FIELDS,
    )


def quarantine_ragged_lines(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine and return records with too few or too many fields, which the readers silently pad or truncate."""
    ragged_df = csv_records.ragged_records(_read_archived_records(spark, data_dir))
    return store(ragged_df, f"{output_folder(spark, root)}/ragged_records").drop(
        "file_name", "record_text"
    )


def find_repeated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files identical to an earlier delivery, which would duplicate its rows in an append load."""
    return find_duplicate_texts(
        feeds.read_archived_files(spark, data_dir),
        "file_id",
        "csv_text",
        "delivered_at",
    )


def _read_archived_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_records.split_files(
        feeds.read_archived_files(spark, data_dir).drop("delivered_at"), "csv_text"
    )
