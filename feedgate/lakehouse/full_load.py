"""Idempotent full loads that rebuild their tables from an entire feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, octet_length, when

from feedgate import orders
from feedgate.functions import csv_text
from feedgate.operators.cleaning import filter_typed
from feedgate.operators.csv_records import check_headers
from feedgate.operators.quarantine import VALID, Split, annotate
from feedgate.operators.suites import Definition, route
from feedgate.sources import csv_files
from feedgate.sources.tables import StoredTable, store, written_apart
from feedgate.sources.workspace import run_concurrently


def write_validated_split(raw_df: DataFrame, root: str) -> Split:
    """Write valid rows to ``clean`` and invalid rows with failure reasons to ``quarantine``, and return both tables.

    Each row is read, cast and validated once.
    """
    clean, quarantine = (
        StoredTable(raw_df.sparkSession, f"{root}/{name}")
        for name in ["clean", "quarantine"]
    )
    typed_df = orders.cast_fields(raw_df)
    validated_df = annotate(typed_df, orders.standard_rules())
    with written_apart(
        validated_df.withColumn("is_clean", col(VALID)), "is_clean", root
    ) as (staged_valid, staged_invalid):
        clean.replace_with(staged_valid, typed_df.schema)
        quarantine.replace_with(staged_invalid, validated_df.schema)
    return Split(clean.read(), quarantine.read())


def write_suite_split(
    raw_df: DataFrame, definitions: Sequence[Definition], root: str
) -> Split:
    """Apply a validation suite: rows with errors go to ``quarantine``, the rest to ``accepted`` with any warnings."""
    routed_df = route(orders.cast_fields(raw_df), definitions)
    is_quarantined = col("route") == "quarantine"
    return Split(
        *run_concurrently(
            raw_df.sparkSession,
            lambda: store(
                filter_typed(routed_df, ~is_quarantined).drop("errors"),
                f"{root}/accepted",
            ),
            lambda: store(
                filter_typed(routed_df, is_quarantined), f"{root}/quarantine"
            ),
        )
    )


def load_to_gold(
    raw_df: DataFrame, root: str, latest_by: Sequence[str] = orders.ARRIVAL_ORDER
) -> DataFrame:
    """Write ``quarantine``, ``silver`` and ``gold``, and return the gold table."""

    def write_silver_and_gold() -> DataFrame:
        silver_df = store(orders.silver(raw_df, latest_by), f"{root}/silver")
        return store(orders.gold(silver_df), f"{root}/gold")

    gold_df, _ = run_concurrently(
        raw_df.sparkSession,
        write_silver_and_gold,
        lambda: store(orders.quarantined(raw_df), f"{root}/quarantine"),
    )
    return gold_df


def load_files(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Load a directory of CSV files through ``bronze`` to ``gold``, and return the gold table.

    A file whose header does not exactly match the feed's fields would be read into the wrong columns, so it is skipped
    and recorded in ``refused_files``. Each file is read once for both its header and its rows.
    """
    files_df = csv_files.read_texts(spark, folder)
    text = col("text")
    first_field = orders.FIELDS[0]
    header_ok, line = col("is_ok"), col("line")
    # For a rejected file, keep only the header line and store it in the first field.
    data_lines = F.slice(csv_text.lines(text), 2, octet_length(text))
    lines_df = files_df.withColumn(
        "is_ok", csv_text.header(text) == lit(list(orders.FIELDS))
    ).withColumn(
        "line",
        explode(
            when(header_ok, data_lines).otherwise(array(csv_text.first_record(text)))
        ),
    )
    cells = csv_files.parse_line_by_position(when(header_ok, line), orders.FIELDS)
    parsed_df = lines_df.select("file", header_ok, line, cells.alias("cells")).select(
        "file", header_ok, line, "cells.*"
    )
    parsed_df = parsed_df.withColumn(
        first_field, when(header_ok, col(first_field)).otherwise(line)
    ).drop("line")

    bronze = StoredTable(spark, f"{root}/bronze")
    schema = parsed_df.drop("is_ok").schema
    with written_apart(parsed_df, "is_ok", root) as (staged_accepted, staged_rejected):
        bronze.replace_with(staged_accepted, schema)
        empty_files_df = csv_files.list_input_files(files_df).join(
            files_df.select("file"), "file", "left_anti"
        )
        rejected_df = (
            spark.read.schema(schema)
            .parquet(staged_rejected.path)
            .unionByName(empty_files_df, allowMissingColumns=True)
        )
        headers_df = rejected_df.select(
            "file", csv_text.header(col(first_field)).alias("header")
        )
        header_checks_df = check_headers(headers_df, orders.FIELDS)
        gold_df, _ = run_concurrently(
            spark,
            lambda: load_to_gold(bronze.read(), root, orders.CONTENT_ORDER),
            lambda: store(header_checks_df, f"{root}/refused_files"),
        )
    return gold_df


def append_to_bronze(df: DataFrame, origin: str, root: str) -> DataFrame:
    """Idempotently append a batch tagged with its ``origin`` to ``bronze``, and return the table.

    New columns are merged into the table's schema.
    """
    bronze = StoredTable(df.sparkSession, f"{root}/bronze", "origin")
    bronze.append_once(df.select(lit(origin).alias("origin"), "*"), origin)
    return bronze.read()
