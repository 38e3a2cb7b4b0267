"""Streaming jobs that ingest deliveries into the bronze layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    every,
    lit,
    lower,
    make_valid_utf8,
    min_by,
    size,
    trim,
)
from pyspark.sql.types import StructType

from feedgate import orders
from feedgate.functions.columns import explode_entries, named
from feedgate.functions.dates import to_calendar_date
from feedgate.operators.csv_records import (
    parse_records_by_header,
    has_too_many_names,
    header_names,
    split_files,
)
from feedgate.operators.skew import split_off_hot_keys
from feedgate.sources.archive import extract_file_id
from feedgate.sources.csv_files import decode_files
from feedgate.sources.inputs import create_local_df
from feedgate.sources.tables import partition_values
from feedgate.sources.workspace import materialize, scratch_folder, run_concurrently
from feedgate.streaming.base import EpochIndexedTable, StreamJob

INCREMENT_BYTES = 16 * 2**30
# By default Spark would skip a file that is moved in with a modification time of over a week ago.
_FILE_SOURCE_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
_DELIVERIES_PER_SCRATCH_FILE = 64
_LINEAGE_COLUMNS = ("file", "file_id")
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_COMPLETENESS_SCHEMA = (
    "column_name string, filled_cells bigint, null_cells bigint, filled_files bigint"
)


def watch_folder(
    spark: SparkSession, folder: str, increment_bytes: int = INCREMENT_BYTES
) -> DataFrame:
    """Return a stream with one row per ``file`` that lands in a folder, including its ``text``."""
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    return decode_files(
        reader.load(folder, maxBytesPerTrigger=increment_bytes, **_FILE_SOURCE_OPTIONS)
    )


def watch_landed_rows(
    spark: SparkSession,
    folder: str,
    schema: StructType | str = orders.LANDED_SCHEMA,
    increment_bytes: int = INCREMENT_BYTES,
) -> DataFrame:
    """Return a stream of rows from the Parquet files that land in a folder."""
    return (
        spark.readStream.schema(schema)
        .options(maxBytesPerTrigger=increment_bytes, **_FILE_SOURCE_OPTIONS)
        .parquet(folder)
    )


class FileIngestion(StreamJob):
    """Parse each CSV file from ``watch_folder`` using its own header and append the records to ``bronze``.

    Header names are trimmed and lowercased, and new names extend the schema. Rows include their source ``file``, and its
    ``file_id`` if the path contains ``file_id=<id>``; header names that collide with these get an underscore suffix. A file
    that would add thousands of columns is recorded in ``refused_files`` instead, without blocking other files.
    """

    def transform(self, files_df: DataFrame) -> DataFrame:
        header = F.transform("header", lambda name: lower(trim(make_valid_utf8(name))))
        return split_files(files_df, "text").withColumns(
            {"header": header, "file_id": extract_file_id(col("file"))}
        )

    def store(self, micro_batch: DataFrame, epoch: int) -> None:
        with scratch_folder(self.spark) as scratch:
            flagged_df = micro_batch.withColumn("has_data", size("records") > 1)
            files_df = (
                materialize(flagged_df, scratch, _DELIVERIES_PER_SCRATCH_FILE)
                .filter("has_data")
                .drop("has_data")
            )
            is_too_wide = has_too_many_names(files_df)
            accepted_df = files_df.filter(~is_too_wide)
            rejected_df = files_df.filter(is_too_wide).select(*_LINEAGE_COLUMNS)
            column_mapping = {
                name: f"{name}_" if _conflicts_with_lineage(name) else name
                for name in header_names(accepted_df)
            }
            run_concurrently(
                self.spark,
                lambda: self.append(
                    "refused_files",
                    rejected_df.withColumn("reason", lit("too many columns")),
                    epoch,
                ),
                lambda: self.append(
                    "bronze",
                    parse_records_by_header(accepted_df, column_mapping),
                    epoch,
                ),
            )

    def result(self) -> DataFrame:
        """Return completeness per source column in bronze: non-null count, null count and number of files with a value."""
        bronze = self.table("bronze")
        bronze_df = (
            bronze.read()
            if bronze.exists()
            else create_local_df(self.spark, [], "file string")
        )
        columns = [name for name in bronze_df.columns if name not in _LINEAGE_COLUMNS]
        if not columns:
            return create_local_df(self.spark, [], _COMPLETENESS_SCHEMA)
        non_null_counts = array(*[count(named(name)) for name in columns])
        file_counts_df = bronze_df.groupBy("file").agg(
            count("*").alias("records"), non_null_counts.alias("counts")
        )
        column_entries = explode_entries(
            {
                "column_name": name[:-1] if _conflicts_with_lineage(name) else name,
                "filled": col("counts")[index],
            }
            for index, name in enumerate(columns)
        )
        non_null_count = col("filled")
        return (
            file_counts_df.select("records", column_entries)
            .groupBy("column_name")
            .agg(
                F.sum(non_null_count).alias("filled_cells"),
                F.sum(col("records") - non_null_count).alias("null_cells"),
                count_if(non_null_count > 0).alias("filled_files"),
            )
        )


def _conflicts_with_lineage(name: str) -> bool:
    return name.rstrip("_") in _LINEAGE_COLUMNS


class ResendFilter(StreamJob):
    """Append landed rows to ``bronze``, deduplicated per sender and arrival day.

    The query is stateless. Each micro-batch is compared only with the stored rows for the arrival days it contains,
    so other days add no work and arbitrarily late rows are still deduplicated.
    """

    _COPIES = ("sender", "arrival_day", *orders.FIELDS)

    def transform(self, landed_df: DataFrame) -> DataFrame:
        return landed_df.withColumn("arrival_day", to_calendar_date("received_at"))

    def store(self, micro_batch: DataFrame, epoch: int) -> None:
        bronze = EpochIndexedTable(self, "bronze", by="arrival_day")
        df = micro_batch.withColumn("is_new", lit(True))
        if (
            existing_df := bronze.recall(
                partition_values(micro_batch, "arrival_day"), epoch
            )
        ) is not None:
            df = df.unionByName(
                existing_df.select(*self._COPIES, lit(False).alias("is_new")), True
            )
        regular_df, hot_df = split_off_hot_keys(df, self._COPIES)
        deduped_df = self._new_firsts(regular_df)
        bronze.add(
            (
                deduped_df
                if hot_df is None
                else deduped_df.unionByName(self._new_firsts(hot_df))
            ),
            epoch,
        )

    def result(self) -> DataFrame:
        """Return the deduplicated rows, each from the first micro-batch that contained its key."""
        return self.table("bronze").read().drop("received_at", "batch_id")

    def _new_firsts(self, df: DataFrame) -> DataFrame:
        """Return the row with the lowest ``row_id`` for each deduplication key that is not stored yet."""
        metadata_aggs = [
            min_by(name, "row_id").alias(name)
            for name in ["row_id", "batch_id", "received_at"]
        ]
        deduped_df = df.groupBy(*self._COPIES).agg(
            *metadata_aggs, every("is_new").alias("is_new")
        )
        return deduped_df.filter("is_new").drop("is_new")
