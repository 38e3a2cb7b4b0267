"""Unpack deliveries from an archive table that stores one file per row as ``file_id`` and ``csv_text``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, spark_partition_id, substring_index

from feedgate.functions.columns import named
from feedgate.sources.workspace import scratch_folder


def unpack(
    archive_df: DataFrame, path: str | None = None, within: Sequence[str] = ()
) -> str:
    """Write each archived CSV from the executors to a file under ``file_id=<id>``, adding a trailing newline.

    Returns the output directory: ``path``, or a new scratch directory. Each ``within`` column adds a partition level.
    """
    spark = archive_df.sparkSession
    path = path or scratch_folder(spark).path
    # The driver commits output directories sequentially. A parent directory per task means only one rename per task.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    files_df = archive_df.select(*within, "file_id", "csv_text").repartition(
        num_partitions, "file_id"
    )
    sharded_df = files_df.withColumn("shard", spark_partition_id())
    sharded_df.write.mode("append").partitionBy(*within, "shard", "file_id").text(path)
    return path


def extract_file_id(file_path: Column) -> Column:
    """Extract the archive file ID from an unpacked file's path. Return null for files from other sources."""
    return substring_index(
        substring_index(file_path, "/file_id=", -1), "/", 1
    ).try_cast("bigint")


def replace_path_with_file_id(df: DataFrame) -> DataFrame:
    """Replace the ``file`` path column with ``file_id`` in rows read from unpacked files."""
    other_cols = [named(name) for name in df.columns if name != "file"]
    return df.select(extract_file_id(col("file")).alias("file_id"), *other_cols)
