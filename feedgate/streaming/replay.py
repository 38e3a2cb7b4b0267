"""Replay historical data through a streaming job, to backfill its tables or to test it on real data.

An interrupted replay can be resumed with the same root. It lands only the rows whose keys have not landed yet, regardless
of their timestamps, and the job's checkpoint tracks which landed files have been processed.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, unix_date

from feedgate.functions.dates import to_calendar_date
from feedgate.session import bulk_file_listing, unsorted_writer
from feedgate.sources import archive, csv_files
from feedgate.sources.folders import Folder, TemporaryFolder
from feedgate.sources.inputs import create_local_df
from feedgate.streaming.base import SHUFFLE_PARTITIONS, StreamJob
from feedgate.streaming.ingest import watch_folder, watch_landed_rows

MIN_WAVES = 3
_MIN_FILE_ROWS = 25_000
# Every state store partition writes files in every micro-batch, so small inputs use fewer partitions.
_MIN_PARTITION_ROWS = 500_000


@dataclass(frozen=True)
class TableReplaySource:
    """A replay source of historical ``rows`` with a unique ``key`` column and a non-null arrival ``time`` column.

    Rows land oldest first in waves: groups of whole days with at most ``wave_rows`` rows. A day over that limit gets its
    own wave, which the stream processes in several micro-batches.
    """

    rows: DataFrame
    key: str
    time: str
    wave_rows: int = 200_000_000

    def land(self, folder: Folder) -> Iterator[None]:
        """Stage the rows missing from ``folder`` in one pass, then move them in one wave at a time, yielding after each."""
        pending_df = (
            self.rows.join(self.landed(folder), self.key, "left_anti")
            if folder.names()
            else self.rows
        )
        dated_df = pending_df.withColumn("_day", unix_date(to_calendar_date(self.time)))
        counts_by_day = dict(dated_df.groupBy("_day").count().collect())
        wave_by_day = assign_waves(counts_by_day, self.wave_rows)
        # Small enough to broadcast: one row per calendar day.
        wave_lookup_df = broadcast(
            create_local_df(folder.spark, wave_by_day.items(), "_day int, wave int")
        )
        with TemporaryFolder(
            folder.spark, folder.create().parent.path
        ) as staging_folder:
            self.write(
                dated_df.join(wave_lookup_df, "_day").drop("_day"),
                staging_folder,
                sum(counts_by_day.values()),
            )
            for wave in sorted(set(wave_by_day.values()) or [0]):
                (staging_folder / f"wave={wave}").create().move_to(
                    folder / uuid.uuid4().hex
                )
                yield

    def write(self, df: DataFrame, folder: Folder, n_rows: int) -> None:
        """Write the rows partitioned by ``wave``."""
        if n_rows:
            rows_per_file = max(
                _MIN_FILE_ROWS,
                n_rows // MIN_WAVES // folder.spark.sparkContext.defaultParallelism,
            )
            writer = unsorted_writer(df).option("maxRecordsPerFile", rows_per_file)
            writer.parquet(folder.path, "append", partitionBy="wave")
        else:
            # A job creates its tables in its first micro-batch, so even an empty source must trigger one.
            self.rows.limit(0).write.parquet(f"{folder.path}/wave=0")

    def landed(self, folder: Folder) -> DataFrame:
        """Return the keys already in the landing folder."""
        reader = folder.spark.read.schema(self.rows.schema)
        return reader.parquet(folder.path, recursiveFileLookup=True).select(self.key)

    def watch(self, folder: Folder) -> DataFrame:
        """Return a streaming DataFrame over the landing folder."""
        return watch_landed_rows(folder.spark, folder.path, self.rows.schema)


@dataclass(frozen=True)
class FileReplaySource(TableReplaySource):
    """A replay source that lands archived deliveries as their original CSV files."""

    wave_rows: int = 50_000

    def write(self, df: DataFrame, folder: Folder, n_rows: int) -> None:
        archive.unpack(df, folder.path, within=["wave"])

    def landed(self, folder: Folder) -> DataFrame:
        return archive.replace_path_with_file_id(
            csv_files.read_texts(folder.spark, folder.path).select("file")
        )

    def watch(self, folder: Folder) -> DataFrame:
        return watch_folder(folder.spark, folder.path)


def replay(job: StreamJob, *sources: TableReplaySource) -> DataFrame:
    """Run ``job`` with one replay source per input stream and return its result.

    The job is stopped after each wave and resumed for the next, as a scheduled job would be.
    """
    size_based_partitions = (
        sum(source.rows.count() for source in sources) // _MIN_PARTITION_ROWS
    )
    target_partitions = max(
        size_based_partitions, job.spark.sparkContext.defaultParallelism
    )
    job.partitions = job.partitions or min(
        target_partitions, int(job.spark.conf.get(SHUFFLE_PARTITIONS))
    )
    inputs = [
        (source, Folder(job.spark, f"{job.root}/landing/{index}"))
        for index, source in enumerate(sources)
    ]
    with bulk_file_listing(job.spark):
        # Defining a stream triggers a file listing, so define each one once, before the waves land.
        streams = [source.watch(folder.create()) for source, folder in inputs]
        for _ in zip_longest(*[source.land(folder) for source, folder in inputs]):
            job.catch_up(*streams)
        return job.result()


def assign_waves(counts_by_day: dict[int, int], max_wave_rows: int) -> dict[int, int]:
    """Map each day to a wave by row count. A wave also ends once it reaches ``1 / MIN_WAVES`` of all rows."""
    target_rows = math.ceil(sum(counts_by_day.values()) / MIN_WAVES)
    wave_by_day, wave, rows_in_wave = {}, 0, 0
    for day, n_rows in sorted(counts_by_day.items()):
        if rows_in_wave >= target_rows or (
            rows_in_wave and rows_in_wave + n_rows > max_wave_rows
        ):
            wave, rows_in_wave = wave + 1, 0
        wave_by_day[day], rows_in_wave = wave, rows_in_wave + n_rows
    return wave_by_day
