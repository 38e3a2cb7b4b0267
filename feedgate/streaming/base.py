"""Shared infrastructure for streaming jobs: checkpointing and idempotent writes."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from feedgate.functions.columns import isin_null_safe
from feedgate.operators.dedupe import keep_latest
from feedgate.operators.skew import repartition_by_key
from feedgate.session import bulk_file_listing
from feedgate.sources.tables import PartitionValue, StoredTable, partition_values

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_QUERY_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """Base class for a streaming query whose checkpoint and tables share one root directory.

    After a restart, Spark passes the uncommitted micro-batch to ``store`` again with the same epoch ID. Every write is
    keyed by that ID, which gives exactly-once semantics even if the job failed between two writes.
    """

    output_mode = "append"
    #: Overrides the session's shuffle partition count. A stateful query keeps the count from its first run.
    partitions: int | None = None

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. By default, return the single input stream unchanged."""
        (stream,) = streams
        return stream

    @abstractmethod
    def store(self, micro_batch: DataFrame, epoch: int) -> None:
        """Write one micro-batch of ``transform``'s output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its tables."""

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the query. ``trigger`` is passed to Spark and defaults to ``availableNow``."""
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.store)
        )
        writer = writer.option("checkpointLocation", f"{self.root}/_checkpoint")
        # Shuffle partitions have no per-query option, so override the session config, which the query copies at startup.
        with _QUERY_START_LOCK:
            original_partitions = self.spark.conf.get(SHUFFLE_PARTITIONS)
            self.spark.conf.set(
                SHUFFLE_PARTITIONS, self.partitions or original_partitions
            )
            try:
                return writer.trigger(**(trigger or {"availableNow": True})).start()
            finally:
                self.spark.conf.set(SHUFFLE_PARTITIONS, original_partitions)

    def catch_up(self, *streams: DataFrame) -> None:
        """Process everything that has arrived since the last run, then stop."""
        with bulk_file_listing(self.spark):
            self.start(*streams).awaitTermination()

    def table(self, name: str) -> StoredTable:
        """Return one of the job's tables, partitioned by epoch."""
        return StoredTable(self.spark, f"{self.root}/{name}", "epoch")

    def append(self, name: str, df: DataFrame, epoch: int) -> bool:
        """Append an epoch's rows to a table unless already committed. Return whether they were written."""
        return self.table(name).append_once(df, epoch)

    def update(self, name: str, df: DataFrame, epoch: int) -> bool:
        """Append changed rows, tagged with their ``epoch``, to a changelog table that ``latest`` reads."""
        return self.append(name, _with_epoch(df, epoch), epoch)

    def latest(self, name: str, key_columns: Sequence[str]) -> DataFrame:
        """Return the latest row written by ``update`` for each key."""
        updates = self.table(name).read()
        return keep_latest(
            repartition_by_key(updates, key_columns, updates.count()),
            key_columns,
            ["epoch"],
        ).drop("epoch")

    def rebuild(self, name: str, df: DataFrame, epoch: int) -> None:
        """Overwrite a small table derived from its own contents, unless it already has this ``epoch`` partition."""
        if not self.table(name).has(epoch):
            self.table(name).replace(_with_epoch(df, epoch))


class EpochIndexedTable:
    """A job table with an index from each value of the column ``by``, such as a day, to the epochs that contain it.

    Used instead of the state store. A micro-batch reads only the values it references, so history costs nothing
    until it is needed, and no watermark is required that would drop late rows.
    """

    def __init__(self, job: StreamJob, name: str, by: str):
        self.table = job.table(name)
        self.by = by
        self._index = job.table(f"{name}_index")

    def add(self, df: DataFrame, epoch: int) -> DataFrame:
        """Idempotently append and index an epoch's rows, and return them as stored."""
        self.table.append_once(df, epoch)
        stored_df = self.table.read([epoch])
        self._index.append_once(
            _with_epoch(stored_df.select(self.by).distinct(), epoch), epoch
        )
        return stored_df

    def recall(
        self, values: Collection[PartitionValue], before: int
    ) -> DataFrame | None:
        """Return the rows matching ``values`` from epochs earlier than ``before``, or None if there are none."""
        if not self._index.exists():
            return None
        value_filter = isin_null_safe(self.by, values)
        epochs = partition_values(
            self._index.read().filter(value_filter & (col("epoch") < before)), "epoch"
        )
        return self.table.read(epochs).filter(value_filter) if epochs else None


def drain(micro_batch: DataFrame) -> None:
    """Write an already stored micro-batch to the noop sink. Spark commits query state only when the output is consumed."""
    micro_batch.write.format("noop").mode("append").save()


def _with_epoch(df: DataFrame, epoch: int) -> DataFrame:
    return df.withColumn("epoch", lit(epoch).cast("bigint"))
