"""Plan how to partition a feed's batches for writing, avoiding both small files and oversized tasks."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    pmod,
    spark_partition_id,
    xxhash64,
)

from feedgate.functions.columns import named
from feedgate.sources.inputs import create_local_df

PIECE = "_piece"
# A batch up to this many rows can be handled by one task, and a file of this size does not need compaction.
TASK_ROWS = 200_000


@dataclass(frozen=True)
class BatchLayout:
    """A feed's batches and their distribution across partitions, computed from one scan of ``batch_id``."""

    ids: list[int]
    #: The number of tasks needed for each batch.
    pieces: dict[int, int]
    #: True if every batch fits in one task.
    is_small: bool
    #: True if the feed is large and writing it without repartitioning would not produce many small files.
    lies_well: bool
    tasks: int

    @classmethod
    def of(cls, feed_df: DataFrame) -> BatchLayout:
        """Compute the layout of ``feed_df``. Collects one row per batch, comparable to Spark's partition listing."""
        partition_counts_df = (
            feed_df.select("batch_id", spark_partition_id().alias("task"))
            .groupBy("batch_id", "task")
            .count()
        )
        batch_stats = (
            partition_counts_df.groupBy("batch_id")
            .agg(F.sum("count").alias("rows"), count("*").alias("files"))
            .collect()
        )
        num_rows = sum(batch.rows for batch in batch_stats)
        num_files = sum(batch.files for batch in batch_stats)
        parallelism = feed_df.sparkSession.sparkContext.defaultParallelism
        return cls(
            ids=sorted(batch.batch_id for batch in batch_stats),
            pieces={
                batch.batch_id: math.ceil(batch.rows / TASK_ROWS)
                for batch in batch_stats
            },
            is_small=all(batch.rows <= TASK_ROWS for batch in batch_stats),
            lies_well=num_rows >= parallelism * TASK_ROWS
            and num_files <= 2 * len(batch_stats) + num_rows // TASK_ROWS,
            tasks=max(parallelism, num_rows // TASK_ROWS),
        )

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition by ``batch_id`` so that a small batch is written as one file and a large one as several."""
        return (
            rows.repartition(self.tasks, "batch_id")
            if self.is_small
            else rows.hint("rebalance", "batch_id")
        )

    def gather_by_key(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Hash each batch by ``key`` into task-sized buckets (``PIECE``), and repartition by batch and bucket.

        Per-key operations within a bucket need no further shuffle, and each bucket is then written as one file.
        """
        bucket_counts_df = broadcast(
            create_local_df(
                rows.sparkSession, self.pieces.items(), "batch_id bigint, _pieces int"
            )
        )
        bucketed_df = rows.join(bucket_counts_df, "batch_id", "left").withColumn(
            PIECE, pmod(xxhash64(*key), col("_pieces"))
        )
        return bucketed_df.select(*map(named, rows.columns), PIECE).repartition(
            self.tasks, "batch_id", PIECE
        )

    def gather_if_needed(self, rows: DataFrame) -> DataFrame:
        """Repartition by batch unless the feed is already well partitioned.

        ``rows`` must still have the feed's partitioning. Feeds usually arrive clustered by batch and need no shuffle.
        """
        return rows if self.lies_well else self.gather(rows)
