"""Tests that task size stays bounded as input grows and that plans have no redundant sorts or shuffles."""

from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.sql.functions import (
    col,
    expr,
    input_file_name,
    lit,
    spark_partition_id,
    when,
)

from feedgate import orders
from feedgate.lakehouse import layout
from feedgate.lakehouse.batches import BatchLayers
from feedgate.lakehouse.restatements import RevalidatableOrderTables
from feedgate.operators import skew
from feedgate.operators.history import build_state_history
from feedgate.plans import feeds
from feedgate.sources.inputs import create_local_df
from feedgate.streaming.ingest import FileIngestion, ResendFilter, watch_landed_rows
from feedgate.streaming.monitors import DuplicateKeys
from feedgate.streaming.replay import FileReplaySource, replay
from tests.helpers import VALID_ROW, collect_column, collect_rows


def make_feed_df(spark, n_rows):
    """Build a landed feed of two interleaved batches, with each order appearing once per batch."""
    fields = {name: lit(value) for name, value in VALID_ROW.items()} | {
        "order_id": expr("concat('A-', row_id div 2)")
    }
    metadata = {
        "batch_id": col("row_id") % 2,
        "received_at": expr("timestamp_ntz'2025-03-03 12:00:00'"),
    }
    return (
        spark.range(n_rows, numPartitions=8)
        .toDF("row_id")
        .withColumns(metadata | fields)
    )


def capture_query_plans(spark, run_queries, marker):
    """Call ``run_queries(session)`` and return the final physical plans, including writes, that contain ``marker``."""
    plans, session = [], spark.newSession()

    class PlanListener:
        def onSuccess(self, action, execution, duration_ns):
            plans.append(
                execution.executedPlan().toString().split("== Initial Plan ==")[0]
            )

        class Java:
            implements = ("org.apache.spark.sql.util.QueryExecutionListener",)

    session._jsparkSession.listenerManager().register(PlanListener())
    run_queries(session)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    return [plan for plan in plans if marker in plan]


def max_partition_rows(df):
    return max(collect_column(df.groupBy(spark_partition_id()).count(), "count"))


@pytest.mark.parametrize("n_rows", [4_000, 16_000])
def test_state_history_task_size_is_bounded(spark, n_rows):
    feed_df = make_feed_df(spark, n_rows)
    with patch.object(skew, "SHUFFLE_ROWS", 500):
        history_df = build_state_history(
            orders.get_valid_rows(feed_df),
            orders.KEY,
            "status",
            orders.ARRIVAL_ORDER,
            feed_df,
        )
    assert max_partition_rows(history_df) < 350
    assert collect_rows(history_df, "version", "n_rows", "is_current") == [
        (1, 2, True)
    ] * (n_rows // 2)


def test_stream_file_listing_does_not_launch_one_task_per_file(spark, root):
    class TrackedIngestion(FileIngestion):
        def start(self, *streams):
            self.query = super().start(*streams)
            return self.query

    tracker = spark.sparkContext.statusTracker()
    n_files = 40 + 2 * spark.sparkContext.defaultParallelism
    session = spark.newSession()
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    session.conf.unset(conf_key)
    files = [
        (file_id, "feed.csv", datetime(2025, 3, 3), "a\n1")
        for file_id in range(n_files)
    ]
    job = TrackedIngestion(session, root)
    result_df = replay(
        job,
        FileReplaySource(
            create_local_df(session, files, feeds.ARCHIVE_SCHEMA),
            "file_id",
            "delivered_at",
        ),
    )
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job.query.runId)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage)
        < n_files
    )
    assert collect_rows(result_df) == [("a", n_files, 0, n_files)]
    assert session.conf.get(conf_key, None) is None


def count_shuffles_per_write(spark, root, layer, load_fn):
    """Run ``load_fn(layers, feed_df)``, verify the stored data and return the shuffle count of each ``layer`` write.

    The feed has two interleaved batches that each span several tasks.
    """

    def run_load(session):
        quantity = when(col("row_id") < 100, "0").otherwise(col("quantity"))
        load_fn(
            BatchLayers(session, root),
            make_feed_df(session, 1_000).withColumn("quantity", quantity),
        )

    with patch.object(layout, "TASK_ROWS", 200):
        plans = capture_query_plans(spark, run_load, f"_work/{layer}/")
    assert collect_rows(BatchLayers(spark, root).summary()) == [
        (batch_id, 500, 50, 450, 1, 4_500.0) for batch_id in (0, 1)
    ]
    return [plan.count("Exchange hashpartitioning") for plan in plans]


def test_large_batches_are_loaded_and_replaced_with_one_shuffle_for_silver(spark, root):
    def load_and_replace(layers, feed_df):
        layers.load(feed_df)
        layers.load(feed_df.filter("batch_id = 1"), run=2)

    assert count_shuffles_per_write(spark, root, "silver", load_and_replace) == [1, 1]


@pytest.mark.parametrize("write", ["[is_clean#", "_work/silver/"])
def test_revalidatable_load_does_not_sort_in_scan_stage(spark, root, write):
    (plan,) = capture_query_plans(
        spark,
        lambda session: RevalidatableOrderTables(session, root).load(
            make_feed_df(session, 100)
        ),
        write,
    )
    assert "Sort [" not in plan.split("Exchange")[-1]


def test_quarantine_write_adds_no_shuffle_for_large_interleaved_batches(spark, root):
    assert count_shuffles_per_write(spark, root, "quarantine", BatchLayers.load) == [0]


def test_large_batches_are_resumed_with_one_shuffle_for_silver(spark, root):
    def interrupt_and_resume(layers, feed_df):
        layers.load(feed_df, finish=[0])
        assert layers.resume(feed_df, run=2) == [1]

    assert count_shuffles_per_write(spark, root, "silver", interrupt_and_resume) == [
        1,
        1,
    ]


def max_file_rows(df):
    return max(
        collect_column(
            df.select(input_file_name().alias("file")).groupBy("file").count(), "count"
        )
    )


@pytest.fixture
def stream_copies(spark, tmp_path, monkeypatch):
    """Provide a function that runs a job on two micro-batches, each spanning many tasks.

    Each order ID appears twice, one second apart, and 20% of rows have a null order ID.
    """
    monkeypatch.setattr(skew, "SHUFFLE_ROWS", 500)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)
    overrides = {
        "batch_id": lit(1).cast("bigint"),
        "sender": lit("shop"),
        "order_id": when(col("row_id") % 10 < 8, col("order_id")),
        "received_at": expr("received_at + row_id * INTERVAL 1 SECOND"),
    }
    feed_df = make_feed_df(spark, 8_000).withColumns(overrides)
    landing_dir = str(tmp_path / "feed")

    def run_job(job):
        for batch_filter in ["row_id <= 3000", "row_id > 3000"]:
            feed_df.filter(batch_filter).write.parquet(landing_dir, "append")
            job.catch_up(watch_landed_rows(spark, landing_dir))
        return job

    return run_job


def test_redelivery_filter_task_size_is_bounded(spark, root, stream_copies):
    job = stream_copies(ResendFilter(spark, root))
    assert collect_column(job.result(), "row_id") == [
        row_id for row_id in range(0, 8_000, 2) if row_id % 10 < 8 or row_id == 8
    ]
    assert max_file_rows(job.table("bronze").read()) < 250


def test_duplicate_key_monitor_task_size_is_bounded(spark, root, stream_copies):
    job = stream_copies(DuplicateKeys(spark, root))
    offset_seconds = [
        expr(f"timestampdiff(SECOND, timestamp_ntz'2025-03-03 12:00', {n}_seen)")
        for n in ("first", "second")
    ]
    expected_duplicates = [
        (2, row_id, row_id + 1) for row_id in range(0, 8_000, 2) if row_id % 10 < 8
    ]
    assert sorted(collect_rows(job.result(), "n_rows", *offset_seconds)) == [
        *expected_duplicates,
        (1_600, 8, 9),
    ]
    assert (
        max(max_file_rows(job.table(name).read()) for name in ["seen", "duplicates"])
        < 350
    )
    assert max_partition_rows(job.result()) < 600
