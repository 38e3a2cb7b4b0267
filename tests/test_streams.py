"""Tests for streaming jobs with out-of-order data and crashes in the middle of a micro-batch."""

import os
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, right

from feedgate import orders
from feedgate.plans import catalog, feeds, streams, streams_sql
from feedgate.sources.inputs import read_table
from feedgate.streaming import ingest, loads, monitors
from feedgate.streaming.base import EpochIndexedTable
from feedgate.streaming.replay import assign_waves
from tests import hostile_data
from tests.helpers import (
    assert_matches_sql,
    collect_column,
    crash_before_committing,
    landed,
    collect_rows,
    settings,
)


@pytest.fixture
def land(spark, tmp_path):
    """Provide a function that appends rows to a landing directory and returns a stream reading from it."""

    def append_rows(df, folder="feed"):
        df.coalesce(1).write.mode("append").parquet(str(tmp_path / folder))
        return spark.readStream.schema(df.schema).parquet(str(tmp_path / folder))

    return append_rows


def split_into_increments(df):
    """Split rows by hash into two micro-batches that each span the full time range."""
    return [
        df.filter(pmod(F.hash(df.columns[0]), lit(2)) == bucket) for bucket in (0, 1)
    ]


@pytest.mark.parametrize(
    ("job_type", "stopped_at", "sql"),
    [
        pytest.param(
            loads.QuarantineStream,
            "quarantine",
            streams_sql.STREAM_QUARANTINE,
            id="quarantine",
        ),
        pytest.param(
            loads.LiveRevenue, "gold", streams_sql.STREAM_GATED_REVENUE, id="revenue"
        ),
        pytest.param(
            monitors.QuarantineRates,
            "windows",
            streams_sql.STREAM_RULE_WINDOWS,
            id="rates",
        ),
        pytest.param(
            monitors.DuplicateKeys,
            "duplicates",
            streams_sql.STREAM_DUPLICATE_KEYS,
            id="duplicates",
        ),
        pytest.param(
            monitors.FailureBursts,
            "bursts",
            streams_sql.STREAM_FAILURE_BURSTS,
            id="bursts",
        ),
        pytest.param(
            monitors.NewValueMonitor,
            "alerts",
            streams_sql.STREAM_NEW_VALUES,
            id="new_values",
        ),
    ],
)
def test_out_of_order_data_and_crashes_do_not_affect_results(
    spark, hostile_dir, tmp_path, land, job_type, stopped_at, sql
):
    baseline = (
        [read_table(spark, hostile_dir, "snapshot_baseline")]
        if job_type is monitors.NewValueMonitor
        else []
    )
    job = job_type(spark, str(tmp_path), *baseline)
    first_df, second_df = split_into_increments(feeds.landed(spark, hostile_dir))
    job.catch_up(land(first_df))
    stream = land(second_df)
    with crash_before_committing(stopped_at):
        job.catch_up(stream)
    simulate_crash_before_commit(job, stream)
    job.catch_up(stream)
    assert_matches_sql(job.result(), hostile_dir, sql)
    if baseline:
        alerts = collect_rows(job.table("alerts").read(), "column_name", "value")
        assert alerts == collect_rows(job.result(), "column_name", "value")


def simulate_crash_before_commit(job, *streams):
    """Crash the job after it writes a micro-batch but before Spark commits the checkpoint, forcing a replay."""

    def store_and_crash(batch_df, epoch):
        type(job).store(job, batch_df, epoch)
        raise RuntimeError("stopped for the test")

    job.store = store_and_crash
    with pytest.raises(Exception, match="stopped for the test"):
        job.catch_up(*streams)
    del job.store


def test_corrections_are_matched_regardless_of_arrival_order(
    spark, hostile_dir, root, land
):
    job = monitors.CorrectionJoinStream(spark, root)
    feed_batches = split_into_increments(feeds.landed(spark, hostile_dir))
    fix_batches = split_into_increments(feeds.fixes(spark, hostile_dir))
    job.catch_up(land(feed_batches[0]), land(fix_batches[0], "fixes"))
    input_streams = land(feed_batches[1]), land(fix_batches[1], "fixes")
    simulate_crash_before_commit(job, *input_streams)
    job.catch_up(*input_streams)
    assert_matches_sql(job.result(), hostile_dir, streams_sql.STREAM_MATCH_FIXES)


@pytest.mark.parametrize("data", ["hostile_dir", "empty_dir", "sample_dir"])
def test_deduplication_keeps_exactly_one_copy_per_day(spark, request, data):
    data_dir = request.getfixturevalue(data)
    row_ids_by_key = defaultdict(set)
    for *dedupe_key, row_id in collect_rows(
        feeds.read_with_arrival_day(spark, data_dir),
        "sender",
        "arrival_day",
        *orders.FIELDS,
        "row_id",
    ):
        row_ids_by_key[tuple(dedupe_key)].add(row_id)
    for *dedupe_key, row_id in collect_rows(
        streams.stream_drop_resends(spark, data_dir)
    ):
        assert row_id in row_ids_by_key.pop(tuple(dedupe_key))
    assert not row_ids_by_key


def test_deduplication_survives_restarts_and_accepts_late_rows(spark, root, land):
    job = ingest.ResendFilter(spark, root)
    stream = land(landed(spark, {}, {}, {"amount": None}))
    simulate_crash_before_commit(job, stream)
    job.catch_up(
        land(landed(spark, {"row_id": 0}, {"row_id": 9, "received_at": "2025-03-20"}))
    )
    query = job.start(
        land(landed(spark, {"row_id": 10}, {"row_id": 11, "amount": "7"}))
    )
    query.awaitTermination()
    assert collect_column(job.result(), "row_id") == [1, 3, 9, 11]
    assert not query.lastProgress.stateOperators


def test_history_lookup_prunes_epochs_without_requested_days(spark, root):
    state_table = EpochIndexedTable(
        ingest.ResendFilter(spark, root), "bronze", by="day"
    )
    for epoch in range(5):
        state_table.add(
            spark.range(2 * epoch, 2 * epoch + 2, numPartitions=1).toDF("day"), epoch
        )
    history_df = state_table.recall([5, 9, 99], before=4)
    assert collect_column(history_df, "day") == [5]
    assert [file.split("/")[-2] for file in history_df.inputFiles()] == ["epoch=2"]


def test_duplicate_key_state_has_one_row_per_micro_batch(spark, root, land):
    job = monitors.DuplicateKeys(spark, root)
    for minutes in [range(10, 40), [5]]:
        job.catch_up(
            land(
                landed(
                    spark,
                    *[
                        {"received_at": f"2025-03-03 12:{minute:02}"}
                        for minute in minutes
                    ],
                )
            )
        )
    assert collect_column(job.table("seen").read(), "n_rows") == [1, 30]
    assert collect_rows(job.result()) == [
        (1, "A-1", 31, datetime(2025, 3, 3, 12, 5), datetime(2025, 3, 3, 12, 10))
    ]


def test_small_backfill_limits_state_partitions_and_preserves_session_config(
    spark, hostile_dir, tmp_path
):
    with settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        streams.stream_rule_windows(spark, hostile_dir, str(tmp_path))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "2000"
    assert (
        len(list(tmp_path.glob("_checkpoint/state/0/[0-9]*")))
        == spark.sparkContext.defaultParallelism
    )


def test_closed_day_is_immutable(spark, root, land):
    job = loads.ClosingRevenue(spark, root)
    stream = land(
        landed(spark, {}, {"order_date": "2025-03-07", "received_at": "2025-03-07"})
    )
    simulate_crash_before_commit(job, stream)
    job.catch_up(stream)
    stream = land(
        landed(
            spark,
            {"row_id": 3, "received_at": "2025-03-08"},
            {"row_id": 4, "received_at": "2025-03-04"},
        )
    )
    with crash_before_committing("days"):
        job.catch_up(stream)
    job.catch_up(stream)
    days = collect_rows(job.table("days").read(), "order_date", "orders", "closed")
    assert days == [(date(2025, 3, 3), 1, True), (date(2025, 3, 7), 1, False)]
    assert collect_column(job.table("late").read(), "row_id") == [3, 4]


def test_files_are_ingested_exactly_once_with_schema_evolution(spark, root, tmp_path):
    job = ingest.FileIngestion(spark, root)
    inbox = tmp_path / "in box"
    inbox.mkdir()
    (inbox / "shop's first [1].csv").write_text("Order_ID\nA-1\n")
    job.catch_up(ingest.watch_folder(spark, str(inbox)))
    (inbox / "100% second.csv").write_text("file, order_id\nnote,A-2\n")
    os.utime(inbox / "100% second.csv", (86_400, 86_400))
    simulate_crash_before_commit(job, ingest.watch_folder(spark, str(inbox)))
    job.catch_up(ingest.watch_folder(spark, str(inbox)))
    assert collect_rows(job.table("bronze").read(), "order_id", "file_") == [
        ("A-1", None),
        ("A-2", "note"),
    ]
    assert collect_rows(job.result()) == [("file", 1, 1, 1), ("order_id", 2, 0, 2)]


def test_malformed_file_is_rejected_without_blocking_other_files(spark, root, tmp_path):
    job = ingest.FileIngestion(spark, root)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "good.csv").write_text("order_id\nA-1\n")
    (inbox / "junk.csv").write_text(
        "order_id," + ",".join(map(str, range(6_000))) + "\nA-2\n"
    )
    job.catch_up(ingest.watch_folder(spark, str(inbox)))
    assert collect_rows(job.result()) == [("order_id", 1, 0, 1)]
    rejected_df = job.table("refused_files").read()
    assert collect_rows(rejected_df, right("file", lit(8)), "reason") == [
        ("junk.csv", "too many columns")
    ]


BACKFILLS = catalog.get_topic_jobs("streams")


@pytest.fixture(scope="module")
def resumed(request, spark, hostile_dir, tmp_path_factory):
    """Run each backfill on every other row, then on all rows, so new rows have earlier, tied and later timestamps."""
    tables = hostile_data.tables(seed=1)
    partial_tables = {
        name: tables[name][::2] for name in ["order_feed", "order_fixes", "feed_files"]
    }
    partial_dir = hostile_data.write(
        tmp_path_factory.mktemp("halved"), tables | partial_tables
    )

    def run_and_resume(name, root):
        BACKFILLS[name](spark, partial_dir, root)
        return BACKFILLS[name](spark, hostile_dir, root)

    selected = [
        item.callspec.params["name"]
        for item in request.session.items
        if "resumed" in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(run_and_resume, name, str(tmp_path_factory.mktemp(name)))
            for name in selected
        }


@pytest.mark.parametrize("name", BACKFILLS)
def test_resumed_backfill_handles_earlier_tied_and_later_rows(
    spark, hostile_dir, resumed, name
):
    result_df = resumed[name].result()
    feed_df = feeds.read_with_arrival_day(spark, hostile_dir)
    if name == "stream_drop_resends":
        distinct_df = feed_df.select("sender", "arrival_day", *orders.FIELDS).distinct()
        assert collect_rows(result_df.drop("row_id")) == collect_rows(distinct_df)
    elif name == "stream_close_revenue_days":
        # Rows that arrive for an already closed day count as late.
        counts_df = (
            orders.get_valid_rows(feed_df)
            .dropna(subset="order_date")
            .groupBy("order_date", "status")
            .count()
        )
        assert collect_rows(
            result_df, "order_date", "status", col("orders") + col("late_rows")
        ) == collect_rows(counts_df)
    else:
        assert_matches_sql(result_df, hostile_dir, getattr(streams_sql, name.upper()))


@pytest.mark.parametrize(
    ("name", "stopped_at"),
    [("stream_quarantine", "quarantine"), ("stream_ingest_files", "bronze")],
)
def test_interrupted_backfill_recovers_and_rerun_is_idempotent(
    spark, hostile_dir, tmp_path, name, stopped_at
):
    with crash_before_committing(stopped_at):
        BACKFILLS[name](spark, hostile_dir, str(tmp_path))
    for _ in range(2):
        result_df = BACKFILLS[name](spark, hostile_dir, str(tmp_path))
        assert_matches_sql(result_df, hostile_dir, getattr(streams_sql, name.upper()))
    assert (tmp_path / "_checkpoint" / "commits" / "2").exists()


def test_replay_waves_contain_whole_days_in_order_with_bounded_size():
    assert list(assign_waves(dict.fromkeys(range(6), 10), 1_000).values()) == [
        0,
        0,
        1,
        1,
        2,
        2,
    ]
    assert list(assign_waves({3: 10, 1: 10, 2: 500, 4: 10}, 25).items()) == [
        (1, 0),
        (2, 1),
        (3, 2),
        (4, 2),
    ]
    assert set(
        Counter(assign_waves(dict.fromkeys(range(1_000), 10), 25).values()).values()
    ) == {2}
