"""Incrementally backfill streaming jobs from stored history. Rerunning a job with the same ``root`` resumes it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgate.plans import feeds
from feedgate.sources.inputs import read_table
from feedgate.sources.workspace import output_folder
from feedgate.streaming import ingest, loads, monitors
from feedgate.streaming.replay import FileReplaySource, TableReplaySource, replay


def stream_ingest_files(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest delivered files into bronze as they arrive, and report the completeness of each column."""
    file_source = FileReplaySource(
        feeds.read_archived_files(spark, data_dir), "file_id", "delivered_at"
    )
    return replay(ingest.FileIngestion(spark, output_folder(spark, root)), file_source)


def stream_drop_resends(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Drop each sender's same-day duplicates and return the rows written to bronze."""
    return replay(
        ingest.ResendFilter(spark, output_folder(spark, root)),
        _feed_history(spark, data_dir),
    )


def stream_quarantine(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Validate rows as they arrive and return each row with the sink it was routed to."""
    return replay(
        loads.QuarantineStream(spark, output_folder(spark, root)),
        _feed_history(spark, data_dir),
    )


def stream_gated_revenue(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Incrementally update silver and the revenue mart, moving an order between groups when a later version arrives."""
    return replay(
        loads.LiveRevenue(spark, output_folder(spark, root)),
        _feed_history(spark, data_dir),
    )


def stream_close_revenue_days(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Finalize each day's revenue after three days and report late arrivals separately."""
    return replay(
        loads.ClosingRevenue(spark, output_folder(spark, root)),
        _feed_history(spark, data_dir),
    )


def stream_rule_windows(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute each sender's quarantine rate over sliding six-hour windows, alerting when it exceeds 25%."""
    return replay(
        monitors.QuarantineRates(spark, output_folder(spark, root)),
        _feed_history(spark, data_dir),
    )


def stream_duplicate_keys(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Detect duplicate order IDs within a batch while the batch is still arriving."""
    return replay(
        monitors.DuplicateKeys(spark, output_folder(spark, root)),
        _feed_history(spark, data_dir),
    )


def stream_new_values(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Emit one alert for each status or currency that is absent from the baseline snapshot."""
    job = monitors.NewValueMonitor(
        spark,
        output_folder(spark, root),
        read_table(spark, data_dir, "snapshot_baseline"),
    )
    return replay(job, _feed_history(spark, data_dir))


def stream_failure_bursts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Sessionize rule failures into incidents, so that one upstream fault raises one alert."""
    return replay(
        monitors.FailureBursts(spark, output_folder(spark, root)),
        _feed_history(spark, data_dir),
    )


def stream_match_fixes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Report whether each quarantined row received a correction within 72 hours."""
    fixes_source = TableReplaySource(feeds.fixes(spark, data_dir), "fix_id", "fixed_at")
    return replay(
        monitors.CorrectionJoinStream(spark, output_folder(spark, root)),
        _feed_history(spark, data_dir),
        fixes_source,
    )


def _feed_history(spark: SparkSession, data_dir: str) -> TableReplaySource:
    return TableReplaySource(feeds.landed(spark, data_dir), "row_id", "received_at")
