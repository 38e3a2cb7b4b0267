"""Jobs that run the data quality gate on whole feeds, individual files, batches and proposed snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgate import orders
from feedgate.lakehouse.publishing import Publisher
from feedgate.operators import gate
from feedgate.operators.cleaning import append_batches
from feedgate.plans import feeds
from feedgate.sources.archive import replace_path_with_file_id
from feedgate.sources.inputs import read_table
from feedgate.sources.workspace import output_folder

LINEITEM_KEYS = (
    ("l_orderkey",),
    ("l_orderkey", "l_linenumber"),
    ("l_orderkey", "l_partkey", "l_suppkey"),
)


def gate_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all delivered files as one feed, with one row per check. ``feedgate gate`` does this for any path."""
    return gate.explode_checks(orders.verdicts(feeds.delivered(spark, data_dir)))


def gate_file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file separately, including empty ones. ``feedgate gate-files`` does this for any path."""
    raw_df = replace_path_with_file_id(feeds.delivered(spark, data_dir, with_file=True))
    return orders.verdicts(
        raw_df,
        ["file_id"],
        feeds.read_archived_files(spark, data_dir).select("file_id"),
    ).drop("checks")


def gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per check for the landed feed: the seven validation rules, then order ID uniqueness."""
    return gate.explode_checks(orders.verdicts(feeds.landed(spark, data_dir)))


def gate_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the landed feed's gate result in one row: row count, violations, failing checks and exit code."""
    return orders.verdicts(feeds.landed(spark, data_dir)).drop("checks")


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trimmed order IDs that are duplicated in the landed feed."""
    return gate.key_uniqueness(feeds.read_typed(spark, data_dir), orders.KEY)


def duplicate_composite_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check three candidate keys of ``lineitem`` for uniqueness and report their duplicate counts."""
    lineitem_df = read_table(spark, data_dir, "lineitem")
    return append_batches(
        *[gate.key_uniqueness(lineitem_df, key) for key in LINEITEM_KEYS]
    )


def review_feed_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare gate results for the baseline and current snapshots. ``feedgate review`` does this for any paths."""
    return orders.review_versions(*feeds.read_snapshots(spark, data_dir))


def publish_gated_batches(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stage all batches, publish those with no violations, and report each batch's result and published row count."""
    publisher = Publisher(spark, output_folder(spark, root))
    publisher.publish(feeds.landed(spark, data_dir))
    return publisher.report()
