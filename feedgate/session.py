"""Spark session setup and tuning for these jobs. The rest of the library uses the caller's session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark import SparkConf, SparkContext
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.log.level": "ERROR",
    # Capturing the Python call site of every column operation takes longer than planning most of these jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_OPEN_FILES_PER_TASK = 16


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Config precedence is ``settings``, then ``spark-submit``, then ``DEFAULTS``."""
    # A SparkConf only picks up spark-submit and spark-defaults.conf settings if it is created after the JVM starts.
    SparkContext._ensure_initialized(conf=SparkConf().setAll((settings or {}).items()))
    conf = SparkConf().setAll((settings or {}).items())
    for key, value in DEFAULTS.items():
        conf.setIfMissing(key, value)
    spark = SparkSession.builder.config(conf=conf).appName("feedgate").getOrCreate()
    if not conf.contains(_LISTING_PARALLELISM_KEY):
        spark.conf.set(_LISTING_PARALLELISM_KEY, _listing_parallelism(spark))
    return spark


@contextmanager
def default_setting(spark: SparkSession, key: str, value: int) -> Iterator[None]:
    """Temporarily set a session config if it is unset. Use only for settings that do not affect results.

    Only the call that set the value unsets it, so concurrent jobs leave the session config unchanged.
    """
    is_unset = spark.conf.get(key, None) is None
    if is_unset:
        spark.conf.set(key, value)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(key)


def bulk_file_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file listing parallelism in any session that has not configured it."""
    return default_setting(spark, _LISTING_PARALLELISM_KEY, _listing_parallelism(spark))


def unsorted_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that uses concurrent output file writers to avoid sorting when there are few partitions.

    It uses a cloned session, because another write would fail if the setting changed between planning and execution.
    """
    spark = df.sparkSession
    cloned_session = spark._jsparkSession.cloneSession()
    cloned_session.conf().set(
        "spark.sql.maxConcurrentOutputFileWriters", str(_OPEN_FILES_PER_TASK)
    )
    return DataFrame(
        spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
            cloned_session, df._jdf.logicalPlan()
        ),
        spark,
    ).write


def _listing_parallelism(spark: SparkSession) -> int:
    # By default Spark launches one task per listed path, and that overhead exceeds the cost of the listing itself.
    return 2 * spark.sparkContext.defaultParallelism
