"""Gap-based sessionization of events.

Events are pre-aggregated into time buckets as wide as the session gap. Events in one bucket always share a session,
so the result is exact, and the sessionization window sees at most one row per bucket however many events a key has.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    lit,
    make_dt_interval,
    struct,
)

from feedgate.functions.dates import epoch_seconds
from feedgate.operators.joins import salted_lookup_join
from feedgate.sources.workspace import materialize


def bucket_events_by_time(
    events_df: DataFrame,
    key: Sequence[str],
    time_col: str,
    gap: timedelta,
    *extra_aggs: Column,
) -> DataFrame:
    """Aggregate events per key and time bucket into ``start``, ``end``, an ``events`` count and any ``extra_aggs``."""
    return events_df.groupBy(*key, _time_bucket(time_col, gap)).agg(
        F.min(time_col).alias("start"),
        F.max(time_col).alias("end"),
        count("*").alias("events"),
        *extra_aggs,
    )


def merge_spans(spans_df: DataFrame, key: Sequence[str], gap: timedelta) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``gap`` apart. The result can be merged again."""
    sessions = _with_session_id(spans_df, key, gap).groupBy(*key, "_session")
    merged_df = sessions.agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("events").alias("events"),
    )
    return merged_df.drop("_session")


def find_nearby_duplicates(
    events_df: DataFrame,
    key: Sequence[str],
    time_col: str,
    gap: timedelta,
    first_cols: Sequence[str],
) -> DataFrame:
    """Return events within ``gap`` of another event with the same non-null key, grouped transitively into sessions.

    Adds ``group_size`` and ``first``, the minimum struct of ``time_col`` and ``first_cols`` in the event's session.
    """
    events_df = materialize(events_df)
    buckets_df = bucket_events_by_time(
        events_df,
        key,
        time_col,
        gap,
        F.min(struct(time_col, *first_cols)).alias("first"),
    )
    window = Window.partitionBy(*key, "_session")
    sessions_df = _with_session_id(buckets_df, key, gap).select(
        *key,
        "slot",
        F.sum("events").over(window).alias("group_size"),
        F.min("first").over(window).alias("first"),
    )
    duplicates_df = materialize(sessions_df.filter(col("group_size") > 1))
    return salted_lookup_join(
        events_df.select("*", _time_bucket(time_col, gap)),
        duplicates_df,
        [*key, "slot"],
        "inner",
    ).drop("slot")


def _time_bucket(time_col: str, gap: timedelta) -> Column:
    return floor(
        floor(epoch_seconds(time_col)).cast("bigint") / (gap // timedelta(seconds=1))
    ).alias("slot")


def _with_session_id(
    spans_df: DataFrame, key: Sequence[str], gap: timedelta
) -> DataFrame:
    window = Window.partitionBy(*key).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    max_gap = make_dt_interval(secs=lit(gap.total_seconds()))
    flagged_df = spans_df.withColumn(
        "_after_pause", col("start") - prev_max_end > max_gap
    )
    return flagged_df.withColumn("_session", count_if("_after_pause").over(window))
