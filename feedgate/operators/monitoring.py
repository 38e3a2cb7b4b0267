"""Daily feed monitoring. Rows are pre-aggregated, so window functions run over aggregates instead of raw rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    datediff,
    explode,
    floor,
    get,
    lag,
    lead,
    least,
    lit,
    sequence,
    size,
    sort_array,
    unix_date,
    when,
)

from feedgate.functions.columns import exact_product, sum_if
from feedgate.functions.dates import epoch_seconds
from feedgate.operators.gate import run_suite
from feedgate.operators.quantiles import cumulative_counts, quantile
from feedgate.operators.rules import Rule
from feedgate.operators.sessions import merge_spans, bucket_events_by_time
from feedgate.sources.workspace import materialize


def failure_trend(
    df: DataFrame,
    rules: Sequence[Rule],
    source: str,
    date_col: str,
    lookback_days: int = 7,
    spike_factor: int = 3,
    min_failures: int = 5,
) -> DataFrame:
    """Return the daily failure rate per source and rule, alongside the rate over the previous ``lookback_days``.

    ``spike`` flags days with at least ``min_failures`` failures and a rate above ``spike_factor`` times the prior rate.
    """
    total = col("total_rows")
    failed = col("failed")
    lookback = (
        Window.partitionBy(source, "rule_name")
        .orderBy(unix_date(date_col))
        .rangeBetween(-lookback_days, -1)
    )
    prior_total = F.sum(total).over(lookback)
    prior_failed = F.sum(failed).over(lookback)
    exceeds_threshold = exact_product(failed, prior_total) > exact_product(
        prior_failed * spike_factor, total
    )
    return run_suite(df, rules, [source, date_col]).select(
        source,
        date_col,
        "rule_name",
        total,
        failed,
        (failed / total).alias("fail_share"),
        (prior_failed / prior_total).alias("prior_share"),
        ((failed >= min_failures) & exceeds_threshold).eqNullSafe(True).alias("spike"),
    )


def lag_profile(
    df: DataFrame, by: Sequence[str], lag_col: str, late_threshold: int
) -> DataFrame:
    """Return early and late row counts and exact lag percentiles per group, ignoring rows with a null lag."""
    return (
        cumulative_counts(df, by, lag_col)
        .groupBy(*by)
        .agg(
            F.sum("n_rows").alias("dated_rows"),
            sum_if(col(lag_col) < 0, "n_rows").alias("early_rows"),
            sum_if(col(lag_col) > late_threshold, "n_rows").alias("late_rows"),
            *[
                quantile(lag_col, Fraction(percent, 100)).alias(f"lag_p{percent}")
                for percent in (50, 95, 99)
            ],
            F.max(lag_col).alias("lag_max"),
        )
    )


def daily_counts(
    df: DataFrame, source: str, date_col: str, until: date | None = None
) -> DataFrame:
    """Count rows per source and day, zero-filling from the table's first date through its last date or ``until``."""
    counts_df = materialize(
        df.groupBy(source, date_col).agg(count("*").alias("n_rows"))
    )
    start_date = counts_df.agg(F.min(date_col)).scalar()
    end_date = counts_df.agg(F.max(date_col)).scalar() if until is None else lit(until)
    ranges_df = (
        counts_df.select(source)
        .distinct()
        .withColumns({"_first": start_date, "_last": end_date})
    )
    date_spine = when(col("_first") <= col("_last"), sequence("_first", "_last"))
    zeros_df = ranges_df.select(
        source, explode(date_spine).alias(date_col), lit(0).alias("n_rows")
    )
    return (
        counts_df.unionByName(zeros_df)
        .groupBy(source, date_col)
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def daily_backlog(
    df: DataFrame, calendar: DataFrame, source: str, date_col: str
) -> DataFrame:
    """Return entered, released and open row counts and the age of the oldest open row per source and day.

    ``calendar`` must list each source and day without gaps. ``df`` holds each row's source, ``entered`` date and
    ``released`` date (null if still open). Identical intervals are counted first, so only the counts are exploded
    by day.
    """
    report_date = col(date_col)
    entered = col("entered")
    released = col("released")
    is_open = entered.isNotNull() & ~released.eqNullSafe(report_date)
    counts = (
        df.groupBy(source, entered, released)
        .count()
        .withColumn("_last", calendar.agg(F.max(date_col)).scalar())
    )
    daily_df = counts.withColumn(
        date_col, explode(sequence(entered, least(released, "_last")))
    )
    return (
        daily_df.unionByName(
            calendar.select(source, date_col), allowMissingColumns=True
        )
        .groupBy(source, date_col)
        .agg(
            sum_if(entered == report_date, "count").alias("entered_rows"),
            sum_if(released == report_date, "count").alias("released_rows"),
            sum_if(is_open, "count").alias("open_rows"),
            datediff(report_date, F.min(when(is_open, entered))).alias(
                "oldest_open_days"
            ),
        )
    )


def volume_alerts(
    df: DataFrame, source: str, date_col: str, weeks: int = 4
) -> DataFrame:
    """Compare each source's daily row count with the median for the same weekday over the previous ``weeks``.

    Empty days are included. ``alert`` is missing (no rows), low (under half the median), high (over twice the
    median) or ok.
    """
    source_window = Window.partitionBy(source).orderBy(date_col)
    weekday_counts = array(
        *[lag("n_rows", 7 * week).over(source_window) for week in range(1, weeks + 1)]
    )
    n_prior = size("_earlier")
    median = (
        get("_earlier", floor((n_prior - 1) / 2)) + get("_earlier", floor(n_prior / 2))
    ) / 2
    n_rows = col("n_rows")
    baseline = col("usual_rows")
    alert = (
        when(n_rows == 0, "missing")
        .when(n_rows < baseline / 2, "low")
        .when(n_rows > baseline * 2, "high")
    )
    return (
        daily_counts(df, source, date_col)
        .withColumn("_earlier", weekday_counts)
        .withColumn("_earlier", sort_array(array_compact("_earlier")))
        .select(source, date_col, n_rows, median.alias("usual_rows"))
        .withColumn("alert", alert.otherwise("ok"))
    )


def find_activity_gaps(
    df: DataFrame, source: str, time_col: str, threshold: timedelta
) -> DataFrame:
    """Return each source's gaps longer than ``threshold``, with ``silent_from``, ``silent_until`` and ``hours``.

    A gap still open at the table's latest timestamp has a null ``silent_until``, indicating a stale source.
    """
    sessions_df = merge_spans(
        bucket_events_by_time(df, [source], time_col, threshold), [source], threshold
    )
    gaps_df = sessions_df.select(
        source,
        col("end").alias("silent_from"),
        lead("start")
        .over(Window.partitionBy(source).orderBy("start"))
        .alias("silent_until"),
    )
    gap_seconds = epoch_seconds("_end") - epoch_seconds("silent_from")
    return (
        gaps_df.withColumn(
            "_end", coalesce("silent_until", df.agg(F.max(time_col)).scalar())
        )
        .filter(gap_seconds > threshold.total_seconds())
        .select(*gaps_df.columns, (gap_seconds.cast("double") / 3600).alias("hours"))
    )
