"""Forecast each source's daily row count from its weekly seasonality and trend."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    greatest,
    lit,
    median,
    regr_intercept,
    regr_slope,
    sqrt,
    stddev,
    try_divide,
    weekday,
    when,
)

from feedgate.operators.monitoring import daily_counts

# Days outside 0.5x to 1.5x their weekday's median are treated as outliers (outages or backfills), not as trend.
_NORMAL_RATIO_RANGE = (0.5, 1.5)


def forecast_volume(
    df: DataFrame,
    source_col: str,
    date_col: str,
    train_end_date: date,
    horizon_days: int,
    sigmas: float = 2.5,
    min_trend_days: int = 14,
) -> DataFrame:
    """Return the forecast, its bounds and ``actual_rows`` for each day of the horizon after ``train_end_date``.

    The forecast is the weekday's median times a linearly trending level. The bounds use the standard deviation of
    non-outlier days, with Poisson noise as a floor. Data after ``train_end_date`` does not affect the forecast, and
    sources with no training rows are omitted. With fewer than ``min_trend_days`` non-outlier days the slope would be
    mostly noise, so the level is held constant.
    """
    n_rows = col("n_rows")
    days_ahead = col("ahead")
    by_source = Window.partitionBy(source_col)
    by_weekday = Window.partitionBy(source_col, weekday(date_col))
    train_count = when(days_ahead <= 0, n_rows)
    baseline = coalesce(
        median(train_count).over(by_weekday), avg(train_count).over(by_source)
    )
    ratio = try_divide(train_count, "usual")

    has_trend = count("level").over(by_source) >= min_trend_days
    trend = (
        regr_intercept("level", days_ahead).over(by_source)
        + regr_slope("level", days_ahead).over(by_source) * days_ahead
    )
    forecast = col("forecast_rows")
    margin = sigmas * greatest(col("scatter") * forecast, sqrt(forecast + 1))
    return (
        daily_counts(
            df,
            source_col,
            date_col,
            until=train_end_date + timedelta(days=horizon_days),
        )
        .withColumn("ahead", datediff(date_col, lit(train_end_date)))
        .withColumns(
            {"usual": baseline, "trained_on": F.sum(train_count).over(by_source)}
        )
        .withColumn("level", when(ratio.between(*_NORMAL_RATIO_RANGE), ratio))
        .withColumns(
            {
                "forecast_rows": col("usual")
                * greatest(when(has_trend, trend).otherwise(1.0), lit(0.0)),
                "scatter": stddev("level").over(by_source),
            }
        )
        .filter(days_ahead.between(1, horizon_days) & (col("trained_on") > 0))
        .select(
            source_col,
            date_col,
            n_rows.alias("actual_rows"),
            forecast,
            greatest(forecast - margin, lit(0.0)).alias("lower_rows"),
            (forecast + margin).alias("upper_rows"),
        )
    )
