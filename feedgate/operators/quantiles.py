"""Exact quantiles and ranks for groups too large to fit in a single task."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, percentile_approx, struct, when

from feedgate.operators.sequences import OrderedGroups
from feedgate.sources.workspace import materialize

_SKETCH_ACCURACY = 1_000


def cumulative_counts(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Build a cumulative histogram with one row per group and distinct non-null value.

    ``n_rows`` is the value's count, ``at_most`` is the inclusive running count and ``at_most_total`` the group total.
    """
    histogram_df = (
        df.groupBy(*by, value_col)
        .agg(count(value_col).alias("n_rows"))
        .filter(col("n_rows") > 0)
    )
    return (
        OrderedGroups.of(histogram_df, by, [value_col])
        .with_running_counts(at_most=col("n_rows"))
        .rows
    )


def quantile(value_col: str, fraction: Fraction) -> Column:
    """Aggregate ``cumulative_counts`` output to the smallest value whose cumulative proportion reaches ``fraction``."""
    reaches_quantile = (
        col("at_most") * fraction.denominator
        >= col("at_most_total") * fraction.numerator
    )
    return F.min(when(reaches_quantile, col(value_col)))


def exact_quantiles(
    df: DataFrame, by: Sequence[str], value_col: str, fractions: Mapping[str, Fraction]
) -> DataFrame:
    """Return one row per group with a quantile column for each entry in ``fractions``, without interpolation."""
    quantiles = [
        quantile(value_col, fraction).alias(name)
        for name, fraction in fractions.items()
    ]
    return cumulative_counts(df, by, value_col).groupBy(*by).agg(*quantiles)


def flag_top_share(
    df: DataFrame, score_col: str, tie_breaker: str, fraction: Fraction
) -> DataFrame:
    """Add a ``flagged`` column marking exactly the top ``fraction`` of rows by score, rounding the row count up.

    Scores must be finite and ``tie_breaker`` must be unique; ties go to its lower value. An approximate percentile
    with bounded error gives a lower bound on the cutoff, so only rows at or above that bound need to be ranked.
    """
    df = materialize(df)
    lower_quantile = max(0.0, 1 - 2 * float(fraction) - 4 / _SKETCH_ACCURACY)
    total, min_score = df.agg(
        count("*"), percentile_approx(score_col, lower_quantile, _SKETCH_ACCURACY)
    ).first()
    sort_key = struct(
        (-col(score_col)).alias("score"), col(tie_breaker).alias("tie_breaker")
    )
    candidates_df = df.filter(col(score_col) >= min_score).select(
        lit(0).alias("group"), sort_key.alias("standing")
    )
    ranked_df = (
        OrderedGroups.of(candidates_df, ["group"], ["standing"])
        .with_running_counts(place=lit(1))
        .rows
    )
    cutoff = (
        ranked_df.filter(col("place") == math.ceil(total * fraction))
        .select("standing")
        .scalar()
    )
    return df.withColumn("flagged", sort_key <= cutoff)
