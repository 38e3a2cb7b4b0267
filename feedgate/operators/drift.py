"""Measure distribution drift against a baseline. Both metrics are computed exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from feedgate.functions.columns import explode_entries, unpivot_columns, named
from feedgate.functions.money import is_finite
from feedgate.operators.diff import side_counts, union_sides
from feedgate.operators.joins import join_null_safe
from feedgate.operators.sequences import OrderedGroups


def category_drift(
    df: DataFrame, baseline: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compare each group's categorical distribution with the baseline's.

    ``distance`` is the total variation distance, ``largest_shift`` is the largest change in any value's share, and
    ``unseen_rows`` counts the rows whose value is absent from the baseline. Null counts as a category. An empty
    baseline yields no rows.

    Avoids cross joining groups with all baseline values. Shares sum to 1, so the distance is the sum of the share
    increases. Among the values missing from a group only the most frequent matters, and in the baseline's frequency
    ranking that value is either first or directly after one that the group contains.
    """
    group_cols = [*by, "column_name"]
    n_rows = col("n_rows")
    baseline_counts = _value_counts(baseline, [], columns).withColumn("rarity", -n_rows)
    ranking = (
        OrderedGroups.of(baseline_counts, ["column_name"], ["rarity", "value"])
        .with_running_counts(place=lit(1), cells=n_rows)
        .rows.select(
            "column_name",
            "value",
            "place",
            (n_rows / col("cells_total")).alias("usual_share"),
        )
    )
    counts = _value_counts(df, by, columns)
    sizes = counts.groupBy(*group_cols).agg(F.sum(n_rows).alias("group_rows"))
    observed = join_null_safe(
        join_null_safe(counts, sizes, group_cols),
        ranking,
        ["column_name", "value"],
        "left",
    )

    rank, shift = col("place"), col("shift")
    share_delta = n_rows / col("group_rows") - coalesce("usual_share", lit(0.0))
    observed_and_candidate_ranks = explode_entries(
        [
            {
                "place": rank,
                "shift": share_delta,
                "unseen": when(rank.isNull(), n_rows).otherwise(0),
            },
            {"place": coalesce(rank + 1, lit(1)), "shift": None, "unseen": 0},
            {"place": 1, "shift": None, "unseen": 0},
        ]
    )
    shifts_by_rank = (
        observed.select(*group_cols, observed_and_candidate_ranks)
        .groupBy(*group_cols, "place")
        .agg(
            F.sum(greatest(shift, lit(0.0))).alias("gained"),
            F.max(F.abs(shift)).alias("shift"),
            F.sum("unseen").alias("unseen"),
        )
    )
    return (
        shifts_by_rank.join(ranking.drop("value"), ["column_name", "place"], "left")
        .groupBy(*group_cols)
        .agg(
            least(F.sum("gained"), lit(1.0)).alias("distance"),
            F.max(coalesce(shift, "usual_share")).alias("largest_shift"),
            F.sum("unseen").alias("unseen_rows"),
            count("usual_share").alias("_compared"),
        )
        .filter(col("_compared") > 0)
        .drop("_compared")
    )


def numeric_drift(
    baseline: DataFrame, current: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute counts, means and Kolmogorov-Smirnov distance per group and column with finite values on both sides."""
    group_cols = [*by, "column_name"]
    value = col("value")
    numeric_values = unpivot_columns(
        {name: named(name).cast("double") for name in columns}
    )
    unpivoted = union_sides(
        baseline, current, lambda df: df.select(*by, numeric_values)
    ).filter(is_finite(value))
    histogram = unpivoted.groupBy(*group_cols, "value").agg(*side_counts())
    n_baseline = col("before_total")
    n_current = col("after_total")
    return (
        OrderedGroups.of(histogram, group_cols, ["value"])
        .with_running_counts(before=col("baseline_rows"), after=col("current_rows"))
        .rows.filter((n_baseline > 0) & (n_current > 0))
        .groupBy(*group_cols)
        .agg(
            F.max(n_baseline).alias("baseline_values"),
            F.max(n_current).alias("current_values"),
            F.sum(value * (col("baseline_rows") / n_baseline)).alias("baseline_mean"),
            F.sum(value * (col("current_rows") / n_current)).alias("current_mean"),
            F.max(F.abs(col("before") / n_baseline - col("after") / n_current)).alias(
                "ks_distance"
            ),
        )
    )


def _value_counts(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    unpivoted = df.select(
        *by, unpivot_columns({name: named(name).cast("string") for name in columns})
    )
    return unpivoted.groupBy(*by, "column_name", "value").agg(
        count("*").alias("n_rows")
    )
