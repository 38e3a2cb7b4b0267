"""Revenue marts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    get,
    grouping_id,
    lead,
    lit,
    struct,
)

from feedgate.functions.money import finite_or_null, is_finite, revenue_sum, stable_sum
from feedgate.operators.dedupe import keep_latest


def revenue(df: DataFrame, by: Sequence[str], amount_col: str = "amount") -> DataFrame:
    """Aggregate ``revenue`` to the cent and count ``orders`` per group. Rows with a null amount count as orders."""
    return df.groupBy(*by).agg(
        revenue_sum(col(amount_col)).alias("revenue"), count("*").alias("orders")
    )


def revenue_rollup(
    df: DataFrame, levels: Mapping[str, str], amount_col: str = "amount"
) -> DataFrame:
    """Aggregate revenue with subtotals. ``levels`` maps each grain's name to the column it adds, coarsest first.

    There is no grand total, so values of the first column are never combined. Non-finite amounts are excluded and
    counted in ``skipped_amounts`` so they do not corrupt subtotals. Rows are pre-aggregated to the finest grain
    before the rollup.
    """
    columns = list(levels.values())
    amount = col(amount_col)
    finest_df = df.groupBy(*columns).agg(
        stable_sum(finite_or_null(amount)).alias("revenue"),
        count("*").alias("orders"),
        count_if(~is_finite(amount)).alias("skipped_amounts"),
    )
    grain = get(array(*map(lit, reversed(list(levels)))), bit_count(grouping_id()))
    totals_df = finest_df.groupingSets(
        [columns[: depth + 1] for depth in range(len(columns))], *columns
    ).agg(
        grain.alias("grain"),
        coalesce(revenue_sum(col("revenue")), lit(0.0)).alias("revenue"),
        F.sum("orders").alias("orders"),
        F.sum("skipped_amounts").alias("skipped_amounts"),
    )
    return totals_df.select("grain", *columns, "revenue", "orders", "skipped_amounts")


def revenue_as_of(
    versions_df: DataFrame,
    dates_df: DataFrame,
    key: Sequence[str],
    latest_by: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Compute point-in-time revenue from each key's latest version as of every reporting date.

    ``dates_df`` lists the reporting dates in ``as_of``. In ``versions_df``, ``as_of`` is the first reporting date on
    which the row was known. To avoid deduplicating once per date, each version is assigned a validity interval.
    Revenue is aggregated per interval, and only the aggregates are exploded by date. The window receives at most one
    row per key and reporting date.
    """
    key_window = Window.partitionBy(*key).orderBy("as_of")
    recency = struct(*latest_by)
    effective_df = (
        keep_latest(versions_df, [*key, "as_of"], latest_by)
        .withColumn("_leads", recency == F.max(recency).over(key_window))
        .filter("_leads")
        .withColumn("_until", lead("as_of").over(key_window))
    )
    intervals_df = effective_df.groupBy(col("as_of").alias("_from"), "_until", *by).agg(
        stable_sum(col("amount")).alias("revenue"), count("*").alias("orders")
    )
    reporting_dates = dates_df.agg(collect_set("as_of")).scalar()
    in_interval = (col("as_of") >= col("_from")) & (
        col("_until").isNull() | (col("as_of") < col("_until"))
    )
    return (
        intervals_df.withColumn("_calendar", reporting_dates)
        .withColumn("as_of", explode("_calendar"))
        .filter(in_interval)
        .groupBy("as_of", *by)
        .agg(
            revenue_sum(col("revenue")).alias("revenue"),
            F.sum("orders").alias("orders"),
        )
    )


def compare_marts(
    before_df: DataFrame, after_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compare two mart snapshots side by side. A group missing from one side has 0 orders and null revenue there."""
    snapshots = [
        mart_df.select(
            *by,
            col("orders").alias(f"orders_{suffix}"),
            col("revenue").alias(f"revenue_{suffix}"),
        )
        for suffix, mart_df in [("before", before_df), ("after", after_df)]
    ]
    combined_df = snapshots[0].unionByName(snapshots[1], allowMissingColumns=True)
    metrics = [
        F.max(name).alias(name) for name in combined_df.columns if name not in by
    ]
    return (
        combined_df.groupBy(*by)
        .agg(*metrics)
        .fillna(0, ["orders_before", "orders_after"])
    )
