"""Detect values that pass validation but are statistical outliers within their group."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, exp, log, when

from feedgate.functions.money import is_finite
from feedgate.operators.joins import salted_lookup_join
from feedgate.operators.quantiles import exact_quantiles
from feedgate.sources.inputs import create_local_df
from feedgate.sources.workspace import materialize


def find_iqr_outliers(
    df: DataFrame, by: Sequence[str], value_col: str, iqr_factor: float = 3
) -> DataFrame:
    """Return rows whose finite value is more than ``iqr_factor`` interquartile ranges outside its group's quartiles.

    Adds the exact quartiles ``q1`` and ``q3``, and a ``side`` column (high or low).
    """
    value = col(value_col)
    q1 = col("q1")
    q3 = col("q3")
    finite_df = materialize(df.filter(is_finite(value)))
    quartiles_df = materialize(
        exact_quantiles(
            finite_df, by, value_col, {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
        )
    )
    side = when(value > q3 + iqr_factor * (q3 - q1), "high").when(
        value < q1 - iqr_factor * (q3 - q1), "low"
    )
    return (
        salted_lookup_join(finite_df, quartiles_df, by, "inner")
        .withColumn("side", side)
        .dropna(subset=["side"])
    )


@dataclass
class _ClippingState:
    """Sigma-clipping state for one group. Values between ``low`` and ``high``, inclusive, are retained."""

    low: float = float("-inf")
    high: float = float("inf")
    mean: float = 0.0
    deviation: float = 0.0
    total_rows: int = 0
    kept_rows: int = 0
    rounds: int = 0
    settled: bool = False

    def update(self, stats: Row, sigmas: float) -> None:
        self.kept_rows, self.total_rows = stats.n_rows, max(
            self.total_rows, stats.n_rows
        )
        if stats.least == stats.greatest:
            self.mean, self.deviation, self.settled = stats.least, 0.0, True
            return
        # Moments are computed around the previous mean. If it was far off, they lose precision and must be recomputed.
        variance = stats.square - stats.shift**2
        mean = self.mean + stats.shift
        lost_precision = variance < stats.square * 1e-3 and mean != self.mean
        self.mean, self.deviation = mean, max(variance, 0.0) ** 0.5
        if lost_precision:
            return
        low = mean - sigmas * self.deviation
        high = mean + sigmas * self.deviation
        self.settled = low <= stats.least and stats.greatest <= high
        if not self.settled:
            self.low, self.high, self.rounds = (
                max(self.low, low),
                min(self.high, high),
                self.rounds + 1,
            )


def clipped_log_bounds(
    df: DataFrame, by: str, groups: Sequence[str], value_col: str, sigmas: float = 3
) -> DataFrame:
    """Compute outlier-resistant bounds for positive values in each of ``groups`` using iterative sigma clipping.

    On a log scale, values more than ``sigmas`` standard deviations from the mean are permanently discarded until
    convergence. The input is scanned once; each iteration runs over its distinct values and collects one row per group.
    """
    is_eligible = (
        col(by).isin(*groups) & is_finite(col(value_col)) & (col(value_col) > 0)
    )
    counts_df = (
        df.groupBy(by, value_col)
        .agg(count_if(is_eligible).alias("n"))
        .filter(col("n") > 0)
    )
    histogram_df = materialize(counts_df.select(by, log(value_col).alias("x"), "n"))
    states = {group: _ClippingState() for group in groups}
    unconverged = states
    while unconverged:
        group_stats = _moments(histogram_df, by, unconverged).collect()
        for stats in group_stats:
            states[stats[by]].update(stats, sigmas)
        unconverged = {
            stats[by]: states[stats[by]]
            for stats in group_stats
            if not states[stats[by]].settled
        }

    result = create_local_df(
        df.sparkSession,
        [
            (
                group,
                state.rounds,
                state.kept_rows,
                state.total_rows - state.kept_rows,
                state.mean,
                state.deviation,
            )
            for group, state in states.items()
            if state.total_rows
        ],
        f"{by} string, rounds int, kept_rows bigint, discarded_rows bigint, mean double, deviation double",
    )
    mean = col("mean")
    margin = sigmas * col("deviation")
    return result.withColumns(
        {"lower": exp(mean - margin), "upper": exp(mean + margin)}
    ).drop("mean", "deviation")


def _moments(
    histogram_df: DataFrame, by: str, states: dict[str, _ClippingState]
) -> DataFrame:
    def lookup_state(attribute: str) -> Column:
        return coalesce(
            *[
                when(col(by) == group, getattr(state, attribute))
                for group, state in states.items()
            ]
        )

    x, n = col("x"), col("n")
    offset = x - lookup_state("mean")
    return (
        histogram_df.filter(x.between(lookup_state("low"), lookup_state("high")))
        .groupBy(by)
        .agg(
            F.sum(n).alias("n_rows"),
            (F.sum(n * offset) / F.sum(n)).alias("shift"),
            (F.sum(n * offset * offset) / F.sum(n)).alias("square"),
            F.min(x).alias("least"),
            F.max(x).alias("greatest"),
        )
    )
