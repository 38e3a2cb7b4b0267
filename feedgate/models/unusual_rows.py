"""Compute an unsupervised anomaly score for each valid row.

This is a histogram-based outlier score (Goldstein and Dengel, 2012). Each feature is discretized into a fixed number
of bins, and a bin's surprisal is its negative log frequency relative to the feature's most frequent bin. Surprisals
are squared before they are summed, so that one extreme feature outweighs several mildly uncommon ones.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    sqrt,
    when,
)

from feedgate.functions.columns import unpivot_columns, sum_of
from feedgate.sources.folders import TemporaryFolder
from feedgate.sources.workspace import materialize

_BIN_WIDTHS = {
    "odd_order_id": 1,
    "odd_customer_id": 1,
    "lag": 5,
    "price": 2,
    "units": 2,
    "amount_gap": 1,
    "price_excess": 1,
    "units_excess": 1,
    "order_agreement": 0.4,
    "customer_agreement": 0.3,
}
_NUM_BINS = 256


def score_anomalies(
    signals: DataFrame, temp_dir: TemporaryFolder | None = None
) -> DataFrame:
    """Return ``row_id`` and a finite ``score`` for each row from ``signals.add_context_signals``.

    The score is 0 if every feature falls in its most frequent bin.
    """
    bins = {name: _bin(name, width) for name, width in _BIN_WIDTHS.items()}
    binned = materialize(
        signals.select(
            "row_id", *[expr.alias(feature) for feature, expr in bins.items()]
        ),
        temp_dir,
    )

    histograms = defaultdict(dict)
    unpivoted = binned.select(
        unpivot_columns({feature: col(feature) for feature in bins})
    )
    for feature, bin_id, count in (
        unpivoted.groupBy("column_name", "value").count().collect()
    ):
        histograms[feature][bin_id] = count
    feature_scores = [
        _squared_surprisals(histograms[feature])[col(feature)]
        for feature in sorted(histograms)
    ]
    return binned.select("row_id", sqrt(sum_of(feature_scores)).alias("score"))


def _bin(signal: str, width: float) -> Column:
    """Assign equal-width bins centered on zero. The outermost bins are unbounded, and bin 0 is reserved for null."""
    offset = floor(col(signal) / width + 0.5)
    clamped = greatest(least(offset + _NUM_BINS // 2, lit(_NUM_BINS - 1)), lit(1))
    return when(col(signal).isNull(), 0).otherwise(clamped).cast("int")


def _squared_surprisals(counts: dict[int, int]) -> Column:
    bins_by_frequency = sorted(counts, key=counts.get, reverse=True)
    scores = [
        math.log(counts[bins_by_frequency[0]] / counts[bin_id]) ** 2
        for bin_id in bins_by_frequency
    ]
    return map_from_arrays(lit(bins_by_frequency), lit(scores))
