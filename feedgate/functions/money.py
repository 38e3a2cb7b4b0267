"""Monetary aggregations that do not depend on row order or partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, lit, rint, when

_FIXED_POINT_SCALE = 10_000.0
_MAX_FIXED_POINT_AMOUNT = 1e11


def is_finite(number: Column) -> Column:
    """Return false for NaN and infinite values, and null for null. Spark orders NaN above infinity."""
    return F.abs(number) < float("inf")


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return when(is_finite(number), number)


def stable_sum(amount: Column) -> Column:
    """Sum the non-null amounts without rounding. NaN and infinite values propagate.

    A plain sum of doubles accumulates floating-point error that depends on row order, which can change how a total
    ending in half a cent is rounded. Here amounts are summed to four decimal places as scaled integers, which doubles
    represent exactly for totals up to 9e11. Only the remainder, usually zero, is summed unscaled. The results can be
    re-aggregated.
    """
    scaled_amount = when(
        F.abs(amount) < _MAX_FIXED_POINT_AMOUNT, rint(amount * _FIXED_POINT_SCALE)
    ).otherwise(0.0)
    return F.sum(scaled_amount) / _FIXED_POINT_SCALE + F.sum(
        amount - scaled_amount / _FIXED_POINT_SCALE
    )


def revenue_sum(amount: Column) -> Column:
    """Sum the amounts and round to two decimals, half away from zero. Returns null if there are no amounts."""
    return F.round(stable_sum(amount), 2)


def control_total(amount: Column) -> Column:
    """Sum the amounts and round to two decimals, half to even. Returns 0.0 if there are no amounts."""
    return coalesce(bround(stable_sum(amount), 2), lit(0.0))
