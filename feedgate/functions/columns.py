"""Helpers for referencing and reshaping columns."""

from __future__ import annotations

import operator
from collections.abc import Callable, Collection, Iterable, Mapping
from functools import lru_cache, reduce, wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when, xxhash64


def built_once(build: Callable) -> Callable:
    """Memoize an expression builder whose arguments are hashable values or lists of them.

    Every column operation is a JVM call, and a streaming job would repeat thousands of them per micro-batch.
    Expressions are bound to the Spark application that created them, so results are cached per application.
    """

    @lru_cache(maxsize=256)
    def build_cached(spark_context, *args):
        return build(*args)

    @wraps(build)
    def wrapper(*args):
        hashable_args = [tuple(arg) if isinstance(arg, list) else arg for arg in args]
        return build_cached(SparkSession.active().sparkContext, *hashable_args)

    return wrapper


def named(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def col_or_null(df: DataFrame, name: str) -> Column:
    """Return the named column, or a null string if ``df`` has no such column (case-sensitive)."""
    return named(name) if name in df.columns else lit(None).cast("string")


def hash_prefixed_key(*names: str) -> list[Column]:
    """Return the named columns prefixed with their hash, for use as the key of a sort-based operation.

    Spark's sort compares an 8-byte prefix first. Ids often share that prefix, but their hashes do not.
    """
    columns = [named(name) for name in names]
    return [xxhash64(*columns), *columns]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND. Returns true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def isin_null_safe(name: str, values: Collection) -> Column:
    """Check whether the named column is in ``values``, which may include None."""
    is_in_values = named(name).isin([value for value in values if value is not None])
    return is_in_values | named(name).isNull() if None in values else is_in_values


def sum_of(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of ``terms``, or zero if there are none."""
    return reduce(operator.add, terms, lit(0))


def sum_if(condition: Column, count: Column | str) -> Column:
    """Sum ``count`` over the rows that match ``condition``. Returns zero if none match."""
    return F.sum(
        when(condition, col(count) if isinstance(count, str) else count).otherwise(0)
    )


def explode_entries(entries: Iterable[Mapping[str, object]]) -> Column:
    """Explode ``entries`` into one row each. An entry maps output column names to columns or literals."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in entry.items()])
        for entry in entries
    ]
    return inline(array(*structs))


def unpivot_columns(columns: Mapping[str, Column]) -> Column:
    """Unpivot the given columns into rows of ``column_name`` and ``value``."""
    return explode_entries(
        {"column_name": name, "value": value} for name, value in columns.items()
    )


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two counts without overflow or rounding, so that ratios can be compared exactly."""
    return left.cast("decimal(18,0)") * right.cast("decimal(18,0)")
