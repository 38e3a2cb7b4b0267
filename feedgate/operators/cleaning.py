"""Convert raw string columns to typed columns. Every step is a projection, so it also works on streaming DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode

from feedgate.functions.columns import built_once, named
from feedgate.functions.parsing import parse_date, parse_double, parse_int

PARSERS = {"date": parse_date, "int": parse_int, "double": parse_double}


def normalize_strings(
    rows: DataFrame,
    trim: Iterable[str] = (),
    lower: Iterable[str] = (),
    upper: Iterable[str] = (),
) -> DataFrame:
    """Trim spaces (not other whitespace) from all listed columns, and convert the case of ``lower`` and ``upper``."""
    return rows.withColumns(
        {name: F.trim(named(name)) for name in trim}
        | {name: F.lower(F.trim(named(name))) for name in lower}
        | {name: F.upper(F.trim(named(name))) for name in upper}
    )


def cast_columns(rows: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse string columns as ``date``, ``int`` or ``double``. Unparseable values become null."""
    if unknown := set(types.values()) - PARSERS.keys():
        raise ValueError(
            f"No parser for {sorted(unknown)}; choose from {sorted(PARSERS)}"
        )
    return rows.withColumns(
        {name: _parse_column(name, dtype) for name, dtype in types.items()}
    )


def fill_missing(
    rows: DataFrame, column: str, fallback: Column, decimals: int = 2
) -> DataFrame:
    """Fill nulls in ``column`` with the rounded ``fallback``. Existing values are not rounded or validated."""
    return rows.withColumn(column, coalesce(named(column), F.round(fallback, decimals)))


def filter_typed(rows: DataFrame, condition: Column) -> DataFrame:
    """Apply ``rows.where(condition)`` without predicate pushdown, for columns that are parsed on the fly.

    The optimizer would push a plain filter below the parsing projection, re-parsing each string for every reference to
    it. It cannot push a filter past the generator that produces its column.
    """
    return (
        rows.withColumn("_kept", explode(array(condition)))
        .filter("_kept")
        .drop("_kept")
    )


def append_batches(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union batches by name. They must have the same columns, in any order. Duplicate rows are kept."""
    return reduce(lambda acc, batch: acc.unionByName(batch), others, first)


@built_once
def _parse_column(column: str, kind: str) -> Column:
    return PARSERS[kind](named(column))
