"""Profile raw data before type casting. Missing columns are treated as all null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StringType

from feedgate.functions.columns import (
    explode_entries,
    unpivot_columns,
    named,
    col_or_null,
)
from feedgate.functions.money import control_total
from feedgate.functions.parsing import parse_lenient_number
from feedgate.functions.text import is_blank, shape, strip_whitespace


def unpivot_stripped(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a generator column that unpivots ``columns`` into ``column_name`` and whitespace-stripped ``value``."""
    return unpivot_columns(
        {name: strip_whitespace(col_or_null(df, name)) for name in columns}
    )


def is_blank_cell(df: DataFrame, column: str) -> Column:
    """Return true where the column is blank. Non-string values are blank only if null."""
    if column in df.columns and isinstance(df.schema[column].dataType, StringType):
        return is_blank(named(column))
    return col_or_null(df, column).isNull()


def column_as_double(df: DataFrame, column: str) -> Column:
    """Convert the column to double, casting numeric types and parsing other types leniently."""
    if column in df.columns and isinstance(df.schema[column].dataType, NumericType):
        return named(column).cast("double")
    return parse_lenient_number(col_or_null(df, column).cast("string"))


def value_distribution(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per column and stripped value. Case is preserved; nulls and blanks count as the empty string."""
    unpivoted_df = df.select(*by, unpivot_stripped(df, columns))
    return unpivoted_df.groupBy(*by, "column_name", "value").agg(
        count("*").alias("n_rows")
    )


def blank_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``total_rows``, ``null_cells`` and ``blank_cells`` for each column in a single aggregation."""
    counters = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("total_rows"),
            count_if(col_or_null(df, name).isNull()).alias("null_cells"),
            count_if(is_blank_cell(df, name)).alias("blank_cells"),
        )
        for name in columns
    ]
    return (
        df.groupBy(*by)
        .agg(array(*counters).alias("_counters"))
        .select(*by, inline("_counters"))
    )


def lenient_totals(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``total`` of all values that parse as numbers, with counts of parsed and skipped cells."""
    parsed_df = df.select(*by, column_as_double(df, column).alias("_number"))
    return parsed_df.groupBy(*by).agg(
        count("_number").alias("parsed_cells"),
        (count("*") - count("_number")).alias("skipped_cells"),
        control_total(col("_number")).alias("total"),
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's blank count and the exact distinct count, length range and mode of its non-blank values."""
    value, n_rows = col("value"), col("n_rows")
    # Add a zero count for the blank value so every column appears in the result, even if the input is empty.
    zero_counts = explode_entries(
        {"column_name": name, "value": "", "n_rows": 0} for name in columns
    )
    is_populated = value != ""
    most_frequent = F.min(when(is_populated, struct((-n_rows).alias("rank"), value)))
    return (
        value_distribution(df, columns)
        .unionByName(df.sparkSession.range(1, numPartitions=1).select(zero_counts))
        .groupBy("column_name")
        .agg(
            F.sum(when(~is_populated, n_rows)).alias("blank_cells"),
            count_if(is_populated).alias("distinct_values"),
            count_if(is_populated & (n_rows == 1)).alias("single_values"),
            F.min(when(is_populated, length(value))).alias("min_length"),
            F.max(when(is_populated, length(value))).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.max(when(is_populated, n_rows).otherwise(0)).alias("top_rows"),
        )
    )


def profile_formats(df: DataFrame, columns: Sequence[str], time: str) -> DataFrame:
    """Return each column's format patterns with their row count, smallest value and earliest ``time``.

    Rows are pre-aggregated by value, so the pattern is computed once per distinct value instead of once per cell.
    """
    long_df = df.select(
        time,
        unpivot_columns(
            {name: col_or_null(df, name).cast("string") for name in columns}
        ),
    )
    counts = long_df.groupBy("column_name", "value").agg(
        count("*").alias("n_rows"), F.min(time).alias("first_seen")
    )
    return counts.groupBy("column_name", shape(col("value")).alias("shape")).agg(
        F.sum("n_rows").alias("n_rows"),
        F.min("value").alias("example"),
        F.min("first_seen").alias("first_seen"),
    )
