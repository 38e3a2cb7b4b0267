"""Split a DataFrame into valid rows and quarantined rows annotated with failure reasons.

The split is stateless and needs no shuffle, so it supports streaming. The two outputs are evaluated as separate
plans, so materialize non-deterministic input before splitting it.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, try_divide

from feedgate.functions.columns import all_of
from feedgate.operators.cleaning import filter_typed
from feedgate.operators.rules import Rule, passes, reason_list

REASONS_COLUMN = "_dq_reasons"
VALID = "_dq_valid"


class Split(NamedTuple):
    """Result of a quarantine split. Each input row appears in exactly one of the two DataFrames."""

    clean: DataFrame
    quarantined: DataFrame


def annotate(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add an array of failed rule names and a validity flag to each row."""
    return df.withColumns({REASONS_COLUMN: reason_list(rules), VALID: passes(rules)})


def passing(df: DataFrame, rules: Sequence[Rule], push_down: bool = True) -> DataFrame:
    """Return rows that pass every rule, without adding columns.

    By default, predicates are pushed down to the scan to allow data skipping on typed tables. Disable ``push_down``
    for columns that are parsed on the fly; see ``filter_typed``.
    """
    return (
        df.filter(all_of(rule.holds for rule in rules))
        if push_down
        else filter_typed(df, passes(rules))
    )


def failing(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return annotated rows that fail at least one rule. Failure reasons are computed only for these rows."""
    return filter_typed(df, ~passes(rules)).withColumns(
        {REASONS_COLUMN: reason_list(rules), VALID: lit(False)}
    )


def split(df: DataFrame, rules: Sequence[Rule], push_down: bool = True) -> Split:
    """Split ``df`` into clean and quarantined rows; see ``passing`` and ``failing``."""
    return Split(passing(df, rules, push_down), failing(df, rules))


def split_counts(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Count clean and quarantined rows in a single scan, overall or per group."""
    counts_df = df.groupBy(*by).agg(
        count("*").alias("total_rows"), count_if(passes(rules)).alias("clean_rows")
    )
    failed = col("total_rows") - col("clean_rows")
    return counts_df.withColumns(
        {
            "quarantined_rows": failed,
            "quarantined_share": try_divide(failed, "total_rows"),
        }
    )
