"""Triage reports for quarantined rows: what failed, where it came from and what to fix first."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode_outer,
    get,
    levenshtein,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from feedgate.functions.columns import (
    explode_entries,
    unpivot_columns,
    exact_product,
    named,
    hash_prefixed_key,
)
from feedgate.operators.dedupe import top_per_key
from feedgate.operators.quarantine import REASONS_COLUMN, failing, split_counts
from feedgate.operators.rules import Rule, passes, reason_text, violation_count


def failures(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Explode each quarantined row into one row per failed rule, identified by ``rule_name``."""
    return failing(df, rules).withColumn("rule_name", explode_outer(REASONS_COLUMN))


def count_reason_combinations(
    df: DataFrame, rules: Sequence[Rule], key: str, time_col: str
) -> DataFrame:
    """Count rows and distinct non-null keys per combination of failed rules, with first and last seen times."""
    quarantined_df = failing(df, rules)
    return quarantined_df.groupBy(
        reason_text(rules).alias("reasons"), violation_count(rules).alias("n_rules")
    ).agg(
        count("*").alias("n_rows"),
        count_distinct(key).alias("n_keys"),
        F.min(time_col).alias("first_seen"),
        F.max(time_col).alias("last_seen"),
    )


def top_failing_values(
    df: DataFrame, rules: Sequence[Rule], raw_col: str, n: int
) -> DataFrame:
    """Return the ``n`` most frequent failing values per rule. ``raw_col`` is a struct of the checked columns' raw values."""
    checks = explode_entries(
        {
            "rule_name": rule.name,
            "raw_value": col(raw_col)[rule.column],
            "is_broken": rule.broken,
        }
        for rule in rules
    )
    violations_df = failing(df, rules).select(checks).filter("is_broken")
    counts_df = violations_df.groupBy("rule_name", "raw_value").agg(
        count("*").alias("n_rows")
    )
    totals_df = counts_df.groupBy("rule_name").agg(F.sum("n_rows").alias("failed"))
    top_df = top_per_key(
        counts_df, ["rule_name"], [desc("n_rows"), asc_nulls_first("raw_value")], n
    )
    share = (col("n_rows") / col("failed")).alias("share_of_failures")
    return top_df.join(totals_df, "rule_name").select(
        "rule_name", "place", "raw_value", "n_rows", share
    )


def get_latest_failures(
    df: DataFrame, rules: Sequence[Rule], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the ``n`` latest failing rows per rule, with ``rule_name`` and their rank in ``place``."""
    return top_per_key(
        failures(df, rules), ["rule_name"], [desc(name) for name in order_by], n
    )


def build_scorecard(
    df: DataFrame, rules: Sequence[Rule], owner_col: str, key: str, time_col: str
) -> DataFrame:
    """Return row counts, affected key count, top failed rule and last failure time per owner with quarantined rows.

    Keys of valid rows are nulled before the first shuffle, so they pre-aggregate to one row per owner and task.
    """
    is_quarantined = ~passes(rules)
    count_cols = [f"_failed_{index}" for index in range(len(rules))]
    per_key_df = df.groupBy(
        owner_col, when(is_quarantined, col(key)).alias("_key")
    ).agg(
        count("*").alias("total_rows"),
        count_if(is_quarantined).alias("quarantined_rows"),
        F.max(when(is_quarantined, col(time_col))).alias("last_failure"),
        *[
            count_if(rule.broken).alias(count_col)
            for rule, count_col in zip(rules, count_cols, strict=True)
        ],
    )
    failure_counts = array(*map(F.sum, count_cols))
    top_rule = get(
        lit([rule.name for rule in rules]),
        array_position(failure_counts, array_max(failure_counts)) - 1,
    )
    per_owner_df = per_key_df.groupBy(owner_col).agg(
        F.sum("total_rows").alias("total_rows"),
        F.sum("quarantined_rows").alias("quarantined_rows"),
        count("_key").alias("keys_hit"),
        top_rule.alias("top_rule"),
        F.max("last_failure").alias("last_failure"),
    )
    return per_owner_df.filter(col("quarantined_rows") > 0)


def find_hotspots(
    df: DataFrame,
    rules: Sequence[Rule],
    dimensions: Sequence[str],
    min_rows: int = 10,
    min_lift: int = 2,
) -> DataFrame:
    """Find combinations of non-null dimensions with a quarantine rate at least ``min_lift`` times the overall rate.

    Rolled-up dimensions are null in the output. The cube runs on pre-aggregated counts rather than individual rows.
    """
    total = col("total_rows")
    quarantined = col("quarantined_rows")
    sums = [
        F.sum(total).alias("total_rows"),
        F.sum(quarantined).alias("quarantined_rows"),
    ]
    counts_df = split_counts(df, rules, dimensions)
    all_rows = col("_table.total_rows")
    all_quarantined = col("_table.quarantined_rows")
    return (
        counts_df.cube(*dimensions)
        .agg(*sums)
        .withColumn("_table", counts_df.agg(struct(*sums)).scalar())
        .filter(
            (quarantined >= min_rows)
            & (
                exact_product(quarantined, all_rows)
                >= exact_product(all_quarantined * min_lift, total)
            )
        )
        .select(
            *dimensions,
            total,
            quarantined,
            try_divide(quarantined / total, all_quarantined / all_rows).alias("lift"),
        )
    )


def find_stale_keys(
    df: DataFrame,
    rules: Sequence[Rule],
    key: str,
    order_by: Sequence[str],
    *extra_cols: str,
) -> DataFrame:
    """Find non-null keys whose latest row is quarantined, leaving them stale or missing in downstream reports.

    ``held`` is a struct of that row's ``order_by`` columns and ``reasons``. ``served`` is a struct of the ``order_by``
    columns and ``extra_cols`` of the latest valid row, or null if there is none.
    """
    grouped = df.filter(col(key).isNotNull()).groupBy(*hash_prefixed_key(key))
    latest_df = grouped.agg(
        F.max(struct(*order_by, reason_text(rules).alias("reasons"))).alias("held"),
        F.max(when(passes(rules), struct(*order_by, *extra_cols))).alias("served"),
    )
    return latest_df.select(key, "held", "served").filter(col("held.reasons") != "")


def suggest_values(
    df: DataFrame, allowed: Mapping[str, Sequence[str]], max_edits: Mapping[str, int]
) -> DataFrame:
    """Suggest a correction, by Levenshtein distance, for each non-null value outside its column's allowed set.

    ``suggestion`` is null unless there is a unique closest match within ``max_edits``. Distances are computed once
    per distinct value.
    """
    invalid_values = unpivot_columns(
        {
            name: when(~named(name).isin(*values), named(name))
            for name, values in allowed.items()
        }
    )
    counts_df = (
        df.select(invalid_values)
        .dropna()
        .groupBy("column_name", "value")
        .agg(count("*").alias("n_rows"))
    )
    candidates = [
        when(col("column_name") == name, _near(values, max_edits[name]))
        for name, values in allowed.items()
    ]
    best = get("_near", 0)
    second_best = get("_near", 1)
    match = when(~best["distance"].eqNullSafe(second_best["distance"]), best)
    return counts_df.withColumn("_near", coalesce(*candidates)).select(
        "column_name",
        "value",
        "n_rows",
        match["suggestion"].alias("suggestion"),
        match["distance"].alias("distance"),
    )


def _near(values: Sequence[str], max_edits: int) -> Column:
    # With a threshold, levenshtein returns -1 for larger distances and can exit early on long strings.
    candidates = [
        struct(
            levenshtein("value", lit(value), max_edits).alias("distance"),
            lit(value).alias("suggestion"),
        )
        for value in values
    ]
    return sort_array(
        F.filter(array(*candidates), lambda candidate: candidate["distance"] >= 0)
    )
