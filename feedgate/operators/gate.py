"""Count rule failures and duplicate keys to produce a quality gate verdict. Each function scans its input once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from feedgate.functions.columns import explode_entries, named, sum_of
from feedgate.operators.rules import Rule, passes


class GateFailed(Exception):
    """Raised by ``enforce``; ``verdict`` is the row that ``run_gate`` produced."""

    def __init__(self, verdict: Row):
        super().__init__(
            f"{verdict.violations} violation(s) in {verdict.total_rows} rows: {verdict.failing_checks}"
        )
        self.verdict = verdict


def run_suite(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Return one result per rule, including passing rules, overall or for each ``by`` group.

    Columns: ``by``, total_rows, rule_no, rule_name, column_name, failed, passed.
    """
    if not rules:
        return run_suite(df, [Rule("", "", lit(True))], by).limit(0)
    counts = _count_failures(df, rules, by)
    results = explode_entries(
        {
            "rule_no": rule_no,
            "rule_name": rule.name,
            "column_name": rule.column,
            "failed": col(_failure_column_name(rule_no)),
        }
        for rule_no, rule in enumerate(rules, 1)
    )
    return counts.select(*by, "total_rows", results).withColumn(
        "passed", col("failed") == 0
    )


def run_extra_rules(
    df: DataFrame, extra_rules: Sequence[Rule], enforced_rules: Sequence[Rule]
) -> DataFrame:
    """Dry-run ``extra_rules``, counting each rule's failing rows and how many of those pass ``enforced_rules``."""
    counts = [
        struct(
            lit(rule.name).alias("rule_name"),
            count_if(rule.broken).alias("failed"),
            count_if(rule.broken & col("_is_valid")).alias("failed_but_valid"),
        )
        for rule in extra_rules
    ]
    results = df.withColumn("_is_valid", passes(enforced_rules)).agg(
        array(*counts).alias("results")
    )
    return results.select(inline("results")).withColumn("passed", col("failed") == 0)


def failed_count(df: DataFrame, rule: Rule) -> DataFrame:
    """Return a single row whose ``failed`` column counts the rows that violate ``rule``."""
    return df.agg(count_if(rule.broken).alias("failed"))


def key_uniqueness(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row of uniqueness metrics for ``key``. Null counts as a key value; each duplicate key counts once."""
    key_counts = df.groupBy(*map(named, key)).agg(count("*").alias("_copies"))
    duplicated_keys = count_if(col("_copies") > 1)
    return key_counts.agg(
        lit(",".join(key)).alias("key_columns"),
        count("*").alias("distinct_keys"),
        duplicated_keys.alias("duplicated_keys"),
        (_total("_copies") - count("*")).alias("surplus_rows"),
        (duplicated_keys == 0).alias("passed"),
    )


def run_gate(
    df: DataFrame,
    rules: Sequence[Rule],
    key: Sequence[str],
    by: Sequence[str] = (),
    expected_groups: DataFrame | None = None,
) -> DataFrame:
    """Check the rules and then ``key`` uniqueness, failing on any violation. Return one verdict overall or per group.

    Columns: ``by``, total_rows, violations, failing_checks, passed, exit_code, and ``checks``, which ``explode_checks``
    flattens. A row that fails two rules counts as two violations; a duplicate key counts as one however often it
    occurs. ``expected_groups`` lists the groups to report, so that empty groups also get a verdict (they pass).

    Rule failures are counted per key and then summed, so both kinds of check share one scan. The counts are
    partially aggregated before the shuffle, so a hot key sends one row per task.
    """
    failure_cols = [
        _failure_column_name(rule_no) for rule_no in range(1, len(rules) + 1)
    ]
    totals = (
        _count_failures(df, rules, list(dict.fromkeys([*by, *key])))
        .groupBy(*by)
        .agg(
            count_if(col("total_rows") > 1).alias("_repeated"),
            *[_total(name).alias(name) for name in ["total_rows", *failure_cols]],
        )
    )
    if expected_groups is not None:
        totals = expected_groups.join(totals, list(by), "left").fillna(
            0, ["total_rows", "_repeated", *failure_cols]
        )
    checks = [
        (rule.name, rule.column, col(count_col))
        for rule, count_col in zip(rules, failure_cols, strict=True)
    ]
    checks.append(("_".join([*key, "unique"]), ",".join(key), col("_repeated")))
    violations = sum_of(failed for _, _, failed in checks)
    details = [
        struct(
            lit(name).alias("check_name"),
            lit(column).alias("column_name"),
            failed.alias("failed"),
        )
        for name, column, failed in checks
    ]
    return totals.select(
        *by,
        "total_rows",
        violations.alias("violations"),
        concat_ws(",", *[when(failed > 0, name) for name, _, failed in checks]).alias(
            "failing_checks"
        ),
        (violations == 0).alias("passed"),
        (violations > 0).cast("int").alias("exit_code"),
        array(*details).alias("checks"),
    )


def explode_checks(verdicts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Explode ``run_gate`` verdicts into one row per check: check_no, check_name, column_name, failed, passed."""
    exploded = verdicts.select(*by, posexplode("checks").alias("position", "check"))
    check_no = (col("position") + 1).alias("check_no")
    return exploded.select(
        *by, check_no, "check.*", (col("check.failed") == 0).alias("passed")
    )


def compare_gates(
    baseline: DataFrame, current: DataFrame, rules: Sequence[Rule], key: Sequence[str]
) -> DataFrame:
    """Compare gate results for two table versions. Any check failing in ``current`` blocks it, even if it improved."""
    before, after = (
        explode_checks(run_gate(df, rules, key)).select(
            "check_no", "check_name", col("failed").alias(name)
        )
        for df, name in [(baseline, "baseline_failed"), (current, "current_failed")]
    )
    failed = col("current_failed")
    joined = before.join(after, ["check_no", "check_name"])
    return joined.withColumns(
        {"delta": failed - col("baseline_failed"), "blocks_merge": failed > 0}
    )


def enforce(df: DataFrame, rules: Sequence[Rule], key: Sequence[str]) -> Row:
    """Run the gate eagerly. Return the verdict if it passes; otherwise raise ``GateFailed``."""
    verdict = run_gate(df, rules, key).first()
    if not verdict.passed:
        raise GateFailed(verdict)
    return verdict


def _count_failures(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str]
) -> DataFrame:
    failures = [
        count_if(rule.broken).alias(_failure_column_name(rule_no))
        for rule_no, rule in enumerate(rules, 1)
    ]
    return df.groupBy(*map(named, by)).agg(count("*").alias("total_rows"), *failures)


def _failure_column_name(rule_no: int) -> str:
    return f"_failed_{rule_no}"


def _total(count_col: str) -> Column:
    return coalesce(F.sum(count_col), lit(0))
