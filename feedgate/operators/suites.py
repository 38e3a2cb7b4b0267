"""Table-driven rule suites, either written by hand or inferred from an accepted version of the feed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    greatest,
    lit,
    nanvl,
    sort_array,
    when,
)
from pyspark.sql.types import NumericType, StringType, StructType

from feedgate.functions.columns import unpivot_columns, named
from feedgate.functions.money import is_finite
from feedgate.operators import rules
from feedgate.operators.gate import run_suite
from feedgate.operators.quantiles import exact_quantiles
from feedgate.operators.rules import Rule
from feedgate.sources.inputs import create_local_df

# Each rule becomes an expression in the query plan, so the size of a rule table is capped.
MAX_RULES = 10_000


@dataclass(frozen=True)
class Definition:
    """A rule table row with either its parsed rule or the reason it is invalid."""

    row: Row
    rule: Rule | None = None
    problem: str | None = None


def read_definitions(rules_df: DataFrame, schema: StructType | str) -> list[Definition]:
    """Validate a rule table against the target ``schema`` and return its definitions in ``rule_id`` order.

    Expected columns: rule_id, suite, rule_name, column_name, kind, allowed, max_fail_share and severity.
    """
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return [
        _parse_definition(row, target_schema)
        for row in sorted(_collect_rule_rows(rules_df), key=lambda row: row.rule_id)
    ]


def run_definitions(df: DataFrame, definitions: Sequence[Definition]) -> DataFrame:
    """Evaluate all definitions in one scan. A rule passes if its failure rate is at most its ``max_fail_share``.

    An invalid definition is reported with its ``problem`` and a null result.
    """
    valid_rules = [
        Rule(str(d.row.rule_id), d.rule.column, d.rule.holds)
        for d in definitions
        if d.rule
    ]
    results_df = run_suite(df, valid_rules).select(
        col("rule_name").cast("bigint").alias("rule_id"), "failed", "total_rows"
    )
    definitions_df = create_local_df(
        df.sparkSession,
        [
            (
                d.row.rule_id,
                d.row.suite,
                d.row.rule_name,
                d.row.max_fail_share,
                d.problem,
            )
            for d in definitions
        ],
        "rule_id bigint, suite string, rule_name string, max_fail_share double, problem string",
    )
    max_failures = greatest(
        nanvl("max_fail_share", lit(0.0)) * col("total_rows"), lit(0.0)
    )
    return definitions_df.join(results_df, "rule_id", "left").select(
        "rule_id",
        "suite",
        "rule_name",
        col("problem").isNull().alias("usable"),
        "failed",
        (col("failed") <= max_failures).alias("passed"),
        "problem",
    )


def route(df: DataFrame, definitions: Sequence[Definition]) -> DataFrame:
    """Add ``errors`` and ``warnings`` arrays, and a ``route`` column set to quarantine, warn or clean.

    Any severity other than ``warn`` is an error, so a mistyped severity quarantines rows instead of passing them.
    """
    warning_rules = [d.rule for d in definitions if d.rule and d.row.severity == "warn"]
    error_rules = [d.rule for d in definitions if d.rule and d.row.severity != "warn"]
    destination = (
        when(~rules.passes(error_rules), "quarantine")
        .when(~rules.passes(warning_rules), "warn")
        .otherwise("clean")
    )
    return df.withColumns(
        {
            "route": destination,
            "errors": rules.reason_list(error_rules),
            "warnings": rules.reason_list(warning_rules),
        }
    )


def infer_suite(
    baseline_df: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    threshold: Fraction = Fraction(1, 100),
) -> DataFrame:
    """Infer a rule table from an accepted baseline, treating anything rarer than ``threshold`` as an outlier.

    * ``not_null`` for each column whose null rate is at most ``threshold``.
    * ``in_set`` for each of ``categorical_cols``, allowing values with a frequency of at least ``threshold``.
    * ``range`` for each of ``numeric_cols``, trimming half of ``threshold`` from each tail of its finite values.

    Output columns: column_name, kind, allowed, lower_bound, upper_bound. Empty input produces no rules.
    """
    total, value = col("total_rows"), col("value")
    null_counts_df = run_suite(
        baseline_df, [rules.not_null(name) for name in baseline_df.columns]
    ).filter(total > 0)
    not_null_df = null_counts_df.filter(
        col("failed") * threshold.denominator <= total * threshold.numerator
    ).select("column_name")

    counts_df = (
        baseline_df.select(
            unpivot_columns({name: named(name) for name in categorical_cols})
        )
        .groupBy("column_name", value)
        .count()
    )
    is_common = col("count") * threshold.denominator >= total * threshold.numerator
    allowed_values_df = (
        counts_df.withColumn("total_rows", baseline_df.agg(count("*")).scalar())
        .groupBy("column_name")
        .agg(sort_array(collect_list(when(is_common, value))).alias("allowed"))
    )

    finite_df = baseline_df.select(
        unpivot_columns({name: named(name).cast("double") for name in numeric_cols})
    ).filter(is_finite(value))
    ranges_df = exact_quantiles(
        finite_df,
        ["column_name"],
        "value",
        {"lower_bound": threshold / 2, "upper_bound": 1 - threshold / 2},
    )
    return (
        not_null_df.withColumn("kind", lit("not_null"))
        .unionByName(
            allowed_values_df.withColumn("kind", lit("in_set")),
            allowMissingColumns=True,
        )
        .unionByName(
            ranges_df.withColumn("kind", lit("range")), allowMissingColumns=True
        )
    )


def load_inferred_rules(rules_df: DataFrame) -> list[Rule]:
    """Load the rules from a table produced by ``infer_suite``, each named ``<column_name>_<kind>``."""
    builders = {
        "not_null": lambda row: rules.not_null(row.column_name),
        "in_set": lambda row: rules.in_set(row.column_name, row.allowed),
        "range": lambda row: rules.in_range(
            row.column_name, row.lower_bound, row.upper_bound
        ),
    }
    return [builders[row.kind](row) for row in _collect_rule_rows(rules_df)]


def _collect_rule_rows(rules_df: DataFrame) -> list[Row]:
    rows = rules_df.take(MAX_RULES + 1)
    if len(rows) > MAX_RULES:
        raise ValueError(
            f"The rule table has more than {MAX_RULES} rows; run it one suite at a time."
        )
    return rows


def _parse_definition(row: Row, schema: StructType) -> Definition:
    column, name = row.column_name, row.rule_name
    if column not in schema.names:
        return Definition(row, problem=f"unknown column {column}")
    match row.kind, schema[column].dataType:
        case "not_null", _:
            return Definition(row, rules.not_null(column, name))
        case "positive", NumericType():
            return Definition(row, rules.positive(column, name))
        case "non_negative", NumericType():
            return Definition(row, rules.non_negative(column, name))
        case "in_set", StringType():
            return Definition(row, rules.in_set(column, row.allowed or [], name))
        case kind, data_type:
            return Definition(
                row,
                problem=f"no rule of kind {kind} for a {data_type.simpleString()} column",
            )
