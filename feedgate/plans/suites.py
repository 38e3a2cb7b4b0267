"""Run individual validation rules and standard, custom, configured or inferred rule suites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, when

from feedgate import orders
from feedgate.lakehouse.full_load import write_suite_split
from feedgate.operators import gate, rules, suites
from feedgate.operators.diff import union_sides
from feedgate.operators.rules import Rule
from feedgate.plans import feeds
from feedgate.sources.inputs import read_table
from feedgate.sources.tables import store
from feedgate.sources.workspace import output_folder


def expect_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each landed row has a customer ID."""
    return _evaluate_rule_per_row(spark, data_dir, rules.not_null("customer_id"))


def expect_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each landed row's quantity is positive."""
    return _evaluate_rule_per_row(spark, data_dir, rules.positive("quantity"))


def expect_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each landed row's amount is non-negative."""
    return _evaluate_rule_per_row(spark, data_dir, rules.non_negative("amount"))


def expect_in_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each landed row's status is in the allowed set."""
    return _evaluate_rule_per_row(
        spark, data_dir, rules.in_set("status", orders.STATUSES)
    )


def expect_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each landed row's amount matches quantity times unit price, using a cross-column rule."""
    rules_by_name = {rule.name: rule for rule in orders.plausibility_rules()}
    return _evaluate_rule_per_row(spark, data_dir, rules_by_name["amount_matches"])


def orders_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the standard rules on each landed row, returning one column per rule that is true if the row passes."""
    outcomes = [(~rule.broken).alias(rule.name) for rule in orders.standard_rules()]
    return feeds.read_typed(spark, data_dir).select("row_id", *outcomes)


def failed_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landed rows without an allowed currency. Only the currency column is read."""
    return gate.failed_count(
        feeds.read_typed(spark, data_dir), rules.in_set("currency", orders.CURRENCIES)
    )


def run_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures per standard rule in the landed feed."""
    return gate.run_suite(
        feeds.read_typed(spark, data_dir), orders.standard_rules()
    ).drop("total_rows", "rule_no")


def run_suite_lineitem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a suite with every rule type on ``lineitem``, showing that the engine is not tied to the orders feed."""
    net_price = col("l_extendedprice") * (1 - col("l_discount"))
    suite = rules.suite(
        rules.not_null("l_partkey", "partkey_not_null"),
        rules.positive("l_quantity", "quantity_positive"),
        rules.positive("l_tax", "tax_positive"),
        rules.non_negative("l_discount", "discount_non_negative"),
        rules.in_set("l_returnflag", ["A", "N"], "returnflag_in_set"),
        Rule("net_price_capped", "l_extendedprice", net_price <= 100_000),
    )
    return gate.run_suite(read_table(spark, data_dir, "lineitem"), suite).drop(
        "total_rows", "rule_no"
    )


def expect_custom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail each plausibility rule, and how many of those pass the standard rules."""
    return gate.run_extra_rules(
        feeds.read_typed(spark, data_dir),
        orders.plausibility_rules(),
        orders.standard_rules(),
    )


def run_configured_suites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every rule in ``quality_rules`` against the landed feed, each with its own tolerance."""
    return suites.run_definitions(
        feeds.read_typed(spark, data_dir), _load_definitions(spark, data_dir)
    ).drop("problem")


def route_by_severity(
    spark: SparkSession, data_dir: str, root: str | None = None, suite: str = "finance"
) -> DataFrame:
    """Split the landed feed using a configured suite. Errors quarantine a row, while warnings only tag it."""
    definitions = [
        item for item in _load_definitions(spark, data_dir) if item.row.suite == suite
    ]
    accepted_df, quarantined_df = write_suite_split(
        feeds.landed(spark, data_dir), definitions, output_folder(spark, root)
    )
    failure_columns = [
        concat_ws(",", column).alias(column) for column in ["errors", "warnings"]
    ]
    return accepted_df.unionByName(quarantined_df, allowMissingColumns=True).select(
        "row_id", "route", *failure_columns
    )


def learn_suite_from_baseline(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Infer and save rules from the baseline snapshot, then count failures in the baseline and current snapshots."""
    baseline_df, current_df = (
        orders.cast_fields(orders.select_fields(df))
        for df in feeds.read_snapshots(spark, data_dir)
    )
    inferred_rules_df = suites.infer_suite(
        baseline_df, orders.CODE_COLUMNS, orders.NUMERIC_COLUMNS
    )
    stored_rules_df = store(
        inferred_rules_df, f"{output_folder(spark, root)}/learned_suite"
    )
    results_df = gate.run_suite(
        union_sides(baseline_df, current_df),
        suites.load_inferred_rules(stored_rules_df),
        by=["is_current"],
    )
    failed = col("failed")
    is_current = col("is_current")
    failure_counts_df = results_df.groupBy("rule_name").agg(
        F.sum(when(is_current, 0).otherwise(failed)).alias("baseline_failed"),
        F.sum(when(is_current, failed).otherwise(0)).alias("current_failed"),
    )
    derived_columns = {
        "rule_name": concat_ws("_", "column_name", "kind"),
        "allowed": array_join("allowed", ","),
    }
    return (
        stored_rules_df.withColumns(derived_columns)
        .join(failure_counts_df, "rule_name")
        .drop("rule_name")
    )


def _evaluate_rule_per_row(spark: SparkSession, data_dir: str, rule: Rule) -> DataFrame:
    return feeds.read_typed(spark, data_dir).select(
        "row_id", rule.column, (~rule.broken).alias("is_valid")
    )


def _load_definitions(spark: SparkSession, data_dir: str) -> list[suites.Definition]:
    return suites.read_definitions(
        read_table(spark, data_dir, "quality_rules"), orders.TYPED_SCHEMA
    )
