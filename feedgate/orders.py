"""Schema, type casting, validation rules and deduplication logic for the orders feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from feedgate.functions.columns import built_once, col_or_null
from feedgate.functions.dates import to_calendar_date
from feedgate.functions.money import is_finite
from feedgate.operators import cleaning, marts, quarantine, rules
from feedgate.operators.dedupe import keep_latest
from feedgate.operators.diff import diff_report
from feedgate.operators.gate import compare_gates, run_gate
from feedgate.operators.rules import Rule

# Feed columns in file order, and the allowed values for status and currency.
FIELDS = (
    "order_id",
    "customer_id",
    "order_date",
    "status",
    "quantity",
    "unit_price",
    "amount",
    "currency",
)
STATUSES = ("placed", "shipped", "delivered", "cancelled", "returned")
CURRENCIES = ("USD", "EUR", "GBP")

KEY = ("order_id",)
ID_COLUMNS = ("order_id", "customer_id")
CODE_COLUMNS = ("status", "currency")
NUMERIC_COLUMNS = ("quantity", "unit_price", "amount")
TYPES = {
    "order_date": "date",
    "quantity": "int",
    "unit_price": "double",
    "amount": "double",
}
EXPECTED_TRANSITIONS = (
    ("placed", "shipped"),
    ("placed", "cancelled"),
    ("shipped", "delivered"),
    ("delivered", "returned"),
)

RAW_SCHEMA = ", ".join(f"{field} string" for field in FIELDS)
TYPED_SCHEMA = ", ".join(f"{field} {TYPES.get(field, 'string')}" for field in FIELDS)
# Landed rows have four metadata columns set by the loader, followed by the raw fields.
LANDED_SCHEMA = f"row_id bigint, batch_id bigint, sender string, received_at timestamp_ntz, {RAW_SCHEMA}"

# Sort keys for selecting the latest version of an order. Files and exports have no ingestion metadata to break ties.
ARRIVAL_ORDER = ("order_date", "received_at", "row_id")
CONTENT_ORDER = (
    "order_date",
    "status",
    "amount",
    "quantity",
    "unit_price",
    "currency",
    "customer_id",
)


def select_fields(df: DataFrame) -> DataFrame:
    """Select the feed columns by name, dropping extra columns and filling missing ones with null."""
    return df.select(*[col_or_null(df, field).alias(field) for field in FIELDS])


def with_raw(raw: DataFrame) -> DataFrame:
    """Copy the feed columns into a ``raw`` struct to preserve their original values through casting."""
    return raw.withColumn("raw", struct(*FIELDS))


def normalized(raw: DataFrame) -> DataFrame:
    """Trim IDs, lowercase statuses and uppercase currencies."""
    return cleaning.normalize_strings(
        raw, trim=ID_COLUMNS, lower=["status"], upper=["currency"]
    )


def with_amounts(parsed: DataFrame) -> DataFrame:
    """Fill missing or unparseable amounts with quantity times unit price, rounded to cents."""
    return cleaning.fill_missing(parsed, "amount", col("quantity") * col("unit_price"))


def cast_fields(raw: DataFrame) -> DataFrame:
    """Normalize and cast the feed columns and fill missing amounts, preserving rows, column order and extra columns."""
    return (
        raw.transform(normalized)
        .transform(cleaning.cast_columns, TYPES)
        .transform(with_amounts)
    )


@built_once
def standard_rules() -> tuple[Rule, ...]:
    """Return the rules that block a delivery and quarantine a row on failure. None validates ``order_date``."""
    return rules.suite(
        rules.not_null("order_id"),
        rules.not_null("customer_id"),
        rules.positive("quantity"),
        rules.non_negative("unit_price"),
        rules.non_negative("amount"),
        rules.in_set("status", STATUSES),
        rules.in_set("currency", CURRENCIES),
    )


def plausibility_rules() -> tuple[Rule, ...]:
    """Return stricter rules for landed rows that catch issues the standard rules miss."""
    amount = col("amount")
    price = col("unit_price")
    is_within_tolerance = F.abs(amount - col("quantity") * price) < 0.015
    return rules.suite(
        rules.not_null("order_date"),
        Rule(
            "order_date_not_future",
            "order_date",
            col("order_date") <= to_calendar_date("received_at"),
        ),
        Rule(
            "ids_not_empty",
            "order_id",
            (col("order_id") != "") & (col("customer_id") != ""),
        ),
        Rule("amount_finite", "amount", is_finite(amount)),
        Rule(
            "amount_matches",
            "amount",
            is_finite(amount) & is_finite(price) & is_within_tolerance,
        ),
    )


def revised_rules() -> tuple[Rule, ...]:
    """Return the standard rules with SEK also allowed, followed by a rule rejecting missing or future dates."""
    currency_rule = rules.in_set("currency", [*CURRENCIES, "SEK"])
    updated_rules = [
        currency_rule if rule.name == currency_rule.name else rule
        for rule in standard_rules()
    ]
    return rules.suite(
        *updated_rules,
        *[
            rule
            for rule in plausibility_rules()
            if rule.name == "order_date_not_future"
        ],
    )


def get_valid_rows(raw: DataFrame) -> DataFrame:
    """Return the typed rows that pass the standard rules, without deduplicating."""
    return quarantine.passing(cast_fields(raw), standard_rules(), push_down=False)


def quarantined(raw: DataFrame) -> DataFrame:
    """Return the typed rows that fail any standard rule, with their failure reasons."""
    return quarantine.failing(cast_fields(raw), standard_rules())


def checked(raw: DataFrame) -> DataFrame:
    """Return all typed rows with ``reasons`` (comma-separated failed rules) and an ``is_valid`` flag."""
    rule_suite = standard_rules()
    return cast_fields(raw).withColumns(
        {"reasons": rules.reason_text(rule_suite), "is_valid": rules.passes(rule_suite)}
    )


def verdicts(
    raw: DataFrame, by: Sequence[str] = (), expected: DataFrame | None = None
) -> DataFrame:
    """Run the quality gate on raw rows, checking the standard rules and ``order_id`` uniqueness. See ``run_gate``."""
    return run_gate(cast_fields(raw), standard_rules(), KEY, by, expected)


def review_versions(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Compare quality gate results for two raw feed versions, selecting columns by name. See ``compare_gates``."""
    return compare_gates(
        cast_fields(select_fields(baseline)),
        cast_fields(select_fields(current)),
        standard_rules(),
        KEY,
    )


def silver(
    raw: DataFrame, latest_by: Sequence[str] = ARRIVAL_ORDER, within: Sequence[str] = ()
) -> DataFrame:
    """Return the latest valid version of each order.

    Validation runs before deduplication, so an invalid update never replaces an earlier valid row.
    """
    return keep_latest(get_valid_rows(raw), [*within, *KEY], latest_by)


def gold(typed_rows: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Aggregate revenue and order count by day and status, without currency conversion. The result is unsorted."""
    return marts.revenue(typed_rows, [*within, "order_date", "status"])


def diff_versions(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Return the ``diff_report`` for two raw feed versions, with status and currency distributions and total amount."""
    return diff_report(
        baseline, current, distributions_of=CODE_COLUMNS, totals_of=["amount"]
    )
