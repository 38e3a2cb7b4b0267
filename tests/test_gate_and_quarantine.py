"""Test validation rules, quality gate results, quarantine splits and deduplication on small datasets."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from feedgate import orders
from feedgate.operators import gate, quarantine, rules
from feedgate.operators.dedupe import keep_latest
from feedgate.operators.quarantine import REASONS_COLUMN, VALID
from feedgate.plans import feeds
from feedgate.sources.inputs import create_local_df
from tests.helpers import assert_same_rows, collect_column, landed, raw, collect_rows

INVALID_OVERRIDES = [
    {"status": "lost"},
    {"customer_id": None},
    {"quantity": "-1", "amount": "-2.50"},
    {"currency": "CHF"},
]


@pytest.fixture
def mixed(spark):
    """Return six valid rows and four invalid rows with five rule violations in total."""
    return raw(
        spark,
        *[
            {"order_id": f"A-{n}"} | overrides
            for n, overrides in enumerate([{}] * 6 + INVALID_OVERRIDES)
        ],
    )


@pytest.mark.parametrize(
    ("build", "passing"),
    [
        (rules.not_null, ["-1.0", "0.0", "2.0", "Infinity", "NaN"]),
        (rules.positive, ["2.0", "Infinity", "NaN"]),
        (rules.non_negative, ["0.0", "2.0", "Infinity", "NaN"]),
        (lambda column: rules.in_set(column, [2.0, None]), ["2.0"]),
        (lambda column: rules.in_set(column, []), []),
        (lambda column: rules.in_range(column, -1, 0), ["-1.0", "0.0"]),
    ],
)
def test_null_fails_every_rule_and_nan_is_greater_than_any_number(
    spark, build, passing
):
    df = create_local_df(
        spark, zip([None, -1.0, 0.0, 2.0, float("inf"), float("nan")]), "x double"
    )
    valid_df, quarantined_df = quarantine.split(df, [build("x")])
    assert collect_column(valid_df, col("x").cast("string")) == passing
    assert (
        quarantined_df.count()
        == gate.failed_count(df, build("x")).first().failed
        == 6 - len(passing)
    )


def test_suite_rejects_duplicate_rule_names(spark):
    with pytest.raises(ValueError, match="x_positive"):
        rules.suite(rules.positive("x"), rules.positive("x"))


def test_empty_suite_marks_all_rows_valid(mixed):
    annotated_df = quarantine.annotate(mixed, [])
    assert dict(annotated_df.dtypes)[REASONS_COLUMN] == "array<string>"
    assert collect_rows(annotated_df, REASONS_COLUMN, VALID) == [([], True)] * 10
    assert gate.run_suite(mixed, []).isEmpty()


def test_quarantined_rows_list_all_failure_reasons_in_suite_order(mixed):
    assert collect_rows(
        orders.quarantined(mixed), "order_id", REASONS_COLUMN, VALID
    ) == [
        ("A-6", ["status_in_set"], False),
        ("A-7", ["customer_id_not_null"], False),
        ("A-8", ["quantity_positive", "amount_non_negative"], False),
        ("A-9", ["currency_in_set"], False),
    ]
    assert orders.get_valid_rows(mixed).columns == list(orders.FIELDS)


def test_annotate_is_idempotent(mixed):
    annotated_df = quarantine.annotate(
        orders.cast_fields(mixed), orders.standard_rules()
    )
    assert collect_rows(
        quarantine.annotate(annotated_df, orders.standard_rules())
    ) == collect_rows(annotated_df)


@pytest.mark.parametrize("push_down", [True, False])
def test_split_routes_each_row_to_exactly_one_output(spark, hostile_dir, push_down):
    df = feeds.read_typed(spark, hostile_dir)
    valid_df, quarantined_df = quarantine.split(df, orders.standard_rules(), push_down)
    assert_same_rows(
        collect_rows(valid_df)
        + collect_rows(quarantined_df.drop(REASONS_COLUMN, VALID)),
        collect_rows(df),
    )


def test_violations_count_rule_failures_rather_than_rows(mixed):
    result = orders.verdicts(mixed).first()
    assert (result.total_rows, result.violations, result.passed, result.exit_code) == (
        10,
        5,
        False,
        1,
    )
    assert [check.failed for check in result.checks] == [0, 1, 1, 0, 1, 1, 1, 0]


def test_uniqueness_check_counts_each_duplicate_key_once_including_null(spark):
    ids = ["A", " A", "A ", "a", None, None]
    result = orders.verdicts(
        raw(spark, *[{"order_id": order_id} for order_id in ids])
    ).first()
    assert result.failing_checks == "order_id_not_null,order_id_unique"
    assert result.checks[-1].failed == 2


def test_enforce_accepts_empty_feed_and_raises_on_invalid_feed(spark, mixed):
    assert (
        gate.enforce(
            orders.cast_fields(raw(spark)), orders.standard_rules(), orders.KEY
        ).total_rows
        == 0
    )
    with pytest.raises(gate.GateFailed, match="5 violation") as exc_info:
        gate.enforce(orders.cast_fields(mixed), orders.standard_rules(), orders.KEY)
    assert exc_info.value.verdict.exit_code == 1


def test_keep_latest_ranks_by_date_then_arrival_then_row_id(spark):
    feed_df = landed(
        spark,
        {"order_id": "by date", "order_date": "2025-03-04"},
        {"order_id": "by date", "order_date": None, "received_at": "2025-04-01"},
        {"order_id": "by arrival", "received_at": "2025-03-05"},
        {"order_id": "by arrival"},
        {"order_id": None},
        {"order_id": None},
    )
    latest_df = keep_latest(
        orders.cast_fields(feed_df), orders.KEY, orders.ARRIVAL_ORDER
    )
    assert collect_column(latest_df, "row_id") == [1, 3, 6]
    assert collect_rows(
        keep_latest(latest_df.repartition(3), orders.KEY, orders.ARRIVAL_ORDER)
    ) == collect_rows(latest_df)


def test_invalid_update_does_not_replace_previous_valid_version(spark):
    feed_df = landed(
        spark,
        {},
        {"order_date": "2025-03-09", "status": "lost"},
        {"order_id": "A-2", "amount": "0.5"},
    )
    assert collect_rows(orders.gold(orders.silver(feed_df))) == [
        (date(2025, 3, 3), "placed", 10.5, 2)
    ]
