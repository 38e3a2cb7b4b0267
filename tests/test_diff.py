"""Test the version diff on small datasets."""

from pyspark.sql.functions import lit

from feedgate import orders, render
from feedgate.operators import diff
from feedgate.plans import feeds
from tests.helpers import collect_column, raw, collect_rows


def test_report_rows_are_in_display_order(spark):
    baseline_df = raw(spark, {}, {"status": "shipped", "amount": "junk"})
    current_df = raw(
        spark,
        {},
        {"status": " placed\xa0"},
        {"status": "Lost", "customer_id": " ", "currency": None},
    )
    assert [
        tuple(row) for row in orders.diff_versions(baseline_df, current_df).collect()
    ] == [
        ("rows", None, None, None, 2, 3, 1),
        ("distribution", "status", "Lost", "new", 0, 1, 1),
        ("distribution", "status", "placed", None, 1, 2, 1),
        ("distribution", "status", "shipped", "gone", 1, 0, -1),
        ("distribution", "currency", "", "new", 0, 1, 1),
        ("distribution", "currency", "EUR", None, 2, 2, 0),
        ("blanks", "customer_id", None, None, 0, 1, 1),
        ("blanks", "currency", None, None, 0, 1, 1),
        ("total", "amount", None, None, 10, 30, 20),
    ]


def test_added_column_counts_as_blank_in_baseline_and_dropped_column_is_omitted(spark):
    baseline_df = raw(spark, {}).withColumn("note", lit(""))
    current_df = raw(spark, {}).withColumn("a.b", lit("web"))
    columns = ["column_name", "baseline_figure", "current_figure"]
    assert collect_rows(diff.diff_blank_counts(baseline_df, current_df), *columns) == [
        ("a.b", 1, 0)
    ]
    assert collect_rows(
        diff.diff_blank_counts(baseline_df, current_df.limit(0)), *columns
    ) == [("note", 1, 0)]


def test_diff_ignores_row_and_column_order(spark, hostile_dir):
    snapshot_df, _ = feeds.read_snapshots(spark, hostile_dir)
    reordered_df = snapshot_df.select(*reversed(snapshot_df.columns)).repartition(3)
    assert set(
        collect_column(
            orders.diff_versions(snapshot_df, reordered_df).filter("NOT isnan(delta)"),
            "delta",
        )
    ) == {0}
    assert diff.diff_rows(
        snapshot_df, reordered_df, "order_id", orders.FIELDS
    ).isEmpty()


def test_added_duplicate_row_counts_as_change(spark):
    baseline_df = raw(spark, {}, {"order_id": "edited"}, {"order_id": "removed"})
    current_df = raw(
        spark,
        {},
        {},
        {"order_id": "edited", "status": "x", "amount": None},
        {"order_id": None},
    )
    assert collect_rows(
        diff.diff_rows(baseline_df, current_df, "order_id", orders.FIELDS)
    ) == [
        ("", "added", 0, 1, None),
        ("A-1", "changed", 1, 2, None),
        ("edited", "changed", 1, 1, "status,amount"),
        ("removed", "removed", 1, 0, None),
    ]


def test_report_prevents_markup_injection(spark):
    # The status is a synthetic injection payload.
    report = orders.diff_versions(
        raw(spark), raw(spark, {"status": "a|b\n<script>@all"})
    ).collect()
    (line,) = [line for line in render.format_diff_markdown(report) if "script" in line]
    assert line.count("|") == 6
    assert not {"<", "@", "\n"} & set(line)
