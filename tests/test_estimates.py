"""Test sketch and sampling estimates against exact results computed in plain Python."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, when

from feedgate import orders
from feedgate.operators import sampling, sketches
from feedgate.plans import estimates, feeds
from tests.helpers import collect_column, collect_rows


@pytest.fixture(params=["hostile_dir", "empty_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    ids_by_period = defaultdict(list)
    for received_at, *ids in collect_rows(
        feeds.read_typed(spark, data_dir), "received_at", *orders.ID_COLUMNS
    ):
        for period in [
            ("day", received_at.date()),
            ("week", received_at.date() - timedelta(received_at.weekday())),
            ("all", None),
        ]:
            ids_by_period[period].append(ids)
    for grain, start, n_rows, *estimated in collect_rows(
        estimates.approx_distinct_keys(spark, data_dir)
    ):
        rows = ids_by_period.pop((grain, start))
        assert n_rows == len(rows)
        assert estimated == [
            pytest.approx(len(set(ids) - {None}), rel=0.05, abs=2)
            for ids in zip(*rows, strict=True)
        ]
    assert not ids_by_period


def test_percentiles_are_observed_values_within_rank_error(spark, data_dir):
    groups = defaultdict(list)
    for column in orders.NUMERIC_COLUMNS:
        for value, sender in collect_rows(
            feeds.read_typed(spark, data_dir), column, "sender"
        ):
            if value is not None and math.isfinite(value):
                groups[sender, column].append(value)
    result = collect_rows(estimates.approx_numeric_quantiles(spark, data_dir))
    assert [row[:3] for row in result] == [
        (*group, p) for group in sorted(groups) for p in estimates.PERCENTILES
    ]
    for sender, column, percentile, n, estimate in result:
        values = groups[sender, column]
        assert n == len(values) and estimate in values
        assert bisect_left(values, estimate) <= (percentile / 100 + 0.002) * n + 1
        assert bisect_right(values, estimate) >= (percentile / 100 - 0.002) * n - 1


def test_percentiles_are_accurate_when_input_exceeds_sketch_size(spark):
    percentiles_df = sketches.approximate_percentiles(
        spark.range(2_000_000, numPartitions=20), [], ["id"], [1, 50]
    )
    for percentile, estimate in collect_rows(percentiles_df, "percentile", "estimate"):
        assert estimate / 2_000_000 == pytest.approx(percentile / 100, abs=0.002)


def test_reports_all_heavy_hitters_and_no_infrequent_keys(spark, data_dir):
    rows = collect_rows(feeds.read_typed(spark, data_dir), *orders.ID_COLUMNS)
    counts = Counter(
        key for row in rows for key in zip(orders.ID_COLUMNS, row, strict=True)
    )
    reported = {
        (column, value): n
        for column, value, n in collect_rows(
            estimates.approx_heavy_keys(spark, data_dir)
        )
    }
    assert {
        key for key, n in counts.items() if n >= 0.002 * len(rows)
    } <= reported.keys()
    for key, estimate in reported.items():
        assert counts[key] >= 0.001 * len(rows) >= abs(estimate - counts[key])


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_size(spark):
    bucket = col("id") % 10_000
    value = (
        when(bucket < 20, "heavy")
        .when(bucket < 29, "light")
        .when(bucket >= 3_000, col("id").cast("string"))
    )
    heavy_hitters_df = sketches.find_heavy_hitters(
        spark.range(1_000_000).select(value.alias("id")), ["id"], share=0.0015
    )
    assert collect_rows(heavy_hitters_df, "value", "est_rows") == [
        (None, 297_100),
        ("heavy", pytest.approx(2_000, abs=1_000)),
    ]


def test_overlap_error_is_within_three_percent_of_union_size(spark, data_dir):
    snapshots = [
        [
            tuple((cell or "").strip() for cell in row)
            for row in collect_rows(snapshot_df, *orders.FIELDS)
        ]
        for snapshot_df in feeds.read_snapshots(spark, data_dir)
    ]
    slices_by_subject = {
        "customer_id": slice(1, 2),
        "order_id": slice(0, 1),
        "row": slice(None),
    }
    for subject, *estimated in collect_rows(
        estimates.approx_snapshot_overlap(spark, data_dir)
    ):
        column_slice = slices_by_subject.pop(subject)
        before, after = (
            {row[column_slice] for row in snapshot} for snapshot in snapshots
        )
        exact = [len(before), len(after), len(before & after)]
        assert estimated == pytest.approx(exact, abs=max(2, 0.03 * len(before | after)))
        assert 0 <= estimated[2] <= min(estimated[:2])
    assert not slices_by_subject


def test_overlap_is_accurate_when_input_exceeds_sketch_size(spark):
    overlap_df = sketches.estimate_overlap(
        spark.range(800_000), spark.range(500_000, 1_000_000), {"id": ["id"]}
    )
    assert overlap_df.first()[1:] == pytest.approx(
        (800_000, 500_000, 300_000), abs=30_000
    )


def test_membership_filter_has_no_false_negatives_and_few_false_positives(
    spark, data_dir
):
    known_ids, candidate_ids = (
        Counter(
            order_id.strip(" ")
            for order_id in collect_column(snapshot_df, "order_id")
            if order_id is not None
        )
        for snapshot_df in feeds.read_snapshots(spark, data_dir)
    )
    result = collect_rows(estimates.approx_known_orders(spark, data_dir))
    assert [row[:2] for row in result] == sorted(candidate_ids.items())
    assert all(
        maybe_known for order_id, _, maybe_known in result if order_id in known_ids
    )
    false_positive_flags = [
        maybe_known for order_id, _, maybe_known in result if order_id not in known_ids
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 5


def test_stored_filter_is_much_smaller_than_raw_ids(spark, sample_dir, root):
    estimates.approx_known_orders(spark, sample_dir, root)
    ids = set(
        collect_column(
            feeds.read_snapshots(spark, sample_dir)[0].dropna(subset="order_id"),
            "order_id",
        )
    )
    assert (
        sum(path.stat().st_size for path in Path(root).rglob("*.parquet"))
        < sum(map(len, ids)) / 3
    )


def test_sampled_gate_estimate_is_within_sampling_error(spark, data_dir):
    reasons = collect_column(orders.checked(feeds.landed(spark, data_dir)), "reasons")
    failure_counts = Counter(rule for text in reasons for rule in text.split(","))
    result = collect_rows(estimates.sampled_gate_estimate(spark, data_dir))
    assert len(result) == 7
    for rule, total_rows, sample_rows, sample_failed, estimate in result:
        assert total_rows == len(reasons) and sample_failed <= failure_counts[rule]
        for sample_count, population_count in [
            (sample_rows, total_rows),
            (sample_failed, failure_counts[rule]),
        ]:
            assert sample_count == pytest.approx(
                0.1 * population_count, abs=5 * math.sqrt(0.09 * population_count) + 3
            )
        assert estimate == (
            pytest.approx(sample_failed * total_rows / sample_rows)
            if sample_rows
            else None
        )


def test_audit_sample_is_balanced_across_strata_and_time(spark, data_dir):
    strata = defaultdict(list)
    sampled_ids = defaultdict(list)
    checked_df = orders.checked(feeds.landed(spark, data_dir))
    for _, row_id, *stratum in collect_rows(
        checked_df, "received_at", "row_id", "sender", "is_valid"
    ):
        strata[tuple(stratum)].append(row_id)
    for row_id, sender, is_valid, size, weight in collect_rows(
        estimates.sample_rows_for_audit(spark, data_dir)
    ):
        assert (size, weight) == (len(strata[sender, is_valid]), size / min(size, 100))
        sampled_ids[sender, is_valid].append(row_id)
    for stratum, row_ids in strata.items():
        assert (
            len(sampled_ids[stratum])
            == len(set(sampled_ids[stratum]) & set(row_ids))
            == min(len(row_ids), 100)
        )
        assert (
            len(row_ids) < 200
            or 25
            <= len(set(sampled_ids[stratum]) & set(row_ids[: len(row_ids) // 2]))
            <= 75
        )


def test_samples_do_not_depend_on_row_order(spark, hostile_dir):
    typed_df = feeds.read_typed(spark, hostile_dir)
    results = [
        (
            collect_column(
                sampling.stratified_sample(df, ["sender"], "row_id", 10), "row_id"
            ),
            collect_rows(
                sampling.estimate_failures(df, orders.standard_rules(), "row_id", 0.1)
            ),
        )
        for df in [typed_df, typed_df.repartition(5)]
    ]
    assert results[0] == results[1]
