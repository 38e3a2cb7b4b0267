import re
from collections import Counter, defaultdict

import pytest

from feedgate.llm import jobs, mixing
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    get_physical_plan,
    sample_rows,
)

SCHEDULE_SCHEMA = "source string, weights array<double>"


def compute_capped_targets(sizes, weights, budget, cap):
    targets, remaining_budget = {}, budget * sum(sizes.values())
    while True:
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in targets
        )
        shares = {
            source: remaining_budget * weights[source] / uncapped_weight
            for source in sizes
            if source not in targets
        }
        capped = {
            source: cap * sizes[source]
            for source, share in shares.items()
            if share > cap * sizes[source]
        }
        if not capped:
            return targets | shares
        targets |= capped
        remaining_budget -= sum(capped.values())


def test_job_meets_redistributed_targets_without_python_udfs(
    spark, sample_dir, stored_plans
):
    rows = sample_rows(spark, sample_dir, "documents", "doc_id", "text", "source")
    documents = {
        doc_id: (len(text.encode().split()), source) for doc_id, text, source in rows
    }
    doc_sizes_by_source = defaultdict(list)
    sampled_sizes = Counter()
    for size, source in documents.values():
        doc_sizes_by_source[source].append(size)
    sizes = {
        source: sum(doc_sizes_by_source[source])
        for source in sorted(doc_sizes_by_source)
    }
    targets = compute_capped_targets(
        sizes, {source: (3, 1, 2)[i % 3] for i, source in enumerate(sizes)}, 1.5, 2
    )
    result_df = jobs.source_mix(spark, sample_dir)
    plan = result_df.collect()
    for row in plan:
        size, source = documents.pop(row.doc_id)
        assert (row.size, row.source_size, row.target) == (
            size,
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.taken == size * len(row.positions) <= 2 * size
        sampled_sizes[source] += row.taken
    assert not documents
    assert all(
        abs(sampled_sizes[source] - targets[source])
        <= max(doc_sizes_by_source[source]) / 2
        for source in sizes
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        "".join([*stored_plans, get_physical_plan(result_df)]),
    )
    assert jobs.source_mix(spark, sample_dir).collect() == plan


def test_positions_follow_schedule_cdf(spark, either_join):
    cases_by_source = {
        "rising": ([0.0, 2.0], lambda t: t * t),
        "falling": ([2.0, 0.0], lambda t: 2 * t - t * t),
        "late": ([0.0, 0.0, 4.0], lambda t: max(0, 2 * t - 1) ** 2),
        None: ([1.0], lambda t: t),
    }
    sources = list(cases_by_source)
    documents_df = make_documents_df(
        spark, [(i, "two words", None, sources[i % 4]) for i in range(800)]
    )
    schedules_df = spark.createDataFrame(
        [(source, weights) for source, (weights, _) in cases_by_source.items()],
        SCHEDULE_SCHEMA,
    )
    plan = mixing.plan_mix(documents_df, schedules_df, budget=1.5).collect()
    for index, (_, cdf) in enumerate(cases_by_source.values()):
        positions = sorted(
            position
            for row in plan
            if row.doc_id % 4 == index
            for position in row.positions
        )
        assert list(map(cdf, positions)) == pytest.approx(
            [(rank + 0.5) / 300 for rank in range(300)]
        )


def test_mix_follows_plan_order_regardless_of_partitioning(spark):
    documents_df = make_documents_df(
        spark,
        [
            (i, "word " * (i % 7), None, "hot" if i % 3 else f"s{i % 4}")
            for i in range(300)
        ],
    )
    schedules_df = mixing.assign_round_robin_schedules(
        documents_df, jobs.SCHEDULE_CYCLE
    )
    plan = mixing.plan_mix(
        documents_df.repartition(7), schedules_df, budget=1.5
    ).collect()
    mixed_df = mixing.mix(documents_df, schedules_df, budget=1.5)
    assert mixed_df.columns == documents_df.columns
    expected_order = sorted(
        (position, row.doc_id) for row in plan for position in row.positions
    )
    assert [row.doc_id for row in mixed_df.collect()] == [
        doc_id for _, doc_id in expected_order
    ]


def test_schedules_are_assigned_round_robin_in_code_point_order_with_nulls_last(spark):
    documents_df = make_documents_df(
        spark, [(1, "x", None, source) for source in (None, "é", "a", "Z", "a")]
    )
    schedules = mixing.assign_round_robin_schedules(
        documents_df, [[3], [1], [2]]
    ).collect()
    assert dict(schedules) == {"Z": [3], "a": [1], "é": [2], None: [3]}


def test_edge_case_rows_and_schedules(spark):
    excluded_sources = ["unlisted", "zero", "empty", "null", "negative"]
    rows = make_edge_case_rows() + [
        (i, "some words", None, source) for i, source in enumerate(excluded_sources)
    ]
    schedule_rows = [
        (None, [1.0]),
        (None, [0.0]),
        ("zero", [0.0]),
        ("empty", []),
        ("null", None),
        ("negative", [-1.0, None]),
    ]
    schedules_df = spark.createDataFrame(schedule_rows, SCHEDULE_SCHEMA)
    assert mixing.plan_mix(
        make_documents_df(spark, rows), schedules_df, budget=5
    ).count() == len(rows)
    actual = Counter(
        row[:2]
        for row in mixing.mix(
            make_documents_df(spark, rows), schedules_df, budget=5
        ).collect()
    )
    assert actual == Counter(
        2 * [row for row in make_edge_case_rows() if row[1] and row[1].strip()]
    )


def test_empty_corpus_returns_empty_mix(spark):
    documents_df = make_documents_df(spark, [])
    assert (
        mixing.mix(
            documents_df,
            mixing.assign_round_robin_schedules(documents_df, jobs.SCHEDULE_CYCLE),
        ).collect()
        == []
    )
