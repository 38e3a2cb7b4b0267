"""Tests for the ML-based checks: holdout accuracy and valid output on edge-case or empty tables."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, datetime, timedelta
from fractions import Fraction
from statistics import fmean

import pytest
from pyspark.sql.functions import col, concat, count_distinct, floor, lit, when

from feedgate import orders
from feedgate.models.causes import explain_failures
from feedgate.models.volume import forecast_volume
from feedgate.operators.quantiles import flag_top_share
from feedgate.plans import feeds, predictions
from feedgate.sources.inputs import create_local_df, read_table
from tests import hostile_data
from tests.helpers import collect_column, landed, collect_rows

CUTOFF = datetime(2025, 3, 17)


@pytest.fixture(scope="module")
def other_future_dir(tmp_path_factory):
    """Write the hostile dataset with audit labels flipped for rows received at or after the cutoff."""
    tables = hostile_data.tables(seed=1)
    holdout_ids = {
        row["row_id"] for row in tables["order_feed"] if row["received_at"] >= CUTOFF
    }
    for audit in tables["row_audits"]:
        if audit["row_id"] in holdout_ids:
            audit["is_wrong"] = not audit["is_wrong"]
    return hostile_data.write(tmp_path_factory.mktemp("other_future"), tables)


def collect_labelled_rows(spark, data_dir, df, column):
    return collect_rows(
        df.join(read_table(spark, data_dir, "row_audits").dropna(), "row_id"),
        column,
        "is_wrong",
    )


def compute_roc_auc(scored):
    negatives = sorted(score for score, is_wrong in scored if not is_wrong)
    return (
        fmean(
            bisect_left(negatives, s) + bisect_right(negatives, s)
            for s, is_wrong in scored
            if is_wrong
        )
        / 2
        / len(negatives)
    )


def test_classifier_detects_wrong_rows_in_holdout(spark, sample_dir):
    scored = collect_labelled_rows(
        spark, sample_dir, predictions.predict_wrong_rows(spark, sample_dir), "p_wrong"
    )
    audits = collect_labelled_rows(
        spark,
        sample_dir,
        orders.get_valid_rows(feeds.landed(spark, sample_dir)),
        "received_at",
    )
    base_rate = fmean(
        is_wrong for received_at, is_wrong in audits if received_at < CUTOFF
    )
    assert compute_roc_auc(scored) >= 0.8
    assert sum((p - label) ** 2 for p, label in scored) < sum(
        (base_rate - label) ** 2 for _, label in scored
    )


def test_classifier_scores_every_holdout_row_without_label_leakage(
    spark, hostile_dir, other_future_dir
):
    probs, flipped_label_probs = (
        dict(collect_rows(predictions.predict_wrong_rows(spark, d)))
        for d in [hostile_dir, other_future_dir]
    )
    _, holdout_df = feeds.split_at_time(
        orders.get_valid_rows(feeds.landed(spark, hostile_dir)), str(CUTOFF)
    )
    assert list(probs) == collect_column(holdout_df, "row_id")
    assert all(0 < prob < 1 for prob in probs.values())
    assert flipped_label_probs == pytest.approx(probs, abs=1e-9)


@pytest.mark.parametrize(
    ("label", "low", "high"), [(None, 0.5, 0.5), (True, 0.7, 1), (False, 0, 0.3)]
)
def test_training_handles_single_class_or_missing_labels(
    spark, tmp_path, label, low, high
):
    tables = hostile_data.tables(seed=2, size=300)
    tables["row_audits"] = [
        audit | {"is_wrong": label} for audit in tables["row_audits"]
    ]
    probs = collect_column(
        predictions.predict_wrong_rows(spark, hostile_data.write(tmp_path, tables)),
        "p_wrong",
    )
    assert low <= probs[0] <= probs[-1] <= high


def test_anomaly_scores_rank_wrong_rows_higher(spark, sample_dir):
    scores_df = predictions.score_unusual_rows(spark, sample_dir)
    assert (
        compute_roc_auc(collect_labelled_rows(spark, sample_dir, scores_df, "score"))
        >= 0.7
    )


def test_identical_rows_get_same_anomaly_score_and_exact_top_share_is_flagged(
    spark, hostile_dir
):
    scores_df = predictions.score_unusual_rows(spark, hostile_dir)
    valid_df = orders.get_valid_rows(feeds.landed(spark, hostile_dir))
    ranked = collect_rows(scores_df, -col("score"), "row_id", "flagged")
    assert len(ranked) == valid_df.count() and all(
        math.isfinite(score) for score, _, _ in ranked
    )
    assert [flagged for *_, flagged in ranked] == [
        rank < len(ranked) / 50 for rank in range(len(ranked))
    ]
    by_content = valid_df.join(scores_df, "row_id").groupBy(
        "sender", "received_at", *orders.FIELDS
    )
    assert set(
        collect_column(
            by_content.agg(count_distinct("score").alias("scores")), "scores"
        )
    ) == {1}


def test_flag_top_share_breaks_ties_by_lowest_id(spark, everything_is_large):
    df = spark.range(501).withColumn("score", (col("id") % 3).cast("double"))
    flagged_df = flag_top_share(df, "score", "id", Fraction(2, 100)).filter("flagged")
    assert collect_column(flagged_df, "id") == list(range(2, 35, 3))


def test_forecast_beats_mean_baseline_with_narrow_intervals(spark, sample_dir):
    arrivals = collect_rows(
        feeds.read_with_arrival_day(spark, sample_dir), "arrival_day", "sender"
    )
    train_counts = Counter(
        sender for day, sender in arrivals if day <= date(2025, 3, 23)
    )
    train_days = (date(2025, 3, 23) - arrivals[0][0]).days + 1
    rows = predictions.forecast_feed_volume(spark, sample_dir).collect()
    assert len(rows) == 14 * len(train_counts)
    assert all(
        row.actual_rows == arrivals.count((row.arrival_day, row.sender)) for row in rows
    )
    baseline_error = sum(
        abs(row.actual_rows - train_counts[row.sender] / train_days) for row in rows
    )
    assert (
        sum(abs(row.actual_rows - row.forecast_rows) for row in rows)
        <= 0.8 * baseline_error
    )
    assert (
        fmean(row.lower_rows <= row.actual_rows <= row.upper_rows for row in rows)
        >= 0.7
    )
    assert sum(row.upper_rows - row.lower_rows for row in rows) <= 1.5 * sum(
        row.forecast_rows for row in rows
    )


def test_forecast_captures_weekly_seasonality_and_ignores_outages_and_future_data(
    spark,
):
    monday = date(2025, 2, 3)
    counts = {
        monday + timedelta(n): 0 if n == 9 else 500 if n >= 28 else 10 * (n % 7)
        for n in range(35)
    }
    rows = [("shop", day) for day, n_rows in counts.items() for _ in range(n_rows)]
    feed_df = create_local_df(
        spark, [*rows, ("newcomer", date(2025, 3, 5))], "sender string, day date"
    )
    forecast = (
        forecast_volume(feed_df, "sender", "day", monday + timedelta(27), 7)
        .orderBy("day")
        .collect()
    )
    assert [row.forecast_rows for row in forecast] == pytest.approx(
        [0, 10, 20, 30, 40, 50, 60]
    )


def test_forecast_bounds_are_ordered_on_noisy_data(spark, hostile_dir):
    bounds = collect_rows(
        predictions.forecast_feed_volume(spark, hostile_dir),
        "lower_rows",
        "forecast_rows",
        "upper_rows",
    )
    assert bounds and all(
        0 <= lower <= forecast <= upper < math.inf for lower, forecast, upper in bounds
    )


def test_currency_imputation_beats_majority_class_baseline(spark, sample_dir):
    rows = collect_rows(
        predictions.impute_currency(spark, sample_dir).dropna(),
        "stated_currency",
        "predicted_currency",
    )
    baseline_accuracy = max(Counter(stated for stated, _ in rows).values()) / len(rows)
    assert (
        fmean(stated == predicted for stated, predicted in rows)
        >= baseline_accuracy + 0.2
    )


def test_currency_imputation_has_no_label_leakage(spark, hostile_dir, tmp_path):
    feed = hostile_data.tables(seed=1)["order_feed"]
    feed = [
        row | {"currency": "GBP"} if row["received_at"] >= CUTOFF else row
        for row in feed
    ]
    original, changed = (
        collect_rows(
            predictions.impute_currency(spark, data_dir).drop("stated_currency")
        )
        for data_dir in [
            hostile_dir,
            hostile_data.write(tmp_path, {"order_feed": feed}),
        ]
    )
    assert original == changed and len(original) == sum(
        row["received_at"] >= CUTOFF for row in feed
    )
    assert all(
        currency in orders.CURRENCIES and 0 < confidence <= 1
        for _, currency, confidence in original
    )


def test_injected_failure_causes_are_ranked_by_row_count(spark):
    row_id = col("id")
    code = when(row_id % 10 == 0, concat(lit("junk "), row_id)).otherwise("fine")
    hour = when(row_id >= 40, floor(row_id / 100).cast("string"))
    is_quarantined = (code != "fine") | hour.isNull()
    causes_df = explain_failures(
        spark.range(1_000), is_quarantined, {"code": code, "hour": hour}, "hour"
    )
    assert collect_rows(
        causes_df, "step", "condition", "matched_rows", "quarantined_rows"
    ) == [
        (1, "code is not 'fine'", 100, 100),
        (2, "hour is null", 36, 36),
    ]


def test_identifies_three_hour_incident_for_single_sender(spark, root):
    def make_row(sender, hour, minute):
        is_faulty = (sender == "depot" and hour in (9, 10, 11) and minute < 8) or (
            minute == 9 and hour % 12 == 0
        )
        currency = "Euro" if is_faulty else "EUR"
        return {
            "sender": sender,
            "received_at": f"2025-03-03 {hour:02}:{minute:02}",
            "currency": currency,
        }

    rows = [
        make_row(sender, hour, minute)
        for sender in ("shop", "depot")
        for hour in range(24)
        for minute in range(10)
    ]
    landed(spark, *rows).write.parquet(f"{root}/order_feed.parquet")
    assert collect_rows(
        predictions.explain_failure_causes(spark, root),
        "step",
        "condition",
        "quarantined_rows",
    )[0] == (
        1,
        "sender is 'depot' and currency is 'EURO' and time is from 2025-03-03 09:00 to 2025-03-03 11:59",
        24,
    )


@pytest.mark.parametrize("data", ["hostile_dir", "sample_dir"])
def test_few_high_precision_conditions_explain_most_quarantined_rows(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    steps = predictions.explain_failure_causes(spark, data_dir).collect()
    n_quarantined = orders.quarantined(feeds.landed(spark, data_dir)).count()
    n_incidents = sum("time is from" in step.condition for step in steps)
    assert (
        n_incidents <= 4
        and len(steps) - n_incidents <= 8
        and all(step.precision >= 0.8 for step in steps)
    )
    assert steps[-1].explained_share == pytest.approx(
        sum(step.quarantined_rows for step in steps) / n_quarantined
    )
    assert steps[-1].explained_share > 0.8


@pytest.mark.parametrize(
    "job",
    [
        "predict_wrong_rows",
        "score_unusual_rows",
        "forecast_feed_volume",
        "impute_currency",
        "explain_failure_causes",
    ],
)
def test_empty_feed_returns_no_rows(spark, empty_dir, job):
    assert getattr(predictions, job)(spark, empty_dir).collect() == []
