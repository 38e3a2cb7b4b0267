"""Learn a short list of human-readable conditions that explains most quarantined rows.

Each condition tests one feature of a row (its ``subject``), such as the sender or the format of the quantity. Incidents
are detected first: runs of hours in which a large share of one source's rows were quarantined and had the same feature
value. The remaining rows are explained by sequential covering. Each step selects the single-feature condition that
covers the most unexplained quarantined rows, then excludes the rows it matches from later steps.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    lag,
    lit,
    struct,
    when,
)

from feedgate.functions.columns import all_of, unpivot_columns
from feedgate.functions.dates import epoch_seconds
from feedgate.operators.dedupe import top_per_key
from feedgate.sources.inputs import create_local_df
from feedgate.sources.workspace import materialize

# Prefer describing an incident by a specific feature value, unless that excludes more than this fraction of its rows.
_VAGUENESS_PENALTY = 0.25
_REPORT_SCHEMA = "step int, condition string, matched_rows bigint, quarantined_rows bigint, precision double, explained_share double"


@dataclass(frozen=True)
class _Condition:
    subject: str
    listed: tuple[str | None, ...]
    negated: bool
    matched: int
    held: int

    def test(self, feature_cols: Mapping[str, Column]) -> Column:
        column = feature_cols[self.subject]
        non_null_values = [value for value in self.listed if value is not None]
        is_listed = when(column.isNull(), None in self.listed).otherwise(
            column.isin(non_null_values)
        )
        return ~is_listed if self.negated else is_listed

    def __str__(self) -> str:
        formatted_values = ", ".join(
            "null" if value is None else repr(value) for value in self.listed
        )
        operators = (
            ("is", "is not") if len(self.listed) == 1 else ("is one of", "is none of")
        )
        return f"{self.subject} {operators[self.negated]} {formatted_values}"


@dataclass(frozen=True)
class _Incident:
    terms: tuple[_Condition, ...]
    hours: range
    matched: int
    held: int

    def test(self, feature_cols: Mapping[str, Column]) -> Column:
        in_time_range = col("hour").between(self.hours[0], self.hours[-1])
        return all_of(term.test(feature_cols) for term in self.terms) & in_time_range

    def overlaps(self, other: _Incident) -> bool:
        return self.terms[0] == other.terms[0] and (
            self.hours[0] in other.hours or other.hours[0] in self.hours
        )

    def __str__(self) -> str:
        start, end = (
            datetime(1970, 1, 1) + timedelta(hours=hour)
            for hour in (self.hours[0], self.hours[-1])
        )
        return " and ".join(
            [
                *map(str, self.terms),
                f"time is from {start:%Y-%m-%d %H}:00 to {end:%Y-%m-%d %H}:59",
            ]
        )


@dataclass(frozen=True)
class IncidentSearch:
    """Detect up to ``limit`` incidents, grouping rows by the ``source`` feature and by hour of the ``time`` column.

    An incident has at least ``min_rows`` quarantined rows. They must make up at least ``min_share`` of the source's
    rows in each hour, with gaps of at most ``max_pause_hours``.
    """

    source: str
    time: str
    limit: int = 4
    min_rows: int = 10
    min_share: float = 0.25
    max_pause_hours: int = 2

    def find(
        self,
        counts_df: DataFrame,
        feature_cols: Mapping[str, Column],
        min_precision: float,
    ) -> list[_Incident]:
        """Return the largest non-overlapping incidents. Window functions run over hourly counts, not raw rows."""
        matched = col("matched")
        quarantined = col("held")
        hour = col("hour")
        is_bad = col("is_bad")
        sums = [F.sum(matched).alias("matched"), F.sum(quarantined).alias("held")]
        series_keys = ["source", "column_name", "value"]
        with_source = counts_df.withColumn("source", struct(feature_cols[self.source]))
        source_totals = with_source.groupBy("source", hour).agg(
            F.sum(matched).alias("sent")
        )
        hourly = (
            with_source.select(
                "source", hour, matched, quarantined, unpivot_columns(feature_cols)
            )
            .groupBy(*series_keys, hour)
            .agg(*sums)
        )
        window = Window.partitionBy(*series_keys).orderBy(hour)
        gap_hours = hour - lag(hour).over(window) - 1
        continues_run = lag(is_bad, default=False).over(window) & (
            gap_hours <= self.max_pause_hours
        )
        runs = (
            hourly.join(source_totals, ["source", "hour"])
            .withColumn(
                "is_bad",
                (quarantined >= matched * min_precision)
                & (quarantined >= col("sent") * self.min_share),
            )
            .withColumn("begins", ~continues_run)
            .withColumn("run", count_if("begins").over(window))
            .filter(is_bad)
            .groupBy(*series_keys, "run")
            .agg(*sums, F.min(hour).alias("first"), F.max(hour).alias("last"))
            .filter(quarantined >= self.min_rows)
        )
        score = quarantined * when(
            col("column_name") == self.source, 1 - _VAGUENESS_PENALTY
        ).otherwise(1)
        incidents = []
        for run in runs.orderBy(score.desc(), *series_keys, "first").toLocalIterator():
            if len(incidents) == self.limit:
                break
            feature_values = {self.source: run.source[0], run.column_name: run.value}
            terms = tuple(
                _Condition(feature, (value,), False, 0, 0)
                for feature, value in feature_values.items()
            )
            incident = _Incident(
                terms, range(run.first, run.last + 1), run.matched, run.held
            )
            if not any(map(incident.overlaps, incidents)):
                incidents.append(incident)
        return incidents


def explain_failures(
    df: DataFrame,
    is_quarantined: Column,
    features: Mapping[str, Column],
    locate_by: str,
    incidents: IncidentSearch | None = None,
    max_conditions: int = 8,
    max_values: int = 6,
    min_precision: float = 0.8,
    target_coverage: float = 0.95,
) -> DataFrame:
    """Report the incidents and conditions that explain the quarantined rows.

    Any ``incidents`` are listed first. Conditions are then added until ``target_coverage`` of the quarantined rows is
    explained or no candidate meets ``min_precision``.

    ``features`` maps descriptions to string expressions. For readability, the report has at most ``max_conditions``
    conditions, each listing at most ``max_values`` values. Counts exclude rows matched by earlier steps, and
    ``explained_share`` is cumulative. ``hotspot`` is the value of the ``locate_by`` feature with the most quarantined
    rows in that step. The input is scanned once; each step runs over its distinct feature combinations.
    """
    feature_cols = {
        feature: col(f"subject_{index}") for index, feature in enumerate(features)
    }
    hour = (
        [floor(epoch_seconds(incidents.time) / 3600).cast("long").alias("hour")]
        if incidents
        else []
    )
    grouped = df.groupBy(
        *hour,
        *[
            expr.alias(f"subject_{index}")
            for index, expr in enumerate(features.values())
        ],
    )
    counts_df = materialize(
        grouped.agg(count("*").alias("matched"), count_if(is_quarantined).alias("held"))
    )
    n_remaining, n_quarantined = (
        total or 0 for total in counts_df.agg(F.sum("matched"), F.sum("held")).first()
    )
    report, n_unexplained, step_expr = [], n_quarantined, lit(None).cast("int")

    def add_step(rule: _Condition | _Incident) -> None:
        nonlocal n_remaining, n_unexplained, step_expr
        n_remaining, n_unexplained, step = (
            n_remaining - rule.matched,
            n_unexplained - rule.held,
            len(report) + 1,
        )
        report.append(
            (
                step,
                str(rule),
                rule.matched,
                rule.held,
                rule.held / rule.matched,
                1 - n_unexplained / n_quarantined,
            )
        )
        step_expr = coalesce(step_expr, when(rule.test(feature_cols), step))

    for incident in (
        incidents.find(counts_df, feature_cols, min_precision) if incidents else []
    ):
        add_step(incident)
    for _ in range(max_conditions):
        if n_unexplained <= n_quarantined * (1 - target_coverage):
            break
        values = _top_predictive_values(
            counts_df.filter(step_expr.isNull()), feature_cols, max_values
        )
        candidates = _candidate_conditions(values, n_remaining, n_unexplained)
        eligible = [
            rule
            for rule in candidates
            if rule.held and rule.held >= rule.matched * min_precision
        ]
        if not eligible:
            break
        add_step(
            max(
                eligible,
                key=lambda rule: (
                    2 * rule.held - rule.matched,
                    -len(rule.listed),
                    str(rule),
                ),
            )
        )

    by_location = counts_df.groupBy(
        step_expr.alias("step"), feature_cols[locate_by].alias("hotspot")
    )
    location_counts = by_location.agg(F.sum("held").alias("hotspot_rows"))
    hotspots = top_per_key(
        location_counts, ["step"], [desc("hotspot_rows"), col("hotspot")], 1
    ).drop("place")
    return (
        create_local_df(df.sparkSession, report, _REPORT_SCHEMA)
        .join(hotspots, "step")
        .orderBy("step")
    )


def _top_predictive_values(
    counts_df: DataFrame, feature_cols: Mapping[str, Column], n: int
) -> list[Row]:
    """Return each feature's top ``n`` mostly quarantined values and top ``n`` mostly valid values, by frequency."""
    unpivoted = counts_df.select("matched", "held", unpivot_columns(feature_cols))
    totals = unpivoted.groupBy("column_name", "value").agg(
        F.sum("matched").alias("matched"), F.sum("held").alias("held")
    )
    classified = totals.withColumn("is_bad", col("held") * 2 > col("matched"))
    return top_per_key(
        classified, ["column_name", "is_bad"], [desc("matched"), col("value")], n
    ).collect()


def _candidate_conditions(
    values: Sequence[Row], n_remaining: int, n_unexplained: int
) -> Iterator[_Condition]:
    """Yield IN conditions on a feature's mostly quarantined values and NOT IN conditions on its mostly valid ones."""
    prefixes = defaultdict(list)
    for value in sorted(values, key=lambda row: row.place):
        prefix = prefixes[value.column_name, value.is_bad]
        prefix.append(value)
        matched = sum(row.matched for row in prefix)
        quarantined = sum(row.held for row in prefix)
        counts = (
            (matched, quarantined)
            if value.is_bad
            else (n_remaining - matched, n_unexplained - quarantined)
        )
        yield _Condition(
            value.column_name,
            tuple(row.value for row in prefix),
            not value.is_bad,
            *counts,
        )
