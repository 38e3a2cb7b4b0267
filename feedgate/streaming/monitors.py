"""Streaming data quality monitors for landed rows.

Rows may arrive out of order: none of these jobs drops late data.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    flatten,
    lit,
    sort_array,
    struct,
    unix_date,
    window,
)

from feedgate import orders
from feedgate.functions.columns import hash_prefixed_key
from feedgate.functions.dates import to_calendar_date
from feedgate.operators import profile, rules
from feedgate.operators.dedupe import top_per_key
from feedgate.operators.joins import salted_lookup_join
from feedgate.operators.sessions import merge_spans, bucket_events_by_time
from feedgate.operators.skew import repartition_by_key, split_off_hot_keys
from feedgate.operators.triage import failures
from feedgate.sources.tables import partition_values
from feedgate.sources.workspace import materialize
from feedgate.streaming.base import EpochIndexedTable, StreamJob, drain


class QuarantineRates(StreamJob):
    """Count each sender's rows, quarantined rows and violations in six-hour windows that slide by one hour.

    The state is only one small row per sender and hour, so it is never evicted and rows may arrive arbitrarily late.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        min_rows: int = 10,
        max_share: float = 0.25,
    ):
        super().__init__(spark, root)
        self.min_rows = min_rows
        self.max_share = max_share

    def transform(self, landed_df: DataFrame) -> DataFrame:
        total_rows = col("total_rows")
        quarantined_rows = col("quarantined_rows")
        return (
            orders.cast_fields(landed_df)
            .withColumn("violations", rules.violation_count(orders.standard_rules()))
            .groupBy("sender", window("received_at", "6 hours", "1 hour"))
            .agg(
                count("*").alias("total_rows"),
                count_if(col("violations") > 0).alias("quarantined_rows"),
                F.sum("violations").alias("violations"),
            )
            .select(
                "sender",
                col("window.start").alias("window_start"),
                total_rows,
                quarantined_rows,
                "violations",
            )
            .withColumn(
                "alert",
                (total_rows >= self.min_rows)
                & (quarantined_rows > total_rows * self.max_share),
            )
        )

    def store(self, micro_batch: DataFrame, epoch: int) -> None:
        if not self.update("windows", micro_batch, epoch):
            drain(micro_batch)

    def result(self) -> DataFrame:
        """Return the latest metrics for every window, including open ones."""
        return self.latest("windows", ["sender", "window_start"])


class DuplicateKeys(StreamJob):
    """Report duplicate order IDs within a ``batch_id``, even when they arrive in different micro-batches.

    Each micro-batch is aggregated to a count and the two earliest timestamps per key, then merged with earlier aggregates.
    These are kept in the ``seen`` table rather than the state store, because a ``batch_id`` may get more rows at any time.
    """

    _KEY = ("batch_id", "order_id")

    def transform(self, landed_df: DataFrame) -> DataFrame:
        return orders.normalized(landed_df).select(*self._KEY, "received_at")

    def store(self, micro_batch: DataFrame, epoch: int) -> None:
        seen_table = EpochIndexedTable(self, "seen", by="batch_id")
        stats_df = seen_table.add(self._summaries(micro_batch, epoch), epoch)
        if (
            existing_df := seen_table.recall(
                partition_values(stats_df, "batch_id"), epoch
            )
        ) is not None:
            combined_df = stats_df.unionByName(existing_df)
            stats_df = self._merged(
                repartition_by_key(combined_df, self._KEY, combined_df.count())
            ).filter(col("epoch") == epoch)
        timestamps = col("times")[0].alias("first_seen"), col("times")[1].alias(
            "second_seen"
        )
        self.update(
            "duplicates",
            stats_df.filter(col("n_rows") > 1).select(
                *self._KEY, "n_rows", *timestamps
            ),
            epoch,
        )

    def result(self) -> DataFrame:
        """Return each duplicate order ID per ``batch_id``, with ``n_rows`` and its first two arrival times."""
        return self.latest("duplicates", self._KEY)

    def _summaries(self, micro_batch: DataFrame, epoch: int) -> DataFrame:
        """Aggregate to one row per key. Hot keys are reduced to a count and their two earliest rows before ``collect_list``."""
        timestamps = array("received_at").alias("times")
        epoch_col = lit(epoch).cast("bigint").alias("epoch")
        regular_df, hot_df = split_off_hot_keys(micro_batch, self._KEY)
        stats_df = self._merged(
            regular_df.select(*self._KEY, lit(1).alias("n_rows"), timestamps, epoch_col)
        )
        if hot_df is None:
            return stats_df
        counts_df = hot_df.groupBy(*self._KEY).agg(count("*").alias("n_rows"))
        earliest_df = top_per_key(hot_df, self._KEY, [col("received_at")], 2).select(
            *self._KEY, timestamps, epoch_col
        )
        return stats_df.unionByName(
            self._merged(counts_df.unionByName(earliest_df, True))
        )

    def _merged(self, partials_df: DataFrame) -> DataFrame:
        timestamps = F.slice(sort_array(flatten(collect_list("times"))), 1, 2).alias(
            "times"
        )
        aggs = (
            F.sum("n_rows").alias("n_rows"),
            timestamps,
            F.max("epoch").alias("epoch"),
        )
        return (
            partials_df.groupBy(*hash_prefixed_key(*self._KEY))
            .agg(*aggs)
            .select(*self._KEY, "n_rows", "times", "epoch")
        )


class NewValueMonitor(StreamJob):
    """Append one row to ``alerts`` the first time a trimmed status or currency appears that is not in the baseline."""

    output_mode = "update"
    _KEY = ("column_name", "value")
    # The most frequent baseline values cover nearly all rows, so they are filtered out before the stateful aggregation.
    _EVERYDAY_VALUES = 30

    def __init__(self, spark: SparkSession, root: str, baseline_df: DataFrame):
        super().__init__(spark, root)
        distribution_df = materialize(
            profile.value_distribution(baseline_df, orders.CODE_COLUMNS)
        )
        self._known = distribution_df.select(*self._KEY)
        self._everyday = distribution_df.orderBy(desc("n_rows")).take(
            self._EVERYDAY_VALUES
        )

    def transform(self, landed_df: DataFrame) -> DataFrame:
        occurrence = struct(
            col("received_at").alias("first_seen"),
            col("row_id").alias("first_row_id"),
            col("sender").alias("first_sender"),
        )
        unpivoted_df = landed_df.select(
            occurrence.alias("first"),
            profile.unpivot_stripped(landed_df, orders.CODE_COLUMNS),
        )
        for column in orders.CODE_COLUMNS:
            frequent_values = [
                row.value for row in self._everyday if row.column_name == column
            ]
            unpivoted_df = unpivoted_df.filter(
                (col("column_name") != column) | ~col("value").isin(frequent_values)
            )
        stats_df = unpivoted_df.groupBy(*self._KEY).agg(
            count("*").alias("n_rows"), F.min("first").alias("first")
        )
        return stats_df.select(*self._KEY, "n_rows", "first.*")

    def store(self, micro_batch: DataFrame, epoch: int) -> None:
        if not self.update("values", micro_batch, epoch):
            drain(micro_batch)
        join_keys = list(self._KEY)
        alerts = self.table("alerts")
        unknown_df = (
            self.table("values").read([epoch]).join(self._known, join_keys, "left_anti")
        )
        self.append(
            "alerts",
            (
                unknown_df.join(alerts.read(), join_keys, "left_anti")
                if alerts.exists()
                else unknown_df
            ),
            epoch,
        )

    def result(self) -> DataFrame:
        """Return each new value with its current count and first occurrence."""
        return self.latest("values", self._KEY).join(
            self._known, list(self._KEY), "left_anti"
        )


class FailureBursts(StreamJob):
    """Sessionize failures per sender and rule into bursts in which consecutive failures are at most ``gap`` apart.

    The ``bursts`` table acts as state. Unlike Spark's session windows, it exposes bursts that are still open and lets
    late rows extend or merge earlier ones.
    """

    _KEY = ("sender", "rule_name")

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        gap: timedelta = timedelta(minutes=30),
        min_failures: int = 3,
    ):
        super().__init__(spark, root)
        self.gap = gap
        self.min_failures = min_failures

    def transform(self, landed_df: DataFrame) -> DataFrame:
        return failures(orders.cast_fields(landed_df), orders.standard_rules()).select(
            *self._KEY, "received_at"
        )

    def store(self, micro_batch: DataFrame, epoch: int) -> None:
        bursts = self.table("bursts")
        spans_df = bucket_events_by_time(
            micro_batch, self._KEY, "received_at", self.gap
        ).drop("slot")
        if bursts.exists():
            spans_df = spans_df.unionByName(bursts.read().drop("epoch"))
        self.rebuild("bursts", merge_spans(spans_df, self._KEY, self.gap), epoch)

    def result(self) -> DataFrame:
        """Return incidents: bursts with at least ``min_failures`` failures."""
        incidents_df = (
            self.table("bursts")
            .read()
            .drop("epoch")
            .filter(col("events") >= self.min_failures)
        )
        return incidents_df.withColumnsRenamed(
            {"start": "burst_start", "end": "burst_end", "events": "failures"}
        )


class CorrectionJoinStream(StreamJob):
    """Join quarantined rows with the corrections made for them within ``hours`` of their arrival.

    Either side may arrive first, with any delay. Both are buffered in the ``events`` table, from which a micro-batch reads
    only the days within its join window. The join is salted to handle skew when one row has many corrections.
    """

    def __init__(self, spark: SparkSession, root: str, hours: int = 72):
        super().__init__(spark, root)
        self.hours = hours

    def transform(self, landed_df: DataFrame, corrections_df: DataFrame) -> DataFrame:
        quarantined_df = (
            orders.quarantined(landed_df)
            .select("row_id", "received_at", lit(False))
            .toDF("row_id", "time", "is_fix")
        )
        events_df = quarantined_df.union(
            corrections_df.select("row_id", "fixed_at", lit(True))
        )
        return events_df.withColumn("day", unix_date(to_calendar_date("time")))

    def store(self, micro_batch: DataFrame, epoch: int) -> None:
        events_table = EpochIndexedTable(self, "events", by="day")
        window_days = math.ceil(self.hours / 24)
        events_df = events_table.add(micro_batch, epoch).withColumn("is_new", lit(True))
        days = {
            day + offset
            for day in partition_values(events_df.dropna(), "day")
            for offset in range(-window_days, window_days + 1)
        }
        if (existing_df := events_table.recall(days, epoch)) is not None:
            events_df = events_df.unionByName(
                existing_df.withColumn("is_new", lit(False))
            )
        time = col("time")
        received_at = col("received_at")
        quarantined_df = (
            events_df.filter("NOT is_fix")
            .select("row_id", time, "is_new")
            .toDF("row_id", "received_at", "is_new_row")
        )
        in_window = time.between(
            received_at, received_at + expr(f"INTERVAL {self.hours} HOURS")
        )
        joined_df = salted_lookup_join(
            events_df.filter("is_fix"), quarantined_df, ["row_id"], "inner"
        ).filter("is_new OR is_new_row")
        self.append(
            "matches",
            joined_df.filter(in_window).select(
                "row_id", received_at, time.alias("fixed_at")
            ),
            epoch,
        )

    def result(self) -> DataFrame:
        """Return each quarantined row with its correction count, first correction time and an ``answered`` flag."""
        quarantined_df = (
            self.table("events")
            .read()
            .filter("NOT is_fix")
            .select("row_id", col("time").alias("received_at"))
        )
        grouped = (
            self.table("matches")
            .read()
            .unionByName(quarantined_df, True)
            .groupBy("row_id", "received_at")
        )
        stats_df = grouped.agg(
            count("fixed_at").alias("fixes"), F.min("fixed_at").alias("first_fix_at")
        )
        return stats_df.withColumn("answered", col("fixes") > 0)
