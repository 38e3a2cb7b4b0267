"""Streaming jobs that validate landed rows and maintain the reporting tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    lit,
    unix_date,
)

from feedgate import orders
from feedgate.functions.dates import to_calendar_date
from feedgate.functions.money import revenue_sum, stable_sum
from feedgate.lakehouse.incremental import IncrementalOrderTables
from feedgate.operators.quarantine import REASONS_COLUMN
from feedgate.sources.workspace import run_concurrently
from feedgate.streaming.base import StreamJob


class QuarantineStream(StreamJob):
    """Cast incoming rows and route valid ones to ``clean`` and invalid ones, with failure reasons, to ``quarantine``."""

    def store(self, micro_batch: DataFrame, epoch: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.append("clean", orders.get_valid_rows(micro_batch), epoch),
            lambda: self.append("quarantine", orders.quarantined(micro_batch), epoch),
        )

    def result(self) -> DataFrame:
        """Return the union of both tables, with each row's ``sink`` and comma-separated ``reasons``."""
        clean_df, quarantined_df = (
            self.table(sink).read().withColumn("sink", lit(sink))
            for sink in ["clean", "quarantine"]
        )
        combined_df = clean_df.unionByName(quarantined_df, allowMissingColumns=True)
        return combined_df.select(
            "row_id",
            *orders.FIELDS,
            "sink",
            concat_ws(",", REASONS_COLUMN).alias("reasons"),
        )


class LiveRevenue(StreamJob):
    """Upsert each micro-batch into ``IncrementalOrderTables``. Stored orders act as state, so late rows are never dropped."""

    def store(self, micro_batch: DataFrame, epoch: int) -> None:
        tables = IncrementalOrderTables(self.spark, self.root)
        tables.merge(micro_batch, epoch)
        tables.refresh_gold()

    def result(self) -> DataFrame:
        """Return the gold revenue mart."""
        return self.table("gold").read()


class ClosingRevenue(StreamJob):
    """Aggregate valid rows that have an order date into ``days``, and close each day ``grace_days`` after its date.

    A row is routed to ``late`` instead if it was received after its day closed, or if it is processed out of order
    and an earlier micro-batch has already closed its day. Totals for closed days never change.
    """

    def __init__(self, spark: SparkSession, root: str, grace_days: int = 3):
        super().__init__(spark, root)
        self.grace_days = grace_days

    def store(self, micro_batch: DataFrame, epoch: int) -> None:
        days_table = self.table("days")
        clock_table = self.table("clock")
        previous_max_day = lit(
            clock_table.read([epoch - 1]).first().today if epoch else None
        )
        last_open_day = unix_date("order_date") + self.grace_days
        as_of_day = greatest(
            unix_date(to_calendar_date("received_at")), previous_max_day
        )
        valid_df = orders.get_valid_rows(micro_batch).dropna(subset=["order_date"])
        run_concurrently(
            self.spark,
            lambda: self.append(
                "late", valid_df.filter(as_of_day > last_open_day), epoch
            ),
            lambda: self.append(
                "clock",
                micro_batch.agg(
                    coalesce(F.max(as_of_day), previous_max_day).alias("today")
                ),
                epoch,
            ),
        )
        on_time_df = valid_df.filter(as_of_day <= last_open_day).select(
            "order_date", "status", lit(1).alias("orders"), "amount"
        )
        if days_table.exists():
            on_time_df = on_time_df.unionByName(
                days_table.read().select(on_time_df.columns)
            )
        totals_df = on_time_df.groupBy("order_date", "status").agg(
            F.sum("orders").alias("orders"), stable_sum(col("amount")).alias("amount")
        )
        self.rebuild(
            "days",
            totals_df.withColumn(
                "closed", last_open_day < clock_table.read([epoch]).scalar()
            ),
            epoch,
        )

    def result(self) -> DataFrame:
        """Return on-time and late row counts and revenue per day and status, including open days."""
        late_df = (
            self.table("late")
            .read()
            .select("order_date", "status", col("amount").alias("late_amount"))
        )
        combined_df = (
            self.table("days").read().unionByName(late_df, allowMissingColumns=True)
        )
        return combined_df.groupBy("order_date", "status").agg(
            coalesce(F.sum("orders"), lit(0)).alias("orders"),
            revenue_sum(col("amount")).alias("revenue"),
            count("late_amount").alias("late_rows"),
            revenue_sum(col("late_amount")).alias("late_revenue"),
        )
