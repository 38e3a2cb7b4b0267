"""Write-audit-publish: a batch is published to production only after its staged copy passes the quality gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from feedgate import orders
from feedgate.lakehouse.layout import BatchLayout
from feedgate.operators.gate import run_gate
from feedgate.sources.tables import StoredTable, partition_values
from feedgate.sources.workspace import materialize, run_concurrently


class Publisher:
    """Manages the ``staging``, ``verdicts`` and ``production`` tables under one root path."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.staging = StoredTable(spark, f"{root}/staging")
        self.verdicts = StoredTable(spark, f"{root}/verdicts")
        self.production = StoredTable(spark, f"{root}/production", "batch_id")

    def publish(self, feed: DataFrame) -> None:
        """Publish each batch in ``feed`` that passes validation in full, and skip failing batches entirely.

        Republishing a batch overwrites its partition. A failing redelivery leaves the published batch in place.
        """
        self.staging.replace(orders.cast_fields(feed))
        staged_df = self.staging.read()
        verdicts_df, layout = run_concurrently(
            self.spark,
            lambda: materialize(
                run_gate(
                    staged_df, orders.standard_rules(), orders.KEY, by=["batch_id"]
                )
            ),
            lambda: BatchLayout.of(staged_df),
        )
        passed_batch_ids = partition_values(verdicts_df.filter("passed"), "batch_id")
        passed_df = layout.gather_if_needed(
            staged_df.filter(col("batch_id").isin(passed_batch_ids))
        )
        if self.verdicts.exists():
            verdicts_df = (
                self.verdicts.read()
                .join(verdicts_df, "batch_id", "left_anti")
                .unionByName(verdicts_df)
            )
        run_concurrently(
            self.spark,
            lambda: self.verdicts.replace(verdicts_df),
            lambda: self.production.replace_partitions(passed_df, passed_batch_ids),
        )

    def report(self) -> DataFrame:
        """Return each batch's latest validation result and its row count in production."""
        published_counts_df = (
            self.production.read()
            .groupBy("batch_id")
            .agg(count("*").alias("published_rows"))
        )
        verdicts_df = self.verdicts.read().select(
            "batch_id", "total_rows", "violations", "failing_checks"
        )
        return verdicts_df.join(published_counts_df, "batch_id", "left").fillna(
            0, ["published_rows"]
        )
