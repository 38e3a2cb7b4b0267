"""Incrementally merge each new load into silver and gold, at a cost proportional to the data it changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct, when

from feedgate import orders
from feedgate.functions.columns import isin_null_safe
from feedgate.operators.dedupe import keep_latest
from feedgate.sources.inputs import create_local_df
from feedgate.sources.tables import (
    BucketedTable,
    StoredTable,
    partition_values,
    distribute_small_partitions,
)
from feedgate.sources.workspace import run_concurrently


class IncrementalOrderTables:
    """The ``quarantine``, ``silver_versions`` and ``gold`` tables under one root. Loads may arrive in any order.

    Versions are append-only: a load adds new orders and newer versions of existing ones. ``silver`` is the latest
    version of each order. Versions are bucketed by order id, so neither reading silver nor merging shuffles them;
    choose ``buckets`` for the table's eventual size. Gold is partitioned by date, and ``refreshed`` tracks the loads
    applied to it, so both the merge and the refresh can be interrupted and rerun.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        buckets = buckets or spark.sparkContext.defaultParallelism
        self.spark = spark
        self.quarantine = StoredTable(spark, f"{root}/quarantine", "load")
        self.versions = BucketedTable(
            spark, f"{root}/silver_versions", "load", "order_id", buckets
        )
        self.gold = StoredTable(spark, f"{root}/gold", "order_date")
        self._refreshed = StoredTable(spark, f"{root}/refreshed", "load")

    def merge(self, feed_df: DataFrame, load_id: int) -> None:
        """Upsert the load's valid rows into silver and quarantine the invalid ones.

        Merging the same ``load_id`` again is a no-op.
        """
        run_concurrently(
            self.spark,
            lambda: self.versions.append_once(self.winners(feed_df, load_id), load_id),
            lambda: self.quarantine.append_once(orders.quarantined(feed_df), load_id),
        )

    def winners(self, feed_df: DataFrame, load_id: int) -> DataFrame:
        """Return the order versions that merging ``feed_df`` would append.

        ``previous_date`` is the order date of the superseded version, or the row's own date for a new order.
        """
        lineage = {
            "first_load": lit(load_id),
            "last_load": lit(load_id),
            "previous_date": col("order_date"),
        }
        incoming_df = orders.silver(feed_df).withColumns(lineage)
        if not self.versions.exists():
            return incoming_df
        recency = struct(*orders.ARRIVAL_ORDER)
        existing_recency = col("rival")
        existing_df = (
            self.versions.read()
            .select("order_id", recency, "first_load")
            .toDF("order_id", "rival", "inserted_by")
        )
        # For a small load Spark broadcasts the ids, so unaffected orders are filtered out before the sort.
        ids_df = (
            orders.normalized(feed_df)
            .select("order_id")
            .distinct()
            .repartition(self.versions.buckets, "order_id")
        )
        existing_df = existing_df.join(ids_df, "order_id", "left_semi")
        # An existing order has at most one version per load, so this join has no hot keys.
        joined_df = keep_latest(
            incoming_df.join(existing_df, "order_id", "left"), orders.KEY, ["rival"]
        )
        merged_lineage = {
            "first_load": coalesce("inserted_by", "first_load"),
            "previous_date": when(
                existing_recency.isNull(), col("order_date")
            ).otherwise(existing_recency["order_date"]),
        }
        return (
            joined_df.filter(existing_recency.isNull() | (recency > existing_recency))
            .withColumns(merged_lineage)
            .select(incoming_df.columns)
        )

    def silver(self) -> DataFrame:
        """Return the latest version of each order."""
        return keep_latest(self.versions.read(), orders.KEY, orders.ARRIVAL_ORDER).drop(
            "previous_date"
        )

    def refresh_gold(self) -> None:
        """Overwrite the gold date partitions that gained or lost an order version since the last refresh.

        Totals are recomputed from silver, because subtraction cannot remove a NaN from a sum.
        """
        pending_loads = set(self.versions.partitions()) - set(
            self._refreshed.partitions()
        )
        if not pending_loads:
            return
        affected_dates_df = self.versions.read(pending_loads).select(
            explode(array("order_date", "previous_date")).alias("day")
        )
        dates = partition_values(affected_dates_df, "day")
        # Read the versions for the affected dates and those that superseded them. Files with neither are skipped.
        candidates_df = self.versions.read().filter(
            isin_null_safe("order_date", dates) | isin_null_safe("previous_date", dates)
        )
        latest_df = keep_latest(candidates_df, orders.KEY, orders.ARRIVAL_ORDER).filter(
            isin_null_safe("order_date", dates)
        )
        self.gold.replace_partitions(
            distribute_small_partitions(orders.gold(latest_df), "order_date"), dates
        )
        for load_id in pending_loads:
            self._refreshed.append_once(
                create_local_df(self.spark, zip(dates), "order_date date").coalesce(1),
                load_id,
            )
