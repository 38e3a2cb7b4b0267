"""Sync an orders table with a source that only exports full snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from feedgate import orders
from feedgate.operators.changes import classify_snapshot_changes
from feedgate.sources.tables import StoredTable, store
from feedgate.sources.workspace import run_concurrently


def sync_export(export_df: DataFrame, root: str) -> DataFrame:
    """Merge a raw export into the ``orders`` table, and return every order with the ``action`` applied to it.

    Invalid rows are written to ``quarantine``, and quarantined orders are not deleted. The actions are written to
    ``changes`` for downstream jobs, except on the initial load, which only populates the table.
    """
    spark = export_df.sparkSession
    raw_df = orders.select_fields(export_df)
    table = StoredTable(spark, f"{root}/orders")
    snapshot_df = orders.silver(raw_df, orders.CONTENT_ORDER)
    quarantine = StoredTable(spark, f"{root}/quarantine")
    if not table.exists():
        run_concurrently(
            spark,
            lambda: table.replace(snapshot_df),
            lambda: quarantine.replace(orders.quarantined(raw_df)),
        )
        return table.read().withColumn("action", lit("insert"))

    quarantine.replace(orders.quarantined(raw_df))
    changes_df = store(
        classify_snapshot_changes(
            table.read(), snapshot_df, quarantine.read(), "order_id"
        ),
        f"{root}/changes",
    )
    if not changes_df.filter(
        col("action").isin("insert", "update", "delete")
    ).isEmpty():
        table.replace(changes_df.filter(col("action") != "delete").drop("action"))
    return changes_df
