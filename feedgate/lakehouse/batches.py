"""Lakehouse layers partitioned by batch, so that each batch can be read, overwritten or resumed independently."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from feedgate import orders
from feedgate.functions.money import revenue_sum
from feedgate.lakehouse.layout import PIECE, BatchLayout
from feedgate.operators.dedupe import keep_latest
from feedgate.operators.skew import find_hot_keys
from feedgate.sources.inputs import create_local_df
from feedgate.sources.tables import StoredTable, distribute_small_partitions
from feedgate.sources.workspace import run_concurrently

LAYERS = ("bronze", "quarantine", "silver", "gold")
_LEDGER_SCHEMA = "batch_id bigint, stage string, run int, entry int"


class BatchLayers:
    """Bronze, quarantine, silver and gold tables under one root, each partitioned by ``batch_id``.

    Orders are deduplicated within their batch. A load makes one write per layer, regardless of the number of batches.

    The four writes are not one transaction, so a ledger tracks each batch: ``landed`` once bronze and quarantine are
    written, ``complete`` once silver and gold are too, and ``reopened`` as soon as an overwrite begins.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.tables = {
            layer: StoredTable(spark, f"{root}/{layer}", "batch_id") for layer in LAYERS
        }
        self._ledger = StoredTable(spark, f"{root}/ledger", "entry")

    def load(
        self, feed_df: DataFrame, run: int = 1, finish: Sequence[int] | None = None
    ) -> None:
        """Overwrite the partitions of the batches in ``feed_df``, leaving other batches unchanged.

        If ``finish`` is given, batches not in it are written only to bronze and quarantine, for ``resume`` to complete.
        """
        layout = BatchLayout.of(feed_df)
        if self._ledger.exists():
            self._record(layout.ids, "reopened", run)
        self._write(
            feed_df,
            layout,
            run,
            to_land=layout.ids,
            to_finish=layout.ids if finish is None else finish,
        )

    def resume(self, feed_df: DataFrame, run: int) -> list[int]:
        """Resume the incomplete batches in ``feed_df`` from their ledger stage, and return their ids."""
        layout = BatchLayout.of(feed_df)
        stage_by_batch = dict(self.progress().select("batch_id", "stage").collect())
        incomplete_ids = [
            batch_id
            for batch_id in layout.ids
            if stage_by_batch.get(batch_id) != "complete"
        ]
        if incomplete_ids:
            not_landed_ids = [
                batch_id
                for batch_id in incomplete_ids
                if stage_by_batch.get(batch_id) != "landed"
            ]
            self._write(
                feed_df, layout, run, to_land=not_landed_ids, to_finish=incomplete_ids
            )
        return incomplete_ids

    def progress(self) -> DataFrame:
        """Return each batch's current ``stage`` and the ``run`` that reached it."""
        ledger_df = (
            self._ledger.read()
            if self._ledger.exists()
            else create_local_df(self.spark, [], _LEDGER_SCHEMA)
        )
        return keep_latest(ledger_df, ["batch_id"], ["entry"]).drop("entry")

    def summary(self) -> DataFrame:
        """Return each batch's row count per layer and its gold revenue."""
        layer_dfs = run_concurrently(
            self.spark, *[self.tables[layer].read for layer in LAYERS]
        )
        count_dfs = []
        for layer, df in zip(LAYERS, layer_dfs, strict=True):
            revenue_aggs = (
                [revenue_sum(col("revenue")).alias("gold_revenue")]
                if layer == "gold"
                else []
            )
            count_dfs.append(
                df.groupBy("batch_id").agg(
                    count("*").alias(f"{layer}_rows"), *revenue_aggs
                )
            )
        union_df = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            count_dfs,
        )
        summary_df = union_df.groupBy("batch_id").agg(
            *[F.max(name).alias(name) for name in union_df.columns[1:]]
        )
        return summary_df.fillna(0, [f"{layer}_rows" for layer in LAYERS])

    def _write(
        self,
        feed_df: DataFrame,
        layout: BatchLayout,
        run: int,
        to_land: Sequence[int],
        to_finish: Sequence[int],
    ) -> None:
        def filter_batches(batch_ids: Sequence[int]) -> DataFrame:
            return (
                feed_df
                if set(batch_ids) == set(layout.ids)
                else feed_df.filter(col("batch_id").isin(*batch_ids))
            )

        run_concurrently(
            self.spark,
            lambda: self._land(filter_batches(to_land), to_land, layout, run),
            lambda: self._refine(filter_batches(to_finish), to_finish, layout),
        )
        self._record(to_finish, "complete", run)

    def _land(
        self,
        feed_df: DataFrame,
        batch_ids: Sequence[int],
        layout: BatchLayout,
        run: int,
    ) -> None:
        bronze = self.tables["bronze"]
        quarantine = self.tables["quarantine"]
        if not batch_ids and bronze.exists():
            return
        if layout.lies_well or layout.is_small:
            run_concurrently(
                self.spark,
                lambda: bronze.replace_partitions(
                    layout.gather_if_needed(feed_df), batch_ids
                ),
                lambda: quarantine.replace_partitions(
                    layout.gather_if_needed(orders.quarantined(feed_df)), batch_ids
                ),
            )
        else:
            # The bronze write clusters rows by batch, so deriving quarantine from bronze avoids a second shuffle.
            bronze.replace_partitions(layout.gather(feed_df), batch_ids)
            quarantine.replace_partitions(
                orders.quarantined(bronze.read(batch_ids)), batch_ids
            )
        self._record(batch_ids, "landed", run)

    def _refine(
        self, feed_df: DataFrame, batch_ids: Sequence[int], layout: BatchLayout
    ) -> None:
        if layout.is_small:
            # Each batch fits in one task, so deduplication and the write share a single shuffle.
            silver_df = orders.silver(layout.gather(feed_df), within=["batch_id"])
        else:
            silver_df = _build_partitioned_silver(feed_df, layout)
        self.tables["silver"].replace_partitions(silver_df, batch_ids)
        gold_df = orders.gold(
            self.tables["silver"].read(batch_ids), within=["batch_id"]
        )
        self.tables["gold"].replace_partitions(
            distribute_small_partitions(gold_df, "batch_id"), batch_ids
        )

    def _record(self, batch_ids: Sequence[int], stage: str, run: int) -> None:
        entry_id = len(self._ledger.partitions()) + 1
        entry_df = create_local_df(
            self.spark,
            [(batch_id, stage, run, entry_id) for batch_id in batch_ids],
            _LEDGER_SCHEMA,
        )
        self._ledger.append_once(entry_df.coalesce(1), entry_id)


def _build_partitioned_silver(feed_df: DataFrame, layout: BatchLayout) -> DataFrame:
    """Build silver for batches of any size, using the same shuffle to deduplicate and to partition for the write."""
    key_cols = ["batch_id", *orders.KEY]
    valid_df = orders.get_valid_rows(feed_df)
    if hot_keys := find_hot_keys(orders.normalized(feed_df), key_cols):
        valid_df = valid_df.filter(~hot_keys.matches).unionByName(
            keep_latest(
                valid_df.filter(hot_keys.matches), key_cols, orders.ARRIVAL_ORDER
            )
        )
    return keep_latest(
        layout.gather_by_key(valid_df, orders.KEY),
        [*key_cols, PIECE],
        orders.ARRIVAL_ORDER,
    ).drop(PIECE)
