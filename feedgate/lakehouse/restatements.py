"""Restate silver and gold after a rule change or batch rollback, using only the stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedgate import orders
from feedgate.lakehouse.full_load import load_to_gold, write_validated_split
from feedgate.operators.dedupe import keep_latest
from feedgate.operators.joins import salted_lookup_join
from feedgate.operators.quarantine import REASONS_COLUMN, VALID, annotate, failing
from feedgate.operators.rules import Rule
from feedgate.operators.skew import split_off_hot_keys
from feedgate.sources.tables import StoredTable
from feedgate.sources.workspace import materialize, run_concurrently


class _RestatableTables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.quarantine, self.silver, self.gold = map(
            self._table, ["quarantine", "silver", "gold"]
        )

    def _table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.root}/{name}")

    def _restate(self, affected_df: DataFrame, valid_df: DataFrame) -> None:
        """Replace each order in ``affected_df`` with its latest version in ``valid_df``, or delete it if it has none."""
        keys_df = affected_df.select(*orders.KEY).distinct()
        latest_df = keep_latest(
            salted_lookup_join(valid_df, keys_df, orders.KEY, "left_semi"),
            orders.KEY,
            orders.ARRIVAL_ORDER,
        )
        silver_df = self.silver.read()
        unaffected_df = silver_df.join(keys_df, list(orders.KEY), "left_anti")
        self.silver.replace(
            unaffected_df.unionByName(latest_df).select(silver_df.columns)
        )
        self.gold.replace(orders.gold(self.silver.read()))


class RevalidatableOrderTables(_RestatableTables):
    """The ``clean``, ``quarantine``, ``silver`` and ``gold`` tables, with support for revalidation under new rules.

    Rows whose validity changes are staged in ``moving`` until all four tables are updated, so an interrupted run
    neither loses nor duplicates rows.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.clean, self._moving = self._table("clean"), self._table("moving")

    def load(self, feed: DataFrame) -> None:
        """Load all four tables from the raw feed using the standard rules."""
        self._finish_moves()
        # Pre-shuffle deduplication sorts a task's entire input, so it is only worthwhile for hot keys.
        regular_df, hot_df = split_off_hot_keys(
            write_validated_split(feed, self.root).clean, orders.KEY
        )
        latest_df = keep_latest(regular_df, orders.KEY, orders.ARRIVAL_ORDER)
        if hot_df is not None:
            latest_df = latest_df.unionByName(
                keep_latest(hot_df, orders.KEY, orders.ARRIVAL_ORDER)
            )
        self.silver.replace(latest_df)
        self.gold.replace(orders.gold(self.silver.read()))

    def regate(self, rules: Sequence[Rule]) -> DataFrame:
        """Update the tables to match a full load under ``rules``, and return the rows whose validity changed."""
        self._finish_moves()
        revalidated_df = annotate(self.quarantine.read(), rules)
        moved_df = materialize(
            revalidated_df.filter(VALID).unionByName(failing(self.clean.read(), rules))
        )
        self._moving.replace(moved_df)
        self.quarantine.replace(revalidated_df.filter(~col(VALID)))
        self._finish_moves()
        return moved_df

    def _finish_moves(self) -> None:
        if not self._moving.exists() or (pending_df := self._moving.read()).isEmpty():
            return

        def apply_moves(table: StoredTable, incoming_df: DataFrame) -> None:
            table.replace(
                incoming_df.unionByName(
                    table.read().join(pending_df, "row_id", "left_anti")
                )
            )

        run_concurrently(
            self.spark,
            lambda: apply_moves(
                self.clean, pending_df.filter(VALID).drop(REASONS_COLUMN, VALID)
            ),
            lambda: apply_moves(self.quarantine, pending_df.filter(~col(VALID))),
        )
        self._restate(pending_df, self.clean.read())
        self._moving.replace(pending_df.limit(0))


class ReversibleOrderTables(_RestatableTables):
    """The ``bronze``, ``quarantine``, ``silver`` and ``gold`` tables, with support for batch rollback.

    Rolled-back batches are recorded in ``rolled_back``. Their rows stay in bronze and quarantine for auditing.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.bronze, self.rolled_back = self._table("bronze"), self._table(
            "rolled_back"
        )

    def load(self, feed: DataFrame) -> None:
        """Load all four tables from the raw feed and clear any previous rollbacks."""
        run_concurrently(
            self.spark,
            lambda: self.bronze.replace(feed),
            lambda: load_to_gold(feed, self.root),
            lambda: self.rolled_back.replace(feed.select("batch_id").limit(0)),
        )

    def untrustworthy(self, max_ratio: Fraction) -> DataFrame:
        """Return the ``batch_id`` of each batch whose fraction of quarantined rows exceeds ``max_ratio``."""
        total_counts_df, quarantine_counts_df = (
            table.read().groupBy("batch_id").count()
            for table in (self.bronze, self.quarantine)
        )
        exceeds_threshold = (
            quarantine_counts_df["count"] * max_ratio.denominator
            > total_counts_df["count"] * max_ratio.numerator
        )
        return (
            total_counts_df.join(quarantine_counts_df, "batch_id")
            .filter(exceeds_threshold)
            .select("batch_id")
        )

    def roll_back(self, batches_df: DataFrame) -> DataFrame:
        """Roll back the given batches and return the silver rows that came from them. The rollback is idempotent."""
        self.rolled_back.replace(
            self.rolled_back.read()
            .unionByName(batches_df.select("batch_id"))
            .distinct()
        )
        batches_df = self.rolled_back.read()
        removed_df = materialize(
            self.silver.read().join(batches_df, "batch_id", "left_semi")
        )
        self._restate(
            removed_df,
            orders.get_valid_rows(
                self.bronze.read().join(batches_df, "batch_id", "left_anti")
            ),
        )
        return removed_df
