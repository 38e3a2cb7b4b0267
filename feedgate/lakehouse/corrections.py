"""A quarantine that supports correcting, revalidating and releasing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from feedgate import orders
from feedgate.operators.changes import apply_fixes
from feedgate.operators.quarantine import REASONS_COLUMN, VALID, annotate
from feedgate.sources.tables import StoredTable
from feedgate.sources.workspace import run_concurrently


class ReplayableQuarantine:
    """The ``clean``, ``quarantine`` and ``last_replay`` tables under one root. ``clean`` is partitioned by ``release``.

    Quarantined rows keep their original strings in the ``raw`` struct, because corrections are strings and the whole
    row must be cast again after one is applied. For example, fixing a quantity changes the amount derived from it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.clean = StoredTable(spark, f"{root}/clean", "release")
        self.quarantine = StoredTable(spark, f"{root}/quarantine")
        self.last_replay = StoredTable(spark, f"{root}/last_replay")

    def load(self, feed_df: DataFrame) -> None:
        """Overwrite ``clean`` and ``quarantine`` from a feed of landed rows."""
        run_concurrently(
            self.spark,
            lambda: self.clean.replace(
                orders.get_valid_rows(feed_df).withColumn("release", lit(0))
            ),
            lambda: self.quarantine.replace(
                orders.quarantined(orders.with_raw(feed_df))
            ),
        )

    def replay(self, fixes_df: DataFrame) -> DataFrame:
        """Apply fixes to quarantined rows, move those now valid to ``clean``, and return each row's outcome.

        ``outcome`` is untouched, released or held. Rows are appended to ``clean`` before being removed from quarantine,
        and rows already in the latest release are skipped, so an interrupted replay neither duplicates nor loses rows.
        """
        quarantined_df = self.quarantine.read()
        last_release = max(map(int, self.clean.partitions()), default=0)
        if last_release:
            quarantined_df = quarantined_df.join(
                self.clean.read([last_release]), "row_id", "left_anti"
            ).select(quarantined_df.columns)
        fixed_df = apply_fixes(self._as_sent(quarantined_df), fixes_df, orders.FIELDS)
        revalidated_df = annotate(
            orders.cast_fields(orders.with_raw(fixed_df)), orders.standard_rules()
        )
        outcome = (
            when(col("fixed_fields") == 0, "untouched")
            .when(col(VALID), "released")
            .otherwise("held")
        )
        self.last_replay.replace(revalidated_df.withColumn("outcome", outcome))
        outcomes_df = self.last_replay.read()
        is_released = col("outcome") == "released"
        released_df = outcomes_df.filter(is_released).select(
            quarantined_df.drop("raw", REASONS_COLUMN, VALID).columns
        )
        self.clean.append_once(released_df, last_release + 1)
        self.quarantine.replace(
            outcomes_df.filter(~is_released).select(quarantined_df.columns)
        )
        return outcomes_df

    @staticmethod
    def _as_sent(quarantined_df: DataFrame) -> DataFrame:
        metadata_cols = quarantined_df.drop(
            *orders.FIELDS, "raw", REASONS_COLUMN, VALID
        ).columns
        return quarantined_df.select(
            *metadata_cols, "raw.*", col(REASONS_COLUMN).alias("reasons_before")
        )
