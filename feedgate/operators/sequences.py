"""Skew-tolerant ordered window functions.

A plain window sends a whole group to one task. ``OrderedGroups`` uses one for non-skewed groups, and range-partitions
the few hot keys into consecutive slices. The window runs on each slice, which is then joined to a one-row summary of
the group's other slices. Results are exact regardless of which keys are hot or where the partition boundaries fall.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lead,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from feedgate.operators import skew
from feedgate.operators.joins import join_null_safe
from feedgate.sources.workspace import materialize

_SLICE = "_slice"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``key`` and sorted by ``order`` (ascending, nulls first), which must be unique within a group."""

    key: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    hot: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        proxy_df: DataFrame | None = None,
    ) -> OrderedGroups:
        """Partition ``df`` for windowing. Prune it to the required columns first.

        ``df`` is materialized to count its rows and detect hot keys. To skip that write, pass ``proxy_df``, a
        cheap-to-scan table with similar keys and row count to use instead.
        """
        if proxy_df is None:
            df = proxy_df = materialize(df)
        hot_df = None
        if hot_keys := skew.find_hot_keys(proxy_df, key):
            # There is one summary row per hot key and slice, so at most 2 * ``max_useful_splits`` rows are broadcast.
            n_slices = min(
                skew.max_useful_splits(df), hot_keys.all_rows // skew.HOT_KEY_ROWS + 1
            )
            partitioned_df = df.filter(hot_keys.matches).repartitionByRange(
                n_slices, *key, *order
            )
            # Materialize because range partitioning may choose different boundaries on each evaluation.
            hot_df = materialize(
                partitioned_df.withColumn(_SLICE, spark_partition_id())
            )
            df = df.filter(~hot_keys.matches)
        ordinary_df = skew.repartition_by_key(df, key, proxy_df.count())
        # A non-skewed group is one slice. Using the key hash as its id lets the sort compare numbers, not strings.
        return cls(key, order, ordinary_df.withColumn(_SLICE, xxhash64(*key)), hot_df)

    @property
    def rows(self) -> DataFrame:
        """All rows, including the columns added so far."""
        return self.per_group(lambda df: df)

    def per_group(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``transform``, which must process each group independently. Non-skewed groups are not reshuffled."""
        ordinary_df = transform(self.ordinary.drop(_SLICE))
        return (
            ordinary_df
            if self.hot is None
            else ordinary_df.unionByName(transform(self.hot.drop(_SLICE)))
        )

    def with_neighbours(self, *columns: str) -> OrderedGroups:
        """Add ``previous`` and ``next`` structs with the lag and lead of ``columns``, null at group boundaries."""
        values = struct(*columns)
        slice_window = self._within_slice()
        neighbours = {
            "previous": lag(values).over(slice_window),
            "next": lead(values).over(slice_window),
        }
        if self.hot is None:
            return replace(self, ordinary=self.ordinary.withColumns(neighbours))

        sort_key = struct(*self.order)
        key_window = self._across_slices()
        bounds_df = self._per_slice(
            max_by(values, sort_key).alias("_before"),
            min_by(values, sort_key).alias("_after"),
        )
        summary_df = bounds_df.withColumns(
            {
                "_before": lag("_before").over(key_window),
                "_after": lead("_after").over(key_window),
            }
        )
        adjusted_cols = {
            "previous": coalesce("previous", "_before"),
            "next": coalesce("next", "_after"),
        }
        return self._with(neighbours, summary_df, adjusted_cols)

    def with_running_counts(self, **counts: Column) -> OrderedGroups:
        """Add the inclusive running sum ``<name>`` and the group total ``<name>_total`` for each non-null count."""
        running_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        sums = {
            name: F.sum(count).over(running_window) for name, count in counts.items()
        }
        sums |= {
            f"{name}_total": F.sum(count).over(full_window)
            for name, count in counts.items()
        }
        if self.hot is None:
            return replace(self, ordinary=self.ordinary.withColumns(sums))

        preceding_window = self._across_slices().rowsBetween(
            Window.unboundedPreceding, -1
        )
        summary_df = self._per_slice(
            *[F.sum(count).alias(name) for name, count in counts.items()]
        ).select(
            *self.key,
            _SLICE,
            *[
                F.sum(name).over(preceding_window).alias(f"_{name}_before")
                for name in counts
            ],
            *[
                F.sum(name)
                .over(Window.partitionBy(*self.key))
                .alias(f"_{name}_overall")
                for name in counts
            ],
        )
        adjusted_cols = {
            name: col(name) + zeroifnull(f"_{name}_before") for name in counts
        }
        return self._with(
            sums,
            summary_df,
            adjusted_cols
            | {f"{name}_total": col(f"_{name}_overall") for name in counts},
        )

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(_SLICE, *self.key).orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.key).orderBy(_SLICE)

    def _per_slice(self, *aggregates: Column) -> DataFrame:
        return self.hot.groupBy(_SLICE, *self.key).agg(*aggregates)

    def _with(
        self,
        window_cols: dict[str, Column],
        summary_df: DataFrame,
        adjusted_cols: dict[str, Column],
    ) -> OrderedGroups:
        """Add ``window_cols``. For hot keys, join the per-slice ``summary_df`` and apply ``adjusted_cols``."""
        windowed_df = self.hot.withColumns(window_cols)
        hot_df = join_null_safe(
            windowed_df, broadcast(summary_df), [_SLICE, *self.key], "left"
        ).withColumns(adjusted_cols)
        return replace(
            self,
            ordinary=self.ordinary.withColumns(window_cols),
            hot=hot_df.select(windowed_df.columns),
        )
