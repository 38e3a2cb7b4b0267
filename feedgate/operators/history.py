"""Track state changes per key. A key may have any number of rows; see ``OrderedGroups`` for ``keys_like``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, datediff, when

from feedgate.operators.sequences import OrderedGroups


def build_state_history(
    df: DataFrame,
    key: Sequence[str],
    state: str,
    order: Sequence[str],
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Build an SCD Type 2 table with one numbered ``version`` per run of consecutive rows in the same state.

    ``order`` must start with the effective date and end with a unique row id. Each version is valid from its first
    row's date until the next version starts, and the last version is marked as current.
    """
    date_col, id_col = order[0], order[-1]
    starts_version = col("previous").isNull() | ~col(state).eqNullSafe(
        col("previous")[state]
    )
    is_current = F.max(col("next").isNull())

    def aggregate_versions(versioned_df: DataFrame) -> DataFrame:
        return versioned_df.groupBy(*key, "version", state).agg(
            count("*").alias("n_rows"),
            F.max(when(starts_version, col(id_col))).alias(f"first_{id_col}"),
            F.max(when(starts_version, col(date_col))).alias("valid_from"),
            when(~is_current, F.max(col("next")[date_col])).alias("valid_to"),
            is_current.alias("is_current"),
        )

    groups = _with_neighbours(df, key, state, order, keys_like).with_running_counts(
        version=starts_version.cast("int")
    )
    return groups.per_group(aggregate_versions).withColumn(
        "version", col("version").cast("int")
    )


def state_transitions(
    df: DataFrame,
    key: Sequence[str],
    state: str,
    order: Sequence[str],
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Return the count, distinct key count and mean days since the previous row for each state transition."""
    date_col, previous = order[0], col("previous")
    transitions_df = _with_neighbours(df, key, state, order, keys_like).rows.filter(
        previous[state] != col(state)
    )
    return transitions_df.groupBy(
        previous[state].alias(f"from_{state}"), col(state).alias(f"to_{state}")
    ).agg(
        count("*").alias("transitions"),
        count_distinct(*key).alias("n_keys"),
        avg(datediff(date_col, previous[date_col])).alias("mean_days"),
    )


def _with_neighbours(
    df: DataFrame,
    key: Sequence[str],
    state: str,
    order: Sequence[str],
    keys_like: DataFrame | None,
) -> OrderedGroups:
    return OrderedGroups.of(
        df.select(*key, state, *order), key, order, keys_like
    ).with_neighbours(state, order[0])
