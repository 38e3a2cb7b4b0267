"""Resolve chains of pointers between rows to their terminal row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from feedgate.operators import joins, skew
from feedgate.sources.workspace import materialize


def resolve_chains(df: DataFrame, key: str, pointer_col: str) -> DataFrame:
    """Follow ``pointer_col`` from each row to the end of its chain. ``key`` must be unique.

    ``outcome`` is live (no pointer), merged (ends at a live row), dangling (references a row that does not exist) or
    loop. ``survivor_id`` and ``hops`` are populated for the first two.

    Uses pointer jumping: each iteration advances unresolved rows to their target's target, so a chain of n hops takes
    about log2(n) iterations. Each iteration resolves at least one row of every unresolved acyclic chain, so once an
    iteration makes no progress, all remaining rows lead to a cycle. Live rows, usually the majority, skip the loop.
    """
    unresolved = col("outcome").isNull()
    active = materialize(_first_hop(df, key, pointer_col))
    resolved, prev_remaining = active.limit(0), None
    while (remaining := active.filter(unresolved).count()) not in (0, prev_remaining):
        advanced = _jump_pointers(
            active.filter(unresolved),
            resolved.union(active),
            may_be_hot=remaining >= skew.HOT_KEY_ROWS,
        )
        resolved = resolved.union(active.filter(~unresolved))
        active = materialize(advanced)
        prev_remaining = remaining

    is_merged = col("outcome") == "merged"
    outcomes = resolved.union(active).select(
        col("node").alias(key),
        coalesce("outcome", lit("loop")).alias("outcome"),
        when(is_merged, col("target")).alias("survivor_id"),
        when(is_merged, col("hops")).cast("int").alias("hops"),
    )
    return outcomes.union(
        df.filter(col(pointer_col).isNull()).select(key, lit("live"), key, lit(0))
    )


def _first_hop(df: DataFrame, key: str, pointer_col: str) -> DataFrame:
    edges = df.select(col(key).alias("node"), col(pointer_col).alias("target")).dropna()
    targets = df.select(
        col(key).alias("target"), col(pointer_col).isNull().alias("is_live")
    )
    outcome = when(col("is_live").isNull(), "dangling").when(col("is_live"), "merged")
    joined = joins.salted_lookup_join(edges, targets, ["target"])
    return joined.select(
        "node", "target", lit(1).cast("bigint").alias("hops"), outcome.alias("outcome")
    )


def _jump_pointers(edges: DataFrame, states: DataFrame, may_be_hot: bool) -> DataFrame:
    targets = states.select(
        col("node").alias("target"), struct("target", "hops", "outcome").alias("ahead")
    )
    joined = (
        joins.salted_lookup_join(edges, targets, ["target"])
        if may_be_hot
        else edges.join(targets, "target")
    )
    return joined.select(
        "node",
        "ahead.target",
        (col("hops") + col("ahead.hops")).alias("hops"),
        "ahead.outcome",
    )
