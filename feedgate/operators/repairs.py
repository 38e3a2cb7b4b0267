"""Prioritize upstream faults greedily, so that each repair recovers the most keys.

A fault is a (source, failed rule) pair. A key is missing if all its rows are invalid, and is recovered once every
fault in any one of its rows is repaired. A naive greedy search would scan the missing keys once per fault. Instead,
each pass takes a complete candidate order and computes every fault's marginal gain at every step. This determines
all steps up to and including the first incorrect one, and the gains are used to refine the remaining order.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from feedgate.functions.columns import hash_prefixed_key
from feedgate.operators.rules import Rule, passes, reason_list
from feedgate.sources.inputs import create_local_df
from feedgate.sources.workspace import materialize


class _StepGains:
    """Marginal gain, in recovered keys, of repairing each fault at each step of a candidate order."""

    def __init__(self, encoded_df: DataFrame, order: Sequence[int]):
        steps = lit(
            [
                step
                for _, step in sorted((fault, step) for step, fault in enumerate(order))
            ]
        )
        # A row is blocked only by its last fault from the step after its second-to-last until the key is recovered.
        deps = transform(
            "rows",
            lambda row: sort_array(
                transform(row, lambda fault: steps[fault]), asc=False
            ),
        )
        last_steps = transform("waits", lambda row_steps: row_steps[0])
        blocked = F.filter("waits", lambda row_steps: row_steps[0] == col("step"))
        start_step = array_min(
            transform(
                blocked, lambda row_steps: coalesce(get(row_steps, 1) + 1, lit(0))
            )
        )
        gains_df = (
            encoded_df.withColumn("waits", deps)
            .select(
                "*",
                array_min(last_steps).alias("until"),
                explode(array_distinct(last_steps)).alias("step"),
            )
            .groupBy("step", start_step.alias("since"), "until")
            .agg(F.sum("keys"))
            .filter(col("since") <= col("until"))
        )
        self._spans = defaultdict(list)
        for step, start, end, n_keys in gains_df.collect():
            self._spans[order[step]].append((start, end, n_keys))
        self._step_of = {fault: step for step, fault in enumerate(order)}

    def at(self, step: int, fault: int) -> int:
        """Return the fault's gain at ``step``: exact if earlier steps match the candidate order, else an estimate."""
        step = min(step, self._step_of[fault])
        return sum(
            n_keys for start, end, n_keys in self._spans[fault] if start <= step <= end
        )

    def greedy_order(self) -> list[int]:
        """Return the greedy order for these gains. It matches the candidate order only if every step was correct."""
        remaining, order = sorted(self._step_of), []
        while remaining:
            order.append(max(remaining, key=lambda fault: self.at(len(order), fault)))
            remaining.remove(order[-1])
        return order


def plan_repairs(
    df: DataFrame, rules: Sequence[Rule], key: str, source: str
) -> DataFrame:
    """Return a repair plan with one ``step`` per fault and counts of keys recovered and still missing after it.

    Ties are broken by the smallest ``source``, which must be a non-null string, then by rule order. Rows with a null
    key are ignored. Only the fault list and the counts per fault and step are collected to the driver.
    """
    missing_df = materialize(_missing_keys(df, rules, key, source))
    rule_names = [rule.name for rule in rules]
    fault_rows = (
        missing_df.select(inline("rows"))
        .select("source", explode("reasons"))
        .distinct()
        .collect()
    )
    faults = sorted(
        map(tuple, fault_rows), key=lambda fault: (fault[0], rule_names.index(fault[1]))
    )
    schema = f"step int, {source} string, rule_name string, recovered_keys bigint, missing_keys bigint"
    if not faults:
        return create_local_df(df.sparkSession, [], schema)

    encoded_df = materialize(_encode_faults(missing_df, faults))
    order = list(range(len(faults)))
    while (
        refined_order := (gains := _StepGains(encoded_df, order)).greedy_order()
    ) != order:
        order = refined_order
    recovered = [gains.at(step, fault) for step, fault in enumerate(order)]
    remaining = [
        sum(recovered) - running_total for running_total in accumulate(recovered)
    ]
    steps = [
        (step + 1, *faults[fault], recovered[step], remaining[step])
        for step, fault in enumerate(order)
    ]
    return create_local_df(df.sparkSession, steps, schema)


def _missing_keys(
    df: DataFrame, rules: Sequence[Rule], key: str, source: str
) -> DataFrame:
    """Count missing keys by their set of distinct row failures, which is all the repair plan needs.

    Each key has at most one entry per source and combination of failed rules, regardless of its row count.
    """
    reasons = reason_list(rules)
    failure = when(
        ~passes(rules), struct(col(source).alias("source"), reasons.alias("reasons"))
    )
    by_key = (
        df.filter(col(key).isNotNull())
        .select(key, failure.alias("failure"))
        .groupBy(*hash_prefixed_key(key))
    )
    key_df = by_key.agg(
        collect_set("failure").alias("rows"),
        (count("failure") == count("*")).alias("is_missing"),
    )
    missing_df = key_df.filter("is_missing")
    return missing_df.groupBy(sort_array("rows").alias("rows")).agg(
        count("*").alias("keys")
    )


def _encode_faults(
    missing_df: DataFrame, faults: Sequence[tuple[str, str]]
) -> DataFrame:
    lookup = array(*[lit(list(fault)) for fault in faults])

    def encode_row(row):
        return transform(
            row["reasons"],
            lambda name: array_position(lookup, array(row["source"], name)) - 1,
        )

    return missing_df.withColumn("rows", transform("rows", encode_row))
