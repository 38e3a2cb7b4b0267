"""Mix sources into a curriculum whose weights change during training, using only DataFrame operations.

A schedule table has one row per ``source``, with ``weights`` at evenly spaced points from the start of training
(position 0) to the end (position 1), linearly interpolated in between. The area under a schedule determines the
source's share of all words. The cumulative area gives the number of words scheduled up to a position, and its inverse
assigns each document a position.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_size,
    asc_nulls_last,
    col,
    concat,
    element_at,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from feedgate.functions.columns import named
from feedgate.llm.frames import (
    document_key,
    join_stored,
    deduplicate_by_key,
    store,
    unique_column_name,
)
from feedgate.sources.folders import TemporaryFolder
from feedgate.sources.workspace import scratch_folder

_WORD = r"[^\x20\x09-\x0D]+"


def assign_round_robin_schedules(
    documents: DataFrame, templates: Sequence[Sequence[float]]
) -> DataFrame:
    """Build a schedule table by assigning ``templates`` round-robin to sources in code point order, nulls last."""
    schedule_index = (
        row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    ) % len(templates)
    schedules = array(
        *[lit([float(weight) for weight in weights]) for weights in templates]
    )
    return (
        documents.select("source")
        .distinct()
        .withColumn("weights", schedules[schedule_index])
    )


def plan_mix(
    documents: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``size`` in words, the source's ``source_size`` and ``target``, ``taken`` and ``positions``.

    The plan has one row per input row. ``budget`` times the total word count is allocated to sources by weight. Each
    source is capped at ``max_repeats`` epochs, and the excess is redistributed. A source's documents are sampled
    cyclically, in an order determined by ``seed``, until the total is as close to the target as whole documents allow.
    ``positions`` has one entry for each time a document is sampled.

    A null source is treated like any other. Sources with no schedule or zero weight are not sampled, nor are documents
    with null text or no words. Duplicate rows count as separate documents. Null and negative weights count as 0. If a
    source has several schedules, the lexicographically greatest is used.
    """
    return _build_plan(documents, schedules, budget, max_repeats, seed).drop("key")


def mix(
    documents: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return the rows sampled by ``plan_mix``, including repeats, with all their columns and sorted by position."""
    key = unique_column_name(documents, "key")
    position = unique_column_name(documents, "position")
    plan = _build_plan(documents, schedules, budget, max_repeats, seed)
    occurrences = plan.select(
        col("key").alias(key), explode("positions").alias(position)
    )
    distinct_docs = deduplicate_by_key(
        documents.withColumn(key, _key()), key, plan.select("key")
    )
    return (
        distinct_docs.join(occurrences, key)
        .orderBy(position, key)
        .select(*map(named, documents.columns))
    )


def _key() -> Column:
    return document_key().withField("source", col("source"))


def _build_plan(
    documents: DataFrame,
    schedules: DataFrame,
    budget: float,
    max_repeats: int,
    seed: int,
) -> DataFrame:
    size = col("size")
    source_size = col("source_size")
    target = col("target")
    n_words = zeroifnull(regexp_count("text", lit(_WORD))).cast("long")
    # Wrap the source in a struct to make the join key null-safe.
    doc_sizes = documents.select(
        "doc_id",
        _key().alias("key"),
        struct("source").alias("origin"),
        n_words.alias("size"),
    )
    with scratch_folder(documents.sparkSession) as scratch:
        doc_sizes = store(doc_sizes, scratch)
        sources = doc_sizes.groupBy("origin").agg(F.sum(size).alias("source_size"))
        sources = store(
            _with_targets(
                sources.join(_build_weight_curves(schedules), "origin", "left"),
                budget,
                max_repeats,
            ),
            scratch,
        )
        curve_bytes = zeroifnull(octet_length("origin.source")) + 16 * zeroifnull(
            array_size("weights")
        )
        doc_offsets = join_stored(
            _with_shuffled_offsets(doc_sizes, seed, scratch),
            sources,
            ["origin"],
            payload_bytes=curve_bytes,
        )
        midpoints = array(
            *[
                epoch * source_size + col("before") + size / 2
                for epoch in range(max_repeats)
            ]
        )
        sampled = F.filter(midpoints, lambda midpoint: (size > 0) & (midpoint < target))
        sampled_words = size * F.size(sampled)
        positions = transform(
            sampled, lambda midpoint: _position_at_share(midpoint / target)
        )
        columns = [
            "doc_id",
            "key",
            size,
            source_size,
            target,
            sampled_words.alias("taken"),
            positions.alias("positions"),
        ]
        return store(doc_offsets.select(*columns))


def _build_weight_curves(schedules: DataFrame) -> DataFrame:
    """Return two or more ``weights``, cumulative ``areas`` (unit step width) and the mean ``weight`` per ``origin``."""
    clipped = transform(
        F.max("weights"), lambda weight: greatest(weight.cast("double"), lit(0.0))
    )
    weights = col("weights")
    n_steps = F.size("weights") - 1
    curves = (
        schedules.groupBy(struct("source").alias("origin"))
        .agg(clipped.alias("weights"))
        .filter(n_steps >= 0)
    )
    curves = curves.withColumn(
        "weights", when(n_steps == 0, concat(weights, weights)).otherwise(weights)
    )
    areas = aggregate(
        sequence(lit(1), n_steps),
        array(lit(0.0)),
        lambda acc, step: array_append(
            acc, acc[step - 1] + (weights[step - 1] + weights[step]) / 2
        ),
    )
    return curves.withColumn("areas", areas).withColumn(
        "weight", element_at("areas", -1) / n_steps
    )


def _with_targets(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Allocate the budget by weight, subject to each source's cap. The global windows see only one row per source.

    Sources are sorted by how soon they reach their caps. Each row assumes that all preceding sources are capped and
    computes the remaining words per unit of weight. The actual rate is the maximum of these.
    """
    weight = zeroifnull("weight")
    cap = col("source_size") * max_repeats
    cap_window = Window.orderBy(try_divide(cap, weight).asc_nulls_last(), "origin")
    global_window = Window.partitionBy()
    capped_words = zeroifnull(
        F.sum(cap).over(cap_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    remaining_weight = F.sum(weight).over(
        cap_window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    rate = try_divide(
        F.sum("source_size").over(global_window) * float(budget) - capped_words,
        remaining_weight,
    )
    target = least(
        cap.cast("double"), weight * zeroifnull(F.max("rate").over(global_window))
    )
    return sources.withColumn("rate", rate).withColumn("target", target)


def _with_shuffled_offsets(
    doc_sizes: DataFrame, seed: int, scratch: TemporaryFolder
) -> DataFrame:
    """Add ``before``, the number of words preceding each document in its source's shuffled order.

    The n documents are split into about sqrt(n) slices. Prefix sums are computed within each slice and across slice
    totals, so both windows stay small even if all documents come from one source.
    """
    slice_bits = max(1, math.isqrt(doc_sizes.count()).bit_length())
    hashed = doc_sizes.withColumn("lot", xxhash64(lit(seed), "key"))
    sliced = hashed.withColumn("slice", shiftright("lot", 64 - slice_bits))
    source_window = (
        Window.partitionBy("origin")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_window = (
        Window.partitionBy("origin", "slice")
        .orderBy("lot", "key")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = sliced.groupBy("origin", "slice").agg(F.sum("size").alias("size"))
    slice_offsets = store(
        totals.select(
            "origin", "slice", F.sum("size").over(source_window).alias("start")
        ),
        scratch,
    )
    joined = join_stored(
        sliced,
        slice_offsets,
        ["origin", "slice"],
        payload_bytes=octet_length("origin.source"),
    )
    return joined.withColumn(
        "before", zeroifnull("start") + zeroifnull(F.sum("size").over(slice_window))
    )


def _position_at_share(share: Column) -> Column:
    """Return the position by which ``share`` of a source's words is scheduled (inverse CDF), for 0 < share < 1."""
    weights, areas = col("weights"), col("areas")
    target_area = share * element_at(areas, -1)
    step = F.size(F.filter(areas, lambda area: area < target_area)) - 1
    remainder = target_area - areas[step]
    height = weights[step]
    slope = weights[step + 1] - weights[step]
    # Solve height * x + slope * x^2 / 2 = remainder, in a form that also holds when the slope is zero.
    step_fraction = (
        2
        * remainder
        / (height + sqrt(greatest(height * height + 2 * slope * remainder, lit(0.0))))
    )
    return (step + step_fraction) / (F.size(weights) - 1)
