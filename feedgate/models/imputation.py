"""Impute a categorical value from the category frequencies of rows with the same key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count_if,
    get,
    lit,
    zeroifnull,
)

from feedgate.functions.columns import sum_of
from feedgate.operators.joins import salted_lookup_join
from feedgate.sources.workspace import materialize


def predict_category(
    training_df: DataFrame,
    df: DataFrame,
    key: str,
    target: str,
    categories: Sequence[str],
) -> DataFrame:
    """Add the most likely of ``categories`` to ``df`` as ``predicted``, and its probability as ``confidence``.

    Probabilities come from each key's counts in ``training_df``, smoothed with one pseudo-observation that follows the
    global distribution. An unseen or null key therefore gets the most frequent category, and a long, consistent history
    gives higher confidence than a single row. The ``target`` column of ``df`` is never used for prediction.
    """
    count_cols = [f"_seen_{index}" for index in range(len(categories))]
    count_exprs = [
        count_if(col(target) == value).alias(name)
        for value, name in zip(categories, count_cols, strict=True)
    ]
    counts_df = materialize(training_df.groupBy(key).agg(*count_exprs))
    prior_counts = [
        (total or 0) + 1 for total in counts_df.agg(*map(F.sum, count_cols)).first()
    ]
    weights = [
        zeroifnull(name) + total / sum(prior_counts)
        for name, total in zip(count_cols, prior_counts, strict=True)
    ]
    max_weight = array_max(array(*weights))
    return salted_lookup_join(df, counts_df, [key]).select(
        *df.columns,
        get(
            lit(list(categories)), array_position(array(*weights), max_weight) - 1
        ).alias("predicted"),
        (max_weight / sum_of(weights)).alias("confidence"),
    )
