"""Train a classifier on manual audits to detect rows that pass every rule but are still incorrect.

The model is a logistic regression over binary features derived from a row's signals. Its optimum is unique, so it does
not depend on the order or partitioning of the audits. It is stored as a human-readable table with one weight per
feature.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, exp, expr

from feedgate.sources.inputs import create_local_df
from feedgate.sources.workspace import materialize

# Each signal yields a null indicator and one "greater than" feature per threshold.
_THRESHOLDS = {
    "lag": (-0.5, 2, 5, 7, 10),
    "price": (-3, 2, 6, 7, 8, 8.5, 9, 10),
    "units": (1.5, 2.5, 3, 4, 5, 6),
    "amount_gap": (-2, -1, -0.5, -0.05, 0.05, 0.5, 2),
    "price_excess": (0.05, 1, 3),
    "units_excess": (0.05, 1, 3),
    "order_agreement": (0.4, 0.6, 0.9),
    "customer_agreement": (0.1, 0.15, 0.25, 0.5),
}
_SENDER_SLOTS = 32
# Pseudo-observations per feature, half of them labeled wrong. They shrink the feature's weight towards zero, which
# keeps the fit finite with single-class audits or none (a log-F prior; Greenland and Mansournia, 2015).
_PRIOR_AUDITS = 2.0

FEATURE_PREDICATES = (
    "true",
    *[
        f"{signal} > {threshold}"
        for signal, thresholds in _THRESHOLDS.items()
        for threshold in thresholds
    ],
    *[f"{signal} IS NULL" for signal in _THRESHOLDS],
    "odd_order_id = 1",
    "odd_customer_id = 1",
    *[
        f"pmod(hash(sender), {_SENDER_SLOTS}) = {bucket}"
        for bucket in range(_SENDER_SLOTS)
    ],
)


def train(labeled_df: DataFrame) -> DataFrame:
    """Fit on signals with a non-null ``is_wrong`` and return the log-odds ``weight`` of each feature (``question``).

    Rows with identical features are aggregated first, so each iteration runs over far fewer rows than were audited.
    """
    spark = labeled_df.sparkSession
    features = array(
        *[expr(f"({feature}) IS TRUE") for feature in FEATURE_PREDICATES]
    ).alias("answers")
    grouped = labeled_df.select(features, col("is_wrong").cast("double")).groupBy(
        "answers"
    )
    examples = grouped.agg(
        avg("is_wrong").alias("label"), count("*").cast("double").alias("audits")
    )
    prior = [
        ([feature == other for other in FEATURE_PREDICATES], 0.5, _PRIOR_AUDITS)
        for feature in FEATURE_PREDICATES
    ]
    examples = materialize(
        examples.union(create_local_df(spark, prior, examples.schema).coalesce(1))
    )
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="audits", fitIntercept=False, tol=1e-3
    )
    model = regression.fit(
        examples.withColumn(
            "features", array_to_vector(col("answers").cast("array<double>"))
        )
    )
    weights = zip(
        FEATURE_PREDICATES, model.coefficients.toArray().tolist(), strict=True
    )
    return create_local_df(spark, weights, "question string, weight double").coalesce(1)


def score(signals: DataFrame, model: DataFrame) -> DataFrame:
    """Return ``row_id`` and ``p_wrong``, the probability that the row is wrong, using the weights from ``train``."""
    weights = dict(model.select("question", "weight").take(len(FEATURE_PREDICATES) + 1))
    if weights.keys() != set(FEATURE_PREDICATES):
        raise ValueError("The model was trained on other questions; train it again.")
    log_odds = expr(
        " + ".join(
            f"if({feature}, double('{weights[feature]}'), 0D)"
            for feature in FEATURE_PREDICATES
        )
    )
    return signals.select("row_id", (1 / (1 + exp(-log_odds))).alias("p_wrong"))
