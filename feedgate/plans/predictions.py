"""Train models on feed history to score newer rows and forecast daily volume."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, trim, when

from feedgate import orders
from feedgate.functions.text import shape
from feedgate.models import wrong_rows
from feedgate.models.causes import IncidentSearch, explain_failures
from feedgate.models.imputation import predict_category
from feedgate.models.signals import add_context_signals, extract_row_signals
from feedgate.models.unusual_rows import score_anomalies
from feedgate.models.volume import forecast_volume
from feedgate.operators.quantiles import flag_top_share
from feedgate.plans import feeds
from feedgate.sources.folders import TemporaryFolder
from feedgate.sources.tables import store
from feedgate.sources.workspace import materialize, output_folder, scratch_folder


def predict_wrong_rows(
    spark: SparkSession, data_dir: str, root: str | None = None, cut: str = "2025-03-17"
) -> DataFrame:
    """Train and save a model on audited rows before ``cut``, then predict each later valid row's error probability."""
    signals_df = _materialize_signals(spark, data_dir)
    train_df, scoring_df = feeds.split_at_time(signals_df, cut)
    weights_df = wrong_rows.train(
        add_context_signals(
            train_df.join(feeds.audits(spark, data_dir), "row_id"), signals_df
        )
    )
    return wrong_rows.score(
        add_context_signals(scoring_df, signals_df),
        store(weights_df, f"{output_folder(spark, root)}/wrong_row_model"),
    )


def score_unusual_rows(
    spark: SparkSession, data_dir: str, share: Fraction = Fraction(2, 100)
) -> DataFrame:
    """Compute an unsupervised anomaly score for each valid row and flag the top ``share`` for review."""
    with scratch_folder(spark) as scratch:
        signals_df = _materialize_signals(spark, data_dir, scratch)
        return flag_top_share(
            score_anomalies(add_context_signals(signals_df, signals_df), scratch),
            "score",
            "row_id",
            share,
        )


def forecast_feed_volume(
    spark: SparkSession,
    data_dir: str,
    trained_until: date = date(2025, 3, 23),
    horizon_days: int = 14,
) -> DataFrame:
    """Forecast daily row counts per sender, with bounds for volume checks and actual counts for comparison."""
    return forecast_volume(
        feeds.read_with_arrival_day(spark, data_dir),
        "sender",
        "arrival_day",
        trained_until,
        horizon_days,
    )


def impute_currency(
    spark: SparkSession, data_dir: str, cut: str = "2025-03-17"
) -> DataFrame:
    """Predict the currency of each row received on or after ``cut`` from the customer's earlier rows."""
    train_df, scoring_df = feeds.split_at_time(
        orders.normalized(feeds.landed(spark, data_dir)), cut
    )
    stated_currency = when(
        col("currency").isin(*orders.CURRENCIES), col("currency")
    ).alias("stated_currency")
    input_df = scoring_df.select("row_id", "customer_id", stated_currency)
    predictions_df = predict_category(
        train_df, input_df, "customer_id", "currency", orders.CURRENCIES
    )
    return predictions_df.withColumnRenamed("predicted", "predicted_currency").drop(
        "customer_id"
    )


def explain_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a few interpretable conditions on sender, arrival time and raw values that explain most quarantined rows."""
    raw = col("raw")
    features = {
        "sender": col("sender"),
        "sender and day": concat_ws(" on ", "sender", "arrival_day"),
        "quantity": trim(raw["quantity"]),
        **{name: col(name) for name in orders.CODE_COLUMNS},
        **{f"raw {name}": raw[name] for name in orders.CODE_COLUMNS},
        **{
            name: when(col(name) == "", "").when(col(name).isNotNull(), "given")
            for name in orders.ID_COLUMNS
        },
        **{
            f"format of {name}": shape(trim(raw[name]))
            for name in ["unit_price", "amount"]
        },
    }
    checked_df = orders.checked(
        orders.with_raw(feeds.read_with_arrival_day(spark, data_dir))
    )
    incident_search = IncidentSearch(source="sender", time="received_at")
    return explain_failures(
        checked_df,
        ~col("is_valid"),
        features,
        locate_by="sender and day",
        incidents=incident_search,
    )


def _materialize_signals(
    spark: SparkSession, data_dir: str, scratch: TemporaryFolder | None = None
) -> DataFrame:
    return materialize(
        extract_row_signals(orders.get_valid_rows(feeds.landed(spark, data_dir))),
        scratch,
    )
