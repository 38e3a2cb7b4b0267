"""Compute unsupervised signals for valid rows, from each row's values and from order and customer aggregates.

Magnitudes are log2-scaled, and a signal that cannot be computed is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    datediff,
    get,
    lit,
    log2,
    octet_length,
    signum,
    substring,
    xxhash64,
)

from feedgate import orders
from feedgate.functions.dates import to_calendar_date
from feedgate.functions.money import finite_or_null
from feedgate.operators.joins import salted_lookup_join

_MAX_ID_BYTES = 40


def extract_row_signals(valid_df: DataFrame) -> DataFrame:
    """Return one narrow row of signals per valid landed row.

    Ids and currencies are encoded as integers for faster grouping and joins.

    * ``odd_order_id``, ``odd_customer_id``: 1 if the id looks like a placeholder or an error message, otherwise 0.
    * ``lag``: the delay between order date and arrival; negative for future-dated orders.
    * ``price``, ``units``: the unit price and the quantity.
    * ``amount_gap``: the amount relative to quantity times unit price.
    """
    lag_days = datediff(to_calendar_date("received_at"), "order_date")
    expected_amount = col("quantity") * col("unit_price")
    return valid_df.select(
        "row_id",
        "sender",
        "received_at",
        *[xxhash64(name).alias(name) for name in orders.ID_COLUMNS],
        *[
            _is_malformed_id(col(name)).cast("int").alias(f"odd_{name}")
            for name in orders.ID_COLUMNS
        ],
        (array_position(lit(list(orders.CURRENCIES)), col("currency")) - 1)
        .cast("int")
        .alias("currency"),
        (signum(lag_days) * log2(F.abs(lag_days) + 1)).alias("lag"),
        _log_amount(col("unit_price")).alias("price"),
        log2("quantity").alias("units"),
        (_log_amount(col("amount")) - _log_amount(expected_amount)).alias("amount_gap"),
    )


def add_context_signals(df: DataFrame, population_df: DataFrame) -> DataFrame:
    """Add signals that compare each row of ``df`` with order and customer aggregates from ``population_df``.

    ``population_df`` is the full output of ``extract_row_signals``, of which ``df`` is a subset. The full output is
    read several times and should be materialized.

    * ``price_excess``, ``units_excess``: price and quantity relative to the minimum within the same order.
    * ``order_agreement``, ``customer_agreement``: the share of the order's and the customer's rows in this currency.
    """
    currency_shares = array(
        *[
            count_if(col("currency") == i) / count("*")
            for i in range(len(orders.CURRENCIES))
        ]
    )
    customer_stats = population_df.groupBy("customer_id").agg(
        currency_shares.alias("customer_mix")
    )
    order_stats = population_df.groupBy("order_id").agg(
        currency_shares.alias("order_mix"),
        F.min("price").alias("least_price"),
        F.min("units").alias("least_units"),
    )
    with_customer = salted_lookup_join(
        df, customer_stats, ["customer_id"], keys_like=population_df
    )
    return salted_lookup_join(
        with_customer, order_stats, ["order_id"], keys_like=population_df
    ).select(
        *df.columns,
        (col("price") - col("least_price")).alias("price_excess"),
        (col("units") - col("least_units")).alias("units_excess"),
        get("order_mix", "currency").alias("order_agreement"),
        get("customer_mix", "currency").alias("customer_agreement"),
    )


def _is_malformed_id(id_col: Column) -> Column:
    return ~substring(id_col, -1, 1).between("0", "9") | (
        octet_length(id_col) > _MAX_ID_BYTES
    )


def _log_amount(amount: Column) -> Column:
    return log2(finite_or_null(amount) + 0.01)
