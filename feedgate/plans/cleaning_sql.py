"""DuckDB reference queries for the jobs in ``cleaning``."""

from feedgate.plans.feeds_sql import TYPED, parse_field

CLEAN_ORDERS = f"SELECT * FROM {TYPED}"

NORMALIZE_STRINGS = (
    f"SELECT row_id, order_id, customer_id, status, currency FROM {TYPED}"
)

CAST_COLUMNS = f"""
SELECT row_id, {", ".join(f"{parse_field(name)} AS {name}" for name in ["order_date", "quantity", "unit_price", "amount"])}
FROM order_feed"""

DERIVE_AMOUNT = f"""
SELECT row_id, t.quantity, t.unit_price, stated.amount AS stated_amount, t.amount
FROM {TYPED} t JOIN ({CAST_COLUMNS}) stated USING (row_id)"""

APPEND_BATCH = (
    "SELECT * FROM order_feed UNION ALL BY NAME SELECT * FROM order_redeliveries"
)
