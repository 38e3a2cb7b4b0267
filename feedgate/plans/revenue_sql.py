"""DuckDB SQL reference queries for the jobs in ``revenue``."""

from feedgate.plans.feeds_sql import (
    FIELDS,
    SILVER,
    TYPED,
    VALID,
    count_where,
    latest,
    revenue_mart,
    sum_money,
)

GATED_REVENUE = f"SELECT * FROM {revenue_mart(SILVER)}"

DAILY_REVENUE = f"SELECT * FROM {revenue_mart(TYPED)}"

DEDUPE_LATEST = f"SELECT {FIELDS}, row_id FROM {latest(TYPED)}"

LATEST_EVENT_PER_USER = f"""
SELECT user_id, event_id, ts, event_type, value, props
FROM {latest("events", "user_id", "ts DESC NULLS LAST, event_id DESC")}"""

REVENUE_ROLLUP_BY_CURRENCY = f"""
SELECT CASE grouping(month_start, order_date, status) WHEN 0 THEN 'status' WHEN 1 THEN 'day' WHEN 3 THEN 'month'
            ELSE 'currency' END AS grain,
       currency, month_start, order_date, status, coalesce({sum_money("finite")}, 0) AS revenue, count(*) AS orders,
       {count_where("finite IS NULL")} AS skipped_amounts
FROM (SELECT *, date_trunc('month', order_date)::DATE AS month_start,
             CASE WHEN isfinite(amount) THEN amount END AS finite FROM {SILVER})
GROUP BY currency, ROLLUP (month_start, order_date, status)"""

REVENUE_AS_KNOWN_WEEKLY = f"""
WITH mondays AS (SELECT DISTINCT date_trunc('week', received_at)::DATE + 7 AS as_of FROM order_feed),
known AS (SELECT * FROM {VALID} JOIN mondays ON received_at < as_of)
SELECT * FROM {revenue_mart(latest("known", "as_of, order_id"), "as_of, order_date, status")}"""

ORDER_STATUS_HISTORY = f"""
WITH marked AS (
    SELECT *, row_number() OVER story AS step, status IS DISTINCT FROM lag(status) OVER story AS opens
    FROM {VALID} WINDOW story AS (PARTITION BY order_id ORDER BY order_date NULLS FIRST, received_at, row_id)),
periods AS (
    SELECT order_id, version, status, count(*) AS n_rows, first(row_id ORDER BY step) AS first_row_id,
           first(order_date ORDER BY step) AS valid_from
    FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY order_id ORDER BY step)::INTEGER AS version FROM marked)
    GROUP BY ALL)
SELECT *, lead(valid_from) OVER story AS valid_to, lead(version) OVER story IS NULL AS is_current
FROM periods WINDOW story AS (PARTITION BY order_id ORDER BY version)"""
