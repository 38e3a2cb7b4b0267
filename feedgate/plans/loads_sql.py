"""DuckDB SQL reference queries for the jobs in ``loads``."""

from feedgate.plans.feeds_sql import (
    CONTENT_ORDER,
    CHECKED,
    FIELD_NAMES,
    FIELDS,
    SILVER,
    VALID,
    checked_rows,
    count_where,
    latest,
    revenue_mart,
    sum_money,
    valid_rows,
)
from feedgate.plans.files_sql import CHECK_CSV_HEADERS, READ_RAW_CSV


def _layer_summary(raw_table: str) -> str:
    return f"""(
    WITH landed AS MATERIALIZED {checked_rows(raw_table)},
    gold AS {revenue_mart(latest("(FROM landed WHERE is_valid)", "batch_id, order_id"), "batch_id, order_date, status")}
    SELECT batch_id, bronze_rows, quarantine_rows, coalesce(kept, 0) AS silver_rows, coalesce(lines, 0) AS gold_rows,
           gold_revenue
    FROM (SELECT batch_id, count(*) AS bronze_rows, {count_where("NOT is_valid")} AS quarantine_rows
          FROM landed GROUP BY batch_id)
    LEFT JOIN (SELECT batch_id, sum(orders)::BIGINT AS kept, count(*) AS lines, {sum_money("revenue")} AS gold_revenue
               FROM gold GROUP BY batch_id) USING (batch_id))"""


LOAD_FILES_TO_GOLD = f"""
WITH accepted AS (SELECT * FROM ({READ_RAW_CSV}) JOIN ({CHECK_CSV_HEADERS}) USING (file_id) WHERE verdict = 'ok')
SELECT * FROM {revenue_mart(latest(valid_rows("accepted"), order="order_date DESC NULLS LAST, status DESC, amount DESC"))}"""

WRITE_BATCH_LAYERS = f"SELECT * FROM {_layer_summary('order_feed')}"

RERUN_CORRECTED_BATCHES = f"""
WITH standing AS (FROM order_feed ANTI JOIN order_redeliveries USING (batch_id) UNION ALL FROM order_redeliveries)
SELECT batch_id, batch_id IN (SELECT batch_id FROM order_redeliveries) AS redelivered,
       coalesce(held, 0) AS quarantine_before, * EXCLUDE (batch_id, held)
FROM {_layer_summary("standing")}
LEFT JOIN (SELECT batch_id, count(*) AS held FROM {CHECKED} WHERE NOT is_valid GROUP BY batch_id) USING (batch_id)"""

RESUME_STOPPED_LOAD = f"""
SELECT * FROM (SELECT batch_id, CASE WHEN min(received_at) < '2025-03-10' THEN 1 ELSE 2 END AS completed_in_run
               FROM order_feed GROUP BY batch_id)
JOIN {_layer_summary("order_feed")} USING (batch_id)"""

UPSERT_SILVER_ORDERS = f"""
WITH loaded AS (
    SELECT *, min(last_load) OVER (PARTITION BY order_id) AS first_load
    FROM (SELECT *, CASE WHEN received_at < '2025-02-24' THEN 1 WHEN received_at < '2025-03-17' THEN 2 ELSE 3 END
                    AS last_load FROM {VALID}))
SELECT {FIELDS}, row_id, first_load, last_load FROM {latest("loaded")}"""

REFRESH_GOLD_REVENUE = f"""
SELECT coalesce(a.order_date, b.order_date) AS order_date, coalesce(a.status, b.status) AS status,
       coalesce(b.orders, 0) AS orders_before, b.revenue AS revenue_before,
       coalesce(a.orders, 0) AS orders_after, a.revenue AS revenue_after
FROM {revenue_mart(latest(valid_rows("(FROM order_feed WHERE received_at < '2025-03-31')")))} b
FULL JOIN {revenue_mart(SILVER)} a ON a.order_date IS NOT DISTINCT FROM b.order_date AND a.status = b.status"""

_UNCHANGED = " AND ".join(
    f"(c.{name} IS NOT DISTINCT FROM b.{name})" for name in FIELD_NAMES
)
SYNC_SNAPSHOT_CHANGES = f"""
WITH b AS MATERIALIZED (SELECT {FIELDS} FROM {latest(valid_rows("snapshot_baseline"), order=CONTENT_ORDER)}),
c AS MATERIALIZED (SELECT {FIELDS} FROM {latest(valid_rows("snapshot_current"), order=CONTENT_ORDER)})
SELECT c.*, CASE WHEN b.order_id IS NULL THEN 'insert' WHEN {_UNCHANGED} THEN 'same' ELSE 'update' END AS action
FROM c LEFT JOIN b ON c.order_id = b.order_id
UNION ALL
SELECT b.*, CASE WHEN order_id IN (SELECT trim(order_id, ' ') FROM snapshot_current) THEN 'hold' ELSE 'delete' END
FROM b ANTI JOIN c USING (order_id)"""

APPEND_EVOLVED_BATCH = """
SELECT 'baseline' AS origin, * FROM snapshot_baseline
UNION ALL BY NAME
SELECT 'current' AS origin, * FROM snapshot_current"""

REGATE_AFTER_RULE_CHANGE = f"""
WITH judged AS MATERIALIZED (
    SELECT *, (order_date <= received_at::DATE AND (is_valid OR (reasons = 'currency_in_set' AND currency = 'SEK')))
              IS TRUE AS is_valid_now
    FROM {CHECKED}),
moves AS (
    SELECT order_date, status, {count_where("NOT is_valid")} AS released_rows,
           {count_where("NOT is_valid_now")} AS withdrawn_rows
    FROM judged WHERE is_valid OR is_valid_now GROUP BY ALL)
SELECT m.*, coalesce(b.orders, 0) AS orders_before, b.revenue AS revenue_before,
       coalesce(a.orders, 0) AS orders_after, a.revenue AS revenue_after
FROM moves m
LEFT JOIN {revenue_mart(latest("(FROM judged WHERE is_valid)"))} b
    ON b.order_date IS NOT DISTINCT FROM m.order_date AND b.status = m.status
LEFT JOIN {revenue_mart(latest("(FROM judged WHERE is_valid_now)"))} a
    ON a.order_date IS NOT DISTINCT FROM m.order_date AND a.status = m.status"""

ROLL_BACK_BAD_BATCHES = f"""
WITH judged AS MATERIALIZED (
    SELECT *, 4 * {count_where("NOT is_valid")} OVER batch > count(*) OVER batch AS is_rolled_back
    FROM {CHECKED} WINDOW batch AS (PARTITION BY batch_id))
SELECT order_id, w.batch_id AS withdrawn_batch_id, w.row_id AS withdrawn_row_id,
       CASE WHEN r.row_id IS NULL THEN 'removed' ELSE 'restored' END AS outcome,
       r.row_id, {", ".join(f"r.{name}" for name in FIELD_NAMES[1:])}
FROM {latest("(FROM judged WHERE is_valid)")} w
LEFT JOIN {latest("(FROM judged WHERE is_valid AND NOT is_rolled_back)")} r USING (order_id)
WHERE w.is_rolled_back"""
