"""DuckDB SQL equivalents of the jobs in ``triage``."""

from feedgate.plans.feeds_sql import (
    CHECKED,
    FAILURES,
    FIELDS,
    RULE_NAMES,
    RULES,
    SILVER,
    TYPED,
    cells,
    count_where,
    latest,
    valid_rows,
)

QUARANTINE_REASON_COMBINATIONS = f"""
SELECT reasons, len(broken)::INTEGER AS n_rules, count(*) AS n_rows, count(DISTINCT order_id) AS n_orders,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM {CHECKED} WHERE NOT is_valid GROUP BY ALL"""

TOP_FAILING_VALUES = f"""
WITH counted AS (
    SELECT rule_name, CASE rule_name {" ".join(f"WHEN '{name}' THEN raw.{column}" for name, column, _ in RULES)} END
           AS raw_value, count(*) AS n_rows
    FROM {FAILURES} JOIN order_feed raw USING (row_id) GROUP BY ALL)
SELECT rule_name,
       row_number() OVER (PARTITION BY rule_name ORDER BY n_rows DESC, raw_value NULLS FIRST)::INTEGER AS place,
       raw_value, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY rule_name) AS share_of_failures
FROM counted QUALIFY place <= 10"""

QUARANTINE_PREVIEW = f"""
SELECT rule_name, row_number() OVER (PARTITION BY rule_name ORDER BY received_at DESC, row_id DESC)::INTEGER AS place,
       row_id, order_id, status, currency, quantity, amount, reasons
FROM {FAILURES} QUALIFY place <= 20"""

CUSTOMER_QUALITY_SCORECARD = f"""
WITH worst AS (
    SELECT customer_id AS owner, first(rule_name ORDER BY n DESC, list_position({RULE_NAMES}, rule_name)) AS top_rule
    FROM (SELECT customer_id, rule_name, count(*) AS n FROM {FAILURES} GROUP BY ALL) GROUP BY ALL)
SELECT customer_id, count(*) AS total_rows, {count_where("NOT is_valid")} AS quarantined_rows,
       count(DISTINCT order_id) FILTER (WHERE NOT is_valid) AS orders_hit, top_rule,
       max(received_at) FILTER (WHERE NOT is_valid) AS last_failure
FROM {CHECKED} JOIN worst ON customer_id IS NOT DISTINCT FROM owner GROUP BY ALL"""

FAILURE_HOTSPOTS = f"""
WITH slices AS MATERIALIZED (
    SELECT sender, received_at::DATE AS arrival_day, hour(received_at)::INTEGER AS arrival_hour,
           count(*) AS total_rows, {count_where("NOT is_valid")} AS quarantined_rows
    FROM {CHECKED} GROUP BY CUBE (sender, arrival_day, arrival_hour)),
compared AS (
    SELECT *, quarantined_rows * max(total_rows) OVER () AS above, total_rows * max(quarantined_rows) OVER () AS below
    FROM slices)
SELECT * EXCLUDE (above, below), above / below AS lift
FROM compared WHERE quarantined_rows >= 10 AND above >= 2 * below"""

STALE_SILVER_ORDERS = f"""
SELECT order_id, held.row_id AS held_row_id, held.reasons, served.row_id AS served_row_id,
       served.order_date AS served_date, served.status AS served_status
FROM {latest(CHECKED)} held LEFT JOIN {SILVER} served USING (order_id)
WHERE order_id IS NOT NULL AND NOT held.is_valid"""

# DuckDB computes edit distance in bytes. Allowed values are ASCII, so a one-byte placeholder can replace non-ASCII.
SUGGEST_VALUE_REPAIRS = f"""
WITH allowed AS (
    SELECT 'status' AS column_name, 2 AS max_edits,
           unnest(['placed', 'shipped', 'delivered', 'cancelled', 'returned']) AS candidate
    UNION ALL SELECT 'currency', 1, unnest(['USD', 'EUR', 'GBP'])),
nearest AS (
    SELECT *, levenshtein(regexp_replace(value, '[^[:ascii:]]', '?', 'g'), candidate)::INTEGER AS edits
    FROM (SELECT column_name, value, count(*) AS n_rows FROM {cells(TYPED, ["status", "currency"])} GROUP BY ALL)
    JOIN allowed USING (column_name)
    QUALIFY edits = min(edits) OVER (PARTITION BY column_name, value) AND edits > 0)
SELECT column_name, value, n_rows, CASE WHEN count(*) = 1 AND edits <= max_edits THEN min(candidate) END AS suggestion,
       CASE WHEN count(*) = 1 AND edits <= max_edits THEN edits END AS distance
FROM nearest GROUP BY column_name, value, n_rows, edits, max_edits"""

# Nulls fail every rule, so a realigned row can pass only if it is missing its date or its amount (which is derivable).
REALIGN_SHIFTED_ROWS = f"""
WITH readings(row_id, missing_field, {FIELDS}) AS (
    SELECT row_id, 'order_date', order_id, customer_id, NULL, order_date, status, quantity, unit_price, amount
    FROM order_feed WHERE currency IS NULL
    UNION ALL
    SELECT row_id, 'amount', order_id, customer_id, order_date, status, quantity, unit_price, NULL, amount
    FROM order_feed WHERE currency IS NULL)
SELECT row_id, missing_field, {FIELDS} FROM {valid_rows("readings")}"""
