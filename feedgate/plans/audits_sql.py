"""DuckDB reference queries for the jobs in ``audits``."""

from feedgate.plans.feeds_sql import (
    CHECKED,
    FIELDS,
    RULE_NAMES,
    SILVER,
    TYPED,
    VALID,
    trim_ascii,
    cells,
    count_where,
    latest,
    sum_money,
    parse_field,
    union,
)

_ALTERED = {
    "order_date": f"len(string_split({trim_ascii('order_date')}, '-')) < 3",
    "quantity": "regexp_matches(split_part(quantity, '.', 2), '[1-9]')",
    "unit_price": "false",
    "amount": "false",
}
_OUTCOMES = union(f"""SELECT row_id, '{name}' AS column_name,
               CASE WHEN coalesce({trim_ascii(name)}, '') = '' THEN 'missing' WHEN ({parse_field(name)}) IS NULL THEN 'unparseable'
                    WHEN {is_altered} THEN 'altered' ELSE 'parsed' END AS outcome
        FROM order_feed""" for name, is_altered in _ALTERED.items())
AUDIT_SILENT_COERCIONS = f"""
SELECT column_name, outcome, count(*) AS n_rows,
       {count_where("column_name = 'amount' AND outcome <> 'parsed' AND amount IS NOT NULL")} AS derived_rows,
       {count_where("is_valid")} AS valid_rows
FROM ({_OUTCOMES}) JOIN {CHECKED} USING (row_id) GROUP BY ALL"""

CLASSIFY_DUPLICATE_ORDERS = f"""
WITH repeated AS (
    SELECT trim(order_id, ' ') AS id, count(*) AS n_rows, count(DISTINCT batch_id) AS n_batches,
           count(DISTINCT [{FIELDS}]) AS n_texts
    FROM order_feed GROUP BY 1 HAVING n_rows > 1),
versions AS (
    SELECT order_id, count(*) AS n_versions, {count_where("recency = 1")} AS n_latest
    FROM (SELECT order_id, rank() OVER (PARTITION BY order_id ORDER BY order_date DESC NULLS LAST) AS recency
          FROM (SELECT DISTINCT {FIELDS} FROM {TYPED}))
    GROUP BY order_id)
SELECT order_id, n_rows, n_batches, n_versions,
       CASE WHEN n_texts = 1 THEN 'resend' WHEN n_versions = 1 THEN 'cosmetic' WHEN n_latest > 1 THEN 'conflict'
            ELSE 'history' END AS kind
FROM repeated JOIN versions ON id IS NOT DISTINCT FROM order_id"""

_DISPOSITIONS = ("quarantined", "superseded", "silver")
_DISPOSITION_COUNTS = ", ".join(
    count_where(f"fate = '{disposition}'") + f" AS {disposition}_rows"
    for disposition in _DISPOSITIONS
)
_DISPOSITION_AMOUNTS = ", ".join(
    "coalesce("
    + sum_money(
        f"CASE WHEN fate = '{disposition}' AND isfinite(amount) THEN amount END"
    )
    + f", 0) AS {disposition}_amount"
    for disposition in _DISPOSITIONS
)
RECONCILE_LAYERS = f"""
SELECT batch_id, count(*) AS raw_rows, {_DISPOSITION_COUNTS}, {_DISPOSITION_AMOUNTS}
FROM (SELECT *, CASE WHEN NOT is_valid THEN 'quarantined' WHEN row_id IN (SELECT row_id FROM {SILVER}) THEN 'silver'
                     ELSE 'superseded' END AS fate FROM {CHECKED})
GROUP BY batch_id"""

_BASKET_COLUMNS = "customer_id, quantity, unit_price, currency"
FIND_DOUBLE_SUBMITTED_ORDERS = f"""
WITH placed AS {latest(f"(FROM {VALID} WHERE status = 'placed')", order="received_at, row_id")},
marked AS (
    SELECT *, (received_at <= lag(received_at) OVER alike + INTERVAL 10 MINUTES) IS NOT TRUE AS opens
    FROM placed WINDOW alike AS (PARTITION BY {_BASKET_COLUMNS} ORDER BY received_at, row_id)),
grouped AS (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY {_BASKET_COLUMNS} ORDER BY received_at, row_id) AS n FROM marked)
SELECT order_id, row_id,
       first(order_id) OVER (PARTITION BY {_BASKET_COLUMNS}, n ORDER BY received_at, row_id) AS first_order_id,
       count(*) OVER (PARTITION BY {_BASKET_COLUMNS}, n) AS group_size
FROM grouped QUALIFY group_size > 1"""

AUDIT_STATUS_TRANSITIONS = f"""
WITH steps AS (
    SELECT order_id, lag(status) OVER story AS from_status, status AS to_status,
           order_date - lag(order_date) OVER story AS days
    FROM {VALID} WHERE order_date IS NOT NULL
    WINDOW story AS (PARTITION BY order_id ORDER BY order_date, received_at, row_id))
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS n_orders,
       sum(days) / count(*) AS mean_days,
       from_status || '>' || to_status
           IN ('placed>shipped', 'placed>cancelled', 'shipped>delivered', 'delivered>returned') AS expected
FROM steps WHERE from_status <> to_status GROUP BY from_status, to_status"""

AUDIT_RULE_ACCURACY = f"""
SELECT rule_name, {count_where("flagged")} AS flagged_rows, {count_where("flagged AND is_wrong")} AS caught_rows,
       caught_rows / nullif(flagged_rows, 0) AS precision, caught_rows / nullif({count_where("is_wrong")}, 0) AS recall
FROM (SELECT *, list_contains(broken, rule_name) OR rule_name = 'any_rule' AND NOT is_valid AS flagged
      FROM (SELECT *, unnest({RULE_NAMES} || ['any_rule']) AS rule_name
            FROM {CHECKED} JOIN row_audits USING (row_id) WHERE is_wrong IS NOT NULL))
GROUP BY rule_name"""

CHECK_ORDER_CONSISTENCY = f"""
SELECT order_id, column_name, count(*) AS n_values, first(value ORDER BY n DESC, value) AS usual_value,
       (sum(n) - max(n))::BIGINT AS other_rows
FROM (SELECT *, count(*) AS n FROM {cells(VALID, ["customer_id", "currency"], keep="order_id,")} GROUP BY ALL)
GROUP BY order_id, column_name HAVING n_values > 1"""

CHECK_CUSTOMER_REFERENCES = f"""
SELECT row_id, f.customer_id,
       CASE WHEN a.customer_id IS NULL THEN 'unknown' WHEN order_date < opened_on THEN 'before_opening'
            WHEN merged_into IS NOT NULL THEN 'merged' END AS problem, is_valid
FROM {CHECKED} f LEFT JOIN customer_accounts a ON f.customer_id = a.customer_id
WHERE f.customer_id IS NOT NULL AND problem IS NOT NULL"""

# Traverse merge chains backwards from their terminal accounts. An unreached account is in a cycle or leads into one.
RESOLVE_MERGED_CUSTOMERS = """
WITH RECURSIVE reached(customer_id, survivor_id, hops) AS (
    SELECT customer_id, CASE WHEN merged_into IS NULL THEN customer_id END, CASE WHEN merged_into IS NULL THEN 0 END
    FROM customer_accounts WHERE merged_into IS NULL OR merged_into NOT IN (SELECT customer_id FROM customer_accounts)
    UNION ALL
    SELECT a.customer_id, survivor_id, hops + 1 FROM customer_accounts a JOIN reached r ON merged_into = r.customer_id)
SELECT a.customer_id,
       CASE WHEN r.customer_id IS NULL THEN 'loop' WHEN hops IS NULL THEN 'dangling' WHEN hops = 0 THEN 'live'
            ELSE 'merged' END AS outcome, survivor_id, hops, coalesce(n, 0) AS feed_rows
FROM customer_accounts a LEFT JOIN reached r ON a.customer_id = r.customer_id
LEFT JOIN (SELECT trim(customer_id, ' ') AS id, count(*) AS n FROM order_feed GROUP BY 1) ON a.customer_id = id"""
