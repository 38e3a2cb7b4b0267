"""DuckDB reference queries for the jobs in ``diffs``."""

from feedgate.plans.feeds_sql import (
    CONTENT_ORDER,
    FIELD_NAMES,
    FIELDS,
    TYPED,
    cells,
    round_to_cents,
    checked_rows,
    count_where,
    latest,
    parse_lenient_number,
    revenue_mart,
    sum_money,
    stripped,
    typed_rows,
    valid_rows,
)

_CODE_COLUMNS = ("status", "currency")
_VERSION_COUNTS = (
    f"{count_where('NOT is_current')} AS b, {count_where('is_current')} AS c"
)
_FLAG = "CASE WHEN b = 0 THEN 'new' WHEN c = 0 THEN 'gone' END"
_EXPORTS = """(
SELECT false AS is_current, * FROM snapshot_baseline
UNION ALL BY NAME SELECT true AS is_current, * FROM snapshot_current)"""


def _distribution(relation: str, columns) -> str:
    return f"(SELECT column_name, value, {_VERSION_COUNTS} FROM {cells(relation, columns, stripped, 'is_current,')} GROUP BY ALL)"


def _report(
    relation: str,
    baseline_columns,
    current_columns,
    distribution_columns,
    total_column: str,
    total_expr: str,
) -> str:
    all_columns = dict.fromkeys([*baseline_columns, *current_columns])
    totals = [
        sum_money(f"CASE WHEN {predicate} THEN number END", True)
        for predicate in ["NOT is_current", "is_current"]
    ]
    return f"""
    WITH sides AS MATERIALIZED {relation},
    lines AS (
        SELECT 'rows' AS section, NULL AS column_name, NULL AS value, {_VERSION_COUNTS} FROM sides
        UNION ALL
        SELECT 'distribution', * FROM {_distribution("sides", distribution_columns)}
        UNION ALL
        SELECT 'blanks', column_name, NULL, b, c FROM {_distribution("sides", all_columns)}
        WHERE value = '' AND CASE WHEN EXISTS (FROM sides WHERE is_current) THEN column_name IN {current_columns}
                                  ELSE column_name IN {baseline_columns} END
        UNION ALL
        SELECT 'total', '{total_column}', NULL, coalesce({totals[0]}, 0), coalesce({totals[1]}, 0)
        FROM (SELECT is_current, {total_expr} AS number FROM sides))
    SELECT section, column_name, value, CASE WHEN section = 'distribution' THEN {_FLAG} END AS flag,
           b AS baseline_figure, c AS current_figure, {round_to_cents("c - b")} AS delta
    FROM lines"""


DIFF_REPORT = _report(
    _EXPORTS,
    (*FIELD_NAMES, "note"),
    (*FIELD_NAMES, "channel"),
    _CODE_COLUMNS,
    "amount",
    parse_lenient_number("amount"),
)
DIFF_FEED_VERSIONS = DIFF_REPORT
DIFF_ROW_COUNT = f"SELECT * FROM ({DIFF_REPORT}) WHERE section = 'rows'"
DIFF_BLANK_COUNTS = f"SELECT * FROM ({DIFF_REPORT}) WHERE section = 'blanks'"
DIFF_TOTAL = f"SELECT * FROM ({DIFF_REPORT}) WHERE section = 'total'"

_EVENT_COLUMNS = ("event_id", "ts", "user_id", "event_type", "value", "props")
_PERIODS = (
    "(SELECT ts >= '2024-01-16' AS is_current, * FROM events WHERE ts IS NOT NULL)"
)
DIFF_EVENT_PERIODS = _report(
    _PERIODS, _EVENT_COLUMNS, _EVENT_COLUMNS, ["event_type"], "value", "value"
)

_COUNTS = (
    f"value, b AS baseline_rows, c AS current_rows, c - b AS delta, {_FLAG} AS flag"
)
DIFF_DISTRIBUTION = (
    f"SELECT column_name, {_COUNTS} FROM {_distribution(_EXPORTS, _CODE_COLUMNS)}"
)
DIFF_CUSTOMER_DISTRIBUTION = (
    f"SELECT {_COUNTS} FROM {_distribution(_EXPORTS, ['customer_id'])}"
)

_CHANGED_FIELDS = ", ".join(
    f"CASE WHEN b[1][{n}] <> c[1][{n}] THEN '{name}' END"
    for n, name in enumerate(FIELD_NAMES, 1)
)
DIFF_ROWS_BY_KEY = f"""
WITH grouped AS (
    SELECT texts[1] AS order_id, coalesce(list(texts ORDER BY texts) FILTER (WHERE NOT is_current), []) AS b,
           coalesce(list(texts ORDER BY texts) FILTER (WHERE is_current), []) AS c
    FROM (SELECT is_current, [{", ".join(map(stripped, FIELD_NAMES))}] AS texts FROM {_EXPORTS}) GROUP BY 1)
SELECT order_id, CASE WHEN len(b) = 0 THEN 'added' WHEN len(c) = 0 THEN 'removed' ELSE 'changed' END AS change_kind,
       len(b) AS baseline_rows, len(c) AS current_rows,
       CASE WHEN len(b) = 1 AND len(c) = 1 THEN concat_ws(',', {_CHANGED_FIELDS}) END AS changed_columns
FROM grouped WHERE b <> c"""

DIFF_REVENUE_MART = f"""
SELECT *, {round_to_cents("current_revenue - baseline_revenue")} AS revenue_delta FROM (
    SELECT coalesce(b.order_date, c.order_date) AS order_date, coalesce(b.status, c.status) AS status,
           coalesce(b.orders, 0) AS baseline_orders, coalesce(c.orders, 0) AS current_orders,
           coalesce(b.revenue, 0) AS baseline_revenue, coalesce(c.revenue, 0) AS current_revenue
    FROM {revenue_mart(latest(valid_rows("snapshot_baseline"), order=CONTENT_ORDER))} b
    FULL JOIN {revenue_mart(latest(valid_rows("snapshot_current"), order=CONTENT_ORDER))} c
    ON b.order_date IS NOT DISTINCT FROM c.order_date AND b.status = c.status)"""

DIFF_CONSECUTIVE_DAYS = f"""
WITH pairs AS (
    SELECT *, lag(arrival_day) OVER (PARTITION BY sender ORDER BY arrival_day) AS previous_day
    FROM (SELECT DISTINCT sender, received_at::DATE AS arrival_day FROM order_feed) QUALIFY previous_day IS NOT NULL),
roles AS (SELECT *, unnest([previous_day, arrival_day]) AS day, unnest([false, true]) AS is_current FROM pairs)
SELECT * EXCLUDE (b, c), b AS previous_rows, c AS current_rows, {_FLAG} AS flag
FROM (SELECT sender, arrival_day, column_name, value, previous_day, {_VERSION_COUNTS}
      FROM roles JOIN {cells("order_feed", _CODE_COLUMNS, stripped, "sender, received_at::DATE AS day,")} USING (sender, day)
      GROUP BY ALL)"""

CATEGORY_DRIFT_BY_BATCH = f"""
WITH usual AS (
    SELECT column_name, value, count(*) / (SELECT count(*) FROM snapshot_baseline) AS share
    FROM {cells(typed_rows("snapshot_baseline"), _CODE_COLUMNS)} GROUP BY column_name, value),
seen AS (
    SELECT batch_id, column_name, value, count(*) AS n, n / sum(n) OVER (PARTITION BY batch_id, column_name) AS share
    FROM {cells(TYPED, _CODE_COLUMNS, keep="batch_id,")} GROUP BY batch_id, column_name, value),
shifts AS (
    SELECT batch_id, column_name, abs(sum(share)) AS shift, min(n) AS unseen
    FROM (FROM seen UNION ALL
          SELECT batch_id, column_name, value, 0, -share
          FROM usual JOIN (SELECT DISTINCT batch_id, column_name FROM seen) USING (column_name))
    GROUP BY batch_id, column_name, value)
SELECT batch_id, column_name, sum(shift) / 2 AS distance, max(shift) AS largest_shift,
       sum(unseen)::BIGINT AS unseen_rows
FROM shifts WHERE EXISTS (FROM usual) GROUP BY ALL"""

_NUMERIC_CELLS = cells(
    "accepted",
    ["quantity", "unit_price", "amount"],
    "{}::DOUBLE".format,
    "is_current, currency,",
)
NUMERIC_DRIFT = f"""
WITH accepted AS MATERIALIZED {valid_rows(_EXPORTS)},
gaps AS (
    SELECT *, sum(is_current::INTEGER) OVER upto / sum(is_current::INTEGER) OVER whole
              - sum(1 - is_current::INTEGER) OVER upto / sum(1 - is_current::INTEGER) OVER whole AS gap
    FROM {_NUMERIC_CELLS} WHERE isfinite(value)
    WINDOW whole AS (PARTITION BY currency, column_name), upto AS (PARTITION BY currency, column_name ORDER BY value))
SELECT currency, column_name, {count_where("NOT is_current")} AS baseline_values,
       {count_where("is_current")} AS current_values, avg(value) FILTER (WHERE NOT is_current) AS baseline_mean,
       avg(value) FILTER (WHERE is_current) AS current_mean, max(abs(gap)) AS ks_distance
FROM gaps GROUP BY ALL HAVING baseline_values > 0 AND current_values > 0"""

DIFF_REDELIVERIES = f"""
WITH sent_again AS (SELECT batch_id, {FIELDS} FROM order_redeliveries),
sent_first AS (SELECT batch_id, {FIELDS} FROM order_feed SEMI JOIN sent_again USING (batch_id)),
parts AS (
    SELECT 'same' AS part, * FROM (FROM sent_first INTERSECT ALL FROM sent_again)
    UNION ALL SELECT 'removed', * FROM (FROM sent_first EXCEPT ALL FROM sent_again)
    UNION ALL SELECT 'added', * FROM (FROM sent_again EXCEPT ALL FROM sent_first))
SELECT batch_id, {count_where("part = 'same'")} AS same_rows, {count_where("part = 'removed'")} AS removed_rows,
       {count_where("part = 'added'")} AS added_rows, {count_where("part = 'removed' AND is_valid")} AS lost_clean_rows,
       {count_where("part <> 'added' AND NOT is_valid")} AS quarantined_before,
       {count_where("part <> 'removed' AND NOT is_valid")} AS quarantined_after
FROM {checked_rows("parts")} GROUP BY batch_id"""
