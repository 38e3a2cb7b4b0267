"""DuckDB SQL reference queries for the output of the jobs in ``streams`` once all input is processed."""

from feedgate.plans.feeds_sql import (
    CHECKED,
    FAILURES,
    FIELDS,
    VALID,
    cells,
    count_where,
    sum_money,
    stripped,
)
from feedgate.plans.files_sql import RECORDS
from feedgate.plans.revenue_sql import GATED_REVENUE

STREAM_INGEST_FILES = f"""
WITH records AS MATERIALIZED (
    SELECT file_id, cells, [lower(trim(name, ' ')) FOR name IN header] AS names FROM {RECORDS} WHERE record_no > 0),
stored AS (
    SELECT file_id, column_name,
           nullif(cells[len(names) + 1 - list_position(list_reverse(names), column_name)], '') AS cell
    FROM (SELECT *, unnest(list_distinct(names)) AS column_name FROM records) WHERE column_name <> '')
SELECT column_name, count(cell) AS filled_cells, (SELECT count(*) FROM records) - count(cell) AS null_cells,
       count(DISTINCT file_id) FILTER (WHERE cell IS NOT NULL) AS filled_files
FROM stored GROUP BY column_name"""

STREAM_QUARANTINE = f"""
SELECT row_id, {FIELDS}, CASE WHEN is_valid THEN 'clean' ELSE 'quarantine' END AS sink, reasons FROM {CHECKED}"""

STREAM_GATED_REVENUE = GATED_REVENUE

STREAM_CLOSE_REVENUE_DAYS = f"""
SELECT order_date, status, count(on_time) AS orders, {sum_money("on_time")} AS revenue, count(late) AS late_rows,
       {sum_money("late")} AS late_revenue
FROM (SELECT *, CASE WHEN received_at::DATE - order_date <= 3 THEN amount END AS on_time,
             CASE WHEN received_at::DATE - order_date > 3 THEN amount END AS late
      FROM {VALID} WHERE order_date IS NOT NULL)
GROUP BY order_date, status"""

STREAM_RULE_WINDOWS = f"""
SELECT sender, date_trunc('hour', received_at) - to_hours(back) AS window_start, count(*) AS total_rows,
       {count_where("NOT is_valid")} AS quarantined_rows, sum(len(broken))::BIGINT AS violations,
       total_rows >= 10 AND 4 * quarantined_rows > total_rows AS alert
FROM (SELECT *, unnest(range(6)) AS back FROM {CHECKED}) GROUP BY sender, window_start"""

STREAM_DUPLICATE_KEYS = """
SELECT batch_id, trim(order_id, ' ') AS order_id, count(*) AS n_rows, min(received_at) AS first_seen,
       list(received_at ORDER BY received_at)[2] AS second_seen
FROM order_feed GROUP BY 1, 2 HAVING n_rows > 1"""

STREAM_NEW_VALUES = f"""
SELECT column_name, value, count(*) AS n_rows, min(received_at) AS first_seen,
       first(row_id ORDER BY received_at, row_id) AS first_row_id,
       first(sender ORDER BY received_at, row_id) AS first_sender
FROM {cells("order_feed", ["status", "currency"], stripped, "row_id, sender, received_at,")}
ANTI JOIN {cells("snapshot_baseline", ["status", "currency"], stripped)} USING (column_name, value)
GROUP BY ALL"""

STREAM_FAILURE_BURSTS = f"""
WITH marked AS (
    SELECT *, (received_at > lag(received_at) OVER alike + INTERVAL 30 MINUTES) IS TRUE AS opens
    FROM {FAILURES} WINDOW alike AS (PARTITION BY sender, rule_name ORDER BY received_at))
SELECT sender, rule_name, min(received_at) AS burst_start, max(received_at) AS burst_end, count(*) AS failures
FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY sender, rule_name ORDER BY received_at) AS burst FROM marked)
GROUP BY sender, rule_name, burst HAVING failures >= 3"""

STREAM_MATCH_FIXES = f"""
SELECT held.row_id, received_at, count(fix_id) AS fixes, min(fixed_at) AS first_fix_at, count(fix_id) > 0 AS answered
FROM {CHECKED} held LEFT JOIN order_fixes fix
ON fix.row_id = held.row_id AND fixed_at BETWEEN received_at AND received_at + INTERVAL 72 HOURS
WHERE NOT is_valid GROUP BY held.row_id, received_at"""
