"""DuckDB SQL reference queries for the jobs in ``quarantine``."""

from feedgate.plans.feeds_sql import (
    CHECKED,
    FIELD_NAMES,
    FIELDS,
    VALID,
    checked_rows,
    count_where,
    latest,
)
from feedgate.plans.files_sql import READ_RAW_CSV

ANNOTATE_ROWS = f"SELECT row_id, {FIELDS}, reasons, is_valid FROM {CHECKED}"

SPLIT_CLEAN = f"SELECT row_id, batch_id, sender, received_at, {FIELDS} FROM {VALID}"

SPLIT_QUARANTINED = (
    f"SELECT row_id, {FIELDS}, reasons FROM {CHECKED} WHERE NOT is_valid"
)

SPLIT_COUNTS = f"""
SELECT batch_id, count(*) AS total_rows, {count_where("is_valid")} AS clean_rows,
       {count_where("NOT is_valid")} AS quarantined_rows, quarantined_rows / total_rows AS quarantined_share
FROM {CHECKED} GROUP BY batch_id"""

QUARANTINE_MIXED_BATCH = f"""
WITH batch AS (SELECT {FIELDS} FROM ({READ_RAW_CSV}) UNION ALL SELECT {FIELDS} FROM order_feed)
SELECT {FIELDS}, reasons FROM {checked_rows("batch")} WHERE NOT is_valid"""

_FIXED_FIELDS = ", ".join(
    f"""CASE WHEN bool_or(column_name = '{name}') THEN max(new_value) FILTER (WHERE column_name = '{name}')
             ELSE max({name}) END AS {name}"""
    for name in FIELD_NAMES
)
REPLAY_QUARANTINE = f"""
WITH winners AS (
    SELECT * FROM {latest("order_fixes", "row_id, column_name", "fixed_at DESC, fix_id DESC")}
    WHERE column_name IN {FIELD_NAMES}),
held AS (SELECT row_id, reasons AS reasons_before FROM {CHECKED} WHERE NOT is_valid),
fixed AS (
    SELECT row_id, reasons_before, count(fix_id)::INTEGER AS fixed_fields, {_FIXED_FIELDS}
    FROM order_feed JOIN held USING (row_id) LEFT JOIN winners USING (row_id) GROUP BY row_id, reasons_before)
SELECT row_id, {FIELDS}, fixed_fields, reasons_before, reasons AS reasons_after,
       CASE WHEN fixed_fields = 0 THEN 'untouched' WHEN is_valid THEN 'released' ELSE 'held' END AS outcome
FROM {checked_rows("fixed")}"""

QUARANTINE_BACKLOG = f"""
WITH calendar AS (
    SELECT unnest(generate_series(min(received_at)::DATE, max(received_at)::DATE, INTERVAL 1 DAY))::DATE AS report_day
    FROM order_feed),
held AS MATERIALIZED (SELECT row_id, sender, received_at::DATE AS entered FROM {CHECKED} WHERE NOT is_valid),
known AS (
    FROM held JOIN order_fixes USING (row_id) JOIN calendar ON report_day >= greatest(entered, fixed_at::DATE)),
fixed AS (
    SELECT row_id, report_day, {_FIXED_FIELDS}
    FROM order_feed
    JOIN {latest("known", "row_id, report_day, column_name", "fixed_at DESC, fix_id DESC")} USING (row_id)
    GROUP BY row_id, report_day),
stays AS (
    SELECT * FROM held
    LEFT JOIN (SELECT row_id, min(report_day) AS released FROM {checked_rows("fixed")} WHERE is_valid GROUP BY row_id)
    USING (row_id))
SELECT sender, report_day, {count_where("entered = report_day")} AS entered_rows,
       {count_where("released = report_day")} AS released_rows, {count_where("is_open")} AS open_rows,
       (report_day - min(entered) FILTER (WHERE is_open))::INTEGER AS oldest_open_days
FROM (SELECT *, entered <= report_day AND (released <= report_day) IS NOT TRUE AS is_open
      FROM (FROM (SELECT DISTINCT sender FROM order_feed), calendar) LEFT JOIN stays USING (sender))
GROUP BY sender, report_day"""

QUARANTINE_CASCADE = """
WITH c AS (SELECT c_custkey, CASE WHEN c_acctbal >= 0 THEN 'clean' ELSE 'own_rule' END AS outcome FROM customer),
o AS (
    SELECT o_orderkey, CASE WHEN (o_totalprice >= 0) IS NOT TRUE THEN 'own_rule' WHEN c_custkey IS NULL THEN 'no_parent'
                            WHEN c.outcome <> 'clean' THEN 'bad_parent' ELSE 'clean' END AS outcome
    FROM orders LEFT JOIN c ON o_custkey = c_custkey),
l AS (
    SELECT CASE WHEN (l_quantity > 0) IS NOT TRUE THEN 'own_rule' WHEN o_orderkey IS NULL THEN 'no_parent'
                WHEN o.outcome <> 'clean' THEN 'bad_parent' ELSE 'clean' END AS outcome
    FROM lineitem LEFT JOIN o ON l_orderkey = o_orderkey)
SELECT table_name, outcome, count(*) AS n_rows
FROM (SELECT 'customer' AS table_name, outcome FROM c UNION ALL SELECT 'orders', outcome FROM o
      UNION ALL SELECT 'lineitem', outcome FROM l)
GROUP BY ALL"""
