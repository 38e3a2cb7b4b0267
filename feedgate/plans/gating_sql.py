"""DuckDB reference queries for the jobs in ``gating``."""

from feedgate.plans.feeds_sql import RULES, TYPED, count_where, typed_rows, union
from feedgate.plans.files_sql import READ_RAW_CSV


def _checks(
    raw_relation: str, scope_expr: str = "0", scopes_query: str = "SELECT 0"
) -> str:
    """Build a subquery with one row per scope and check, including ``failed`` and the scope's ``total_rows``."""
    rule_violations = [
        (name, column, f"gated WHERE ({predicate}) IS NOT TRUE")
        for name, column, predicate in RULES
    ]
    duplicate_keys = (
        "(SELECT scope FROM gated GROUP BY scope, order_id HAVING count(*) > 1)"
    )
    checks_query = union(
        f"""SELECT scope, {check_no} AS check_no, '{name}' AS check_name, '{column}' AS column_name,
                   coalesce(failed, 0) AS failed
            FROM scopes LEFT JOIN (SELECT scope, count(*) AS failed FROM {relation} GROUP BY scope) USING (scope)"""
        for check_no, (name, column, relation) in enumerate(
            [*rule_violations, ("order_id_unique", "order_id", duplicate_keys)], 1
        )
    )
    return f"""(
    WITH gated AS MATERIALIZED (SELECT {scope_expr} AS scope, * FROM {typed_rows(raw_relation)}), scopes(scope) AS ({scopes_query})
    SELECT * EXCLUDE (n), coalesce(n, 0) AS total_rows
    FROM ({checks_query}) LEFT JOIN (SELECT scope, count(*) AS n FROM gated GROUP BY scope) USING (scope))"""


def _report(raw_relation: str) -> str:
    return f"SELECT check_no, check_name, column_name, failed, failed = 0 AS passed FROM {_checks(raw_relation)}"


def _verdicts(checks: str) -> str:
    return f"""(
    SELECT scope, total_rows, sum(failed)::BIGINT AS violations,
           coalesce(string_agg(check_name, ',' ORDER BY check_no) FILTER (WHERE failed > 0), '') AS failing_checks,
           sum(failed) = 0 AS passed, (sum(failed) > 0)::INTEGER AS exit_code
    FROM {checks} GROUP BY scope, total_rows)"""


def _uniqueness(relation: str, key: str) -> str:
    return f"""
    SELECT '{key}' AS key_columns, count(*) AS distinct_keys, {count_where("n > 1")} AS duplicated_keys,
           coalesce(sum(n - 1), 0)::BIGINT AS surplus_rows, {count_where("n > 1")} = 0 AS passed
    FROM (SELECT count(*) AS n FROM {relation} GROUP BY {key})"""


GATE_FEED = _report(f"({READ_RAW_CSV})")

GATE_REPORT = _report("order_feed")

GATE_VERDICT = f"SELECT * EXCLUDE (scope) FROM {_verdicts(_checks('order_feed'))}"

GATE_FILE_VERDICTS = f"""
SELECT scope AS file_id, * EXCLUDE (scope)
FROM {_verdicts(_checks(f"({READ_RAW_CSV})", "file_id", "SELECT file_id FROM feed_files"))}"""

PUBLISH_GATED_BATCHES = f"""
SELECT scope AS batch_id, total_rows, violations, failing_checks,
       CASE WHEN passed THEN total_rows ELSE 0 END AS published_rows
FROM {_verdicts(_checks("order_feed", "batch_id", "SELECT DISTINCT batch_id FROM order_feed"))}"""

REVIEW_FEED_CHANGE = f"""
SELECT check_no, c.check_name, b.failed AS baseline_failed, c.failed AS current_failed, c.failed - b.failed AS delta,
       c.failed > 0 AS blocks_merge
FROM {_checks("snapshot_baseline")} b JOIN {_checks("snapshot_current")} c USING (check_no)"""

DUPLICATE_KEYS = _uniqueness(TYPED, "order_id")

DUPLICATE_COMPOSITE_KEYS = union(
    _uniqueness("lineitem", key)
    for key in [
        "l_orderkey",
        "l_orderkey,l_linenumber",
        "l_orderkey,l_partkey,l_suppkey",
    ]
)
