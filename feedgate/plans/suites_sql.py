"""DuckDB SQL equivalents of the jobs in ``suites``."""

from feedgate.plans.feeds_sql import (
    CHECKED,
    FIELD_NAMES,
    RULES,
    TYPED,
    count_where,
    typed_rows,
    union,
)

_RULE_PREDICATES = {name: predicate for name, _, predicate in RULES}
_NUMERIC_COLUMNS = ("quantity", "unit_price", "amount")
_PLAUSIBILITY_PREDICATES = {
    "order_date_not_null": "order_date IS NOT NULL",
    "order_date_not_future": "order_date <= received_at::DATE",
    "ids_not_empty": "length(order_id) > 0 AND length(customer_id) > 0",
    "amount_finite": "isfinite(amount)",
    "amount_matches": "isfinite(amount) AND isfinite(unit_price) AND abs(amount - quantity * unit_price) < 0.015",
}
_LINEITEM_RULES = (
    ("partkey_not_null", "l_partkey", "l_partkey IS NOT NULL"),
    ("quantity_positive", "l_quantity", "l_quantity > 0"),
    ("tax_positive", "l_tax", "l_tax > 0"),
    ("discount_non_negative", "l_discount", "l_discount >= 0"),
    ("returnflag_in_set", "l_returnflag", "l_returnflag IN ('A', 'N')"),
    (
        "net_price_capped",
        "l_extendedprice",
        "l_extendedprice * (1 - l_discount) <= 100000",
    ),
)


def _per_row_check(column: str, predicate: str) -> str:
    return f"SELECT row_id, {column}, ({predicate}) IS TRUE AS is_valid FROM {TYPED}"


def _suite_results(relation: str, rules) -> str:
    union_sql = union(
        f"""SELECT '{name}' AS rule_name, '{column}' AS column_name, count(*) AS failed, count(*) = 0 AS passed
            FROM tested WHERE ({predicate}) IS NOT TRUE"""
        for name, column, predicate in rules
    )
    return f"WITH tested AS MATERIALIZED (SELECT * FROM {relation}) {union_sql}"


def _typed_cells(raw_table: str, id_expr: str) -> str:
    """Build a subquery that unpivots the typed fields into ``text`` and, for numeric fields, ``number``."""
    union_sql = union(
        f"""SELECT {id_expr}, '{name}' AS column_name, {name}::VARCHAR AS text,
                   {name if name in _NUMERIC_COLUMNS else "NULL"}::DOUBLE AS number FROM wide"""
        for name in FIELD_NAMES
    )
    return f"(WITH wide AS MATERIALIZED {typed_rows(raw_table)} {union_sql})"


EXPECT_NOT_NULL = _per_row_check(
    "customer_id", _RULE_PREDICATES["customer_id_not_null"]
)
EXPECT_POSITIVE = _per_row_check("quantity", _RULE_PREDICATES["quantity_positive"])
EXPECT_NON_NEGATIVE = _per_row_check("amount", _RULE_PREDICATES["amount_non_negative"])
EXPECT_IN_SET = _per_row_check("status", _RULE_PREDICATES["status_in_set"])
EXPECT_CUSTOM = _per_row_check("amount", _PLAUSIBILITY_PREDICATES["amount_matches"])

ORDERS_SUITE = f"SELECT row_id, {', '.join(f'({predicate}) IS TRUE AS {name}' for name, _, predicate in RULES)} FROM {TYPED}"

FAILED_COUNT = f"SELECT count(*) AS failed FROM {TYPED} WHERE ({_RULE_PREDICATES['currency_in_set']}) IS NOT TRUE"

RUN_SUITE = _suite_results(TYPED, RULES)

RUN_SUITE_LINEITEM = _suite_results("lineitem", _LINEITEM_RULES)

EXPECT_CUSTOM_RULES = f"WITH tested AS MATERIALIZED {CHECKED} " + union(
    f"""SELECT '{name}' AS rule_name, count(*) AS failed, {count_where("is_valid")} AS failed_but_valid,
               count(*) = 0 AS passed
        FROM tested WHERE ({predicate}) IS NOT TRUE"""
    for name, predicate in _PLAUSIBILITY_PREDICATES.items()
)

_CONFIGURED = f"""
WITH defined AS (
    SELECT *, kind = 'not_null' AND column_name IN {FIELD_NAMES}
           OR kind IN ('positive', 'non_negative') AND column_name IN {_NUMERIC_COLUMNS}
           OR kind = 'in_set' AND column_name IN ('order_id', 'customer_id', 'status', 'currency') AS usable
    FROM quality_rules),
broken AS (
    SELECT row_id, defined.* FROM {_typed_cells("order_feed", "row_id")} JOIN defined USING (column_name)
    WHERE usable AND CASE kind WHEN 'not_null' THEN text IS NOT NULL WHEN 'positive' THEN number > 0
                               WHEN 'non_negative' THEN number >= 0
                               ELSE list_contains(allowed, text) END IS NOT TRUE)"""

RUN_CONFIGURED_SUITES = f"""{_CONFIGURED}
SELECT rule_id, suite, rule_name, usable, CASE WHEN usable THEN coalesce(n, 0) END AS failed,
       CASE WHEN usable THEN n IS NULL
            OR (NOT isnan(max_fail_share) AND n <= max_fail_share * (SELECT count(*) FROM order_feed)) IS TRUE
       END AS passed
FROM defined LEFT JOIN (SELECT rule_id, count(*) AS n FROM broken GROUP BY rule_id) USING (rule_id)"""

ROUTE_BY_SEVERITY = f"""{_CONFIGURED}
SELECT row_id, CASE WHEN e IS NOT NULL THEN 'quarantine' WHEN w IS NOT NULL THEN 'warn' ELSE 'clean' END AS route,
       coalesce(e, '') AS errors, coalesce(w, '') AS warnings
FROM order_feed LEFT JOIN (
    SELECT row_id, string_agg(rule_name, ',' ORDER BY rule_id) FILTER (WHERE severity IS DISTINCT FROM 'warn') AS e,
           string_agg(rule_name, ',' ORDER BY rule_id) FILTER (WHERE severity = 'warn') AS w
    FROM broken WHERE suite = 'finance' GROUP BY row_id) USING (row_id)"""

LEARN_SUITE_FROM_BASELINE = f"""
WITH accepted AS MATERIALIZED {_typed_cells("snapshot_baseline", "false AS is_current")},
ranked AS (
    SELECT column_name, number, count(*) OVER (PARTITION BY column_name ORDER BY number) AS at_most,
           count(*) OVER (PARTITION BY column_name) AS n
    FROM accepted WHERE isfinite(number)),
learned AS (
    SELECT column_name, 'not_null' AS kind FROM accepted GROUP BY column_name
    HAVING {count_where("text IS NULL")} * 100 <= count(*)
    UNION ALL BY NAME
    SELECT column_name, 'in_set' AS kind, coalesce(list(text ORDER BY text) FILTER (
               WHERE text IS NOT NULL AND n * 100 >= (SELECT count(*) FROM snapshot_baseline)), []) AS common
    FROM (SELECT column_name, text, count(*) AS n FROM accepted GROUP BY ALL)
    WHERE column_name IN ('status', 'currency') GROUP BY column_name
    UNION ALL BY NAME
    SELECT column_name, 'range' AS kind, min(number) FILTER (WHERE at_most * 1000 >= n * 5) AS lower_bound,
           min(number) FILTER (WHERE at_most * 1000 >= n * 995) AS upper_bound
    FROM ranked GROUP BY column_name),
tested AS (
    SELECT *, CASE kind WHEN 'not_null' THEN text IS NOT NULL WHEN 'in_set' THEN list_contains(common, text)
                        ELSE number BETWEEN lower_bound AND upper_bound END IS NOT TRUE AS is_broken
    FROM (FROM accepted UNION ALL FROM {_typed_cells("snapshot_current", "true")}) JOIN learned USING (column_name))
SELECT column_name, kind, CASE WHEN kind = 'in_set' THEN coalesce(array_to_string(common, ','), '') END AS allowed,
       lower_bound, upper_bound, {count_where("is_broken AND NOT is_current")} AS baseline_failed,
       {count_where("is_broken AND is_current")} AS current_failed
FROM tested GROUP BY ALL"""
