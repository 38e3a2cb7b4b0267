"""DuckDB SQL builders that cast, validate and deduplicate the feed, used by the other ``*_sql`` modules.

No code is shared with the Spark implementation, so each is an independent check on the other.
"""

FIELD_NAMES = (
    "order_id",
    "customer_id",
    "order_date",
    "status",
    "quantity",
    "unit_price",
    "amount",
    "currency",
)
FIELDS = ", ".join(FIELD_NAMES)
ARRIVAL_ORDER = "order_date DESC NULLS LAST, received_at DESC, row_id DESC"
CONTENT_ORDER = (
    "order_date DESC NULLS LAST, status DESC, amount DESC, quantity DESC, unit_price DESC, currency DESC, "
    "customer_id DESC"
)
RULES = (
    ("order_id_not_null", "order_id", "order_id IS NOT NULL"),
    ("customer_id_not_null", "customer_id", "customer_id IS NOT NULL"),
    ("quantity_positive", "quantity", "quantity > 0"),
    ("unit_price_non_negative", "unit_price", "unit_price >= 0"),
    ("amount_non_negative", "amount", "amount >= 0"),
    (
        "status_in_set",
        "status",
        "status IN ('placed', 'shipped', 'delivered', 'cancelled', 'returned')",
    ),
    ("currency_in_set", "currency", "currency IN ('USD', 'EUR', 'GBP')"),
)
RULE_NAMES = str([name for name, _, _ in RULES])
_UNICODE_SPACE = r"[[:space:]\x1c-\x1f\x85\p{Z}]"


def union(queries) -> str:
    """Combine the queries with ``UNION ALL``."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def count_where(condition: str) -> str:
    """Build an aggregate that counts the rows matching ``condition``."""
    return f"count(*) FILTER (WHERE {condition})"


def stripped(column: str) -> str:
    """Build an expression that trims Unicode whitespace and maps null to an empty string."""
    return f"regexp_replace(coalesce({column}::VARCHAR, ''), '^{_UNICODE_SPACE}+|{_UNICODE_SPACE}+$', '', 'g')"


def trim_ascii(column: str) -> str:
    """Build an expression that trims ASCII whitespace."""
    return f"regexp_replace({column}, '^[[:space:]]+|[[:space:]]+$', '', 'g')"


def parse_field(column: str) -> str:
    """Build an expression that parses one of the feed's date or numeric fields."""
    trimmed = trim_ascii(column)
    if column == "order_date":
        pattern = r"'(?s)^(\d\d\d\d)(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?$'"
        year, month, day = (
            f"nullif(regexp_extract({trimmed}, {pattern}, {group}), '')"
            for group in (1, 2, 3)
        )
        return f"TRY_CAST(nullif({year}, '0000') || '-' || ifnull({month}, '1') || '-' || ifnull({day}, '1') AS DATE)"
    if column == "quantity":
        return rf"""CASE WHEN regexp_full_match({trimmed}, '[+-]?(\d+\.?\d*|\.\d+)')
            THEN TRY_CAST(regexp_replace({trimmed}, '^([+-]?)(\d*).*', '\10\2') AS INTEGER) END"""
    return rf"""CASE WHEN regexp_full_match({trimmed}, '(?i)[+-]?(inf|infinity|nan)') THEN TRY_CAST({trimmed} AS DOUBLE)
        ELSE TRY_CAST(regexp_extract({trimmed}, '(?i)^([+-]?(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?)[df]?$', 1) AS DOUBLE) END"""


def parse_lenient_number(column: str) -> str:
    """Build an expression that parses text as a double with the lenient rules used for profiling."""
    digits = r"\d+(_\d+)*"
    pattern = rf"(?i)[+-]?(({digits}(\.({digits})?)?|\.{digits})(e[+-]?{digits})?|inf|infinity|nan)"
    trimmed = stripped(column)
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN TRY_CAST(replace({trimmed}, '_', '') AS DOUBLE) END"


def _to_decimal(expr: str) -> str:
    return f"CASE WHEN abs({expr}) < 1e15 THEN TRY_CAST(({expr})::VARCHAR AS DECIMAL(38, 18)) END"


def round_to_cents(expr: str) -> str:
    """Build an expression that rounds a double's shortest decimal form to two places, with ties away from zero."""
    return f"coalesce(round({_to_decimal(expr)}, 2)::VARCHAR::DOUBLE, {expr})"


def sum_money(expr: str, halves_to_even: bool = False) -> str:
    """Build an exact decimal sum rounded to cents. NaN, infinities and very large values are summed as doubles."""
    exact_sum = f"sum({_to_decimal(expr)})"
    overflow_sum = f"sum({expr}) FILTER (WHERE abs({expr}) >= 1e15)"
    rounded = f"round({exact_sum}, 2)"
    if halves_to_even:
        rounded = f"CASE WHEN abs({exact_sum}) % 0.02 = 0.005 THEN {exact_sum} - sign({exact_sum}) * 0.005 ELSE {rounded} END"
    return f"coalesce({overflow_sum} + ifnull({exact_sum}::DOUBLE, 0), ({rounded})::VARCHAR::DOUBLE)"


def typed_rows(raw_relation: str) -> str:
    """Build a subquery that normalizes and casts raw fields and derives missing amounts."""
    return f"""(
    SELECT * REPLACE (coalesce(amount, {round_to_cents("quantity * unit_price")}) AS amount) FROM (
        SELECT * REPLACE (
            trim(order_id, ' ') AS order_id, trim(customer_id, ' ') AS customer_id,
            lower(trim(status, ' ')) AS status, upper(trim(currency, ' ')) AS currency,
            {parse_field("order_date")} AS order_date, {parse_field("quantity")} AS quantity,
            {parse_field("unit_price")} AS unit_price, {parse_field("amount")} AS amount)
        FROM {raw_relation}))"""


def checked_rows(raw_relation: str) -> str:
    """Build a subquery of typed rows with ``is_valid`` and the failed rules as ``broken`` (list) and ``reasons`` (text)."""
    failed_rule_exprs = ", ".join(
        f"CASE WHEN ({predicate}) IS NOT TRUE THEN '{name}' END"
        for name, _, predicate in RULES
    )
    return f"""(
    WITH typed_rows AS MATERIALIZED {typed_rows(raw_relation)}
    SELECT *, reasons = '' AS is_valid, CASE WHEN reasons = '' THEN [] ELSE string_split(reasons, ',') END AS broken
    FROM (SELECT *, concat_ws(',', {failed_rule_exprs}) AS reasons FROM typed_rows))"""


def latest(relation: str, key: str = "order_id", order: str = ARRIVAL_ORDER) -> str:
    """Build a subquery that deduplicates on ``key``, keeping the first row when sorted by ``order``."""
    return f"(SELECT * FROM {relation} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1)"


def valid_rows(raw_relation: str) -> str:
    """Build a subquery of the typed rows that pass every validation rule."""
    return f"(SELECT * FROM {checked_rows(raw_relation)} WHERE is_valid)"


def revenue_mart(relation: str, group_by: str = "order_date, status") -> str:
    """Build a subquery that aggregates revenue and order count per group."""
    return f"(SELECT {group_by}, {sum_money('amount')} AS revenue, count(*) AS orders FROM {relation} GROUP BY {group_by})"


def cells(relation: str, columns, value_fn=str, keep: str = "") -> str:
    """Build a subquery that unpivots ``columns`` to ``column_name`` and ``value``, after the expressions in ``keep``."""
    queries = [
        f"SELECT {keep} '{name}' AS column_name, {value_fn(name)} AS value FROM {relation}"
        for name in columns
    ]
    return f"({union(queries)})"


TYPED = typed_rows("order_feed")
CHECKED = checked_rows("order_feed")
VALID = valid_rows("order_feed")
SILVER = latest(VALID)
FAILURES = f"(SELECT *, unnest(broken) AS rule_name FROM {CHECKED})"
