"""DuckDB SQL reference queries for the jobs in ``profiles``."""

from feedgate.plans.feeds_sql import (
    FIELD_NAMES,
    cells,
    count_where,
    parse_lenient_number,
    sum_money,
    stripped,
    union,
)

VALUE_DISTRIBUTION = f"""
SELECT column_name, value, count(*) AS n_rows
FROM {cells("order_feed", ["status", "currency"], stripped)} GROUP BY ALL"""

BLANK_COUNTS = f"""
SELECT sender, column_name, count(*) AS total_rows, {count_where("value IS NULL")} AS null_cells,
       {count_where(stripped("value") + " = ''")} AS blank_cells
FROM {cells("(SELECT *, NULL::VARCHAR AS channel FROM order_feed)", [*FIELD_NAMES, "channel"], keep="sender,")}
GROUP BY ALL"""

LENIENT_TOTALS = f"""
SELECT batch_id, count(number) AS parsed_cells, {count_where("number IS NULL")} AS skipped_cells,
       coalesce({sum_money("number", halves_to_even=True)}, 0) AS total
FROM (SELECT batch_id, {parse_lenient_number("amount")} AS number FROM order_feed) GROUP BY batch_id"""

PROFILE_COLUMNS = union(
    f"""SELECT '{name}' AS column_name,
               ((SELECT count(*) FROM order_feed) - coalesce(sum(n), 0))::BIGINT AS blank_cells,
               count(*) AS distinct_values, {count_where("n = 1")} AS single_values,
               min(length(value))::INTEGER AS min_length, max(length(value))::INTEGER AS max_length,
               first(value ORDER BY n DESC, value) AS top_value, coalesce(max(n), 0) AS top_rows
        FROM (SELECT {stripped(name)} AS value, count(*) AS n FROM order_feed GROUP BY ALL) WHERE value <> ''"""
    for name in FIELD_NAMES
)

_SHAPE_COLUMNS = [name for name in FIELD_NAMES if name not in ("status", "currency")]
PROFILE_VALUE_SHAPES = f"""
SELECT column_name, regexp_replace(regexp_replace(value, '[0-9]+', '9', 'g'), '[a-zA-Z]+', 'A', 'g') AS shape,
       count(*) AS n_rows, min(value) AS example, min(received_at) AS first_seen
FROM {cells("order_feed", _SHAPE_COLUMNS, keep="received_at,")} GROUP BY ALL"""
