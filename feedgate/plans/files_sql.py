"""DuckDB reference queries for the jobs in ``files``."""

from feedgate.plans.feeds_sql import FIELD_NAMES

_CELL = r'(?:"(?:[^"]|"")*"?)?[^,\r\n]*'


def _split_record(record: str) -> str:
    return rf"""list_transform(regexp_extract_all(',' || {record}, ',({_CELL})', 1), lambda cell:
        CASE WHEN cell LIKE '"%' THEN replace(regexp_extract(cell, '^"((?:[^"]|"")*)', 1), '""', '"') ELSE cell END)"""


RECORDS = rf"""(
SELECT file_id, record_no, cells, first(cells) OVER (PARTITION BY file_id ORDER BY record_no) AS header
FROM (SELECT file_id, record_no, {_split_record("record")} AS cells
      FROM (SELECT file_id, unnest(records) AS record, generate_subscripts(records, 1) - 1 AS record_no
            FROM (SELECT file_id,
                         list_filter(regexp_extract_all(csv_text, '{_CELL}(?:,{_CELL})*'), lambda r: r <> '') AS records
                  FROM feed_files))))"""

READ_RAW_CSV = rf"""
SELECT file_id, {", ".join(f"nullif(cells[{n}], '') AS {name}" for n, name in enumerate(FIELD_NAMES, 1))}
FROM (SELECT file_id, {_split_record("line")} AS cells
      FROM (SELECT file_id, unnest(list_filter(regexp_split_to_array(csv_text, '[\r\n]'),
                                               lambda l: regexp_matches(l, '[^[:space:]]'))[2:]) AS line
            FROM feed_files))"""

_BY_NAME = ", ".join(
    f"nullif(cells[len(header) + 1 - list_position(list_reverse(header), '{name}')], '') AS {name}"
    for name in [*FIELD_NAMES, "channel", "note"]
)
READ_SNAPSHOT_CSV = f"SELECT file_id, {_BY_NAME} FROM {RECORDS} WHERE record_no > 0"

CHECK_CSV_HEADERS = f"""
WITH headers AS (
    SELECT file_id, coalesce(header, []) AS header, {list(FIELD_NAMES)} AS wanted
    FROM feed_files LEFT JOIN (SELECT * FROM {RECORDS} WHERE record_no = 0) USING (file_id))
SELECT file_id,
       CASE WHEN len(header) = 0 THEN 'empty' WHEN header = wanted THEN 'ok'
            WHEN NOT list_has_all(header, wanted) THEN 'missing' WHEN header[:8] = wanted THEN 'extended'
            ELSE 'reordered' END AS verdict,
       coalesce(array_to_string([n FOR n IN wanted IF NOT list_contains(header, n)], ','), '') AS missing_columns,
       coalesce(array_to_string([n FOR n IN header IF n <> '' AND NOT list_contains(wanted, n)], ','), '')
           AS extra_columns,
       len([i FOR i IN range(1, 9) IF header[i] IS DISTINCT FROM wanted[i]])::INTEGER AS misplaced
FROM headers"""

QUARANTINE_RAGGED_LINES = f"""
SELECT file_id, record_no, len(header)::INTEGER AS expected_cells, len(cells)::INTEGER AS found_cells,
       CASE WHEN len(cells) < len(header) THEN 'short' ELSE 'long' END AS problem
FROM {RECORDS} WHERE len(cells) <> len(header)"""

FIND_REPEATED_FILES = """
SELECT file_id, delivered_at,
       first(file_id) OVER (PARTITION BY csv_text ORDER BY delivered_at, file_id) AS first_file_id
FROM feed_files QUALIFY file_id <> first_file_id"""
