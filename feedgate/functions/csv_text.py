"""Expressions that split CSV text into records and cells.

Spark's CSV reader applies one header to a whole directory and does not expose a record's cell count. These expressions
are for jobs that need per-file headers, cell counts or the raw text. All regex quantifiers are possessive, so matching
takes linear time and constant stack space regardless of cell length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    transform,
    when,
)

_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_CELL = rf'(?:"{_QUOTED_TEXT}"?+)?+[^,\r\n]*+'
_SIMPLE_CELL = r'(?:"[^",]*+"|[^",]*+)'
# A quote opens a quoted cell only at the start of a cell. Anywhere else it is a literal character.
_STRAY_QUOTE = r'(?<=[^,\r\n])"'
_RECORD = rf'(?:[^"\r\n]++|{_STRAY_QUOTE}|"{_QUOTED_TEXT}"?+)++'


def records(text: Column) -> Column:
    """Split CSV text into non-empty records on LF, CRLF or CR, except inside quoted cells."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def first_record(text: Column) -> Column:
    """Return the first non-empty record, or an empty string if there is none."""
    return regexp_extract(text, _RECORD, 0)


def cells(record: Column) -> Column:
    """Split a record into cells, removing enclosing quotes and unescaping doubled quotes."""
    raw_cells = regexp_extract_all(concat(lit(","), record), lit(f",({_CELL})"), 1)
    return (
        when(~record.contains('"'), split(record, ","))
        .when(
            record.rlike(rf"\A{_SIMPLE_CELL}(?:,{_SIMPLE_CELL})*+\z"),
            split(replace(record, lit('"')), ","),
        )
        .otherwise(transform(raw_cells, _unquote))
    )


def header(text: Column) -> Column:
    """Return the cells of the first record, or an empty array if there are no records."""
    header_record = first_record(text)
    return when(header_record != "", cells(header_record)).otherwise(array())


def last_position(header_names: Column, name: str) -> Column:
    """Return the zero-based index of the last occurrence of ``name`` in a header, or null if it is absent."""
    position_from_end = array_position(reverse(header_names), name)
    return when(position_from_end > 0, size(header_names) - position_from_end).cast(
        "int"
    )


def lines(text: Column) -> Column:
    """Split text into non-blank lines on LF, CRLF or CR, even inside quotes."""
    return regexp_extract_all(text, lit(r"(?<![^\r\n])[ \t\x0B\f]*+[^\r\n]++"), 0)


def _unquote(cell: Column) -> Column:
    quoted_pattern = rf'\A"({_QUOTED_TEXT})"?'
    unescaped = replace(regexp_extract(cell, quoted_pattern, 1), lit('""'), lit('"'))
    after_closing_quote = regexp_replace(cell, quoted_pattern, "")
    return when(cell.startswith('"'), concat(unescaped, after_closing_quote)).otherwise(
        cell
    )
