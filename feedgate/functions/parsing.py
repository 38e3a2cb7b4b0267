"""Lenient parsers that return null for malformed input, regardless of ANSI mode.

Each cast is guarded by a regex. This defines the accepted formats and keeps invalid values away from ``try_cast``,
which throws and catches an exception for every value it rejects. Common formats, on which Spark's cast and the regex
always agree, take a fast path that skips the regex and cuts the cost of parsing by more than half.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    instr,
    lit,
    octet_length,
    replace,
    substring,
    substring_index,
    try_to_date,
    when,
)

from feedgate.functions.text import strip_whitespace


def _signed_pattern(unsigned_pattern: str) -> str:
    return rf"(?i)\A\s*+[+-]?(?:{unsigned_pattern})\s*+\z"


_DATE = r"\A\s*+(?!0000)\d{4}(?:(?:-\d\d?){0,2}+\s*+\z|-\d\d?-\d\d?[ T])"
_WHOLE_NUMBER = _signed_pattern(r"\d++(?:\.\d*+)?")
_BARE_FRACTION = _signed_pattern(r"\.\d++")
_REAL_NUMBER = _signed_pattern(
    r"(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?[df]?|inf|infinity"
)
_NOT_A_NUMBER = _signed_pattern("nan")
_DIGITS = r"\d++(?:_\d++)*+"
_LENIENT_NUMBER = _signed_pattern(
    rf"(?:{_DIGITS}\.?(?:{_DIGITS})?|\.{_DIGITS})(?:e[+-]?{_DIGITS})?|inf|infinity"
)


def parse_date(text: Column) -> Column:
    """Parse a date in ``yyyy``, ``yyyy-m`` or ``yyyy-m-d`` format. A time may follow the day and is ignored."""
    use_fast_path = (
        (octet_length(text) == 10)
        & (instr(text, "-") == 5)
        & _has_digits_at_both_ends(text)
    )
    return when(use_fast_path | text.rlike(_DATE), try_to_date(text))


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer. Decimals are truncated, so ``2.7`` is 2 and ``.5`` is 0; exponents are rejected."""
    integer_part = substring_index(text, ".", 1).try_cast("int")
    return (
        when(
            (octet_length(text) == 1) & text.between("0", "9"), F.ascii(text) - ord("0")
        )
        .when(text.rlike(_WHOLE_NUMBER), integer_part)
        .when(text.rlike(_BARE_FRACTION), 0)
    )


def parse_double(text: Column) -> Column:
    """Parse a double: decimal or scientific notation with an optional ``d`` or ``f`` suffix, infinity or NaN."""
    is_number = _is_plain_number(text) | text.rlike(_REAL_NUMBER)
    return when(is_number, text.try_cast("double")).when(
        text.rlike(_NOT_A_NUMBER), float("nan")
    )


def parse_lenient_number(text: Column) -> Column:
    """Parse a number for profiling. Allows Unicode padding and single underscores between digits, but no suffixes."""
    trimmed = strip_whitespace(text)
    number = replace(trimmed, lit("_")).try_cast("double")
    return (
        when(_is_plain_number(text) & ~text.contains("_"), text.try_cast("double"))
        .when(trimmed.rlike(_LENIENT_NUMBER), number)
        .when(trimmed.rlike(_NOT_A_NUMBER), float("nan"))
    )


def loses_fraction(text: Column) -> Column:
    """Check whether ``parse_int`` truncates a non-zero fractional part. Assumes the text is parseable."""
    return text.rlike(r"\.0*+[1-9]")


def lacks_day(text: Column) -> Column:
    """Check whether ``parse_date`` has to default the day. Assumes the text is parseable."""
    return ~text.rlike(r"\A\s*+\d{4}-\d\d?-")


def _is_plain_number(text: Column) -> Column:
    return _has_digits_at_both_ends(text) & ~text.contains(",")


def _has_digits_at_both_ends(text: Column) -> Column:
    """Check that the text starts with 1-9 and ends with a digit.

    Excluding a leading zero rules out year 0 and hexadecimal numbers. The upper bound ``:`` sorts right after ``9``.
    """
    return text.between("1", ":") & substring(text, -1, 1).between("0", "9")
