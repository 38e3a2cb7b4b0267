"""Column expressions for raw strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, regexp_replace, substring, when

ASCII_SPACE = " \t\n\x0b\x0c\r"
# All Unicode whitespace characters; U+3000 is the highest such code point.
UNICODE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())


def strip_whitespace(value: Column) -> Column:
    """Cast to string and trim Unicode whitespace. Null becomes the empty string."""
    text = value.cast("string")
    # Fast path: trimming a character set is slow, and most values begin and end with visible ASCII.
    is_trimmed = text.between("!", "~") & substring(text, -1, 1).between("!", "~")
    return (
        when(text.isNull(), "")
        .when(is_trimmed, text)
        .otherwise(btrim(text, lit(UNICODE_SPACE)))
    )


def is_blank(value: Column) -> Column:
    """Check whether a value is null, empty or only Unicode whitespace. Used for profiling; rules reject only null."""
    text = value.cast("string")
    return text.isNull() | (
        ~text.between("!", "~") & (btrim(text, lit(UNICODE_SPACE)) == "")
    )


def is_missing(text: Column) -> Column:
    """Check whether there is nothing to parse: the text is null, empty or only ASCII whitespace."""
    return text.isNull() | (btrim(text, lit(ASCII_SPACE)) == "")


def shape(text: Column) -> Column:
    """Return a value's format pattern: each run of ASCII digits becomes ``9`` and each run of ASCII letters ``A``."""
    return regexp_replace(regexp_replace(text, "[A-Za-z]+", "A"), "[0-9]+", "9")
