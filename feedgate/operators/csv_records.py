"""Parse and validate CSV files that each have their own header.

The input, produced by ``split_files``, has one row per file with its ``header`` cells and all its ``records``,
including the header record. Any other columns, such as the file name, pass through.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    col,
    count,
    desc,
    from_json,
    get,
    lit,
    posexplode,
    posexplode_outer,
    size,
    when,
)

from feedgate.functions import csv_text
from feedgate.functions.columns import sum_of

# Maximum distinct column names across all files. Exceeding it indicates that the files lack real headers.
MAX_COLUMNS = 5_000


def split_files(files: DataFrame, text_col: str) -> DataFrame:
    """Replace ``text_col``, which holds a file's full content, with its ``header`` and ``records``."""
    content = col(text_col)
    return files.withColumns(
        {"header": csv_text.header(content), "records": csv_text.records(content)}
    ).drop(text_col)


def header_names(files: DataFrame) -> list[str]:
    """Return the distinct non-empty column names across all headers, ordered by earliest position."""
    name_positions = (
        _group_by_header_name(files)
        .agg(F.min("position").alias("position"))
        .take(MAX_COLUMNS + 1)
    )
    if len(name_positions) > MAX_COLUMNS:
        raise ValueError(f"The headers name more than {MAX_COLUMNS} columns.")
    return [
        row.name
        for row in sorted(name_positions, key=lambda row: (row.position, row.name))
    ]


def has_too_many_names(files: DataFrame) -> Column:
    """Return a predicate for the files to exclude so that at most ``MAX_COLUMNS`` distinct column names remain.

    Files with wide headers and rare names are excluded first.
    """
    name_stats = _group_by_header_name(files).agg(
        F.min("width").alias("width"), count("*").alias("uses")
    )
    top_names = [
        row.name
        for row in name_stats.orderBy("width", desc("uses"), "name").take(
            MAX_COLUMNS + 1
        )
    ]
    if len(top_names) <= MAX_COLUMNS:
        return lit(False)
    allowed = from_json(lit(json.dumps(["", *top_names[:-1]])), "array<string>")
    return size(array_except("header", allowed)) > 0


def parse_records_by_header(
    files: DataFrame, names: Sequence[str] | Mapping[str, str]
) -> DataFrame:
    """Return one row per record, selecting cells by header name. Pass a mapping to rename the output columns.

    Names must match exactly, and the last occurrence of a duplicate name is used. Absent names, missing cells and empty
    cells all yield null. Positions are looked up once per file, not per record.
    """
    aliases = (
        names if isinstance(names, Mapping) else dict(zip(names, names, strict=True))
    )
    positions = array(
        *[csv_text.last_position(col("header"), name) for name in aliases]
    )
    records = _explode_records(files.withColumn("_positions", positions))
    values = [get("_cells", col("_positions")[index]) for index in range(len(aliases))]
    output_cols = [
        when(value != "", value).alias(name)
        for value, name in zip(values, aliases.values(), strict=True)
    ]
    return records.select(*_passthrough_columns(files), *output_cols)


def ragged_records(files: DataFrame) -> DataFrame:
    """Return the records that have fewer or more cells than their file's header, with their original text."""
    expected = col("expected_cells")
    actual = size("_cells")
    records = _explode_records(files.withColumn("expected_cells", size("header")))
    return records.filter(actual != expected).select(
        *_passthrough_columns(files),
        col("_record_no").cast("bigint").alias("record_no"),
        expected,
        actual.alias("found_cells"),
        when(actual < expected, "short").otherwise("long").alias("problem"),
        col("_record").alias("record_text"),
    )


def check_headers(headers: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Validate each ``header`` against the expected names by exact match, and replace it with the results.

    ``verdict`` is the first that applies of empty, ok, missing (a name is absent), extended (extra names follow the
    expected ones) and reordered. Only an ``ok`` file is safe to read by position.
    """
    header = col("header")
    expected_header = lit(list(expected))
    missing = array_except(expected_header, header)
    misplaced = sum_of(
        (~get(header, index).eqNullSafe(name)).cast("int")
        for index, name in enumerate(expected)
    )
    verdict = (
        when(size(header) == 0, "empty")
        .when(header == expected_header, "ok")
        .when(size(missing) > 0, "missing")
        .when(misplaced == 0, "extended")
        .otherwise("reordered")
    )
    result_cols = {
        "verdict": verdict,
        "missing_columns": array_join(missing, ","),
        "extra_columns": array_join(
            F.filter(header, lambda name: ~name.isin("", *expected)), ","
        ),
        "misplaced": misplaced,
    }
    return headers.withColumns(result_cols).drop("header")


def _group_by_header_name(files: DataFrame) -> GroupedData:
    cells = files.select(
        size("header").alias("width"), posexplode("header").alias("position", "name")
    )
    return cells.filter(col("name") != "").groupBy("name")


def _passthrough_columns(files: DataFrame) -> list[str]:
    return files.drop("header", "records").columns


def _explode_records(files: DataFrame) -> DataFrame:
    return (
        files.select("*", posexplode_outer("records").alias("_record_no", "_record"))
        .filter(col("_record_no") > 0)
        .withColumn("_cells", csv_text.cells(col("_record")))
    )
