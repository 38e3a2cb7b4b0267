"""Test the CSV readers on real files and against Python's csv module. The malformed files are synthetic."""

import csv
import io
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, transform

from feedgate.functions import csv_text
from feedgate.operators import csv_records
from feedgate.plans import feeds
from feedgate.sources import csv_files
from feedgate.sources.inputs import create_local_df
from tests.helpers import assert_same_rows, collect_rows

CSV_EDGE_CASES = [
    "",
    "plain",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "two\nlines",
    "\r\n\r\n",
    '",\n"',
    "back\\",
    "żółć 😀",
]


def test_read_by_position_pads_and_truncates_rows_and_ignores_header(spark, tmp_path):
    (tmp_path / "feed.csv").write_bytes(
        b'\nb,a\r\n1,2\r\n\r\n3\n4,5,6\n"","x,y"\nb,a\n'
    )
    df = csv_files.read_by_position(spark, str(tmp_path), ["a", "b"])
    assert collect_rows(df) == [
        (None, "x,y"),
        ("1", "2"),
        ("3", None),
        ("4", "5"),
        ("b", "a"),
    ]
    with pytest.raises(Exception, match="header"):
        csv_files.read_by_position(
            spark, str(tmp_path), ["a", "b"], check_header=True
        ).collect()


def test_read_by_position_truncates_very_wide_rows(spark, tmp_path):
    (tmp_path / "feed.csv").write_text("a,b\n1,2" + ",junk" * 50_000)
    assert collect_rows(
        csv_files.read_by_position(spark, str(tmp_path), ["a", "b"])
    ) == [("1", "2")]


def test_export_round_trip_preserves_data(spark, tmp_path):
    rows = [
        (left or None, right or None)
        for left in CSV_EDGE_CASES
        for right in CSV_EDGE_CASES
    ]
    csv_files.write_export(
        create_local_df(spark, rows, "header string, file string"),
        str(tmp_path / "export"),
    )
    export_df = csv_files.read_export(spark, str(tmp_path / "export"))
    assert export_df.columns == ["header", "file"]
    assert_same_rows(collect_rows(export_df), rows)


def test_parsed_records_match_python_csv(spark, tmp_path):
    rng = random.Random(3)
    buffer = io.StringIO(newline="")
    records = [
        [str(number), *rng.choices(CSV_EDGE_CASES, k=rng.choice([1, 2, 2, 3]))]
        for number in range(1, 400)
    ]
    csv.writer(buffer).writerows([["n", "a", "b"], *records])
    (tmp_path / "feed.csv").write_bytes(buffer.getvalue().encode())
    files_df = csv_records.split_files(
        csv_files.read_texts(spark, str(tmp_path)), "text"
    )
    expected = [tuple(cell or None for cell in [*record, ""][:3]) for record in records]
    assert_same_rows(
        collect_rows(
            csv_records.parse_records_by_header(files_df, ["n", "a", "b"]).drop("file")
        ),
        expected,
    )
    expected_ragged = [
        (int(record[0]), len(record)) for record in records if len(record) != 3
    ]
    assert (
        collect_rows(csv_records.ragged_records(files_df), "record_no", "found_cells")
        == expected_ragged
    )


def test_malformed_quote_handling_matches_python_csv(spark):
    rng = random.Random(4)
    texts = list(
        {"".join(rng.choices('a,""\r\n', k=rng.randrange(12))) for _ in range(5_000)}
    )
    records = transform(
        csv_text.records(col("text")), lambda record: csv_text.cells(record)
    )
    for text, actual in collect_rows(
        create_local_df(spark, zip(texts), "text string"), "text", records
    ):
        assert actual == [
            record for record in csv.reader(io.StringIO(text, newline="")) if record
        ]


def test_large_quoted_cell_is_not_truncated(spark):
    cell = 'line "one",\n' * 100_000
    texts_df = create_local_df(
        spark, [('a,b\n"' + cell.replace('"', '""') + '",end\n',)], "text string"
    )
    assert collect_rows(
        csv_records.parse_records_by_header(
            csv_records.split_files(texts_df, "text"), ["a", "b"]
        )
    ) == [(cell, "end")]


def test_archived_files_are_unpacked_verbatim_with_trailing_newline(spark, hostile_dir):
    output_dir = Path(feeds.unpack_deliveries(spark, hostile_dir))
    unpacked = {
        path.parent.name: path.read_bytes() for path in output_dir.rglob("part-*")
    }
    archived = feeds.read_archived_files(spark, hostile_dir).collect()
    assert unpacked == {
        f"file_id={file.file_id}": file.csv_text.encode() + b"\n" for file in archived
    }
