"""Tests for casting raw strings, using examples and pure-Python reference parsers for the same grammar.

The malformed strings are synthetic test data.
"""

import math
import random
import re
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from feedgate import orders
from feedgate.functions import parsing, text
from feedgate.functions.money import control_total, revenue_sum
from feedgate.operators import cleaning
from feedgate.sources.inputs import create_local_df
from tests.helpers import assert_same_rows, raw, collect_rows, settings

SEED_STRINGS = [
    "2025-03-09",
    "2024-2-29",
    "2025-3-4 1",
    "2025-03",
    "2025",
    "7",
    "12",
    "2.70",
    "19.99",
    "1e2",
    "1_000",
    "inf",
]
NOISE_TOKENS = [
    *"0123456789",
    *"+-.,:eEdfxpT_ \t\n/",
    "\x01",
    "\x1f",
    "\x7f",
    "\xa0",
    "٣",
    "~",
    "NaN",
    "",
]


def generate_fuzzed_strings():
    rng = random.Random(5)
    strings = {None, "", ":", *SEED_STRINGS}
    for _ in range(12_000):
        chars = list(rng.choice(SEED_STRINGS))
        for _ in range(rng.choice([1, 1, 2, 3])):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randrange(2)] = rng.choice(NOISE_TOKENS)
        strings.add("".join(chars))
    return list(strings)


def expected_date(value):
    match = re.fullmatch(
        r"(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?",
        value.strip(text.ASCII_SPACE),
        re.A | re.S,
    )
    try:
        return match and date(*[int(part or 1) for part in match.groups()])
    except ValueError:
        return None


def expected_int(value):
    if match := re.fullmatch(
        r"([+-]?)(?:(\d+)\.?\d*|\.\d+)", value.strip(text.ASCII_SPACE), re.A
    ):
        number = int(match[1] + (match[2] or "0"))
        return number if -(2**31) <= number < 2**31 else None
    return None


def expected_double(value):
    pattern = (
        r"([+-]?(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?)[df]?|([+-]?(?:inf|infinity|nan))"
    )
    match = re.fullmatch(pattern, value.strip(text.ASCII_SPACE), re.A | re.I)
    return match and float(match[1] or match[2])


def expected_lenient(value):
    try:
        return float(value.strip()) if value.strip().isascii() else None
    except ValueError:
        return None


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("parse", "expected"),
    [
        (parsing.parse_date, expected_date),
        (parsing.parse_int, expected_int),
        (parsing.parse_double, expected_double),
        (parsing.parse_lenient_number, expected_lenient),
    ],
)
def test_parsers_match_python_reference(spark, ansi, parse, expected):
    strings = generate_fuzzed_strings()
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = collect_rows(
            create_local_df(spark, zip(strings), "text string").repartition(2),
            "text",
            parse(col("text")),
        )
    assert_same_rows(
        parsed,
        [(value, None if value is None else expected(value)) for value in strings],
    )


def test_strip_whitespace_matches_python(spark):
    strings = [
        *generate_fuzzed_strings(),
        *[
            f"{chr(codepoint)}{body}{chr(codepoint)}"
            for codepoint in range(0x3002)
            for body in ["", "x"]
        ],
    ]
    df = create_local_df(spark, zip(strings), "text string")
    value = col("text")
    expected = [
        (item, (item or "").strip(), not (item or "").strip()) for item in strings
    ]
    assert_same_rows(
        collect_rows(df, value, text.strip_whitespace(value), text.is_blank(value)),
        expected,
    )


def test_fields_are_trimmed_case_normalized_and_cast(spark):
    df = raw(
        spark,
        {
            "order_id": " A-1 ",
            "customer_id": "  ",
            "status": " Placed\t",
            "currency": "eur",
        },
    )
    assert collect_rows(orders.cast_fields(df)) == [
        ("A-1", "", date(2025, 3, 3), "placed\t", 4, 2.5, 10.0, "EUR")
    ]


@pytest.mark.parametrize(
    ("change", "amount"),
    [
        ({"amount": "1.239"}, 1.239),
        ({"amount": None}, 10.0),
        ({"amount": "oops"}, 10.0),
        ({"amount": None, "quantity": "2.9"}, 5.0),
        ({"amount": None, "quantity": "1", "unit_price": "1.005"}, 1.01),
        ({"amount": None, "unit_price": "inf"}, math.inf),
        ({"amount": None, "unit_price": None}, None),
    ],
)
def test_amount_is_derived_only_when_missing_or_unparseable(spark, change, amount):
    assert orders.cast_fields(raw(spark, change)).first().amount == amount


def test_cast_preserves_extra_columns_and_column_order(spark):
    df = raw(spark, {}).select(lit(1).alias("a.b"), *reversed(orders.FIELDS))
    assert orders.cast_fields(df).columns == df.columns


def test_cast_rejects_unsupported_type(spark):
    with pytest.raises(ValueError, match="decimal"):
        cleaning.cast_columns(raw(spark, {}), {"amount": "decimal"})


def test_append_batches_unions_by_name_and_keeps_duplicates(spark):
    batch_df = raw(spark, {})
    assert (
        collect_rows(
            cleaning.append_batches(batch_df, batch_df.select(*reversed(orders.FIELDS)))
        )
        == collect_rows(batch_df) * 2
    )


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_half_cent_rounding_is_independent_of_partitioning(spark, partitions):
    amounts_df = create_local_df(
        spark, zip([0.1] * 1_000 + [1e6, -1e6, 0.125]), "amount double"
    ).repartition(partitions)
    assert tuple(
        amounts_df.agg(revenue_sum(col("amount")), control_total(col("amount"))).first()
    ) == (100.13, 100.12)
