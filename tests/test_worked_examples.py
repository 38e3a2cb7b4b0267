"""Hand-computed expected results for ambiguous boundary conditions. All rows are synthetic."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from typing import NamedTuple

import pytest

from feedgate.operators.triage import suggest_values
from tests.helpers import raw, collect_rows

INVALID_OVERRIDE = {"status": "lost"}


class Example(NamedTuple):
    """A job test case: feed rows as overrides of a valid row, other tables, and expected rows for selected columns."""

    feed: Sequence[dict]
    columns: str
    expected: Sequence[tuple]
    tables: Mapping[str, list] = {}
    where: str = "true"


def march_date(day):
    return date(2025, 3, day)


def on(day, time="12:00"):
    return {"received_at": f"2025-03-{day:02} {time}"}


def make_order_state(day, status):
    return {"order_date": day and str(march_date(day)), "status": status}


def account(customer_id, merged_into=None, opened_on=None):
    return {
        "customer_id": customer_id,
        "merged_into": merged_into,
        "opened_on": opened_on,
    }


def rule(rule_id, column, kind, **extra_fields):
    return dict(
        rule_id=rule_id,
        suite="finance",
        rule_name=f"r{rule_id}",
        column_name=column,
        kind=kind,
        **extra_fields,
    )


def make_correction(fix_id, row_id, day, value, column="status"):
    return dict(
        fix_id=fix_id,
        row_id=row_id,
        column_name=column,
        new_value=value,
        fixed_at=datetime(2025, 3, day),
    )


def test_no_suggestion_when_edit_distance_is_tied(spark):
    df = raw(spark, {"currency": "SOK"}, {"currency": "SEC"})
    suggestions_df = suggest_values(df, {"currency": ["SEK", "NOK"]}, {"currency": 1})
    assert collect_rows(suggestions_df, "value", "suggestion", "distance") == [
        ("SEC", "SEK", 1),
        ("SOK", None, None),
    ]
