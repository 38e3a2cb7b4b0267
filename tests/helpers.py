"""Helpers for building small test inputs and comparing results. All rows built here are synthetic."""

import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest

from feedgate import orders
from feedgate.lakehouse import layout
from feedgate.operators import skew
from feedgate.sources.inputs import create_local_df
from feedgate.sources.tables import StoredTable

VALID_ROW = {
    "order_id": "A-1",
    "customer_id": "K-1",
    "order_date": "2025-03-03",
    "status": "placed",
    "quantity": "4",
    "unit_price": "2.50",
    "amount": "10.00",
    "currency": "EUR",
}
HEADER = ",".join(VALID_ROW)


def line(**changes):
    """Build a CSV line from ``VALID_ROW`` with the given overrides."""
    return ",".join((VALID_ROW | changes).values())


def raw(spark, *changes):
    """Build a raw DataFrame with one row per dict of ``VALID_ROW`` overrides."""
    return create_local_df(
        spark,
        [(VALID_ROW | overrides).values() for overrides in changes],
        orders.RAW_SCHEMA,
    )


def make_landed_df(*changes):
    """Build a list of landed row dicts from ``VALID_ROW`` overrides, with IDs from 1. Pass timestamps as ISO strings."""
    rows = []
    for row_id, overrides in enumerate(changes, 1):
        row = (
            {
                "row_id": row_id,
                "batch_id": 1,
                "sender": "shop",
                "received_at": "2025-03-03 12:00",
            }
            | VALID_ROW
            | overrides
        )
        rows.append(row | {"received_at": datetime.fromisoformat(row["received_at"])})
    return rows


def landed(spark, *changes):
    """Return the rows from ``make_landed_df`` as a DataFrame."""
    return create_local_df(
        spark, [row.values() for row in make_landed_df(*changes)], orders.LANDED_SCHEMA
    )


def collect_rows(df, *columns):
    """Collect rows as a sorted list of tuples, optionally selecting only the given columns."""
    return sorted(
        _to_tuples((df.select(*columns) if columns else df).toArrow()), key=_sort_key
    )


def collect_column(df, column):
    """Collect the sorted values of one column."""
    return [value for (value,) in collect_rows(df, column)]


def run_sql(data_dir, sql):
    """Run DuckDB SQL over a data folder and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, data_dir, sql):
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order. NaN equals NaN, and floats are compared with a small tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got!r:.600} != {wanted!r:.600}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_plan_ancestors(plan, marker):
    """Return the plan lines on the path from the node containing ``marker`` to the root."""
    lines = plan[: plan.index(marker)].splitlines()
    ancestors = []
    depth = math.inf
    for node in reversed(lines):
        if (indent := len(node) - len(node.lstrip(" :+-"))) < depth:
            ancestors, depth = [*ancestors, node], indent
    return "\n".join(ancestors)


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session config values."""
    originals = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in originals.items():
            spark.conf.set(key, value)


@contextmanager
def small_size_limits(spark):
    """Lower the size thresholds so that small inputs exercise the code paths for hot keys and large batches."""
    with (
        patch.object(skew, "HOT_KEY_ROWS", 12),
        patch.object(layout, "TASK_ROWS", 20),
        settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}),
        settings(
            spark,
            {
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.files.maxPartitionBytes": "8000",
            },
        ),
    ):
        yield


@contextmanager
def crash_before_committing(table_name):
    """Simulate a job crash by failing every write to ``table_name`` after its files are written but before the commit."""
    original_commit = StoredTable._commit

    def failing_commit(table, *args):
        if table.path.endswith(f"/{table_name}"):
            raise RuntimeError("stopped for the test")
        original_commit(table, *args)

    with patch.object(StoredTable, "_commit", failing_commit), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


def _to_tuples(table):
    return list(zip(*[column.to_pylist() for column in table.columns], strict=True))


def _values_equal(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _sort_key(row):
    return [
        (
            value is not None,
            value != value,
            0 if value is None or value != value else value,
        )
        for value in row
    ]
