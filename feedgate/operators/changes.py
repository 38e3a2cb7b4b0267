"""Derive changes to stored rows from full snapshots, corrections, or realignment of shifted columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, when

from feedgate.functions.columns import explode_entries, sum_of
from feedgate.functions.dates import to_calendar_date


def classify_snapshot_changes(
    target: DataFrame, snapshot: DataFrame, quarantined: DataFrame, key: str
) -> DataFrame:
    """Return every key in either table with the ``action`` that syncs ``target`` to ``snapshot``.

    Both tables must have unique, non-null keys. The action is insert, update, same, delete or hold. A key missing from
    the snapshot is held rather than deleted if it is among the snapshot's ``quarantined`` rows, since it was delivered
    but was invalid. Deletes and holds carry the target's values.
    """
    value_cols = [name for name in target.columns if name != key]
    old, new = col("_old"), col("_new")
    action = (
        when(old.isNull(), "insert")
        .when(new.isNull(), when(col("_held"), "hold").otherwise("delete"))
        .when(old == new, "same")
        .otherwise("update")
    )
    quarantined_keys = quarantined.select(key, lit(True).alias("_held")).distinct()
    return (
        target.select(key, struct(*value_cols).alias("_old"))
        .join(quarantined_keys, key, "left")
        .join(snapshot.select(key, struct(*value_cols).alias("_new")), key, "full")
        .select(key, coalesce(new, old).alias("_row"), action.alias("action"))
        .select(key, "_row.*", "action")
    )


def apply_fixes(df: DataFrame, fixes: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Overwrite each field with its latest correction, even a null one, and add a ``fixed_fields`` count.

    ``fixes`` has fix_id, row_id, column_name, new_value and fixed_at. Fixes for other rows or columns are ignored.
    """
    fixed_fields = sum_of(
        col(f"_fix_{field}").isNotNull().cast("int") for field in fields
    )
    return (
        df.join(_latest_fixes(fixes, fields, ["row_id"]), "row_id", "left")
        .withColumns(_corrected_columns(fields) | {"fixed_fields": fixed_fields})
        .select(*df.columns, "fixed_fields")
    )


def daily_states(
    df: DataFrame, fixes: DataFrame, fields: Sequence[str], start_date_col: str
) -> DataFrame:
    """Return each row's state at the end of each ``day``: its start date and every later date with fixes.

    Corrections apply as in ``apply_fixes``. They are aggregated to one row per day first, so the size of a row's
    window is bounded by the number of days.
    """
    daily_fixes = _latest_fixes(
        fixes.withColumn("day", to_calendar_date("fixed_at")), fields, ["row_id", "day"]
    )
    versions = df.join(daily_fixes, "row_id").unionByName(df, allowMissingColumns=True)
    cumulative_window = Window.partitionBy("row_id").orderBy("day")
    return (
        versions.withColumn("day", greatest("day", start_date_col))
        .withColumns(
            {
                f"_fix_{field}": F.max(f"_fix_{field}").over(cumulative_window)
                for field in fields
            }
        )
        .withColumns(_corrected_columns(fields))
        .select(*df.columns, "day")
    )


def generate_realignments(raw_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Generate all candidate realignments for each row whose last field is null.

    Each candidate assumes that ``missing_field`` was omitted, shifting later values left. It sets that field to null
    and shifts those values back.
    """
    cells = [col(name) for name in fields[:-1]]
    null_cell = lit(None).cast("string")
    candidates = explode_entries(
        {"missing_field": missing}
        | dict(zip(fields, [*cells[:index], null_cell, *cells[index:]], strict=True))
        for index, missing in enumerate(fields[:-1])
    )
    return raw_df.filter(col(fields[-1]).isNull()).select(
        *raw_df.drop(*fields).columns, candidates
    )


def _latest_fixes(
    fixes: DataFrame, fields: Sequence[str], by: Sequence[str]
) -> DataFrame:
    candidate = struct("fixed_at", "fix_id", "new_value")
    return fixes.groupBy(*by).agg(
        *[
            F.max(when(col("column_name") == field, candidate)).alias(f"_fix_{field}")
            for field in fields
        ]
    )


def _corrected_columns(fields: Sequence[str]) -> dict[str, Column]:
    fix_cols = {field: col(f"_fix_{field}") for field in fields}
    return {
        name: when(fix.isNull(), col(name)).otherwise(fix["new_value"])
        for name, fix in fix_cols.items()
    }
