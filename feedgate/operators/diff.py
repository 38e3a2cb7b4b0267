"""Compare two versions of a table on their raw values. Columns are matched by name, and the schemas may differ."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
)

from feedgate.functions.columns import (
    explode_entries,
    col_or_null,
    hash_prefixed_key,
    sum_if,
)
from feedgate.functions.money import control_total, stable_sum
from feedgate.functions.text import strip_whitespace
from feedgate.operators import profile
from feedgate.operators.joins import join_null_safe, salted_lookup_join
from feedgate.sources.inputs import create_local_df

SECTIONS = ("rows", "distribution", "blanks", "total")


def union_sides(
    baseline: DataFrame,
    current: DataFrame,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Map both versions to a common schema with ``transform``, tag them with ``is_current`` and union them."""
    before = transform(baseline)
    after = transform(current)
    return before.withColumn("is_current", lit(False)).unionByName(
        after.withColumn("is_current", lit(True))
    )


def side_counts() -> list[Column]:
    """Return the ``baseline_rows`` and ``current_rows`` aggregates for the output of ``union_sides``."""
    return [
        count_if(~col("is_current")).alias("baseline_rows"),
        count_if("is_current").alias("current_rows"),
    ]


def diff_distribution(
    baseline: DataFrame, current: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count every stripped value in both versions, including unchanged ones, and flag ``new`` or ``gone`` values.

    Uses a single aggregation over both sides instead of a join, so it scales to high-cardinality columns.
    """
    unpivoted = union_sides(
        baseline, current, lambda df: df.select(profile.unpivot_stripped(df, columns))
    )
    before = col("baseline_rows")
    after = col("current_rows")
    counts = unpivoted.groupBy("column_name", "value").agg(*side_counts())
    return counts.withColumns(
        {"delta": after - before, "flag": _change_flag(before, after)}
    )


def diff_row_count(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Return the ``rows`` section of ``diff_report``."""
    return _compare(baseline, current)


def diff_blank_counts(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Return the ``blanks`` section of ``diff_report``."""
    return _compare(baseline, current, with_blanks=True).filter(
        col("section") == "blanks"
    )


def diff_total(baseline: DataFrame, current: DataFrame, column: str) -> DataFrame:
    """Return the ``total`` section of ``diff_report``."""
    return _compare(baseline, current, totals_of=[column]).filter(
        col("section") == "total"
    )


def diff_report(
    baseline: DataFrame,
    current: DataFrame,
    distributions_of: Sequence[str],
    totals_of: Sequence[str],
) -> DataFrame:
    """Build the full diff report in display order, scanning each side once regardless of the number of columns.

    * ``rows``: the row counts.
    * ``distribution``: see ``diff_distribution``; values are in code-point order.
    * ``blanks``: the blank count of each current column that has blanks on either side. An added column is blank in
      every baseline row, and a dropped column is listed only if the current version is empty.
    * ``total``: the sum of all values that parse as numbers.
    """
    report = _compare(
        baseline, current, distributions_of, with_blanks=True, totals_of=totals_of
    )
    in_distribution = col("section") == "distribution"
    return report.orderBy(
        _position("section", SECTIONS),
        when(in_distribution, _position("column_name", distributions_of)),
        _position("column_name", [*current.columns, *baseline.columns]),
        "value",
    )


def diff_rows(
    baseline: DataFrame, current: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the keys whose stripped rows differ between the versions. An extra duplicate counts as a difference.

    ``change_kind`` is added, removed or changed. ``changed_columns`` is populated when each side has exactly one row.
    Identical rows are pre-aggregated before grouping by key, so a hot key's rows are never shuffled to a single task.
    """
    value_cols = [name for name in columns if name != key]

    def select_key_and_values(df: DataFrame) -> DataFrame:
        values = [strip_whitespace(col_or_null(df, name)) for name in value_cols]
        return df.select(
            strip_whitespace(col_or_null(df, key)).alias("_key"),
            array(*values).alias("_cells"),
        )

    before = col("baseline_rows")
    after = col("current_rows")
    row_counts = (
        union_sides(baseline, current, select_key_and_values)
        .groupBy("_key", "_cells")
        .agg(*side_counts())
    )
    key_diffs = row_counts.groupBy(*hash_prefixed_key("_key")).agg(
        F.sum(before).alias("baseline_rows"),
        F.sum(after).alias("current_rows"),
        F.max(when(before > after, col("_cells"))).alias("_lost"),
        F.max(when(after > before, col("_cells"))).alias("_gained"),
    )
    removed, added = col("_lost"), col("_gained")
    changed_cols = concat_ws(
        ",", *[when(removed[i] != added[i], name) for i, name in enumerate(value_cols)]
    )
    return key_diffs.filter(removed.isNotNull() | added.isNotNull()).select(
        col("_key").alias(key),
        when(before == 0, "added")
        .when(after == 0, "removed")
        .otherwise("changed")
        .alias("change_kind"),
        before,
        after,
        when((before == 1) & (after == 1), changed_cols).alias("changed_columns"),
    )


def diff_deliveries(
    stored: DataFrame,
    redelivered: DataFrame,
    batch_col: str,
    columns: Sequence[str],
    validate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Summarize what each ``redelivered`` batch would change if it replaced the ``stored`` one.

    Rows are compared by exact text, so an edited row counts as one removed and one added. ``validate`` adds
    ``is_valid``. A correction should only remove invalid rows; ``lost_clean_rows`` counts valid rows it would remove.
    """
    replaced = salted_lookup_join(
        stored, redelivered.select(batch_col).distinct(), [batch_col], "left_semi"
    )
    row_counts = (
        union_sides(replaced, redelivered)
        .groupBy(batch_col, *columns)
        .agg(*side_counts())
    )
    before = col("baseline_rows")
    after = col("current_rows")
    is_valid = col("is_valid")
    unchanged = least(before, after)
    return (
        validate(row_counts)
        .groupBy(batch_col)
        .agg(
            F.sum(unchanged).alias("same_rows"),
            F.sum(before - unchanged).alias("removed_rows"),
            F.sum(after - unchanged).alias("added_rows"),
            sum_if(is_valid, before - unchanged).alias("lost_clean_rows"),
            sum_if(~is_valid, before).alias("quarantined_before"),
            sum_if(~is_valid, after).alias("quarantined_after"),
        )
    )


def diff_consecutive(
    df: DataFrame, by: Sequence[str], date_col: str, columns: Sequence[str]
) -> DataFrame:
    """Diff each group's daily value distribution against the most recent earlier day on which the group had rows."""
    counts = profile.value_distribution(df, columns, [*by, date_col])
    window = Window.partitionBy(*by).orderBy(date_col)
    days = (
        counts.groupBy(*by, date_col)
        .agg(F.sum("n_rows").alias("_cells"))
        .filter(col("_cells") > 0)
    )
    days = days.withColumns(
        {"_before": lag(date_col).over(window), "_after": lead(date_col).over(window)}
    )
    # Emit each count twice: as the current count for its own day and as the previous count for the next.
    count_entries = explode_entries(
        [
            {
                date_col: col(date_col),
                "previous_day": col("_before"),
                "previous_rows": 0,
                "current_rows": col("n_rows"),
            },
            {
                date_col: col("_after"),
                "previous_day": col(date_col),
                "previous_rows": col("n_rows"),
                "current_rows": 0,
            },
        ]
    )
    return (
        join_null_safe(counts, days, [*by, date_col])
        .select(*by, "column_name", "value", count_entries)
        .dropna(subset=[date_col, "previous_day"])
        .groupBy(*by, date_col, "column_name", "value", "previous_day")
        .agg(
            F.sum("previous_rows").alias("previous_rows"),
            F.sum("current_rows").alias("current_rows"),
        )
        .withColumn("flag", _change_flag(col("previous_rows"), col("current_rows")))
    )


def _change_flag(before: Column, after: Column) -> Column:
    return when(before == 0, "new").when(after == 0, "gone")


def _position(column: str, ordered_values: Sequence[str]) -> Column:
    return array_position(lit(list(ordered_values)).cast("array<string>"), col(column))


def _compare(
    baseline: DataFrame,
    current: DataFrame,
    distributions_of: Sequence[str] = (),
    with_blanks: bool = False,
    totals_of: Sequence[str] = (),
) -> DataFrame:
    """Build the unsorted report rows."""
    blank_check_cols = (
        list(dict.fromkeys([*current.columns, *baseline.columns]))
        if with_blanks
        else []
    )
    metrics = union_sides(
        baseline,
        current,
        lambda df: _compute_report_metrics(
            df, distributions_of, blank_check_cols, totals_of
        ),
    )
    required_rows = create_local_df(
        baseline.sparkSession,
        [("rows", None), *[("total", name) for name in totals_of]],
        "section string, column_name string",
    )
    section = col("section")
    before = col("baseline_figure")
    after = col("current_figure")
    is_current = col("is_current")
    column = col("column_name")
    in_schema = when(col("has_current"), column.isin(current.columns)).otherwise(
        column.isin(baseline.columns)
    )
    return (
        metrics.unionByName(required_rows, allowMissingColumns=True)
        .groupBy(section, column, "value")
        .agg(
            control_total(when(~is_current, col("figure"))).alias("baseline_figure"),
            control_total(when(is_current, col("figure"))).alias("current_figure"),
            F.max(is_current).alias("has_current"),
        )
        .filter((section != "blanks") | (in_schema & (before + after > 0)))
        .withColumn(
            "flag", when(section == "distribution", _change_flag(before, after))
        )
        .select(
            section,
            column,
            "value",
            "flag",
            before,
            after,
            F.round(after - before, 2).alias("delta"),
        )
    )


def _compute_report_metrics(
    df: DataFrame,
    distributions_of: Sequence[str],
    blank_check_cols: Sequence[str],
    totals_of: Sequence[str],
) -> DataFrame:
    """Compute partial aggregates of the report metrics for each combination of ``distributions_of`` values."""
    group_cols = {
        f"_value_{i}": strip_whitespace(col_or_null(df, name))
        for i, name in enumerate(distributions_of)
    }
    numeric_cols = {
        f"_number_{i}": profile.column_as_double(df, name)
        for i, name in enumerate(totals_of)
    }

    def build_metric(
        section: str,
        measure: Column,
        column: str | None = None,
        value: Column | None = None,
    ) -> Column:
        labels = {"section": section, "column_name": column, "value": value}
        label_cols = [
            lit(label).cast("string").alias(name) for name, label in labels.items()
        ]
        return struct(*label_cols, measure.cast("double").alias("figure"))

    n_rows = count("*")
    metrics = array(
        build_metric("rows", n_rows),
        *[
            build_metric("distribution", n_rows, name, col(f"_value_{i}"))
            for i, name in enumerate(distributions_of)
        ],
        *[
            build_metric("blanks", count_if(profile.is_blank_cell(df, name)), name)
            for name in blank_check_cols
        ],
        *[
            build_metric("total", stable_sum(col(f"_number_{i}")), name)
            for i, name in enumerate(totals_of)
        ],
    )
    partials = (
        df.withColumns(group_cols | numeric_cols)
        .groupBy(*group_cols)
        .agg(when(n_rows > 0, metrics).alias("lines"))
    )
    return partials.select(inline("lines"))
