"""Cross-row checks: referential integrity between tables and consistency within a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, struct, when

from feedgate.functions.columns import unpivot_columns, named, hash_prefixed_key
from feedgate.operators.joins import salted_lookup_join
from feedgate.operators.rules import Rule, passes
from feedgate.sources.workspace import materialize


def find_account_violations(
    df: DataFrame, accounts: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Return rows whose non-null ``key`` is an invalid account reference, with a ``problem`` column.

    ``accounts`` must have one row per key, with ``opened_on`` and ``merged_into``. ``problem`` is the first matching
    category: unknown, before_opening or merged.
    """
    state = accounts.select(
        key,
        col("opened_on").alias("_opened"),
        col("merged_into").isNotNull().alias("_merged"),
    )
    problem = (
        when(col("_merged").isNull(), "unknown")
        .when(col(date_col) < col("_opened"), "before_opening")
        .when(col("_merged"), "merged")
    )
    joined_df = salted_lookup_join(df.filter(col(key).isNotNull()), state, [key])
    return joined_df.select(*df.columns, problem.alias("problem")).dropna(
        subset=["problem"]
    )


def add_rule_outcomes(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add an ``outcome`` column: own_rule if the row fails any rule, otherwise clean."""
    return df.withColumn("outcome", when(passes(rules), "clean").otherwise("own_rule"))


def inherit_outcomes(
    df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Change a clean ``outcome`` to no_parent if the parent row is missing, or bad_parent if it is not clean."""
    is_clean = col("outcome") == "clean"
    parent_status_df = parent_df.select(
        col(parent_key).alias(foreign_key), is_clean.alias("_parent_is_clean")
    )
    parent_is_clean = col("_parent_is_clean")
    inherited = (
        when(parent_is_clean, "clean")
        .when(~parent_is_clean, "bad_parent")
        .otherwise("no_parent")
    )
    joined_df = salted_lookup_join(df, parent_status_df, [foreign_key])
    return joined_df.withColumn(
        "outcome", when(is_clean, inherited).otherwise(col("outcome"))
    ).select(*df.columns)


def find_conflicting_values(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return keys with conflicting values in columns that should be constant per key. Null counts as a value.

    ``usual_value`` is the most frequent value (the smallest on a tie); ``other_rows`` counts rows that differ from it.
    """
    unpivoted_df = df.select(
        key, unpivot_columns({name: named(name).cast("string") for name in columns})
    )
    value_counts_df = unpivoted_df.groupBy(key, "column_name", "value").count()
    stats_df = value_counts_df.groupBy(*hash_prefixed_key(key, "column_name")).agg(
        count("*").alias("n_values"),
        F.min(struct(-col("count"), "value"))["value"].alias("usual_value"),
        (F.sum("count") - F.max("count")).alias("other_rows"),
    )
    return stats_df.filter(col("n_values") > 1).select(
        key, "column_name", "n_values", "usual_value", "other_rows"
    )


def find_duplicate_texts(
    df: DataFrame, key: str, text_col: str, time_col: str
) -> DataFrame:
    """Return rows whose ``text_col`` exactly duplicates that of an earlier row.

    ``first_<key>`` identifies the first occurrence, ordered by ``time_col`` and then ``key``. Texts are compared by
    SHA-256 digest, so they are read once and never shuffled.
    """
    digests_df = materialize(
        df.select(key, time_col, sha2(text_col, 256).alias("digest"))
    )
    first_df = digests_df.groupBy("digest").agg(
        F.min(struct(time_col, key))[key].alias(f"first_{key}")
    )
    dupes_df = salted_lookup_join(digests_df, first_df, ["digest"], "inner").filter(
        col(key) != col(f"first_{key}")
    )
    return dupes_df.select(key, time_col, f"first_{key}")
