"""Accept valid rows, quarantine invalid rows with their failure reasons, and release them once corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, lit, when

from feedgate import orders
from feedgate.lakehouse.corrections import ReplayableQuarantine
from feedgate.lakehouse.full_load import write_validated_split
from feedgate.operators import quarantine, rules
from feedgate.operators.changes import daily_states
from feedgate.operators.cleaning import append_batches
from feedgate.operators.integrity import inherit_outcomes, add_rule_outcomes
from feedgate.operators.monitoring import daily_backlog, daily_counts
from feedgate.operators.quarantine import REASONS_COLUMN
from feedgate.plans import feeds
from feedgate.sources.inputs import read_table
from feedgate.sources.tables import store
from feedgate.sources.workspace import materialize, output_folder


def annotate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all landed rows, typed and annotated with their failed rules and a validity flag."""
    return orders.checked(feeds.landed(spark, data_dir)).select(
        "row_id", *orders.FIELDS, "reasons", "is_valid"
    )


def split_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed rows that pass every rule, typed and without annotations."""
    return orders.get_valid_rows(feeds.landed(spark, data_dir))


def split_quarantined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed rows that fail any rule, typed and with their failure reasons."""
    quarantined_df = orders.quarantined(feeds.landed(spark, data_dir))
    return quarantined_df.select(
        "row_id", *orders.FIELDS, array_join(REASONS_COLUMN, ",").alias("reasons")
    )


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clean and quarantined rows in each batch."""
    return quarantine.split_counts(
        feeds.read_typed(spark, data_dir), orders.standard_rules(), by=["batch_id"]
    )


def quarantine_mixed_batch(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Validate delivered files and landed rows as one batch, write both splits, and return the quarantined rows.

    The ``feedgate quarantine`` command does the same for arbitrary paths and prints the counts.
    """
    batch_df = append_batches(
        feeds.delivered(spark, data_dir),
        orders.select_fields(feeds.landed(spark, data_dir)),
    )
    quarantined_df = write_validated_split(
        batch_df, output_folder(spark, root)
    ).quarantined
    return quarantined_df.select(
        *orders.FIELDS, array_join(REASONS_COLUMN, ",").alias("reasons")
    )


def replay_quarantine(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply manual corrections to quarantined rows, release those that now pass, and return each row's outcome."""
    tables = ReplayableQuarantine(spark, output_folder(spark, root))
    tables.load(feeds.landed(spark, data_dir))
    return tables.replay(feeds.fixes(spark, data_dir)).select(
        "row_id",
        *orders.FIELDS,
        "fixed_fields",
        array_join("reasons_before", ",").alias("reasons_before"),
        array_join(REASONS_COLUMN, ",").alias("reasons_after"),
        "outcome",
    )


def quarantine_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count newly quarantined, released and open rows per sender and day, with the age of the oldest open row."""
    feed_df = feeds.read_with_arrival_day(spark, data_dir)
    entry_date = col("arrival_day").alias("entered")
    quarantined_df = orders.quarantined(orders.with_raw(feed_df)).select(
        "row_id", "sender", entry_date, "raw.*"
    )
    states_df = orders.checked(
        daily_states(
            materialize(quarantined_df),
            feeds.fixes(spark, data_dir),
            orders.FIELDS,
            "entered",
        )
    )
    release_date = F.min(when(col("is_valid"), col("day"))).alias("released")
    calendar_df = daily_counts(
        feed_df.withColumnRenamed("arrival_day", "report_day"), "sender", "report_day"
    )
    return daily_backlog(
        states_df.groupBy("row_id", "sender", "entered").agg(release_date),
        calendar_df,
        "sender",
        "report_day",
    )


def quarantine_cascade(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Cascade quarantine from customers to orders and line items, so clean rows retain referential integrity.

    Each table is written partitioned by ``outcome``, with clean rows in one partition and quarantined rows in the rest.
    Returns the number of rows per table and outcome.
    """
    root = output_folder(spark, root)
    stored_tables = {}
    for name, rule, parent in [
        ("customer", rules.non_negative("c_acctbal"), None),
        (
            "orders",
            rules.non_negative("o_totalprice"),
            ("o_custkey", "customer", "c_custkey"),
        ),
        (
            "lineitem",
            rules.positive("l_quantity"),
            ("l_orderkey", "orders", "o_orderkey"),
        ),
    ]:
        df = add_rule_outcomes(read_table(spark, data_dir, name), [rule])
        if parent:
            foreign_key, parent_name, parent_key = parent
            df = inherit_outcomes(
                df, foreign_key, stored_tables[parent_name], parent_key
            )
        stored_tables[name] = store(df, f"{root}/{name}", partition_by="outcome")
    outcome_dfs = [
        df.select(lit(name).alias("table_name"), "outcome")
        for name, df in stored_tables.items()
    ]
    return (
        append_batches(*outcome_dfs)
        .groupBy("table_name", "outcome")
        .agg(count("*").alias("n_rows"))
    )
