"""Tests for the query plans that large inputs rely on, and for skew handling when one key has a third of the rows."""

from unittest.mock import patch

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from feedgate import orders
from feedgate.lakehouse import layout
from feedgate.lakehouse.full_load import load_files, write_validated_split
from feedgate.operators import quarantine, rules, skew
from feedgate.operators.dedupe import top_per_key
from feedgate.operators.joins import salted_lookup_join
from feedgate.operators.sequences import OrderedGroups
from feedgate.sources.csv_files import read_by_position
from feedgate.sources.inputs import read_table
from feedgate.streaming import ingest
from tests.helpers import (
    HEADER,
    collect_column,
    line,
    get_physical_plan,
    collect_rows,
    settings,
)

ROW_COUNT = 30_000


@pytest.fixture
def like_a_cluster(spark):
    """Use 64 shuffle partitions, disable AQE and auto-broadcast joins, and set the hot key threshold to 1,000 rows."""
    conf_overrides = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with patch.object(skew, "HOT_KEY_ROWS", 1_000), settings(spark, conf_overrides):
        yield


def make_skewed_df(spark, hot_key):
    key = when(col("id") % 3 == 0, lit(hot_key).cast("int")).otherwise(
        (col("id") % 500).cast("int")
    )
    return spark.range(ROW_COUNT, numPartitions=32).withColumn("key", key)


def max_partition_rows(df):
    return max(collect_column(df.groupBy(spark_partition_id()).count(), "count"))


def test_rule_predicates_are_pushed_down_on_typed_table(spark, hostile_dir):
    valid_df = quarantine.passing(
        read_table(spark, hostile_dir, "lineitem"), [rules.positive("l_tax")]
    )
    assert "GreaterThan(l_tax,0.0)" in get_physical_plan(valid_df)


@pytest.mark.parametrize("hot_key", [7, None])
def test_salted_join_distributes_hot_key_with_identical_rows(
    spark, like_a_cluster, hot_key
):
    df = make_skewed_df(spark, hot_key).drop("id")
    lookup_df = spark.range(400).select(col("id").alias("key"), "id")
    unsalted_df = df.join(lookup_df, "key", "left")
    salted_df = salted_lookup_join(df, lookup_df, ["key"])
    assert collect_rows(salted_df) == collect_rows(unsalted_df)
    assert (
        max_partition_rows(unsalted_df)
        >= ROW_COUNT / 3
        > 3 * max_partition_rows(salted_df)
    )


@pytest.mark.parametrize("hot_key", [7, None])
def test_ordered_groups_distribute_hot_key_and_match_window_functions(
    spark, like_a_cluster, hot_key
):
    df = make_skewed_df(spark, hot_key)
    window = Window.partitionBy("key").orderBy("id")
    actual_df = (
        OrderedGroups.of(df, ["key"], ["id"])
        .with_neighbours("id")
        .with_running_counts(n=lit(1))
        .rows
    )
    window_exprs = [lag("id"), lead("id"), row_number()]
    expected_df = df.select(
        "id",
        *[f.over(window) for f in window_exprs],
        count("*").over(Window.partitionBy("key")),
    )
    assert collect_rows(
        actual_df, "id", "previous.id", "next.id", "n", "n_total"
    ) == collect_rows(expected_df)
    assert 3 * max_partition_rows(actual_df) < ROW_COUNT / 3


def test_feed_is_shuffled_only_if_not_clustered_by_batch(spark):
    df = spark.range(
        ROW_COUNT * spark.sparkContext.defaultParallelism, numPartitions=16
    )
    with patch.object(layout, "TASK_ROWS", ROW_COUNT // 2):
        clustered = layout.BatchLayout.of(
            df.select(floor(col("id") / ROW_COUNT).alias("batch_id")).coalesce(2)
        )
        unclustered = layout.BatchLayout.of(
            df.select((col("id") % 1_000).alias("batch_id"))
        )
    assert clustered.lies_well and not clustered.is_small
    assert unclustered.is_small and not unclustered.lies_well
    assert clustered.gather_if_needed(df) is df


def test_large_top_n_applies_partial_limit_before_final_ranking(spark):
    top_df = top_per_key(
        make_skewed_df(spark, 7).coalesce(4), ["key"], [desc("id")], 1_500
    )
    assert get_physical_plan(top_df).count("Window [") == 2
    assert (
        collect_column(top_df.filter("key = 7"), "id")
        == [n for n in range(ROW_COUNT) if n % 3 == 0 or n % 500 == 7][-1_500:]
    )


FILE_LOADS = {
    "load": load_files,
    "quarantine": lambda spark, inbox, root: write_validated_split(
        read_by_position(spark, inbox, orders.FIELDS), root
    ),
    "ingest": lambda spark, inbox, root: ingest.FileIngestion(spark, root).catch_up(
        ingest.watch_folder(spark, inbox)
    ),
}


@pytest.mark.parametrize("load", FILE_LOADS)
def test_input_file_is_read_once(spark, tmp_path, root, load):
    def get_bytes_read():
        return (
            spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
            .get("file")
            .getLong("bytesRead")
        )

    # Identical rows compress to almost nothing in Parquet, so nearly all bytes read come from the input CSV.
    (tmp_path / "inbox").mkdir()
    file_size = (tmp_path / "inbox" / "feed.csv").write_text(
        "\n".join([HEADER, *[line()] * 100_000])
    )
    spark.read.text(str(tmp_path / "inbox")).inputFiles()
    bytes_before = get_bytes_read()
    FILE_LOADS[load](spark, str(tmp_path / "inbox"), root)
    assert file_size <= get_bytes_read() - bytes_before < 1.5 * file_size
