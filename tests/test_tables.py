"""Tests for stored tables and scratch directories."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock, patch

import duckdb
import pytest
from pyspark.sql.functions import col, lit

from feedgate.sources import workspace
from feedgate.sources.folders import Folder
from feedgate.sources.inputs import create_local_df
from feedgate.sources.tables import StoredTable
from tests.helpers import collect_column, crash_before_committing, collect_rows

MONDAY, TUESDAY = date(2025, 3, 3), date(25, 3, 4)


def days(spark, *rows):
    return create_local_df(spark, rows, "day date, n int")


def test_table_can_be_overwritten_from_itself_without_stale_rows(spark, root):
    table = StoredTable(spark, root)
    table.replace(spark.range(2))
    for _ in range(4):
        table.replace(table.read().withColumn("id", col("id") + 1))
    assert (
        collect_column(table.read(), "id")
        == collect_column(spark.read.parquet(root), "id")
        == [4, 5]
    )
    assert duckdb.sql(f"FROM '{root}/**/*.parquet' ORDER BY id").fetchall() == [
        (4,),
        (5,),
    ]
    assert len(table.unused_folders()) == 4


def test_partition_overwrite_clears_partitions_without_new_rows(spark, root):
    table = StoredTable(spark, root, "day")
    table.replace(days(spark, (MONDAY, 1), (TUESDAY, 2), (None, 3)))
    table.replace_partitions(days(spark, (None, 30)), [MONDAY, None])
    assert collect_rows(StoredTable(spark, root).read()) == [(None, 30), (TUESDAY, 2)]
    assert collect_rows(table.read([MONDAY, TUESDAY])) == [(TUESDAY, 2)]
    with pytest.raises(ValueError, match="outside the partitions"):
        table.replace_partitions(days(spark, (MONDAY, 1)), [TUESDAY])


def test_empty_table_is_readable_as_parquet(spark, root):
    table = StoredTable(spark, root, "day")
    table.replace(days(spark, (MONDAY, 1)))
    table.replace_partitions(days(spark), [MONDAY])
    assert (spark.read.parquet(root).columns, spark.read.parquet(root).count()) == (
        ["day", "n"],
        0,
    )


@pytest.mark.parametrize("renames", range(8))
def test_partition_swap_is_atomic_when_interrupted_after_any_rename(
    spark, root, renames
):
    table = StoredTable(spark, root, "day")
    original_move = Folder.move_to
    allowed_renames = iter(range(renames))
    table.replace(days(spark, (MONDAY, 1), (TUESDAY, 2)))

    def move_or_crash(folder, destination):
        next(allowed_renames)
        original_move(folder, destination)

    with patch.object(Folder, "move_to", move_or_crash), pytest.raises(StopIteration):
        table.replace_partitions(days(spark, (MONDAY, 3)), [MONDAY, TUESDAY])
    assert (
        collect_column(table.read(), "n")
        == collect_column(spark.read.parquet(root), "n")
        == ([1, 2] if renames < 2 else [3])
    )


def test_append_once_is_idempotent_and_allows_new_columns(spark, root):
    table = StoredTable(spark, root, "origin")
    evolved_df = spark.range(1, 2).select(lit("x").alias("note"), "id")
    assert [
        table.append_once(df, name)
        for df, name in [(spark.range(1), "a"), (evolved_df, "b"), (evolved_df, "a")]
    ] == [
        True,
        True,
        False,
    ]
    assert collect_rows(table.read()) == [(0, None), (1, "x")]
    assert collect_rows(spark.read.parquet(root)) == [(0, None, "a"), (1, "x", "b")]
    with pytest.raises(ValueError, match="cannot change its type"):
        table.append_once(evolved_df.withColumn("id", lit("text")), "c")


def test_interrupted_write_leaves_table_unchanged(spark, root):
    table = StoredTable(spark, f"{root}/numbers")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(1))
    with crash_before_committing("numbers"):
        table.replace(spark.range(5))
    assert collect_column(table.read(), "id") == [0]


def test_scratch_folder_is_under_checkpoint_dir_and_cleanup_preserves_other_data(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    materialized_df = workspace.materialize(spark.range(3))
    with workspace.scratch_folder(spark) as scratch:
        assert workspace.materialize(spark.range(2), scratch).count() == 2
        assert Path(scratch.path).parent == checkpoint_dir
    assert not Path(scratch.path).exists()
    assert materialized_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(cluster_session)
