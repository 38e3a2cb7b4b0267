"""Tables stored as plain Parquet datasets. Each directory holds exactly the current rows, so any tool can read it::

    <root>/<table>/[<partition column>=<value>/]part-*.parquet
    <root>/<table>/_common_metadata

``_common_metadata`` is the standard Parquet summary file, which preserves the schema even when the table is empty.

An in-place overwrite cannot read from its target table, loses data if interrupted, and leaves a stale partition behind
when its replacement is empty. Writes are therefore staged under ``<root>/_work`` and renamed into place once complete.
Replaced data is moved to ``_work`` and never deleted. Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedgate.functions.columns import named
from feedgate.session import unsorted_writer
from feedgate.sources.folders import Folder, TemporaryFolder
from feedgate.sources.inputs import create_local_df

PartitionValue = int | date | str | None

# Spark's directory name for null partition values, and its schema key in the Parquet footer.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SPARK_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"
_SUMMARY_FILE = "_common_metadata"
_BUCKETS_KEY = b"feedgate.buckets"


class StoredTable:
    """A Parquet dataset with crash-safe, idempotent writes.

    Each task writes one file per table partition in its data, so repartition first to avoid many small files.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self._folder = Folder(spark, path)
        self._work = self._folder.parent / f"_work/{self._folder.name}"

    def exists(self) -> bool:
        """Return whether the table has been written, even if empty. Completes any interrupted swap first."""
        self._finish_swap()
        return self._folder.has(_SUMMARY_FILE)

    def has(self, partition: PartitionValue) -> bool:
        """Return whether a directory exists for this partition."""
        return self.exists() and self._folder.has(self._entry(partition))

    def partitions(self) -> list[str]:
        """List the values of the existing partition directories as strings."""
        names = self._folder.names() if self.exists() else []
        return [unquote(name.partition("=")[2]) for name in names if "=" in name]

    def read(self, partitions: Iterable[PartitionValue] | None = None) -> DataFrame:
        """Read the table, or only ``partitions`` without listing the rest. The result is valid until the next write."""
        schema = self._schema()
        if partitions is None:
            paths = [self.path]
        else:
            paths = [
                f"{self.path}/{name}"
                for name in set(map(self._entry, partitions))
                if self._folder.has(name)
            ]
        if not paths:
            return create_local_df(self.spark, [], schema)
        df = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        return df.select(*map(named, schema.names))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self.replace_with(self._draft(rows, self.partition_by), rows.schema)

    def replace_with(self, staging_dir: Folder, schema: StructType) -> None:
        """Replace the table with a directory of fully written Parquet files on the same file system."""
        staging_dir.write(_SUMMARY_FILE, self._summary(schema))
        if self.exists():
            commit_dir = self._work / f"draft-{uuid.uuid4().hex}"
            staging_dir.move_to(commit_dir.create() / "table")
            self._commit(commit_dir, self._work / "swap")
        else:
            self._commit(staging_dir, self._folder)

    def replace_partitions(
        self, rows: DataFrame, partitions: Iterable[int | date | None]
    ) -> None:
        """Overwrite the given partitions with ``rows``, dropping any that have no new rows."""
        target_partitions = set(map(self._entry, partitions))
        staging_dir = self._draft(rows, self.partition_by)
        staged_partitions = {name for name in staging_dir.names() if "=" in name}
        if unexpected_partitions := staged_partitions - target_partitions:
            raise ValueError(
                f"Rows lie outside the partitions being replaced: {sorted(unexpected_partitions)}"
            )
        if self.exists():
            self._swap_entries(
                staging_dir,
                self._widened(rows.schema),
                target_partitions - staged_partitions,
            )
        else:
            self.replace_with(staging_dir, rows.schema)

    def append_once(self, rows: DataFrame, partition: PartitionValue) -> bool:
        """Append ``rows`` as a new partition unless it already exists, and return whether they were appended.

        Columns are matched by name, and new columns are merged into the table schema.
        """
        if self.has(partition):
            return False
        staging_dir = self._draft(rows.drop(self.partition_by), None)
        empty_dir = self._work / f"draft-{uuid.uuid4().hex}"
        if not self.exists():
            self.replace_with(empty_dir, rows.schema)
        elif len(merged_schema := self._widened(rows.schema)) > len(self._schema()):
            self._swap_entries(empty_dir, merged_schema, set())
        self._commit(staging_dir, self._folder / self._entry(partition))
        return True

    def unused_folders(self) -> list[str]:
        """List directories of replaced data and uncommitted writes. Expire them only while no load is running."""
        return sorted(
            f"{self._work.path}/{name}" for name in self._work.names() if name != "swap"
        )

    def _entry(self, partition: PartitionValue) -> str:
        if self.partition_by is None:
            raise ValueError("The table is not partitioned.")
        escaped = "".join(
            quote(char, safe="") if char.isascii() else char for char in str(partition)
        )
        return (
            f"{self.partition_by}={_NULL_PARTITION if partition is None else escaped}"
        )

    def _draft(self, rows: DataFrame, partition_by: str | None) -> Folder:
        staging_dir = self._work / f"draft-{uuid.uuid4().hex}"
        rows.write.parquet(staging_dir.path, partitionBy=partition_by)
        return staging_dir

    def _properties(self) -> dict[bytes, bytes]:
        if not self.exists():
            raise FileNotFoundError(f"No table has been written at {self.path}")
        return pq.read_schema(
            pa.BufferReader(self._folder.read(_SUMMARY_FILE))
        ).metadata

    def _schema(self) -> StructType:
        return StructType.fromJson(json.loads(self._properties()[_SPARK_SCHEMA_KEY]))

    def _summary(
        self, schema: StructType, properties: dict[bytes, str] | None = None
    ) -> bytes:
        schema = schema.toNullable()
        buffer = pa.BufferOutputStream()
        properties = {_SPARK_SCHEMA_KEY: schema.json()} | (properties or {})
        pq.write_metadata(to_arrow_schema(schema).with_metadata(properties), buffer)
        return buffer.getvalue().to_pybytes()

    def _widened(self, incoming_schema: StructType) -> StructType:
        fields = {field.name: field for field in self._schema()}
        for field in incoming_schema.toNullable():
            if fields.setdefault(field.name, field).dataType != field.dataType:
                raise ValueError(
                    f"Column {field.name} of {self.path} cannot change its type"
                )
        return StructType(list(fields.values()))

    def _swap_entries(
        self, staging_dir: Folder, schema: StructType, dropped_partitions: set[str]
    ) -> None:
        commit_dir = self._work / f"draft-{uuid.uuid4().hex}"
        commit_dir.write("emptied", "\n".join(dropped_partitions).encode())
        staging_dir.write(_SUMMARY_FILE, self._summary(schema))
        staging_dir.move_to(commit_dir / "entries")
        self._commit(commit_dir, self._work / "swap")

    def _commit(self, staging_dir: Folder, target: Folder) -> None:
        """Commit a staged write. This single rename is the commit point."""
        staging_dir.move_to(target)
        self._finish_swap()

    def _finish_swap(self) -> None:
        if not self._work.has("swap"):
            return
        swap_dir = self._work / "swap"
        entries_dir = swap_dir / "entries"
        backup_dir = (swap_dir / "old").create()
        moves = [
            (entries_dir / name, self._folder / name) for name in entries_dir.names()
        ]
        moves += [(swap_dir / "table", self._folder)] if swap_dir.has("table") else []
        dropped_partitions = (
            swap_dir.read("emptied").decode().split() if swap_dir.has("emptied") else []
        )
        for source, target in [
            *moves,
            *[(None, self._folder / name) for name in dropped_partitions],
        ]:
            if target.exists():
                target.move_to(backup_dir / target.name)
            if source:
                source.move_to(target)
        swap_dir.move_to(self._work / f"replaced-{uuid.uuid4().hex}")


class BucketedTable(StoredTable):
    """A table for ``append_once`` that is bucketed by ``key``, so joins and windows on that key avoid a shuffle.

    The first write fixes the number of ``buckets``. Spark only supports bucketing through its catalog, so the files are
    temporarily registered as an external table for each read and write.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str, key: str, buckets: int
    ):
        super().__init__(spark, path, partition_by)
        self.key = key
        self.buckets = (
            int(self._properties()[_BUCKETS_KEY]) if self.exists() else buckets
        )

    def read(self, partitions: Iterable[PartitionValue] | None = None) -> DataFrame:
        if partitions is not None:
            return super().read(partitions)
        location = self._folder.qualified().replace("\\", "\\\\").replace("'", "\\'")
        with self._registration() as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({self._schema().toDDL()}) USING parquet OPTIONS (recursiveFileLookup true) "
                f"CLUSTERED BY ({self.key}) INTO {self.buckets} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(name)

    def _draft(self, rows: DataFrame, partition_by: str | None) -> Folder:
        staging_dir = self._work / f"draft-{uuid.uuid4().hex}"
        writer = rows.repartition(self.buckets, self.key).write.bucketBy(
            self.buckets, self.key
        )
        with self._registration() as name:
            writer.saveAsTable(
                name, "parquet", partitionBy=partition_by, path=staging_dir.qualified()
            )
        return staging_dir

    def _summary(
        self, schema: StructType, properties: dict[bytes, str] | None = None
    ) -> bytes:
        return super()._summary(schema, {_BUCKETS_KEY: str(self.buckets)})

    @contextmanager
    def _registration(self) -> Iterator[str]:
        name = f"feedgate_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def partition_values(rows: DataFrame, column: str) -> list[PartitionValue]:
    """Collect the distinct values of a partition column: one per directory, as in Spark's partition discovery."""
    return [row[0] for row in rows.select(column).distinct().collect()]


def distribute_small_partitions(rows: DataFrame, column: str) -> DataFrame:
    """Repartition so that many small partitions, such as a mart's, are written across all cores as one file each.

    Otherwise Spark assigns the small dataset to a single task, which writes the files sequentially.
    """
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, column)


def store(rows: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    table = StoredTable(rows.sparkSession, path, partition_by)
    table.replace(rows)
    return table.read()


@contextmanager
def written_apart(
    rows: DataFrame, flag: str, root: str
) -> Iterator[tuple[Folder, Folder]]:
    """Stage rows partitioned by ``flag`` in one pass, and yield the true and false directories for ``replace_with``."""
    with TemporaryFolder(rows.sparkSession, f"{root}/_work") as staging_dir:
        unsorted_writer(rows).parquet(staging_dir.path, "append", partitionBy=flag)
        yield (staging_dir / f"{flag}=true").create(), (
            staging_dir / f"{flag}=false"
        ).create()
