"""Working directories on the cluster's shared storage, which survives executor loss."""

from __future__ import annotations

import atexit
import re
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from feedgate.sources.folders import TemporaryFolder


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="feedgate-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, root: str | None) -> str:
    """Return the directory for a job's tables: ``root`` if given, otherwise a new path under the shared directory."""
    return root or f"{shared_folder(spark)}/feedgate-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a temporary directory on shared storage for data that is not needed after the application exits."""
    return TemporaryFolder(spark, shared_folder(spark))


def materialize(
    rows: DataFrame, scratch: TemporaryFolder | None = None, file_rows: int = 0
) -> DataFrame:
    """Write ``rows`` to Parquet in a scratch directory, a new one by default, and read them back.

    This truncates lineage, survives executor loss, and gives the optimizer accurate size statistics for join planning.
    Spark reads files in batches of thousands of rows, so limit ``file_rows`` if a single row can be megabytes.
    """
    path = f"{(scratch or scratch_folder(rows.sparkSession)).path}/{uuid.uuid4().hex}"
    rows.write.option("maxRecordsPerFile", file_rows).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
