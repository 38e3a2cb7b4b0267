"""Read CSV deliveries as strings, so invalid values reach the quality gate instead of failing the read.

* ``read_by_position``: for feeds with a fixed schema, regardless of headers. Large files are split across tasks.
* ``read_texts`` and ``read_export``: for files that are parsed by their own headers and may have multiline fields.
  These are not splittable, so each is loaded by a single task, and Spark rejects files over 2 GB.

Every reader accepts a file, a directory, a glob or a list of these. The ``file`` column holds the source file's URI.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_csv,
    lit,
    raise_error,
    regexp_replace,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from feedgate.operators.csv_records import (
    parse_records_by_header,
    header_names,
    split_files,
)

Paths = str | list[str]

# Spark's CSV parser preallocates this many columns and fails on lines that have more.
MAX_CELLS = 2**18
_EXPORT_FILE_ROWS = 250_000


def read_by_position(
    spark: SparkSession,
    paths: Paths,
    columns: Sequence[str],
    with_file: bool = False,
    check_header: bool = False,
) -> DataFrame:
    """Read CSV fields into ``columns`` by position, skipping blank lines and each file's header.

    Empty and missing fields become null, and extra fields are dropped. Header mismatches are ignored
    unless ``check_header`` is set, in which case they raise an error.
    """
    options = {
        "header": True,
        "enforceSchema": not check_header,
        "maxColumns": MAX_CELLS,
    }
    df = _reader(spark).csv(paths, schema=_string_schema(columns), **options)
    return df.select(_file_path_column(), "*") if with_file else df


def parse_line_by_position(line: Column, columns: Sequence[str]) -> Column:
    """Parse one CSV line into a struct, using the same rules as ``read_by_position``."""
    return from_csv(
        line, _string_schema(columns).toDDL(), {"maxColumns": str(MAX_CELLS)}
    )


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``file`` URI of every input file of ``df``, including empty files, which scans skip.

    Reuses Spark's existing file listing for the scan, without transferring it out of the JVM.
    """
    spark = df.sparkSession
    input_files = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    uris = spark._jsparkSession.createDataset(
        input_files, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uris.toDF(), spark).select(
        regexp_replace("value", r"^(\w+):///", "$1:/").alias("file")
    )


def read_texts(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read each non-empty file as one row with its ``file`` URI and full ``text``."""
    return decode_files(_reader(spark).format("binaryFile").load(paths))


def decode_files(binary_df: DataFrame) -> DataFrame:
    """Decode a batch or stream of binary files as UTF-8, without decompressing them or stripping byte-order marks."""
    return binary_df.select(
        _file_path_column(), col("content").cast("string").alias("text")
    )


def read_export(
    spark: SparkSession, paths: Paths, multi_line: bool = True
) -> DataFrame:
    """Read an export as string columns using each file's own header; see ``csv_records.parse_records_by_header``.

    Disable ``multi_line`` if no field contains a line break and all files share a header. Spark's built-in reader then
    splits large files and handles decompression.
    """
    if not multi_line:
        return _reader(spark).csv(
            paths, header=True, escape='"', enforceSchema=False, maxColumns=MAX_CELLS
        )
    error_expr = raise_error(
        concat("file", lit(" is compressed: unpack it, or read it as single lines."))
    )
    text = when(
        col("file").rlike(r"\.(gz|bz2|zst|lz4|snappy|deflate)$"), error_expr
    ).otherwise(col("text"))
    files_df = split_files(read_texts(spark, paths).select(text.alias("text")), "text")
    return parse_records_by_header(files_df, header_names(files_df))


def write_export(df: DataFrame, path: str) -> None:
    """Write CSV to a new directory. Values round-trip through ``read_export``, except empty strings become null."""
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    writer = df.write.option("maxRecordsPerFile", _EXPORT_FILE_ROWS)
    writer.csv(
        path, header=True, escape='"', quoteAll=True, lineSep="\n", **whitespace_options
    )


def _reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.option("recursiveFileLookup", True)


def _file_path_column() -> Column:
    return col("_metadata.file_path").alias("file")


def _string_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in columns])
