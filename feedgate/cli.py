"""Check, quarantine, compare and load an orders feed.

The exit status is 0 on success, 1 if a gate blocks the data, 2 for wrong usage and 3 if the job could not run.
"""

from __future__ import annotations

import argparse
import inspect
import sys
import traceback
from collections.abc import Sequence

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from feedgate import orders, render
from feedgate.lakehouse.full_load import load_files, write_validated_split
from feedgate.operators.cleaning import append_batches
from feedgate.operators.quarantine import VALID
from feedgate.plans import catalog
from feedgate.session import start_session
from feedgate.sources import csv_files
from feedgate.streaming import ingest, loads, monitors

OK, BLOCKED, USAGE, FAILED = range(4)
STREAMS = {
    "ingest-files": ingest.FileIngestion,
    "drop-resends": ingest.ResendFilter,
    "quarantine": loads.QuarantineStream,
    "revenue": loads.LiveRevenue,
    "close-days": loads.ClosingRevenue,
    "quarantine-rates": monitors.QuarantineRates,
    "duplicate-keys": monitors.DuplicateKeys,
    "failure-bursts": monitors.FailureBursts,
}


def gate(spark: SparkSession, args: argparse.Namespace) -> int:
    """Block a CSV feed that breaks a rule or repeats an order id."""
    rows = csv_files.read_by_position(
        spark, args.path, orders.FIELDS, check_header=args.check_header
    )
    verdict = orders.verdicts(rows).first()
    print(
        *render.format_checks(verdict),
        render.format_verdict(args.path, verdict),
        sep="\n",
    )
    return verdict.exit_code


def gate_files(spark: SparkSession, args: argparse.Namespace) -> int:
    """Gate each CSV file on its own, with one line per file to alert with."""
    rows = csv_files.read_by_position(spark, args.path, orders.FIELDS, with_file=True)
    status = OK
    for verdict in (
        orders.verdicts(rows, ["file"], csv_files.list_input_files(rows))
        .orderBy("file")
        .toLocalIterator()
    ):
        print(render.format_verdict(verdict.file, verdict))
        status = max(status, verdict.exit_code)
    return status


def quarantine(spark: SparkSession, args: argparse.Namespace) -> int:
    """Store the clean rows of a CSV feed, and the bad ones apart with their reasons. Bad rows are not an error."""
    upstream = [
        orders.select_fields(spark.read.parquet(path)) for path in args.upstream
    ]
    batch = append_batches(
        csv_files.read_by_position(spark, args.path, orders.FIELDS), *upstream
    )
    stored = write_validated_split(batch, args.root)
    clean = stored.clean.count()
    held = stored.quarantined.count()
    print(f"{clean + held} rows: {clean} clean, {held} quarantined")
    stored.quarantined.drop(VALID).show(truncate=80)
    return OK


def diff(spark: SparkSession, args: argparse.Namespace) -> int:
    """Describe in Markdown how one CSV version of the feed differs from another. Differences are not an error."""
    report = orders.diff_versions(*_read_versions(spark, args))
    for line in render.format_diff_markdown(report.toLocalIterator()):
        print(line)
    return OK


def review(spark: SparkSession, args: argparse.Namespace) -> int:
    """Block a proposed CSV version that fails a check, showing each check next to the accepted version's."""
    checks = (
        orders.review_versions(*_read_versions(spark, args))
        .orderBy("check_no")
        .collect()
    )
    print(*map(render.review_line, checks), sep="\n")
    return BLOCKED if any(check.blocks_merge for check in checks) else OK


def load(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load a folder of CSV files into bronze, quarantine, silver and gold, refusing files with a wrong header."""
    load_files(spark, args.path, args.root).orderBy("order_date", "status").show()
    return OK


def stream(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a streaming job on what has arrived in a folder since its last run."""
    job = STREAMS[args.job](spark, args.root)
    watch = (
        ingest.watch_folder
        if isinstance(job, ingest.FileIngestion)
        else ingest.watch_landed_rows
    )
    job.start(
        watch(spark, args.folder),
        **({"processingTime": args.every} if args.every else {}),
    ).awaitTermination()
    return OK


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run one of the ready-made jobs on a data folder."""
    result = catalog.get_all_jobs()[args.job](
        spark, args.data_dir, **({"root": args.root} if args.root else {})
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=80)
    return OK


def list_jobs() -> int:
    """List the ready-made jobs."""
    for topic in catalog.TOPICS:
        print(topic)
        for name, job in catalog.get_topic_jobs(topic).items():
            print(f"  {name}: {inspect.getdoc(job).splitlines()[0].replace('``', '')}")
    return OK


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status. Without ``spark`` it uses the session that Spark is set up for."""
    try:
        args = _parse_args(argv)
    except SystemExit as stop:
        return USAGE if stop.code else OK
    if args.command is list_jobs:
        return list_jobs()
    try:
        return args.command(spark or start_session(), args)
    except (PySparkException, OSError) as error:
        print(f"feedgate: {error}", file=sys.stderr)
        return FAILED
    except Exception:
        # Python's own status for a crash is 1, which a build would take for a verdict on the data.
        traceback.print_exc()
        return FAILED


def _read_versions(spark: SparkSession, args: argparse.Namespace):
    return [
        csv_files.read_export(spark, path, not args.single_line)
        for path in [args.baseline, args.current]
    ]


def _parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="feedgate", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    commands = {}
    for command in [
        gate,
        gate_files,
        quarantine,
        diff,
        review,
        load,
        stream,
        run,
        list_jobs,
    ]:
        name = command.__name__.replace("_", "-")
        commands[command] = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        commands[command].set_defaults(command=command)

    def argument(users, *names, **options):
        for command in users:
            commands[command].add_argument(*names, **options)

    argument(
        [gate, gate_files, quarantine, load],
        "path",
        help="a CSV file, a folder of them or a glob",
    )
    argument(
        [gate],
        "--check-header",
        action="store_true",
        help="fail if a header does not name the feed's fields",
    )
    argument([stream], "job", choices=STREAMS)
    argument(
        [stream],
        "folder",
        help="where CSV files arrive for ingest-files, and Parquet of landed rows otherwise",
    )
    argument(
        [stream],
        "--every",
        metavar="INTERVAL",
        help="keep running, and look this often, such as '5 minutes'",
    )
    argument(
        [quarantine, load, stream], "root", help="the folder for the stored tables"
    )
    argument(
        [quarantine],
        "--upstream",
        action="append",
        default=[],
        help="Parquet of more raw rows; may be repeated",
    )
    argument([diff, review], "baseline", help="the accepted version")
    argument([diff, review], "current", help="the proposed version")
    argument(
        [diff, review],
        "--single-line",
        action="store_true",
        help="no cell has a line break: split large files",
    )
    argument(
        [run],
        "job",
        choices=catalog.get_all_jobs(),
        metavar="job",
        help="see list-jobs",
    )
    argument([run], "data_dir", help="the folder of the input tables")
    argument(
        [run], "--root", help="the folder for the job's stored tables, if it has any"
    )
    argument(
        [run],
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    argument([run], "--rows", type=int, default=20, help="how many rows to show")

    args = parser.parse_args(argv)
    if (
        args.command is run
        and args.root
        and "root" not in inspect.signature(catalog.get_all_jobs()[args.job]).parameters
    ):
        parser.error(f"{args.job} stores no tables, so it takes no --root")
    return args
