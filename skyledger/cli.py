"""Command-line entry point for the batch jobs, for ``spark-submit`` or ``python -m skyledger``.

Examples::

    spark-submit --py-files skyledger.zip skyledger/__main__.py full-refresh \\
        --input s3a://bucket/landing --output s3a://bucket/output
    python -m skyledger restage --input /data/landing --output /data/staged

Each batch command prints one line of JSON per result row: the rows read back
per output for the refresh commands, and counts per file date, per file or in
total for ``restage``, ``quarantine`` and ``incremental``. A stream command
runs until its trigger is done (once, by default) or is stopped. The session
comes from ``SparkSession.builder.getOrCreate()``, so master, resources and
``spark.checkpoint.dir`` come from the submit command or the cluster's
defaults.
"""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.plans.incremental import incremental_daily_upsert
from skyledger.plans.quarantine import quarantine_bad_lines
from skyledger.plans.refresh import (
    files_to_partitioned_files,
    files_to_warehouse,
    flight_full_refresh,
    staged_full_refresh,
)
from skyledger.plans.restage import restage_by_file_date
from skyledger.schema import AIRLINE_KEYS, DATABASE, FILE_SHIFT_DAYS, ROUTE_KEYS, ROW_SHIFT_DAYS
from skyledger.streaming import (
    start_daily_counts,
    start_file_exports,
    start_flight_ingest,
    start_restage,
)

STREAMS = ("stream-ingest", "stream-airline-counts", "stream-route-counts", "stream-restage", "stream-exports")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    def command(name: str, help_text: str) -> argparse.ArgumentParser:
        p = sub.add_parser(name, help=help_text)
        p.add_argument("--input", required=True, help="landing folder of JSON Lines files")
        return p

    p = command("full-refresh", "replace three tables and three day-partitioned folders")
    p.add_argument("--output", required=True)
    p.add_argument("--tables", help="table storage folder (default <output>/tables)")
    p.add_argument("--database", default=DATABASE)
    p.add_argument("--days", type=int, default=ROW_SHIFT_DAYS)
    p.add_argument("--split-large-days", action="store_true", help="allow several files for a very large day")

    p = command("warehouse", "replace the detail table and both summary tables")
    p.add_argument("--tables", required=True)
    p.add_argument("--database", default=DATABASE)
    p.add_argument("--days", type=int, default=ROW_SHIFT_DAYS)

    p = command("files", "replace the CSV, Parquet and JSON folders, one file per day")
    p.add_argument("--output", required=True)
    p.add_argument("--days", type=int, default=ROW_SHIFT_DAYS)
    p.add_argument("--split-large-days", action="store_true", help="allow several files for a very large day")

    p = command("restage", "copy landing files into folders named by the date in their names")
    p.add_argument("--output", required=True)
    p.add_argument("--days", type=int, default=FILE_SHIFT_DAYS)

    p = command("staged-refresh", "restage, then run the full refresh on the staged copy")
    p.add_argument("--staging", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--database", default=DATABASE)

    p = command("quarantine", "split landing lines into good rows and bad lines")
    p.add_argument("--good", required=True)
    p.add_argument("--bad", required=True)
    p.add_argument("--fail-on-bad", action="store_true")

    p = command("incremental", "fold landing-day batches into the tables")
    p.add_argument("--listing", required=True, help="Parquet object listing: folder, file_name, landed_at")
    p.add_argument("--warehouse", required=True)
    p.add_argument("--database", default=DATABASE)
    p.add_argument("--days", type=int, default=ROW_SHIFT_DAYS)
    p.add_argument("--max-batches", type=int)

    for name in STREAMS:
        p = command(name, "run a streaming job over the landing folder")
        p.add_argument("--output", required=True, help="table storage folder, or output folder")
        p.add_argument("--checkpoint", required=True)
        p.add_argument("--table", help="catalog table name (ingest and counts)")
        p.add_argument("--every", help="processing-time trigger, e.g. '5 minutes'; default: once")
        p.add_argument("--max-files-per-trigger", type=int)
    return parser


def run_stream(spark: SparkSession, a: argparse.Namespace) -> list:
    """Start the streaming query or queries of command ``a``."""
    trigger = {"processingTime": a.every} if a.every else None
    limit = a.max_files_per_trigger
    if a.command == "stream-ingest":
        return [start_flight_ingest(spark, a.input, a.table, a.output, a.checkpoint,
                                    trigger=trigger, max_files_per_trigger=limit)]
    if a.command in ("stream-airline-counts", "stream-route-counts"):
        keys = AIRLINE_KEYS if a.command == "stream-airline-counts" else ROUTE_KEYS
        return [start_daily_counts(spark, a.input, keys, a.table, a.output, a.checkpoint,
                                   trigger=trigger, max_files_per_trigger=limit)]
    if a.command == "stream-restage":
        return [start_restage(spark, a.input, a.output, a.checkpoint,
                              trigger=trigger, max_files_per_trigger=limit)]
    return start_file_exports(spark, a.input, a.output, a.checkpoint,
                              trigger=trigger, max_files_per_trigger=limit)


def run(spark: SparkSession, argv: Sequence[str]) -> DataFrame:
    """Run one command and return its result DataFrame."""
    a = _parser().parse_args(list(argv))
    if a.command == "full-refresh":
        return flight_full_refresh(
            spark, a.input, a.output, a.database, a.days, a.tables,
            split_large_days=a.split_large_days,
        )
    if a.command == "warehouse":
        return files_to_warehouse(spark, a.input, a.tables, a.database, a.days)
    if a.command == "files":
        return files_to_partitioned_files(
            spark, a.input, a.output, a.days, split_large_days=a.split_large_days
        )
    if a.command == "restage":
        return restage_by_file_date(spark, a.input, a.output, a.days)
    if a.command == "staged-refresh":
        return staged_full_refresh(spark, a.input, a.staging, a.output, a.database)
    if a.command == "quarantine":
        return quarantine_bad_lines(spark, a.input, a.good, a.bad, fail_on_bad=a.fail_on_bad)
    listing = spark.read.parquet(a.listing)
    return incremental_daily_upsert(
        spark, listing, a.input, a.warehouse, a.database, a.days, stop_after=a.max_batches
    )


def summarize(command: str, result: DataFrame) -> DataFrame:
    """What a command prints: its result when small, otherwise an aggregate of it."""
    if command == "restage":
        return result.groupBy("file_date").agg(F.count(F.lit(1)).alias("lines")).orderBy("file_date")
    if command == "quarantine":
        return result.groupBy("file_name").agg(F.count(F.lit(1)).alias("bad_lines")).orderBy("file_name")
    if command == "incremental":
        return result.agg(
            F.count(F.lit(1)).alias("airline_day_rows"), F.sum("count").alias("flights")
        )
    return result


def main(argv: Sequence[str] | None = None) -> int:
    args = list(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName("skyledger").getOrCreate()
    parsed = _parser().parse_args(args)
    if parsed.command in STREAMS:
        for query in run_stream(spark, parsed):
            query.awaitTermination()
        return 0
    result = summarize(parsed.command, run(spark, args))
    for row in result.toLocalIterator():
        print(json.dumps(row.asDict(), default=str))
    return 0
