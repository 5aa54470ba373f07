"""The full refresh: landing JSON files to three catalog tables and three file folders.

Plan, for any input size:

1. Scan the JSON files with the declared schema and shift the dates (one
   narrow stage, no shuffle).
2. Rebalance the rows on the day and write the detail table. Adaptive
   execution sizes the partitions and splits a day that holds a large share
   of the rows across tasks, so this write is fully parallel whatever the
   skew. The written table is durable: it cuts the lineage back to the JSON.
3. Compute both summaries from the detail table, reading only the two or
   three key columns of its Parquet files; each is a map-side-combined
   aggregate whose shuffle is bounded by the number of groups, and the two
   run as concurrent jobs.
4. For the CSV, Parquet and JSON folders, which must hold exactly one file
   per day, read the detail table, hash-partition it on the day once, and
   checkpoint that to the session's shared checkpoint folder; the three
   writes then read the same day-clustered partitions without shuffling again
   (and without recomputing them after a lost executor), and run as
   concurrent jobs. Each day is written by one task, all days in parallel;
   one file per day is what bounds this step for a very large day (see
   ``cluster_by_day``), and running the three writes side by side keeps that
   bound from adding up.

Every output is replaced as a whole (static overwrite), so a rerun after a
stop restores all outputs, and a rerun with less input removes the days it
lacks. Output paths that overlap the input are refused before anything runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.counts import airline_daily_counts, route_daily_counts
from skyledger.operators.layout import cluster_by_day
from skyledger.operators.shift import shift_flight_dates
from skyledger.plans.restage import restage_by_file_date
from skyledger.schema import (
    AIRLINE_TABLE,
    DATABASE,
    DATE_COLUMN,
    EXPORT_FOLDERS,
    FILE_SHIFT_DAYS,
    FLIGHT_COLUMNS,
    FLIGHTS_TABLE,
    LANDING_PATTERN,
    PARTITIONED_COLUMNS,
    ROUTE_TABLE,
    ROW_SHIFT_DAYS,
)
from skyledger.session import checkpoint_dir, refuse_overlap, run_concurrently
from skyledger.sinks.files import read_partitioned, write_partitioned
from skyledger.sinks.tables import ensure_database, quote_name, write_table
from skyledger.sources.json_files import scan_flight_json

TABLE_SINKS = ("flights_table", "airline_table", "route_table")
FILE_SINKS = ("csv", "parquet", "json")


def rows_per_output(outputs: dict[str, DataFrame]) -> DataFrame:
    """One row per output: ``sink`` and ``n_rows``, the rows read back from it."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(sink).alias("sink"), F.col("n_rows")
        )
        for sink, df in outputs.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def _table_names(database: str) -> dict[str, str]:
    return {
        "flights_table": f"{database}.{FLIGHTS_TABLE}",
        "airline_table": f"{database}.{AIRLINE_TABLE}",
        "route_table": f"{database}.{ROUTE_TABLE}",
    }


def publish_tables(
    spark: SparkSession,
    shifted: DataFrame,
    table_dir: str,
    database: str = DATABASE,
    clustered: bool = False,
) -> dict[str, DataFrame]:
    """Replace the detail table and both summary tables; return their contents.

    The detail table is partitioned by day and rebalanced on the day first,
    so each day is written in a few well-sized files and a large day is split
    across tasks. Rows that are ``clustered`` by day already are written from
    where they are. The summaries hold the aggregates, read from the written
    detail table.
    """
    names = _table_names(database)
    ensure_database(spark, database, f"{table_dir.rstrip('/')}/{database}.db")
    detail = shifted if clustered else cluster_by_day(shifted, split_large_days=True)
    write_table(
        detail.select(*PARTITIONED_COLUMNS),
        names["flights_table"],
        f"{table_dir.rstrip('/')}/{FLIGHTS_TABLE}",
        partition_by=DATE_COLUMN,
    )
    stored = spark.table(names["flights_table"])
    run_concurrently(
        [
            partial(
                write_table,
                airline_daily_counts(stored),
                names["airline_table"],
                f"{table_dir.rstrip('/')}/{AIRLINE_TABLE}",
            ),
            partial(
                write_table,
                route_daily_counts(stored),
                names["route_table"],
                f"{table_dir.rstrip('/')}/{ROUTE_TABLE}",
            ),
        ]
    )
    return {sink: spark.table(name) for sink, name in names.items()}


def publish_files(
    spark: SparkSession,
    clustered: DataFrame,
    out_dir: str,
    formats: Sequence[str] = FILE_SINKS,
) -> dict[str, DataFrame]:
    """Replace ``flights.csv``, ``flights.parquet`` and ``flights.json`` under ``out_dir``.

    ``clustered`` must already hold each day in one partition (see
    ``cluster_by_day``), which gives one file per day folder. The writes are
    independent and run as concurrent Spark jobs: each is bounded by the task
    writing its largest day, so running them side by side keeps that bound
    from adding up three times. Returns what each folder reads back.
    """
    paths = {fmt: f"{out_dir.rstrip('/')}/{EXPORT_FOLDERS[fmt]}" for fmt in formats}
    run_concurrently(
        [
            partial(write_partitioned, clustered, path, fmt, one_file_per_day=False)
            for fmt, path in paths.items()
        ]
    )
    return {fmt: read_partitioned(spark, path, fmt) for fmt, path in paths.items()}


def scan_and_shift(
    spark: SparkSession,
    input_paths: str | list[str],
    days: int = ROW_SHIFT_DAYS,
    pattern: str | None = LANDING_PATTERN,
) -> DataFrame:
    """Landing JSON files read with the declared schema, dates moved ``days`` days."""
    return shift_flight_dates(scan_flight_json(spark, input_paths, pattern=pattern), days)


#: Rows of the detail table, and bytes of landing files, that a task sorts by day in memory.
ROWS_PER_TASK = 500_000
BYTES_PER_TASK = 128 << 20


def landing_size(spark: SparkSession, input_paths: str | list[str], pattern: str | None = LANDING_PATTERN) -> int:
    """Bytes of the landing files, from the listing alone."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.load(input_paths).agg(F.sum("length")).first()[0] or 0


def checkpoint_by_day(
    shifted: DataFrame, num_days: int | None = None, split_large_days: bool = False, min_partitions: int = 1
) -> DataFrame:
    """Cluster rows by day and checkpoint them to the shared checkpoint folder.

    Every write that follows sorts each partition by day. ``min_partitions``
    should grow with the rows, so that this needs no disk.

    With ``num_days`` known, up to twice that many partitions are used (at
    least the session's shuffle partitions, at most the cluster's task
    slots), so that on a large cluster most days get a task of their own
    while a small one does not run hundreds of near-empty tasks. With
    ``split_large_days`` the rows are rebalanced instead, so a very large day
    is spread over several tasks (and files).
    """
    spark = shifted.sparkSession
    checkpoint_dir(spark)
    if split_large_days:
        return cluster_by_day(shifted, split_large_days=True).checkpoint(eager=True)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if num_days:
        slots = spark.sparkContext.defaultParallelism
        num_partitions = max(num_partitions, min(2 * num_days, slots))
    num_partitions = max(num_partitions, min_partitions)
    return cluster_by_day(shifted, num_partitions=num_partitions).checkpoint(eager=True)


def count_partitions(spark: SparkSession, table: str) -> int:
    """Number of partitions of a partitioned catalog table, from catalog metadata."""
    return spark.sql(f"SHOW PARTITIONS {quote_name(table)}").count()


def files_to_warehouse(
    spark: SparkSession,
    input_paths: str | list[str],
    table_dir: str,
    database: str = DATABASE,
    days: int = ROW_SHIFT_DAYS,
    pattern: str | None = LANDING_PATTERN,
) -> DataFrame:
    """Load landing files into the detail table and both summary tables.

    Returns (sink, n_rows) for 'flights_table', 'airline_table', 'route_table'.
    """
    refuse_overlap(input_paths, table_dir)
    shifted = scan_and_shift(spark, input_paths, days, pattern)
    return rows_per_output(publish_tables(spark, shifted, table_dir, database))


def files_to_partitioned_files(
    spark: SparkSession,
    input_paths: str | list[str],
    out_dir: str,
    days: int = ROW_SHIFT_DAYS,
    pattern: str | None = LANDING_PATTERN,
    split_large_days: bool = False,
) -> DataFrame:
    """Convert landing files into day-partitioned CSV, Parquet and JSON, one file per day.

    With ``split_large_days`` a very large day may span several files, and
    its writing several tasks. Returns (sink, n_rows) for 'csv', 'parquet'
    and 'json'.
    """
    refuse_overlap(input_paths, out_dir)
    shifted = scan_and_shift(spark, input_paths, days, pattern)
    parts = -(-landing_size(spark, input_paths, pattern) // BYTES_PER_TASK)
    clustered = checkpoint_by_day(shifted, split_large_days=split_large_days, min_partitions=parts)
    return rows_per_output(publish_files(spark, clustered, out_dir))


def flight_full_refresh(
    spark: SparkSession,
    input_paths: str | list[str],
    out_dir: str,
    database: str = DATABASE,
    days: int = ROW_SHIFT_DAYS,
    table_dir: str | None = None,
    pattern: str | None = LANDING_PATTERN,
    split_large_days: bool = False,
) -> DataFrame:
    """The whole job: replace three catalog tables and three day-partitioned folders.

    Tables are stored under ``table_dir`` (default ``<out_dir>/tables``).
    The folders hold one file per day unless ``split_large_days`` lets a
    very large day span several. Returns (sink, n_rows) for all six outputs,
    counted by reading each back.
    """
    table_dir = table_dir or f"{out_dir.rstrip('/')}/tables"
    refuse_overlap(input_paths, [out_dir, table_dir])
    refuse_overlap(table_dir, [f"{out_dir.rstrip('/')}/{f}" for f in EXPORT_FOLDERS.values()])
    shifted = scan_and_shift(spark, input_paths, days, pattern)
    outputs = publish_tables(spark, shifted, table_dir, database)
    stored = outputs["flights_table"].select(*FLIGHT_COLUMNS)
    num_days = count_partitions(spark, _table_names(database)["flights_table"])
    clustered = checkpoint_by_day(stored, num_days, split_large_days, -(-stored.count() // ROWS_PER_TASK))
    outputs.update(publish_files(spark, clustered, out_dir))
    return rows_per_output(outputs)


def staged_full_refresh(
    spark: SparkSession,
    source_dir: str,
    staging_dir: str,
    out_dir: str,
    database: str = DATABASE,
    days: int = ROW_SHIFT_DAYS,
    file_days: int = FILE_SHIFT_DAYS,
    table_dir: str | None = None,
) -> DataFrame:
    """Restage the landing files by file date, then run the full refresh on the staged copy.

    The refresh reads ``staging_dir`` (every data file in it, not only
    '.json' names, since the staged copies are Spark text files) and not the
    source; the staging folders' ``file_date`` is not a flight column and
    reaches no output. Returns (sink, n_rows) for the six outputs.
    """
    table_dir = table_dir or f"{out_dir.rstrip('/')}/tables"
    refuse_overlap(source_dir, [staging_dir, out_dir, table_dir])
    refuse_overlap(staging_dir, [out_dir, table_dir])
    restage_by_file_date(spark, source_dir, staging_dir, file_days)
    return flight_full_refresh(
        spark, staging_dir, out_dir, database, days, table_dir, pattern=None
    )
