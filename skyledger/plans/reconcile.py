"""Finds the days that a stopped refresh left behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.reconcile import differing_days
from skyledger.schema import AIRLINE_TABLE, DATABASE, EXPORT_FOLDERS, FLIGHTS_TABLE, ROUTE_TABLE
from skyledger.sinks.files import read_partitioned


def reconcile_outputs(spark: SparkSession, out_dir: str, database: str = DATABASE) -> DataFrame:
    """Days on which a summary or an export under ``out_dir`` disagrees with the detail table.

    Every output counts by what it stores; none is changed. Returns (sink,
    flight_date, n_expected, n_found), and no row where all agree.
    """
    files = {fmt: read_partitioned(spark, f"{out_dir.rstrip('/')}/{folder}", fmt) for fmt, folder in EXPORT_FOLDERS.items()}
    summaries = {"airline_table": AIRLINE_TABLE, "route_table": ROUTE_TABLE}
    tables = {sink: spark.table(f"{database}.{name}") for sink, name in summaries.items()}
    return differing_days(spark.table(f"{database}.{FLIGHTS_TABLE}"), files, tables)
