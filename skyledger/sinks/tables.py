"""Catalog tables: the day-partitioned detail table and the two summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.counts import airline_daily_counts, route_daily_counts
from skyledger.operators.layout import cluster_by_day
from skyledger.schema import (
    AIRLINE_TABLE,
    DATABASE,
    DATE_COLUMN,
    FLIGHTS_TABLE,
    PARTITIONED_COLUMNS,
    ROUTE_TABLE,
)
from skyledger.sinks.store import Store


def quote_name(name: str) -> str:
    """A dotted catalog name with each part back-quoted."""
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` if it is missing, optionally at an explicit location."""
    sql = f"CREATE DATABASE IF NOT EXISTS `{database}`"
    if location:
        sql += f" LOCATION '{location}'"
    spark.sql(sql)


def write_table(
    df: DataFrame,
    name: str,
    path: str,
    partition_by: str | None = None,
    fmt: str = "parquet",
    **options: str,
) -> None:
    """Create or replace catalog table ``name`` stored at ``path``.

    A rerun replaces all rows and partitions. The explicit location makes the
    table external, so it survives a catalog that forgets managed tables.
    """
    writer = (
        df.write.mode("overwrite")
        .format(fmt)
        .option("path", path)
        .option("partitionOverwriteMode", "static")
        .options(**options)
    )
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.saveAsTable(quote_name(name))


def write_flights_table(
    shifted: DataFrame,
    path: str,
    name: str = f"{DATABASE}.{FLIGHTS_TABLE}",
    one_file_per_day: bool = False,
    clustered: bool = False,
) -> None:
    """The detail table of shifted flights, partitioned by day.

    Rows are rebalanced on the day first, so each day is written by a few
    tasks in files near the advisory size, instead of every task writing a
    small file into every day it holds. Rows that are ``clustered`` by day
    already are written from where they are.
    """
    df = shifted if clustered else cluster_by_day(shifted, DATE_COLUMN, split_large_days=not one_file_per_day)
    write_table(df.select(*PARTITIONED_COLUMNS), name, path, partition_by=DATE_COLUMN)


def write_airline_table(
    shifted: DataFrame, path: str, name: str = f"{DATABASE}.{AIRLINE_TABLE}"
) -> None:
    """The unpartitioned airline-day summary table: the aggregate, not the detail rows."""
    write_table(airline_daily_counts(shifted), name, path)


def write_route_table(
    shifted: DataFrame, path: str, name: str = f"{DATABASE}.{ROUTE_TABLE}"
) -> None:
    """The unpartitioned route-day summary table: the aggregate, not the detail rows."""
    write_table(route_daily_counts(shifted), name, path)


# Versions of a swapped table are numbered folders under its root. Spark adds the
# marker to a folder once all of it is written.
_VERSION = "version-"
_COMPLETE = "_SUCCESS"


def _versions(spark: SparkSession, root: str) -> list[str]:
    return [name for name in Store(spark, root).names(root) if name.startswith(_VERSION)]


def _newest_complete(spark: SparkSession, root: str) -> str | None:
    store = Store(spark, root)
    complete = [v for v in _versions(spark, root) if store.exists(f"{root}/{v}/{_COMPLETE}")]
    return f"{root}/{complete[-1]}" if complete else None


def create_swapped_table(spark: SparkSession, name: str, columns_ddl: str, root: str) -> None:
    """Create an unpartitioned Parquet table under ``root``, or point it at its newest version there.

    The versions on storage, not the catalog, say which rows are current. So a
    session whose catalog starts empty goes on where the last one ended. Such a
    table is replaced with ``replace_by_swap``.
    """
    root = root.rstrip("/")
    newest = _newest_complete(spark, root)
    location = newest or f"{root}/{_VERSION}{0:012d}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_name(name)} ({columns_ddl}) USING parquet "
        f"LOCATION '{location}'"
    )
    if newest:
        _point_at(spark, name, newest)


def _point_at(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"ALTER TABLE {quote_name(name)} SET LOCATION '{location}'")
    spark.catalog.refreshTable(name)


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(name)}").collect()
    return next(r.data_type for r in rows if r.col_name == "Location")


def replace_by_swap(spark: SparkSession, name: str, df: DataFrame) -> None:
    """Replace the rows of a table made by ``create_swapped_table`` with ``df``.

    ``df`` is written to a new folder, and only then does the table switch to
    it, so readers see the old rows or the new ones, never a half-written
    folder; ``df`` may itself read the table. Writing the same rows again gives
    the same table. Older versions stay, since someone may still read them;
    whoever owns the storage decides how long to keep them.
    """
    root, version = table_location(spark, name).rstrip("/").rsplit("/", 1)
    if not version.startswith(_VERSION):
        # A table stored elsewhere moves into versions under its own folder.
        root = f"{root}/{version}"
    last = max([int(v.removeprefix(_VERSION)) for v in _versions(spark, root)], default=0)
    target = f"{root}/{_VERSION}{last + 1:012d}"
    df.write.parquet(target)
    _point_at(spark, name, target)


def create_day_table(spark: SparkSession, name: str, columns_ddl: str, day: str, location: str) -> None:
    """Create a Parquet table partitioned by ``day`` if the catalog lacks it, with the partitions that ``location`` holds."""
    if spark.catalog.tableExists(name):
        return
    spark.sql(
        f"CREATE TABLE {quote_name(name)} ({columns_ddl}) USING parquet "
        f"PARTITIONED BY ({day}) LOCATION '{location}'"
    )
    if Store(spark, location).names(location):
        spark.sql(f"ALTER TABLE {quote_name(name)} RECOVER PARTITIONS")
