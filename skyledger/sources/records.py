"""Typed flight records stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_flight_records(spark: SparkSession, path: str) -> DataFrame:
    """Flight records from Parquet at ``path``, all stored columns.

    Later projections prune the scan to the columns a query uses.
    """
    return spark.read.parquet(path)
