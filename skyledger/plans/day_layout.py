"""A day-partitioned folder with one data file per day, and its per-day report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.schema import DATE_COLUMN
from skyledger.sinks.files import read_partitioned, write_partitioned


def day_file_report(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Per day folder: ``flight_date``, ``n_rows`` and ``n_files``, the data files holding them."""
    df = read_partitioned(spark, path, fmt).select(
        DATE_COLUMN, F.col("_metadata.file_path").alias("file_path")
    )
    return df.groupBy(DATE_COLUMN).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("file_path").alias("n_files"),
    )


def write_clustered_by_day(
    spark: SparkSession, shifted: DataFrame, path: str, fmt: str = "parquet"
) -> DataFrame:
    """Write ``shifted`` as one data file per day under ``path`` and report the layout."""
    write_partitioned(shifted, path, fmt, one_file_per_day=True)
    return day_file_report(spark, path, fmt)
