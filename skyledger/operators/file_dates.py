"""Dates carried in the names of listed files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import date_in_name, shift_days
from skyledger.schema import FILE_SHIFT_DAYS


def with_source_date(listing: DataFrame) -> DataFrame:
    """``folder``, ``file_name`` and ``source_date``: the first valid-or-null date in the base name."""
    return listing.select("folder", "file_name", date_in_name("file_name").alias("source_date"))


def with_file_date(listing: DataFrame, days: int = FILE_SHIFT_DAYS) -> DataFrame:
    """``with_source_date`` plus ``file_date``, the source date moved ``days`` days."""
    return with_source_date(listing).withColumn(
        "file_date", shift_days(F.col("source_date"), days)
    )
