"""Reading one day back from a day-partitioned folder."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.schema import DATE_COLUMN, PARTITIONED_COLUMNS, PARTITIONED_SCHEMA


def read_day_partition(
    spark: SparkSession, path: str, day: dt.date, fmt: str = "parquet"
) -> DataFrame:
    """Rows of one day from a day-partitioned folder, touching only that day's subfolder.

    The scan is pointed at ``flight_date=YYYY-MM-DD`` itself (with the folder
    as base path, so the day column is still read from the folder name): it
    lists and opens the files of that one folder and never lists the other
    days. A day without a folder gives no rows; null days never match.
    """
    if day is None:
        raise ValueError("day must be a date")
    day_dir = f"{path.rstrip('/')}/{DATE_COLUMN}={day.isoformat()}"
    try:
        df = (
            spark.read.schema(PARTITIONED_SCHEMA)
            .option("basePath", path)
            .format(fmt)
            .load(day_dir)
        )
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        df = spark.createDataFrame([], PARTITIONED_SCHEMA)
    return df.select(*PARTITIONED_COLUMNS).filter(F.col(DATE_COLUMN) == F.lit(day))
