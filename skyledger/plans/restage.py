"""Restaging raw landing files into folders named by the date in the file name.

Each line is copied unchanged (a trailing carriage return included) under
``file_date=YYYY-MM-DD/``, where file_date is the first yyyy-mm-dd date in the
file's base name plus a fixed number of days; files without a valid date go
to the null partition. Dates inside records are never touched.

A file's lines all go to the same folder, so each scan task writes straight
into the few folders its files belong to: the copy needs no shuffle at all
and scales with the number of scan tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.dates import file_date_of_name
from skyledger.schema import FILE_SHIFT_DAYS, LANDING_PATTERN
from skyledger.session import refuse_overlap
from skyledger.sources.lines import read_lines

FILE_DATE_COLUMN = "file_date"


def lines_with_file_date(lines: DataFrame, days: int = FILE_SHIFT_DAYS) -> DataFrame:
    """``file_date`` and ``line`` for lines carrying their file's base name in ``file_name``."""
    return lines.select(
        file_date_of_name(F.col("file_name"), days).alias(FILE_DATE_COLUMN),
        F.col("line"),
    )


def restage_by_file_date(
    spark: SparkSession,
    source_dir: str,
    dest: str,
    days: int = FILE_SHIFT_DAYS,
    pattern: str | None = LANDING_PATTERN,
) -> DataFrame:
    """Copy the lines of the landing files under ``source_dir`` into ``dest`` by file date.

    ``dest`` is replaced as a whole and must not lie inside ``source_dir``.
    Returns the destination read back as text: ``file_date`` and ``line``
    (without a trailing carriage return); line order is not kept.
    """
    refuse_overlap(source_dir, dest)
    staged = lines_with_file_date(read_lines(spark, source_dir, pattern), days)
    (
        staged.select("line", FILE_DATE_COLUMN)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(FILE_DATE_COLUMN)
        .text(dest)
    )
    return read_restaged(spark, dest)


def read_restaged(spark: SparkSession, dest: str) -> DataFrame:
    """A restaged folder read back as text: ``file_date`` (DATE) and ``line``."""
    return spark.read.text(dest).select(
        F.col(FILE_DATE_COLUMN).cast("date").alias(FILE_DATE_COLUMN), F.col("value").alias("line")
    )
