"""Detail rows laid out so that a lookup by any of several columns reads few files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LOOKUP_COLUMNS = ["airline_code", "source_airport", "destination_airport"]
N_FILES = 64
#: Bytes of a value that decide its range.
_PREFIX = 7


def _rank(column: str) -> Column:
    """A number that sorts as the value's first bytes do; null for null."""
    start = F.hex(F.substring(F.encode(F.col(column), "UTF-8"), 1, _PREFIX))
    return F.conv(F.rpad(start, 2 * _PREFIX, "0"), 16, 10).cast("long")


def write_for_lookups(rows: DataFrame, path: str, columns: list[str] = LOOKUP_COLUMNS, n_files: int = N_FILES) -> None:
    """Write all rows to a new Parquet folder of at most ``n_files`` files, clustered by all ``columns`` alike.

    Each column is cut into ranges with about equal numbers of rows, and each
    combination of ranges becomes one file. So a file's smallest and largest
    values are close in every column, and a reader that looks for one value skips
    the files of all other ranges. Nulls go with the lowest range.
    """
    parts = 1
    while (parts + 1) ** len(columns) <= n_files:
        parts += 1
    shares = [k / parts for k in range(1, parts)]
    cell = F.lit(0)
    if shares:
        bounds = rows.agg(*[F.percentile_approx(_rank(c), shares).alias(c) for c in columns]).first()
        for column in columns:
            above = [F.coalesce(_rank(column) > bound, F.lit(False)).cast("int") for bound in bounds[column] or []]
            cell = cell * parts + reduce(lambda a, b: a + b, above, F.lit(0))
    rows.repartitionById(parts ** len(columns), cell.cast("int")).write.parquet(path)


def rows_read_by_lookup(spark: SparkSession, path: str, columns: list[str] = LOOKUP_COLUMNS) -> DataFrame:
    """Per lookup column and value: ``n_rows`` that hold it, and ``n_rows_read``, those of all files that may.

    A file may hold a value that lies between its smallest and largest one. There
    is one row of these per file, few enough for each task to have them all.
    """
    rows = spark.read.parquet(path)
    lookups = F.explode(F.array(*[F.struct(F.lit(c).alias("lookup_column"), F.col(c).alias("value")) for c in columns]))
    values = rows.select(lookups.alias("v")).select("v.*").where("value IS NOT NULL").groupBy("lookup_column", "value").agg(F.count("*").alias("n_rows"))
    ranges = rows.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.count("*").alias("n"), *[F.struct(F.min(c).alias("low"), F.max(c).alias("high")).alias(c) for c in columns]
    )
    files = ranges.select("n", F.explode(F.array(*[F.struct(F.lit(c).alias("searched"), F.col(f"{c}.low"), F.col(f"{c}.high")) for c in columns])).alias("f")).select("n", "f.*")
    encloses = (F.col("lookup_column") == F.col("searched")) & F.col("value").between(F.col("low"), F.col("high"))
    return values.join(F.broadcast(files), encloses).groupBy("lookup_column", "value", "n_rows").agg(F.sum("n").alias("n_rows_read"))
