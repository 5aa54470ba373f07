"""What the files of a landing folder hold, and which of them the jobs read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.schema import DATE_COLUMN, FLIGHT_COLUMNS, FLIGHT_SCHEMA
from skyledger.sources.lines import read_lines, relative_name
from skyledger.sources.listing import LANDING_FOLDER

COUNTS = ["n_lines", "n_rows", "n_empty_rows", "n_undated_rows"]


def file_load_audit(spark: SparkSession, landing_dir: str, listing: DataFrame, folder: str = LANDING_FOLDER) -> DataFrame:
    """One row per file in ``landing_dir`` or listed for ``folder``.

    Returns ``file_name``, ``landed_at`` (its latest listed time), ``is_read``
    (whether its name ends in '.json', as the jobs demand), its lines, and the
    rows the JSON scan makes of them: all, those without any value, and those
    without a date. Files that the jobs skip are counted alike, which shows what
    is missing without them. Names are relative to ``landing_dir``. A listed file
    that is not there, or is empty, has 0 everywhere.
    """
    path = F.col("_metadata.file_path").alias("file_path")
    rows = spark.read.schema(FLIGHT_SCHEMA).option("recursiveFileLookup", "true").json(landing_dir)
    empty = reduce(lambda a, b: a & b, [F.col(c).isNull() for c in FLIGHT_COLUMNS])
    parts = [
        read_lines(spark, landing_dir, pattern=None).groupBy("file_path").agg(F.count("*").alias("n_lines")),
        rows.select(path, empty.alias("empty"), F.col(DATE_COLUMN).isNull().alias("undated"))
        .groupBy("file_path")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if("empty").alias("n_empty_rows"),
            F.count_if("undated").alias("n_undated_rows"),
        ),
    ]
    named = [p.withColumn("file_name", relative_name("file_path", landing_dir)).drop("file_path") for p in parts]
    named.append(listing.where(F.col("folder") == folder).select("file_name", "landed_at"))
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named).groupBy("file_name")
    sums = merged.agg(F.max("landed_at").alias("landed_at"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS])
    return sums.select("file_name", "landed_at", F.col("file_name").endswith(".json").alias("is_read"), *COUNTS)
