"""How late records and files arrive, relative to the date in their file's name.

A daily batch that holds records for days long past reopens those days: the
incremental upsert rewrites every day its rows touch. These reports size that
work per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import date_in_name

# Rows more than this many days before their file's date count as late.
LATE_AFTER_DAYS = 7


def late_rows_by_file(records: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per source file: its date, rows, late rows and the largest lateness in days.

    ``records`` needs ``source_file`` and ``flight_date`` (unshifted). A row is
    late when its flight_date lies more than ``late_after_days`` days before
    the date in its file's name. Rows without a date, and files without a
    date in the name, are never late. One map-side-combined aggregate per file.
    """
    days_late = F.datediff(date_in_name("source_file"), F.col("flight_date"))
    per_file = records.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(days_late > late_after_days, 1)).alias("n_late"),
        F.max(days_late).alias("max_days_late"),
    )
    return per_file.select(
        "source_file",
        date_in_name("source_file").alias("file_date"),
        "n_rows",
        "n_late",
        "max_days_late",
    )


def landing_delays(listing: DataFrame) -> DataFrame:
    """Per listed object: the date in its name, its UTC landing day and the days between.

    ``listing`` needs ``folder``, ``file_name`` and ``landed_at``.
    """
    zone = listing.sparkSession.conf.get("spark.sql.session.timeZone")
    landed_day = F.to_date(F.to_utc_timestamp(F.col("landed_at"), zone))
    source_date = date_in_name("file_name")
    return listing.select(
        "folder",
        "file_name",
        source_date.alias("source_date"),
        landed_day.alias("landed_day"),
        F.datediff(landed_day, source_date).alias("delay_days"),
    )


def repeated_rows_by_day(shifted: DataFrame) -> DataFrame:
    """Per shifted day: rows, distinct rows, exact repeats and ids reused with other values.

    Every output keeps repeated rows by design; this report shows how many
    there are. Distinct rows are found by grouping on all declared columns
    (a shuffle hashed on the whole row, so no single day or id concentrates
    in one task); the per-day and per-id counts are then map-side-combined.
    ``n_reused_ids`` counts non-null ids that appear in two or more distinct
    rows on that day. Null values compare equal, as in the daily counts.
    """
    columns = shifted.columns
    distinct_rows = shifted.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    per_day = distinct_rows.groupBy("flight_date").agg(
        F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows")
    )
    reused = (
        distinct_rows.filter(F.col("id").isNotNull())
        .groupBy("flight_date", "id")
        .agg(F.count(F.lit(1)).alias("versions"))
        .filter(F.col("versions") > 1)
        .groupBy("flight_date")
        .agg(F.count(F.lit(1)).alias("n_reused_ids"))
    )
    joined = per_day.join(
        reused.withColumnRenamed("flight_date", "day"),
        per_day["flight_date"].eqNullSafe(F.col("day")),
        "left",
    )
    return joined.select(
        "flight_date",
        "n_rows",
        "n_distinct_rows",
        (F.col("n_rows") - F.col("n_distinct_rows")).alias("n_repeated"),
        F.coalesce(F.col("n_reused_ids"), F.lit(0)).alias("n_reused_ids"),
    )
