"""Flights per day against the same weekday of the weeks before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.counts import airline_daily_counts
from skyledger.schema import AIRLINE_KEYS, DATE_COLUMN

WEEKS = 4


def airline_volume_check(shifted: DataFrame, weeks: int = WEEKS) -> DataFrame:
    """Per airline and day: ``count``, and ``usual_count``, its mean 7, 14, ... days before.

    Days without flights count as 0 on both sides, so an airline also has a row
    for a day on which it is missing, up to ``weeks`` weeks after its last
    flights. Days before the earliest one of all airlines are no reference; with
    none left, ``usual_count`` is null. Rows without a date are left out.

    Each daily count adds itself to the days it is a reference for. That needs
    no join with a calendar, and works on the small summary only.
    """
    counts = airline_daily_counts(shifted.where(F.col(DATE_COLUMN).isNotNull()))
    span = counts.agg(F.min(DATE_COLUMN).alias("first"), F.max(DATE_COLUMN).alias("last"))
    later = F.explode(F.sequence(F.lit(0), F.lit(weeks))).alias("week")
    spread = counts.select(DATE_COLUMN, "airline_code", "count", later).select(
        F.date_add(DATE_COLUMN, F.col("week") * 7).alias(DATE_COLUMN),
        "airline_code",
        F.when(F.col("week") == 0, F.col("count")).otherwise(0).alias("own"),
        F.when(F.col("week") > 0, F.col("count")).otherwise(0).alias("earlier"),
    )
    sums = spread.groupBy(*AIRLINE_KEYS).agg(F.sum("own").alias("count"), F.sum("earlier").alias("earlier"))
    references = F.least(F.lit(weeks), F.floor(F.datediff(DATE_COLUMN, "first") / 7))
    # The span is a single row.
    return sums.crossJoin(F.broadcast(span)).where(F.col(DATE_COLUMN) <= F.col("last")).select(
        *AIRLINE_KEYS, "count", F.when(references > 0, F.col("earlier") / references).alias("usual_count")
    )
