"""Comparison of the day totals of outputs that should hold the same flights."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.schema import DATE_COLUMN


def differing_days(detail: DataFrame, files: dict[str, DataFrame], summaries: dict[str, DataFrame]) -> DataFrame:
    """Days on which an output's total is not that of the detail table.

    ``files`` hold flight rows, ``summaries`` a ``count`` column to add up.
    Returns (sink, flight_date, n_expected, n_found); a day that one side lacks,
    null included, has a total of 0 there. Each output is reduced to one row per
    day before anything is compared.
    """
    none = F.lit(0).cast("long")

    def totals(df: DataFrame, sinks: list[str], expected: bool, total: Column) -> DataFrame:
        by_day = df.groupBy(DATE_COLUMN).agg(total.alias("n"))
        sides = (F.col("n"), none) if expected else (none, F.col("n"))
        sink = F.explode(F.array(*map(F.lit, sinks))).alias("sink")
        return by_day.select(sink, DATE_COLUMN, sides[0].alias("n_expected"), sides[1].alias("n_found"))

    parts = [totals(detail, [*files, *summaries], True, F.count("*"))]
    parts += [totals(df, [sink], False, F.count("*")) for sink, df in files.items()]
    parts += [totals(df, [sink], False, F.sum("count")) for sink, df in summaries.items()]
    both = reduce(DataFrame.unionByName, parts).groupBy("sink", DATE_COLUMN)
    sums = both.agg(F.sum("n_expected").alias("n_expected"), F.sum("n_found").alias("n_found"))
    return sums.where("n_expected != n_found")
