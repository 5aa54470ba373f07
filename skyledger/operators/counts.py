"""Daily flight counts.

A count is a map-side-combined hash aggregate: each task first reduces its
rows to one row per group, so a carrier or airport holding a large share of
the rows adds no skew to the shuffle, whose size is bounded by the number of
distinct groups per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyledger.schema import AIRLINE_KEYS, ROUTE_KEYS


def count_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per distinct key tuple with ``count``, the number of rows in it.

    Every row counts, repeats included. Null keys form their own groups, and
    strings compare exactly (case and white space included).
    """
    return df.groupBy(*keys).count()


def airline_daily_counts(shifted: DataFrame) -> DataFrame:
    """Flights per (flight_date, airline_code)."""
    return count_by(shifted, AIRLINE_KEYS)


def route_daily_counts(shifted: DataFrame) -> DataFrame:
    """Flights per (flight_date, source_airport, destination_airport); routes are directed."""
    return count_by(shifted, ROUTE_KEYS)
