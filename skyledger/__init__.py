"""skyledger: a Spark-native batch and streaming ETL library for flight records.

It reads JSON Lines flight files against a declared schema, moves flight dates
by a fixed number of days, counts flights per airline-day and per route-day,
and publishes the results as catalog tables and day-partitioned CSV, Parquet
and JSON folders. Every step is a DataFrame function built from Spark's own
operators, so Catalyst plans, prunes and parallelises the work.
"""

from skyledger.schema import (
    AIRLINE_TABLE,
    DATABASE,
    DATE_COLUMN,
    FILE_SHIFT_DAYS,
    FLIGHT_COLUMNS,
    FLIGHT_SCHEMA,
    FLIGHTS_TABLE,
    ROUTE_TABLE,
    ROW_SHIFT_DAYS,
)

__all__ = [
    "AIRLINE_TABLE",
    "DATABASE",
    "DATE_COLUMN",
    "FILE_SHIFT_DAYS",
    "FLIGHT_COLUMNS",
    "FLIGHT_SCHEMA",
    "FLIGHTS_TABLE",
    "ROUTE_TABLE",
    "ROW_SHIFT_DAYS",
]
