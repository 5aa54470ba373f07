"""Date shifting of flight records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import shift_days
from skyledger.schema import DATE_COLUMN, FLIGHT_COLUMNS, ROW_SHIFT_DAYS


def shift_flight_dates(
    flights: DataFrame, days: int = ROW_SHIFT_DAYS, column: str = DATE_COLUMN
) -> DataFrame:
    """The twelve declared columns, in order, with ``column`` moved ``days`` days.

    One output row per input row: nothing is dropped, merged or cleaned, and
    columns outside the declared schema (such as a source-file column) are
    not carried. A null date stays null.
    """
    return flights.select(
        *[
            shift_days(c, days).alias(c) if c == column else F.col(c)
            for c in FLIGHT_COLUMNS
        ]
    )
