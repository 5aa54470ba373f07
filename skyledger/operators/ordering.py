"""Sorted summaries and previews.

Sorts are ascending with nulls first; strings compare by UTF-8 bytes, which is
Unicode code point order. A preview is ``orderBy(...).limit(n)``, which Spark
plans as a per-task top-k followed by a merge of n rows per task, never a full
sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.schema import AIRLINE_KEYS, FLIGHT_COLUMNS, ROUTE_KEYS

PREVIEW_ROWS = 20


def _ascending(columns: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in columns]


def sorted_airline_counts(counts: DataFrame) -> DataFrame:
    """The airline-day summary ordered by day, then airline code."""
    return counts.orderBy(*_ascending(AIRLINE_KEYS))


def sorted_route_counts(counts: DataFrame) -> DataFrame:
    """The route-day summary ordered by day, then source and destination airport.

    Day order alone leaves ties; the airport tie-break makes the order total.
    """
    return counts.orderBy(*_ascending(ROUTE_KEYS))


def preview(
    df: DataFrame, n: int = PREVIEW_ROWS, order_by: Sequence[str] | None = None
) -> DataFrame:
    """The first ``n`` rows of ``df`` ordered by ``order_by`` (ascending, nulls first)."""
    if order_by:
        df = df.orderBy(*_ascending(order_by))
    return df.limit(n)


def flight_preview(shifted: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` flight records ordered by every declared column.

    Ordering on all twelve columns makes the preview repeatable: rows that tie
    on every column are identical.
    """
    return preview(shifted, n, FLIGHT_COLUMNS)
