"""DataFrame-to-DataFrame operators of the flight job."""

from skyledger.operators.counts import airline_daily_counts, count_by, route_daily_counts
from skyledger.operators.file_dates import with_file_date, with_source_date
from skyledger.operators.ordering import (
    flight_preview,
    preview,
    sorted_airline_counts,
    sorted_route_counts,
)
from skyledger.operators.shift import shift_flight_dates
from skyledger.operators.validation import bad_lines, classify_lines, good_records

__all__ = [
    "airline_daily_counts",
    "bad_lines",
    "classify_lines",
    "count_by",
    "flight_preview",
    "good_records",
    "preview",
    "route_daily_counts",
    "shift_flight_dates",
    "sorted_airline_counts",
    "sorted_route_counts",
    "with_file_date",
    "with_source_date",
]
