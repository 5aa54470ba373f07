"""Structured Streaming jobs over a landing folder of flight files."""

from skyledger.streaming.landing import (
    landing_flights,
    start_daily_counts,
    start_file_exports,
    start_flight_ingest,
    start_restage,
)

__all__ = [
    "landing_flights",
    "start_daily_counts",
    "start_file_exports",
    "start_flight_ingest",
    "start_restage",
]
