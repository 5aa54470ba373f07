"""File and catalog-table sinks for flight records and their summaries."""
from skyledger.sinks.tables import (
    ensure_database,
    write_airline_table,
    write_flights_table,
    write_route_table,
    write_table,
)

__all__ = [
    "ensure_database",
    "write_airline_table",
    "write_flights_table",
    "write_route_table",
    "write_table",
]
