"""Sources: landing JSON files, their numbered lines, typed records and file listings."""
from skyledger.sources.lines import read_lines, read_numbered_lines
from skyledger.sources.records import read_flight_records

__all__ = [
    "read_flight_records",
    "read_lines",
    "read_numbered_lines",
]
