"""Column expressions: date shifting and dates carried in file names."""

from skyledger.functions.dates import (
    base_name,
    date_in_name,
    file_date_of_name,
    shift_days,
)

__all__ = ["base_name", "date_in_name", "file_date_of_name", "shift_days"]
