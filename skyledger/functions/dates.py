"""Column expressions for the job's two date rules.

Both stay inside Spark's expression engine (whole-stage codegen), so they cost
a few instructions per row and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar date written in a file name: four digits, '-', two digits, '-', two digits.
NAME_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def shift_days(col: Column | str, days: int) -> Column:
    """The date in ``col`` plus ``days`` calendar days; null stays null.

    ``days`` may be negative. Leap days count as days.
    """
    if isinstance(days, bool) or not isinstance(days, int):
        raise TypeError(f"days must be an int, got {days!r}")
    return F.date_add(_as_column(col), F.lit(days))


def base_name(path: Column | str) -> Column:
    """The text after the last '/' of a path or object name."""
    return F.substring_index(_as_column(path), "/", -1)


def date_in_name(name: Column | str) -> Column:
    """The first yyyy-mm-dd run in a file's base name, as a DATE.

    Only the leftmost run counts. If it is not a real calendar date, or the
    name holds no such run, the result is null; a later date is never used.
    """
    run = F.regexp_extract(base_name(name), NAME_DATE_PATTERN, 0)
    return F.when(run != "", F.try_to_date(run, "yyyy-MM-dd"))


def file_date_of_name(name: Column | str, days: int) -> Column:
    """The restaging date of a file: the date in its name plus ``days``."""
    return shift_days(date_in_name(name), days)
