"""Whole jobs: full refresh, restaging, quarantine, incremental upsert and day read-backs."""

from skyledger.plans.day_layout import day_file_report, write_clustered_by_day
from skyledger.plans.day_read import read_day_partition
from skyledger.plans.quarantine import quarantine_bad_lines
from skyledger.plans.refresh import (
    files_to_partitioned_files,
    files_to_warehouse,
    flight_full_refresh,
    staged_full_refresh,
)
from skyledger.plans.restage import restage_by_file_date

__all__ = [
    "day_file_report",
    "files_to_partitioned_files",
    "files_to_warehouse",
    "flight_full_refresh",
    "quarantine_bad_lines",
    "read_day_partition",
    "restage_by_file_date",
    "staged_full_refresh",
    "write_clustered_by_day",
]
