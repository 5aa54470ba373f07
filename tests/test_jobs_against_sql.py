"""Each table job against its DuckDB statement at sf0.01."""

import pytest

from skyledger import jobs
from tests.helpers import assert_same_rows, duck_rows, spark_rows

CASES = [
    (jobs.shifted_flights, jobs.SHIFTED_FLIGHTS_SQL, False),
    (jobs.airline_day_counts, jobs.AIRLINE_DAY_COUNTS_SQL, False),
    (jobs.route_day_counts, jobs.ROUTE_DAY_COUNTS_SQL, False),
    (jobs.sorted_airline_day_counts, jobs.SORTED_AIRLINE_DAY_COUNTS_SQL, True),
    (jobs.sorted_route_day_counts, jobs.SORTED_ROUTE_DAY_COUNTS_SQL, True),
    (jobs.airline_counts_head, jobs.AIRLINE_COUNTS_HEAD_SQL, True),
    (jobs.route_counts_head, jobs.ROUTE_COUNTS_HEAD_SQL, True),
    (jobs.shifted_flights_head, jobs.SHIFTED_FLIGHTS_HEAD_SQL, True),
    (jobs.day_file_layout, jobs.DAY_FILE_LAYOUT_SQL, False),
    (jobs.csv_export, jobs.CSV_EXPORT_SQL, False),
    (jobs.lossless_csv_export, jobs.EXPORTED_FLIGHTS_SQL, False),
    (jobs.parquet_export, jobs.EXPORTED_FLIGHTS_SQL, False),
    (jobs.json_export, jobs.EXPORTED_FLIGHTS_SQL, False),
    (jobs.flights_table, jobs.EXPORTED_FLIGHTS_SQL, False),
    (jobs.airline_table, jobs.AIRLINE_DAY_COUNTS_SQL, False),
    (jobs.route_table, jobs.ROUTE_DAY_COUNTS_SQL, False),
    (jobs.one_day_from_parquet, jobs.ONE_DAY_FROM_PARQUET_SQL, False),
    (jobs.listed_source_dates, jobs.LISTED_SOURCE_DATES_SQL, False),
    (jobs.listed_file_dates, jobs.LISTED_FILE_DATES_SQL, False),
    (jobs.late_rows_per_input_file, jobs.LATE_ROWS_BY_FILE_SQL, False),
    (jobs.landing_delay_per_file, jobs.LANDING_DELAYS_SQL, False),
    (jobs.repeated_rows_per_day, jobs.REPEATED_ROWS_BY_DAY_SQL, False),
    (jobs.corrected_tables, jobs.CORRECTED_FLIGHTS_SQL, False),
    (jobs.summary_changes, jobs.SUMMARY_CHANGES_SQL, False),
    (jobs.airline_volumes, jobs.AIRLINE_VOLUME_SQL, False),
    (jobs.flight_versions, jobs.FLIGHT_HISTORY_SQL, False),
    (jobs.key_types_in_landing, jobs.LANDING_KEY_TYPES_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql, ordered):
    df = job(spark, sf001)
    assert_same_rows(spark_rows(df), duck_rows(sql, sf001), ordered=ordered)


ODD_CASES = [c for c in CASES if c[0] in (
    jobs.shifted_flights,
    jobs.airline_day_counts,
    jobs.route_day_counts,
    jobs.sorted_airline_day_counts,
    jobs.sorted_route_day_counts,
    jobs.shifted_flights_head,
    jobs.csv_export,
    jobs.lossless_csv_export,
    jobs.json_export,
    jobs.listed_file_dates,
    jobs.late_rows_per_input_file,
    jobs.repeated_rows_per_day,
    jobs.corrected_tables,
    jobs.summary_changes,
    jobs.airline_volumes,
    jobs.flight_versions,
    jobs.key_types_in_landing,
)]


@pytest.mark.parametrize("job,sql,ordered", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_job_matches_sql_on_odd_rows(spark, data_root, job, sql, ordered):
    odd = f"{data_root}/odd"
    df = job(spark, odd)
    assert_same_rows(spark_rows(df), duck_rows(sql, odd), ordered=ordered)
