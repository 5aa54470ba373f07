"""Ready-to-run jobs over a folder of flight tables.

Each job takes a session and ``data_dir``, the folder holding the Parquet
tables ``flight_records`` (typed flight rows) and ``file_landings`` (the
object listing of the landing and input folders), and returns a lazy
DataFrame. Jobs that write take a fresh folder from ``skyledger.session.work_dir``,
which lives beside the session's shared checkpoint folder, and return what
reads back from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.dates import shift_days
from skyledger.operators.counts import airline_daily_counts, route_daily_counts
from skyledger.operators.delays import monthly_airline_delays
from skyledger.operators.file_dates import with_file_date, with_source_date
from skyledger.operators.history import version_history
from skyledger.operators.key_types import landing_key_types
from skyledger.operators.lateness import landing_delays, late_rows_by_file, repeated_rows_by_day
from skyledger.operators.ordering import (
    PREVIEW_ROWS,
    flight_preview,
    preview,
    sorted_airline_counts,
    sorted_route_counts,
)
from skyledger.operators.shift import shift_flight_dates
from skyledger.operators.versions import with_landing_time
from skyledger.operators.volume import airline_volume_check
from skyledger.plans.changes import apply_landings, read_changes
from skyledger.plans.corrected import corrected_warehouse_refresh
from skyledger.plans.day_layout import write_clustered_by_day
from skyledger.plans.day_read import read_day_partition
from skyledger.plans.lookups import rows_read_by_lookup, write_for_lookups
from skyledger.schema import (
    AIRLINE_KEYS,
    AIRLINE_TABLE,
    DATABASE,
    DATE_COLUMN,
    FILE_SHIFT_DAYS,
    FLIGHT_COLUMNS,
    FLIGHTS_TABLE,
    HISTORY_TABLE,
    ROUTE_KEYS,
    ROUTE_TABLE,
    ROW_SHIFT_DAYS,
)
from skyledger.session import work_dir
from skyledger.sinks.files import (
    LOSSLESS_CSV_OPTIONS,
    LOSSLESS_CSV_READ_OPTIONS,
    read_partitioned,
    write_flights_csv,
    write_flights_json,
    write_flights_parquet,
)
from skyledger.sinks.tables import (
    ensure_database,
    write_airline_table,
    write_flights_table,
    write_route_table,
    write_table,
)
from skyledger.sources.records import read_flight_records


# What each job returns, stated as DuckDB SQL over the same tables registered
# as views (flight_records, file_landings). Used by the tests as oracles.
_SHIFTED = """
SELECT id, flight_num, airline_code, flight_date + 753 AS flight_date,
       source_airport, destination_airport, distance, departure_time,
       arrival_time, departure_delay, arrival_delay, airtime
FROM flight_records
"""
_EXPORTED_COLUMNS = """
id, flight_num, airline_code, source_airport, destination_airport, distance,
departure_time, arrival_time, departure_delay, arrival_delay, airtime, flight_date
"""
SHIFTED_FLIGHTS_SQL = _SHIFTED
AIRLINE_DAY_COUNTS_SQL = f"""
SELECT flight_date, airline_code, count(*) AS "count"
FROM ({_SHIFTED}) GROUP BY flight_date, airline_code
"""
ROUTE_DAY_COUNTS_SQL = f"""
SELECT flight_date, source_airport, destination_airport, count(*) AS "count"
FROM ({_SHIFTED}) GROUP BY flight_date, source_airport, destination_airport
"""
SORTED_AIRLINE_DAY_COUNTS_SQL = f"""
{AIRLINE_DAY_COUNTS_SQL} ORDER BY flight_date NULLS FIRST, airline_code NULLS FIRST
"""
SORTED_ROUTE_DAY_COUNTS_SQL = f"""
{ROUTE_DAY_COUNTS_SQL}
ORDER BY flight_date NULLS FIRST, source_airport NULLS FIRST, destination_airport NULLS FIRST
"""
AIRLINE_COUNTS_HEAD_SQL = f"{SORTED_AIRLINE_DAY_COUNTS_SQL} LIMIT 20"
ROUTE_COUNTS_HEAD_SQL = f"{SORTED_ROUTE_DAY_COUNTS_SQL} LIMIT 20"
SHIFTED_FLIGHTS_HEAD_SQL = f"""
SELECT * FROM ({_SHIFTED})
ORDER BY id NULLS FIRST, flight_num NULLS FIRST, airline_code NULLS FIRST,
         flight_date NULLS FIRST, source_airport NULLS FIRST,
         destination_airport NULLS FIRST, distance NULLS FIRST,
         departure_time NULLS FIRST, arrival_time NULLS FIRST,
         departure_delay NULLS FIRST, arrival_delay NULLS FIRST, airtime NULLS FIRST
LIMIT 20
"""
DAY_FILE_LAYOUT_SQL = f"""
SELECT flight_date, count(*) AS n_rows, CAST(1 AS BIGINT) AS n_files
FROM ({_SHIFTED}) GROUP BY flight_date
"""
# Default CSV options trim spaces and tabs around strings, and an empty
# string reads back as null.
CSV_EXPORT_SQL = f"""
SELECT id, flight_num,
       nullif(trim(airline_code, ' \t'), '') AS airline_code,
       nullif(trim(source_airport, ' \t'), '') AS source_airport,
       nullif(trim(destination_airport, ' \t'), '') AS destination_airport,
       distance, departure_time, arrival_time, departure_delay, arrival_delay,
       airtime, flight_date
FROM ({_SHIFTED})
"""
EXPORTED_FLIGHTS_SQL = f"SELECT {_EXPORTED_COLUMNS} FROM ({_SHIFTED})"
ONE_DAY_FROM_PARQUET_SQL = f"""
SELECT {_EXPORTED_COLUMNS} FROM ({_SHIFTED})
WHERE flight_date = (SELECT min(flight_date) + 753 FROM flight_records)
"""
_NAME_DATE = """
try_strptime(
    nullif(regexp_extract(regexp_extract(file_name, '[^/]*$'), '[0-9]{4}-[0-9]{2}-[0-9]{2}'), ''),
    '%Y-%m-%d')::DATE
"""
LISTED_SOURCE_DATES_SQL = f"""
SELECT folder, file_name, {_NAME_DATE} AS source_date FROM file_landings
"""
LATE_ROWS_BY_FILE_SQL = f"""
SELECT source_file, any_value({_NAME_DATE.replace("file_name", "source_file")}) AS file_date,
       count(*) AS n_rows,
       count(*) FILTER (WHERE {_NAME_DATE.replace("file_name", "source_file")} - flight_date > 7) AS n_late,
       max({_NAME_DATE.replace("file_name", "source_file")} - flight_date) AS max_days_late
FROM flight_records GROUP BY source_file
"""
LANDING_DELAYS_SQL = f"""
SELECT folder, file_name, {_NAME_DATE} AS source_date,
       CAST(timezone('UTC', landed_at) AS DATE) AS landed_day,
       CAST(timezone('UTC', landed_at) AS DATE) - {_NAME_DATE} AS delay_days
FROM file_landings
"""
REPEATED_ROWS_BY_DAY_SQL = f"""
WITH distinct_rows AS (
    SELECT *, count(*) AS copies FROM ({_SHIFTED}) GROUP BY ALL
), per_day AS (
    SELECT flight_date, sum(copies) AS n_rows, count(*) AS n_distinct_rows
    FROM distinct_rows GROUP BY flight_date
), reused AS (
    SELECT flight_date, count(*) AS n_reused_ids FROM (
        SELECT flight_date, id FROM distinct_rows WHERE id IS NOT NULL
        GROUP BY flight_date, id HAVING count(*) > 1
    ) GROUP BY flight_date
)
SELECT p.flight_date, CAST(p.n_rows AS BIGINT) AS n_rows, p.n_distinct_rows,
       CAST(p.n_rows - p.n_distinct_rows AS BIGINT) AS n_repeated,
       coalesce(r.n_reused_ids, 0) AS n_reused_ids
FROM per_day p LEFT JOIN reused r ON p.flight_date IS NOT DISTINCT FROM r.flight_date
"""
LISTED_FILE_DATES_SQL = f"""
SELECT folder, file_name, {_NAME_DATE} AS source_date,
       {_NAME_DATE} + 723 AS file_date
FROM file_landings
"""
CORRECTED_FLIGHTS_SQL = """
WITH landed AS (
    SELECT file_name AS source_file, max(landed_at) AS landed_at
    FROM file_landings WHERE folder = 'input' GROUP BY file_name
), ranked AS (
    SELECT r.*, row_number() OVER (
        PARTITION BY id
        ORDER BY landed_at DESC NULLS LAST, flight_num DESC NULLS LAST, airline_code DESC NULLS LAST,
                 flight_date DESC NULLS LAST, source_airport DESC NULLS LAST,
                 destination_airport DESC NULLS LAST, distance DESC NULLS LAST,
                 departure_time DESC NULLS LAST, arrival_time DESC NULLS LAST,
                 departure_delay DESC NULLS LAST, arrival_delay DESC NULLS LAST, airtime DESC NULLS LAST
    ) AS place
    FROM flight_records r LEFT JOIN landed USING (source_file)
)
SELECT id, flight_num, airline_code, source_airport, destination_airport, distance, departure_time,
       arrival_time, departure_delay, arrival_delay, airtime, flight_date + 753 AS flight_date
FROM ranked WHERE place = 1 OR id IS NULL
"""
SUMMARY_CHANGES_SQL = """
WITH landed AS (
    SELECT file_name AS source_file, max(landed_at) AS landed_at
    FROM file_landings WHERE folder = 'input' GROUP BY file_name
), records AS (
    SELECT r.*, landed_at, CAST(timezone('UTC', landed_at) AS DATE) AS landing_day
    FROM flight_records r LEFT JOIN landed USING (source_file)
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY id, landing_day
        ORDER BY landed_at DESC NULLS LAST, flight_num DESC NULLS LAST, airline_code DESC NULLS LAST,
                 flight_date DESC NULLS LAST, source_airport DESC NULLS LAST,
                 destination_airport DESC NULLS LAST, distance DESC NULLS LAST,
                 departure_time DESC NULLS LAST, arrival_time DESC NULLS LAST,
                 departure_delay DESC NULLS LAST, arrival_delay DESC NULLS LAST, airtime DESC NULLS LAST
    ) AS place
    FROM records
), spans AS (
    SELECT landing_day, flight_date, airline_code,
           lead(landing_day) OVER (PARTITION BY id ORDER BY landing_day NULLS FIRST) AS ends
    FROM ranked WHERE place = 1 AND id IS NOT NULL
    UNION ALL
    SELECT landing_day, flight_date, airline_code, NULL FROM records WHERE id IS NULL
), moves AS (
    SELECT landing_day, flight_date, airline_code, 1 AS step FROM spans
    UNION ALL
    SELECT ends, flight_date, airline_code, -1 FROM spans WHERE ends IS NOT NULL
)
SELECT landing_day, flight_date + 753 AS flight_date, airline_code, CAST(sum(step) AS BIGINT) AS change
FROM moves GROUP BY ALL HAVING sum(step) <> 0
"""
FLIGHT_HISTORY_SQL = """
WITH landed AS (
    SELECT file_name AS source_file, max(landed_at) AS landed_at
    FROM file_landings WHERE folder = 'input' GROUP BY file_name
), versions AS (
    SELECT r.* EXCLUDE (source_file) REPLACE (flight_date + 753 AS flight_date), landed_at
    FROM flight_records r LEFT JOIN landed USING (source_file)
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY id, landed_at
        ORDER BY flight_num DESC NULLS LAST, airline_code DESC NULLS LAST, flight_date DESC NULLS LAST,
                 source_airport DESC NULLS LAST, destination_airport DESC NULLS LAST, distance DESC NULLS LAST,
                 departure_time DESC NULLS LAST, arrival_time DESC NULLS LAST,
                 departure_delay DESC NULLS LAST, arrival_delay DESC NULLS LAST, airtime DESC NULLS LAST
    ) AS place
    FROM versions WHERE id IS NOT NULL
), ordered AS (
    SELECT * EXCLUDE (place), row_number() OVER (PARTITION BY id ORDER BY landed_at NULLS FIRST) AS k
    FROM ranked WHERE place = 1
), changed AS (
    SELECT a.* FROM ordered a LEFT JOIN ordered b ON a.id = b.id AND a.k = b.k + 1
    WHERE b.id IS NULL
       OR (a.flight_num, a.airline_code, a.flight_date, a.source_airport, a.destination_airport, a.distance,
           a.departure_time, a.arrival_time, a.departure_delay, a.arrival_delay, a.airtime) IS DISTINCT FROM
          (b.flight_num, b.airline_code, b.flight_date, b.source_airport, b.destination_airport, b.distance,
           b.departure_time, b.arrival_time, b.departure_delay, b.arrival_delay, b.airtime)
)
SELECT * EXCLUDE (k, landed_at), landed_at AS valid_from, lead(landed_at) OVER (PARTITION BY id ORDER BY k) AS valid_to
FROM changed
UNION ALL
SELECT * EXCLUDE (landed_at), landed_at, NULL FROM versions WHERE id IS NULL
"""
LANDING_KEY_TYPES_SQL = """
WITH objects AS (
    SELECT file_name, unnest(CASE json_type(line) WHEN 'ARRAY' THEN from_json(line, '["JSON"]') ELSE [line::JSON] END) AS o
    FROM flight_files
    WHERE file_name LIKE '%.json' AND json_valid(line)
      AND (json_type(line) = 'OBJECT' OR json_type(line) = 'ARRAY' AND list_bool_and(list_transform(from_json(line, '["JSON"]'), lambda x: json_type(x) = 'OBJECT')))
), found AS (
    SELECT file_name, e.key, CASE
        WHEN e.type = 'VARCHAR' THEN 'string' WHEN e.type IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN 'integer'
        WHEN e.type = 'DOUBLE' THEN 'decimal' ELSE lower(e.type) END AS json_type
    FROM objects, json_each(o) e
), landed AS (
    SELECT file_name, min(landed_at) AS landed_at FROM file_landings WHERE folder = 'landing' GROUP BY file_name
)
SELECT key, json_type, key IN ('id', 'flight_num', 'airline_code', 'flight_date', 'source_airport', 'destination_airport',
       'distance', 'departure_time', 'arrival_time', 'departure_delay', 'arrival_delay', 'airtime') AS is_declared,
       count(*) AS n_records, count(DISTINCT file_name) AS n_files, min(landed_at) AS first_landed_at
FROM found LEFT JOIN landed USING (file_name) GROUP BY key, json_type
"""
AIRLINE_VOLUME_SQL = """
WITH counts AS (
    SELECT flight_date + 753 AS flight_date, airline_code, count(*) AS n
    FROM flight_records WHERE flight_date IS NOT NULL GROUP BY ALL
), span AS (
    SELECT min(flight_date) AS first, max(flight_date) AS last FROM counts
), days AS (
    SELECT DISTINCT flight_date + 7 * week AS flight_date, airline_code
    FROM counts, (SELECT unnest(range(5))::INTEGER AS week)
), usual AS (
    SELECT d.flight_date, d.airline_code, sum(coalesce(c.n, 0)) / count(*) AS usual_count
    FROM days d, (SELECT unnest(range(1, 5))::INTEGER AS week), span
    LEFT JOIN counts c ON c.flight_date = d.flight_date - 7 * week AND c.airline_code IS NOT DISTINCT FROM d.airline_code
    WHERE d.flight_date - 7 * week >= first GROUP BY ALL
)
SELECT d.flight_date, d.airline_code, coalesce(c.n, 0) AS count, CAST(u.usual_count AS DOUBLE) AS usual_count
FROM days d JOIN span ON d.flight_date <= last
LEFT JOIN counts c ON c.flight_date = d.flight_date AND c.airline_code IS NOT DISTINCT FROM d.airline_code
LEFT JOIN usual u ON u.flight_date = d.flight_date AND u.airline_code IS NOT DISTINCT FROM d.airline_code
"""


def flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_flight_records(spark, f"{data_dir.rstrip('/')}/flight_records.parquet")


def file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/file_landings.parquet")


def shifted_flights(spark: SparkSession, data_dir: str, days: int = ROW_SHIFT_DAYS) -> DataFrame:
    """Every flight record with its date moved ``days`` days (753 by default)."""
    return shift_flight_dates(flight_records(spark, data_dir), days)


def airline_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights per shifted day and airline code."""
    return airline_daily_counts(shifted_flights(spark, data_dir))


def route_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights per shifted day and directed route."""
    return route_daily_counts(shifted_flights(spark, data_dir))


def sorted_airline_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole airline-day summary ordered by day, then code."""
    return sorted_airline_counts(airline_day_counts(spark, data_dir))


def sorted_route_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole route-day summary ordered by day, source, destination."""
    return sorted_route_counts(route_day_counts(spark, data_dir))


def airline_counts_head(spark: SparkSession, data_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` rows of the sorted airline-day summary."""
    return preview(airline_day_counts(spark, data_dir), n, AIRLINE_KEYS)


def route_counts_head(spark: SparkSession, data_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` rows of the sorted route-day summary."""
    return preview(route_day_counts(spark, data_dir), n, ROUTE_KEYS)


def shifted_flights_head(spark: SparkSession, data_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` shifted flight records in a repeatable order."""
    return flight_preview(shifted_flights(spark, data_dir), n)


def day_file_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write shifted flights one Parquet file per day; report rows and files per day."""
    path = work_dir(spark, "clustered")
    return write_clustered_by_day(spark, shifted_flights(spark, data_dir), path)


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shifted flights to a day-partitioned CSV folder with default options; read back."""
    path = work_dir(spark, "flights.csv")
    write_flights_csv(shifted_flights(spark, data_dir), path)
    return read_partitioned(spark, path, "csv")


def lossless_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shifted flights to a day-partitioned CSV folder that keeps every string; read back."""
    path = work_dir(spark, "flights.csv")
    write_flights_csv(shifted_flights(spark, data_dir), path, **LOSSLESS_CSV_OPTIONS)
    return read_partitioned(spark, path, "csv", **LOSSLESS_CSV_READ_OPTIONS)


def parquet_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shifted flights to a day-partitioned Parquet folder; read back."""
    path = work_dir(spark, "flights.parquet")
    write_flights_parquet(shifted_flights(spark, data_dir), path)
    return read_partitioned(spark, path, "parquet")


def json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shifted flights to a day-partitioned JSON Lines folder; read back."""
    path = work_dir(spark, "flights.json")
    write_flights_json(shifted_flights(spark, data_dir), path)
    return read_partitioned(spark, path, "json")


def _table_dir(spark: SparkSession) -> str:
    root = work_dir(spark, "tables")
    ensure_database(spark, DATABASE, f"{root}/{DATABASE}.db")
    return root


def flights_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create or replace the day-partitioned detail table; return its rows."""
    root = _table_dir(spark)
    name = f"{DATABASE}.{FLIGHTS_TABLE}"
    write_flights_table(shifted_flights(spark, data_dir), f"{root}/{FLIGHTS_TABLE}", name)
    return spark.table(name)


def airline_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create or replace the airline-day summary table; return its rows."""
    root = _table_dir(spark)
    name = f"{DATABASE}.{AIRLINE_TABLE}"
    write_airline_table(shifted_flights(spark, data_dir), f"{root}/{AIRLINE_TABLE}", name)
    return spark.table(name)


def route_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create or replace the route-day summary table; return its rows."""
    root = _table_dir(spark)
    name = f"{DATABASE}.{ROUTE_TABLE}"
    write_route_table(shifted_flights(spark, data_dir), f"{root}/{ROUTE_TABLE}", name)
    return spark.table(name)


def one_day_from_parquet(
    spark: SparkSession, data_dir: str, day: dt.date | None = None
) -> DataFrame:
    """Write the day-partitioned Parquet export, then read back one day.

    ``day`` defaults to the earliest shifted day, found from the written
    folder's partition values.
    """
    path = work_dir(spark, "flights.parquet")
    write_flights_parquet(shifted_flights(spark, data_dir), path)
    if day is None:
        day = (
            read_partitioned(spark, path, "parquet")
            .agg(F.min(DATE_COLUMN).alias("d"))
            .collect()[0]["d"]
        )
    return read_day_partition(spark, path, day)


def listed_source_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listed object with the date written in its name."""
    return with_source_date(file_listing(spark, data_dir))


def listed_file_dates(
    spark: SparkSession, data_dir: str, days: int = FILE_SHIFT_DAYS
) -> DataFrame:
    """Each listed object with the date in its name and that date moved ``days`` days."""
    return with_file_date(file_listing(spark, data_dir), days)


def late_rows_per_input_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per input file of flight_records: rows, late rows and the largest lateness in days."""
    return late_rows_by_file(flight_records(spark, data_dir))


def landing_delay_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed object: days between the date in its name and its UTC landing day."""
    return landing_delays(file_listing(spark, data_dir))


def repeated_rows_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shifted day: rows, distinct rows, exact repeats and reused ids."""
    return repeated_rows_by_day(shifted_flights(spark, data_dir))


def airline_delays_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shifted month and airline: flights, mean delays and the worst tenth's arrival delay."""
    return monthly_airline_delays(shifted_flights(spark, data_dir))


def corrected_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three warehouse tables from the current version of every record; returns the detail rows."""
    records, listing = flight_records(spark, data_dir), file_listing(spark, data_dir)
    return corrected_warehouse_refresh(spark, records, listing, _table_dir(spark))


def summary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep both summaries by the changes of each landing day, in one run up to the middle of the landings and one for the rest.

    Returns what each landing day changed in the airline summary.
    """
    records, listing = flight_records(spark, data_dir), file_listing(spark, data_dir)
    first, last = listing.agg(F.to_date(F.min("landed_at")), F.to_date(F.max("landed_at"))).first()
    root = work_dir(spark, "summary-changes")
    if first is not None:
        apply_landings(spark, records, listing, root, through=first + (last - first) // 2)
    apply_landings(spark, records, listing, root)
    return read_changes(spark, root, "airline")


def airline_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each airline's flights per shifted day beside its mean on that weekday in the four weeks before."""
    return airline_volume_check(shifted_flights(spark, data_dir))


def flight_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every version of every shifted record, with the time span in which it was current, as a table; return its rows."""
    landed = with_landing_time(flight_records(spark, data_dir), file_listing(spark, data_dir))
    name = f"{DATABASE}.{HISTORY_TABLE}"
    history = version_history(landed).withColumn(DATE_COLUMN, shift_days(DATE_COLUMN, ROW_SHIFT_DAYS))
    write_table(history, name, f"{_table_dir(spark)}/{HISTORY_TABLE}")
    return spark.table(name)


def key_types_in_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which keys and value types the landing files' records hold, and since when."""
    return landing_key_types(spark.read.parquet(f"{data_dir}/flight_files.parquet"), file_listing(spark, data_dir))


def lookup_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write shifted flights clustered by airline and both airports; report how much of them each lookup reads."""
    path = work_dir(spark, "lookups")
    write_for_lookups(shifted_flights(spark, data_dir).select(*FLIGHT_COLUMNS), path)
    return rows_read_by_lookup(spark, path)
