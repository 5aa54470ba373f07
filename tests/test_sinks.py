"""Day-partitioned file and table sinks: layout, overwrite and round trips."""

import datetime as dt
import os

import pytest

from skyledger.operators import shift_flight_dates
from skyledger.plans.day_layout import write_clustered_by_day
from skyledger.schema import FLIGHT_SCHEMA, PARTITIONED_COLUMNS
from skyledger.sinks import (
    ensure_database,
    write_airline_table,
    write_flights_table,
)
from tests.helpers import spark_rows

D = dt.date
TRICKY = [" A ", "", 'a,"b', None, "\tMW", "mw", "Zürich"]


def flights(spark, codes=TRICKY, day=D(2019, 5, 1)):
    rows = [
        (i, 100 + i, code, day if i % 3 else None, "JFK", code, 10, 800, 900, -1, None, 60)
        for i, code in enumerate(codes)
    ]
    return spark.createDataFrame(rows, FLIGHT_SCHEMA)


def exported(df):
    return spark_rows(df.select(*PARTITIONED_COLUMNS))


def test_layout_one_file_per_day_and_null_partition(spark, scratch):
    df = flights(spark, codes=[f"C{i}" for i in range(30)])
    path = os.path.join(scratch, "layout")
    report = {r.flight_date: (r.n_rows, r.n_files) for r in write_clustered_by_day(spark, df, path).collect()}
    assert report == {None: (10, 1), D(2019, 5, 1): (20, 1)}
    assert sorted(d for d in os.listdir(path) if d.startswith("flight_date=")) == [
        "flight_date=2019-05-01",
        "flight_date=__HIVE_DEFAULT_PARTITION__",
    ]


def test_tables_replace_and_hold_aggregates(spark, scratch):
    ensure_database(spark, "sink_tests", os.path.join(scratch, "db"))
    df = shift_flight_dates(flights(spark))
    write_flights_table(df, os.path.join(scratch, "flights"), "sink_tests.flights")
    write_flights_table(df.limit(2), os.path.join(scratch, "flights"), "sink_tests.flights")
    assert spark.table("sink_tests.flights").count() == 2
    assert spark.table("sink_tests.flights").columns == PARTITIONED_COLUMNS
    write_airline_table(df, os.path.join(scratch, "airline"), "sink_tests.airline")
    table = spark.table("sink_tests.airline")
    assert table.columns == ["flight_date", "airline_code", "count"]
    assert table.groupBy().sum("count").collect()[0][0] == len(TRICKY)


def test_swapped_tables_keep_apart_and_replace_whole(spark, scratch):
    from skyledger.sinks.tables import create_swapped_table, replace_by_swap, table_location, write_table

    ensure_database(spark, "swap_tests", os.path.join(scratch, "db"))
    create_swapped_table(spark, "swap_tests.one", "n BIGINT", os.path.join(scratch, "one"))
    write_table(spark.range(3).toDF("n"), "swap_tests.two", os.path.join(scratch, "plain"))
    for step in range(3):
        replace_by_swap(spark, "swap_tests.one", spark.range(step + 1).toDF("n"))
        replace_by_swap(spark, "swap_tests.two", spark.table("swap_tests.two").union(spark.range(1).toDF("n")))
        assert spark.table("swap_tests.one").count() == step + 1
        assert spark.table("swap_tests.two").count() == 4 + step
    assert table_location(spark, "swap_tests.one") != table_location(spark, "swap_tests.two")
    assert "/plain/version-" in table_location(spark, "swap_tests.two")
