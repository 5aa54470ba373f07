"""The full refresh, its two halves and the staged variant on made-up landing files."""

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from skyledger.plans import refresh
from skyledger.plans.refresh import (
    files_to_partitioned_files,
    files_to_warehouse,
    flight_full_refresh,
    staged_full_refresh,
)
from skyledger.plans.restage import restage_by_file_date
from skyledger.schema import FLIGHT_SCHEMA
from skyledger.sinks import write_flights_table
from tests.helpers import write_landing


def record(i, day, code="AA"):
    return json.dumps(
        {"id": i, "flight_num": i, "airline_code": code, "flight_date": day,
         "source_airport": "JFK", "destination_airport": "LAX", "distance": 100}
    )


FILES = {
    "2019-05-01_1.json": [record(1, "2019-05-01"), record(2, "2019-05-01", "DL"), "garbage", ""],
    "dump_2019-05-02_b2.json": [record(3, "2019-05-02"), record(3, "2019-05-02"), record(4, "2019-04-20")],
    "sub/2019-05-03_3.json": [record(5, "2019-05-03", " AA"), record(6, "2020-02-29")],
    "notes.txt": ["not read"],
}


def counts(df):
    return {r.sink: r.n_rows for r in df.collect()}


def test_halves(spark, scratch):
    src = write_landing(os.path.join(scratch, "landing"), FILES)
    tables = counts(files_to_warehouse(spark, src, os.path.join(scratch, "tables"), database="halves_tests"))
    assert tables == {"flights_table": 8, "airline_table": 7, "route_table": 6}
    files = counts(files_to_partitioned_files(spark, src, os.path.join(scratch, "files")))
    assert files == {"csv": 8, "parquet": 8, "json": 8}


def test_overlapping_paths_are_refused(spark, scratch):
    src = write_landing(os.path.join(scratch, "landing"), FILES)
    with pytest.raises(ValueError):
        flight_full_refresh(spark, src, os.path.join(src, "out"))
    with pytest.raises(ValueError):
        restage_by_file_date(spark, src, os.path.join(src, "staged"))


def test_split_large_days_keeps_every_row(spark, scratch):
    src = write_landing(os.path.join(scratch, "landing"), FILES)
    result = counts(files_to_partitioned_files(spark, src, os.path.join(scratch, "out"), split_large_days=True))
    assert result == {"csv": 8, "parquet": 8, "json": 8}


def test_more_landing_text_is_dealt_to_more_tasks(spark, scratch, monkeypatch):
    src = write_landing(os.path.join(scratch, "landing"), FILES)
    seen = []
    monkeypatch.setattr(refresh, "BYTES_PER_TASK", 20)
    monkeypatch.setattr(refresh, "publish_files", lambda spark, rows, out: seen.append(rows) or {"csv": rows})
    assert counts(files_to_partitioned_files(spark, src, os.path.join(scratch, "out"))) == {"csv": 8}
    size = sum(os.path.getsize(os.path.join(src, name)) for name in FILES if name.endswith(".json"))
    assert seen[0].rdd.getNumPartitions() == -(-size // 20) > 16


def test_clustered_rows_are_written_to_the_table_from_where_they_are(spark, scratch):
    values = [F.lit(None).cast(f.dataType).alias(f.name) for f in FLIGHT_SCHEMA if f.name not in ("id", "flight_date")]
    rows = spark.range(0, 2, 1, 2).select(F.col("id").cast("int"), F.lit(dt.date(2019, 1, 1)).alias("flight_date"), *values)
    for clustered, files in ((False, 1), (True, 2)):
        path = os.path.join(scratch, f"flights-{files}")
        write_flights_table(rows, path, f"default.flights_in_{files}", clustered=clustered)
        assert len(glob.glob(f"{path}/flight_date=2019-01-01/*.parquet")) == files
