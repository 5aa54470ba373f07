"""Compaction, reconciliation, audit and current versions on made-up flights."""

import datetime as dt
import os
from collections import Counter

import pytest

from skyledger.operators.reconcile import differing_days
from skyledger.operators.versions import newest_versions, with_landing_time
from skyledger.plans.audit import file_load_audit
from skyledger.schema import FLIGHT_SCHEMA, PARTITIONED_COLUMNS
from tests.helpers import write_landing

DAYS = [dt.date(2021, 5, 1), dt.date(2021, 5, 2), None]


def flights(spark, rows):
    """Rows of (id, airline, day), the other columns null."""
    return spark.createDataFrame([(i, None, code, day, *[None] * 8) for i, code, day in rows], FLIGHT_SCHEMA)


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def appended(spark, path, fmt):
    """Two appends that share two days, and one more day with a single file."""
    first = [(i, 'a "quoted", code', day) for i, day in enumerate(DAYS * 2)]
    for rows in (first, [*first[:2], (9, " b ", DAYS[2])], [(10, "c", dt.date(2021, 5, 3))]):
        flights(spark, rows).select(*PARTITIONED_COLUMNS).coalesce(1).write.mode("append").partitionBy("flight_date").format(fmt).save(path)


def test_differing_days(spark):
    detail = flights(spark, [(1, "a", DAYS[0]), (2, "a", DAYS[1]), (3, "a", None)])
    missing = flights(spark, [(1, "a", DAYS[0]), (3, "a", dt.date(2020, 1, 1))])
    summary = detail.groupBy("flight_date", "airline_code").count()
    found = differing_days(detail, {"csv": missing, "json": detail}, {"airline_table": summary}).collect()
    assert {tuple(r) for r in found} == {("csv", DAYS[1], 1, 0), ("csv", None, 1, 0), ("csv", dt.date(2020, 1, 1), 0, 1)}


def test_newest_versions(spark):
    """The last landing wins, then the largest values; rows without an id all stay."""
    rows = [(1, "old", "a"), (1, "new", "b"), (1, "never", "c"), (2, "x", "b"), (2, "y", "b"), (2, None, "b"), (3, "only", "c"), (None, "z", "a"), (None, "z", "a")]
    records = spark.createDataFrame([(i, None, code, None, *[None] * 8, file) for i, code, file in rows], f"{FLIGHT_SCHEMA.toDDL()}, source_file string")
    times = [("input", "a", 3), ("input", "b", 4), ("input", "a", 1), ("landing", "a", 9)]
    listing = spark.createDataFrame([(f, n, dt.datetime(2021, 1, d)) for f, n, d in times], "folder string, file_name string, landed_at timestamp")
    found = newest_versions(with_landing_time(records, listing).repartition(3))
    assert sorted((r["id"] or 0, r["airline_code"]) for r in found.collect()) == [(0, "z"), (0, "z"), (1, "new"), (2, "y"), (3, "only")]


def test_audit_counts_read_and_skipped_files(spark, scratch):
    good = '{"id": 1, "flight_date": "2019-05-01"}'
    root = write_landing(os.path.join(scratch, "landing"), {
        "sub/a.json": [good, "", "junk", f"[{good}, {good}]", '{"id": 2}'], "b.JSON": [good], "empty.json": [],
    })
    listed = [("landing", "empty.json", 1), ("landing", "sub/a.json", 2), ("landing", "sub/a.json", 3), ("landing", "gone.txt", 1), ("input", "other.json", 1)]
    listing = spark.createDataFrame([(f, n, dt.datetime(2021, 1, d)) for f, n, d in listed], "folder string, file_name string, landed_at timestamp")
    found = {r["file_name"]: (r["landed_at"] and r["landed_at"].day, *tuple(r)[2:]) for r in file_load_audit(spark, root, listing).collect()}
    assert found == {"sub/a.json": (3, True, 5, 5, 1, 2), "b.JSON": (None, False, 1, 1, 0, 0), "empty.json": (1, True, 0, 0, 0, 0), "gone.txt": (1, False, 0, 0, 0, 0)}
