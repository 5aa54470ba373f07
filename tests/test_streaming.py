"""Streaming jobs across stops and restarts on made-up landing files."""

import datetime as dt
import json
import os
import shutil
from skyledger.plans.restage import read_restaged
from skyledger.sinks import ensure_database
from skyledger.streaming import (
    start_flight_ingest,
    start_restage,
)
from tests.helpers import write_landing


def record(i, day, code="AA"):
    return json.dumps({"id": i, "airline_code": code, "flight_date": day, "source_airport": "A", "destination_airport": "B"})


BATCHES = [
    {"2019-05-01_1.json": [record(1, "2019-05-01"), record(2, "2019-05-01", "DL"), "bad line"]},
    {"2019-05-02_2.json": [record(3, "2019-05-02"), record(3, "2019-05-02")], "note.txt": ["x"]},
    # A late file for an old day, in a subfolder.
    {"late/2019-05-20_3.json": [record(4, "2019-05-01"), "", record(5, "2019-04-01")]},
]


def replay(scratch, start):
    """Land each batch, then restart the stream; a final restart finds nothing new."""
    staged = os.path.join(scratch, "staged")
    watched = os.path.join(scratch, "watched")
    os.makedirs(watched)
    for batch in BATCHES:
        write_landing(staged, batch)
        for name in batch:
            os.makedirs(os.path.dirname(os.path.join(watched, name)), exist_ok=True)
            shutil.copy(os.path.join(staged, name), os.path.join(watched, name))
        for _ in range(2):
            for q in start(watched):
                q.awaitTermination()
    return staged


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_restage_stream(spark, scratch):
    dest, ck = os.path.join(scratch, "dest"), os.path.join(scratch, "ck")
    replay(scratch, lambda w: [start_restage(spark, w, dest, ck)])
    rows = read_restaged(spark, dest).collect()
    assert len(rows) == 8
    shift = dt.timedelta(days=723)
    assert {r.file_date for r in rows} == {
        dt.date(2019, 5, 1) + shift, dt.date(2019, 5, 2) + shift, dt.date(2019, 5, 20) + shift
    }


def test_old_files_are_not_passed_over(spark, scratch):
    watched = write_landing(os.path.join(scratch, "watched"), {"new.json": [record(1, "2019-05-01")]})
    run = lambda: start_flight_ingest(spark, watched, "stream_old.flights", os.path.join(scratch, "table"), os.path.join(scratch, "cp"))
    ensure_database(spark, "stream_old", os.path.join(scratch, "db"))
    run().awaitTermination()
    write_landing(watched, {"old.json": [record(2, "2019-05-01")]})
    month = 30 * 24 * 3600
    then = os.path.getmtime(os.path.join(watched, "new.json")) - month
    os.utime(os.path.join(watched, "old.json"), (then, then))
    run().awaitTermination()
    assert spark.read.parquet(os.path.join(scratch, "table")).count() == 2
