"""Summaries kept by differences, on made-up rows."""

import datetime as dt

import pytest

from skyledger.plans import changes
from skyledger.plans.changes import apply_landings, read_changes, read_summary
from skyledger.schema import FLIGHT_SCHEMA

DAY = [dt.date(2021, 1, d) for d in range(1, 5)]
# (id, airline, source airport, file): id 1 changes its airline, goes back and is sent again; id 2 changes its route only.
ROWS = [
    (1, "a", "X", "f1"), (1, "b", "X", "f2"), (1, "a", "X", "f3"), (1, "a", "X", "f4"),
    (2, "a", "X", "f1"), (2, "a", "Y", "f3"),
    (3, None, None, "unlisted"), (3, "c", "X", "f2"),
    (None, "a", "X", "f1"), (None, "a", "X", "f1"), (None, "a", "X", "f4"),
]


@pytest.fixture
def landings(spark):
    records = [(i, None, airline, DAY[0], airport, *[None] * 7, file) for i, airline, airport, file in ROWS]
    listing = [("input", f"f{k + 1}", dt.datetime.combine(day, dt.time(12))) for k, day in enumerate(DAY)]
    return (
        spark.createDataFrame(records, f"{FLIGHT_SCHEMA.toDDL()}, source_file string"),
        spark.createDataFrame(listing, "folder string, file_name string, landed_at timestamp"),
    )


def counts(df, key):
    return {(r["flight_date"], r[key]): r["count"] for r in df.collect()}


def test_days_add_up_however_they_are_grouped(spark, landings, tmp_path):
    one, many = str(tmp_path / "one"), str(tmp_path / "many")
    apply_landings(spark, *landings, one, days=0)
    for day in DAY:
        apply_landings(spark, *landings, many, through=day, days=0)
        apply_landings(spark, *landings, many, through=day, days=0)  # adds nothing twice
    for root in (one, many):
        assert counts(read_summary(spark, root, "airline"), "airline_code") == {(DAY[0], "a"): 5, (DAY[0], "c"): 1}
        assert counts(read_summary(spark, root, "route"), "source_airport") == {(DAY[0], "X"): 5, (DAY[0], "Y"): 1}
        found = {(r["landing_day"], r["airline_code"], r["change"]) for r in read_changes(spark, root, "airline").collect()}
        assert found == {
            (None, None, 1), (DAY[0], "a", 4),
            (DAY[1], None, -1), (DAY[1], "a", -1), (DAY[1], "b", 1), (DAY[1], "c", 1),
            (DAY[2], "a", 1), (DAY[2], "b", -1), (DAY[3], "a", 1),
        }


def test_a_stopped_run_changes_nothing(spark, landings, tmp_path, monkeypatch):
    root = str(tmp_path / "stopped")
    apply_landings(spark, *landings, root, through=DAY[1], days=0)
    before = counts(read_summary(spark, root, "airline"), "airline_code")
    with monkeypatch.context() as patch:
        # The route summary fails after the airline summary is written.
        patch.setitem(changes.SUMMARIES, "route", ["no_such_column"])
        with pytest.raises(Exception, match="no_such_column"):
            apply_landings(spark, *landings, root, days=0)
    assert counts(read_summary(spark, root, "airline"), "airline_code") == before
    apply_landings(spark, *landings, root, days=0)
    assert counts(read_summary(spark, root, "airline"), "airline_code") == {(DAY[0], "a"): 5, (DAY[0], "c"): 1}


def test_no_rows(spark, landings, tmp_path):
    records, listing = landings
    apply_landings(spark, records.limit(0), listing.limit(0), str(tmp_path / "none"))
    assert read_changes(spark, str(tmp_path / "none"), "route").isEmpty()
