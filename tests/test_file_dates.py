"""Dates taken from listed file names."""

import datetime as dt

from skyledger.operators import with_file_date, with_source_date

NAMES = [
    ("2019-05-01_7.json", dt.date(2019, 5, 1)),
    ("dump_2019-05-01_b7.json", dt.date(2019, 5, 1)),
    ("2019-05-01_2019-05-02_7.json", dt.date(2019, 5, 1)),
    ("x_2019-02-30_7.json", None),
    ("x_2019-02-30_2019-03-01.json", None),
    ("nodate_7.json", None),
    ("_SUCCESS", None),
    ("export/2019-09/2019-09-12_13_v2.json", dt.date(2019, 9, 12)),
    ("2019-09-13/notes.txt", None),
    ("2020-02-29.json", dt.date(2020, 2, 29)),
    ("2019-13-01.json", None),
    ("12019-05-011.json", dt.date(2019, 5, 1)),
]


def test_source_and_file_dates(spark):
    listing = spark.createDataFrame([("landing", n) for n, _ in NAMES], "folder string, file_name string")
    got = {r.file_name: (r.source_date, r.file_date) for r in with_file_date(listing).collect()}
    for name, expected in NAMES:
        source, file_date = got[name]
        assert source == expected, name
        assert file_date == (expected + dt.timedelta(days=723) if expected else None), name
    assert got["2019-05-01_7.json"][1] == dt.date(2021, 4, 23)


def test_source_date_columns(spark):
    listing = spark.createDataFrame([("input", "a_2019-01-02.json")], "folder string, file_name string")
    assert with_source_date(listing).columns == ["folder", "file_name", "source_date"]
    assert with_file_date(listing, days=-1).collect()[0].file_date == dt.date(2019, 1, 1)


def test_late_rows_and_landing_delays(spark):
    import datetime as dt

    from skyledger.operators.lateness import landing_delays, late_rows_by_file

    records = spark.createDataFrame(
        [
            ("flights_2019-05-20_1.json", dt.date(2019, 5, 19)),
            ("flights_2019-05-20_1.json", dt.date(2019, 5, 1)),
            ("flights_2019-05-20_1.json", None),
            ("nodate.json", dt.date(2019, 1, 1)),
        ],
        "source_file string, flight_date date",
    )
    got = {r.source_file: tuple(r)[1:] for r in late_rows_by_file(records).collect()}
    assert got == {
        "flights_2019-05-20_1.json": (dt.date(2019, 5, 20), 3, 1, 19),
        "nodate.json": (None, 1, 0, None),
    }
    listing = spark.createDataFrame(
        [("landing", "2019-05-01_1.json", dt.datetime(2019, 5, 3, 23, 30, tzinfo=dt.timezone.utc))],
        "folder string, file_name string, landed_at timestamp",
    )
    row = landing_delays(listing).collect()[0]
    assert (row.source_date, row.landed_day, row.delay_days) == (dt.date(2019, 5, 1), dt.date(2019, 5, 3), 2)
