"""Property tests against plain-Python brute force on generated inputs."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from skyledger.functions import date_in_name, shift_days

PIECES = st.sampled_from(
    ["2019-05-01", "2019-02-30", "2020-02-29", "2019-13-01", "1999-12-31", "0123-04-05",
     "20190501", "2019-5-1", "dump_", "_b7", ".json", "/", "x", "-", "9", "12", "sub/", "2021-04-23"]
)
NAMES = st.lists(PIECES, min_size=0, max_size=6).map("".join)


def expected_date(name: str):
    base = name.rsplit("/", 1)[-1]
    match = re.search(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", base)
    if not match:
        return None
    y, m, d = (int(p) for p in match.group(0).split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(NAMES, min_size=1, max_size=60))
def test_date_in_name_matches_brute_force(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "file_name string")
    got = [r.d for r in df.select(date_in_name("file_name").alias("d")).collect()]
    assert got == [expected_date(n) for n in names]


DATES = st.one_of(st.none(), st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2100, 12, 31)))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(DATES, min_size=1, max_size=60), st.integers(min_value=-3000, max_value=3000))
def test_shift_matches_python_and_round_trips(spark, dates, days):
    df = spark.createDataFrame([(d,) for d in dates], "d date")
    rows = df.select(shift_days("d", days).alias("s"), shift_days(shift_days("d", days), -days).alias("back")).collect()
    assert [r.s for r in rows] == [d + dt.timedelta(days=days) if d else None for d in dates]
    assert [r.back for r in rows] == dates
