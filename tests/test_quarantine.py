"""Bad-line quarantine on made-up landing lines with known outcomes."""

import os

import pytest

from skyledger.operators import classify_lines
from skyledger.plans.quarantine import BadLineError, quarantine_bad_lines
from tests.helpers import write_landing

# (line, is_bad) pairs; every line is invented for the test.
LINE_CASES = [
    ('{"id":1,"airline_code":"AA","flight_date":"2019-05-01"}', False),
    ('{"ID":2,"Airline_Code":"x","extra":"y"}', False),
    ('{"id":3,"airline_code":77}', False),
    ('{"id":4,"flight_date":"2019-5-1"}', False),
    ('{"id":5,"flight_date":"2019-05-01T08:00"}', False),
    ('{"id":6,"distance":null}', False),
    ("[]", False),
    ('[{"id":7},{"id":8}]', False),
    ("", False),
    (" \t", False),
    ("\r", False),
    ('{"id":9}\r', False),
    ('{"id":"10"}', True),
    ('{"id":11,"distance":"5"}', True),
    ('{"id":12,"distance":5.0}', True),
    ('{"id":3000000000}', True),
    ('{"id":13,"flight_date":"2019-02-30"}', True),
    ('{"id":14,"flight_date":"nope"}', True),
    ('{"id":15,"flight_date":""}', True),
    ("not json", True),
    ('{"id":16,', True),
    ('[{"id":17},{"id":18,"distance":"x"}]', True),
    ("[1,2]", True),
    ("null", True),
    ('  "airtime": 80', True),
    ("}", True),
    ('{"id":19}{"id":20}', True),
    ('{"id":21},{"id":22}', True),
    ('{"id":23} junk', True),
    ('[{"id":24}] x', True),
    ("{'id':25}", True),
]


def test_classification(spark):
    df = spark.createDataFrame([(line,) for line, _ in LINE_CASES], "line string")
    got = [r.bad for r in classify_lines(df).collect()]
    assert got == [bad for _, bad in LINE_CASES]


def test_repeated_bad_lines_each_appear(spark, scratch):
    src = write_landing(os.path.join(scratch, "src"), {"d/b.json": ["oops", '{"id":1}', "oops"]})
    bad = quarantine_bad_lines(spark, src, os.path.join(scratch, "good"), os.path.join(scratch, "bad"))
    assert sorted((r.file_name, r.line_no) for r in bad.collect()) == [("d/b.json", 1), ("d/b.json", 3)]


def test_fail_on_bad(spark, scratch):
    src = write_landing(os.path.join(scratch, "src"), {"b.json": ['{"id":1}', "oops"]})
    with pytest.raises(BadLineError, match="b.json:2"):
        quarantine_bad_lines(
            spark, src, os.path.join(scratch, "good"), os.path.join(scratch, "bad"), fail_on_bad=True
        )
    assert not os.path.exists(os.path.join(scratch, "good"))
