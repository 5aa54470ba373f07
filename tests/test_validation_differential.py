"""classify_lines against Spark's JSON reader on generated lines.

A line is bad exactly when the reader, given the declared schema plus a
corrupt-record column, marks the rows it makes from that line as corrupt.
"""

import json
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from skyledger.operators import classify_lines
from skyledger.schema import FLIGHT_SCHEMA
from pyspark.sql import types as T

VALUES = st.one_of(
    st.integers(min_value=-(2**40), max_value=2**40),
    st.integers(min_value=2**62, max_value=2**64),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.sampled_from(["5", "", "AA", " MW ", "2019-05-01", "2019-5-1", "2019-02-30", "nope",
                     "2019", "2019-05-01T10:00", "2019-05-01 x", "17944"]),
    st.none(),
    st.booleans(),
    st.just({"nested": 1}),
)
KEYS = st.sampled_from(FLIGHT_SCHEMA.fieldNames() + ["ID", "extra"])
OBJECTS = st.dictionaries(KEYS, VALUES, max_size=5).map(lambda d: json.dumps(d))
LINES = st.one_of(
    OBJECTS,
    st.lists(OBJECTS, max_size=3).map(lambda objs: "[" + ", ".join(objs) + "]"),
    st.sampled_from(["", "   ", "not json", "{", "[1, 2]", "null", '"text"', '{"id": 1', "}"]),
)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(LINES, min_size=1, max_size=80))
def test_bad_lines_match_the_reader(spark, tmp_path_factory, lines):
    folder = str(tmp_path_factory.mktemp("lines"))
    with open(os.path.join(folder, "a.json"), "w") as f:
        f.write("\n".join(lines) + "\n")
    schema = T.StructType(FLIGHT_SCHEMA.fields + [T.StructField("_corrupt_record", T.StringType())])
    scanned = spark.read.schema(schema).json(folder).cache()
    corrupt = {r[0] for r in scanned.filter("_corrupt_record IS NOT NULL").select("_corrupt_record").collect()}
    scanned.unpersist()
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = {r.line: r.bad for r in classify_lines(df).collect()}
    for line in lines:
        assert got[line] == (line in corrupt), line
