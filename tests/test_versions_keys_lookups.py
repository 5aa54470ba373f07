"""Record history, key types of landing lines, and the layout for lookups, on made-up rows."""

import datetime as dt
import random

from skyledger.operators.history import version_history
from skyledger.operators.key_types import landing_key_types
from skyledger.operators.versions import newest_versions
from skyledger.plans.lookups import LOOKUP_COLUMNS, rows_read_by_lookup, write_for_lookups
from skyledger.schema import FLIGHT_SCHEMA

T = [None, *(dt.datetime(2021, 1, d) for d in range(1, 5))]


def test_history_has_a_row_per_change(spark):
    rows = [
        (1, "a", T[0]), (1, "b", T[1]), (1, "b", T[2]), (1, "a", T[3]),  # changed, sent again, changed back
        (2, None, T[2]), (2, "x", T[2]), (2, "x", T[2]),  # landed together
        (3, None, T[1]), (3, None, T[4]),
        (None, "z", T[1]), (None, "z", T[1]), (None, None, T[0]),
    ]
    landed = spark.createDataFrame([(i, None, code, *[None] * 9, at) for i, code, at in rows], f"{FLIGHT_SCHEMA.toDDL()}, landed_at timestamp").repartition(4)
    history = version_history(landed)
    found = [(r["id"], r["airline_code"], r["valid_from"], r["valid_to"]) for r in history.collect()]
    assert sorted(found, key=str) == sorted([
        (1, "a", T[0], T[1]), (1, "b", T[1], T[3]), (1, "a", T[3], None), (2, "x", T[2], None), (3, None, T[1], None),
        (None, "z", T[1], None), (None, "z", T[1], None), (None, None, T[0], None),
    ], key=str)
    current = history.where("valid_to IS NULL").drop("valid_from", "valid_to")
    assert current.exceptAll(newest_versions(landed).drop("landed_at")).isEmpty()
    assert version_history(landed.limit(0)).isEmpty()


def test_key_types(spark):
    lines = [
        ("a.json", '{"id": 1, "x": 1.0, "x ": 1e3, "\\u0069d": "1"}'),
        ("a.json", '{"id": 123456789012345678901234567890, "ID": -0, "t": "say \\"7.5\\" \\\\"}'),
        ("b.json", '[{"id": 2}, {"o": {"a": 1, "a": 2}, "l": [1], "n": null, "b": false}]\r'),
        ("c.json", '{"id": ""}'),
        ("c.JSON", '{"other": 1}'), ("b.json", "[]"), ("b.json", ""), ("b.json", "7"),
        *(("b.json", bad) for bad in ('{"bad": 1} x', '{"bad": 1}{"bad": 1}', '[{"bad": 1}, 2]', '[{"bad": 1}, null]', "{'bad': 1}", '{"bad": 01}', '{"bad": NaN}', '{"bad": 1,}')),
    ]
    listing = spark.createDataFrame([("landing", "a.json", T[2]), ("landing", "a.json", T[3]), ("landing", "b.json", T[1]), ("input", "c.json", T[1])], "folder string, file_name string, landed_at timestamp")
    found = {tuple(r) for r in landing_key_types(spark.createDataFrame(lines, "file_name string, line string"), listing).collect()}
    assert found == {
        ("id", "integer", True, 3, 2, T[1]), ("id", "string", True, 2, 2, T[2]), ("ID", "integer", False, 1, 1, T[2]),
        ("x", "decimal", False, 1, 1, T[2]), ("x ", "decimal", False, 1, 1, T[2]), ("t", "string", False, 1, 1, T[2]),
        ("o", "object", False, 1, 1, T[1]), ("l", "array", False, 1, 1, T[1]), ("n", "null", False, 1, 1, T[1]), ("b", "boolean", False, 1, 1, T[1]),
    }


def test_lookups_read_few_rows(spark, scratch):
    draw = random.Random(2)
    codes = [f"{a}{b}É" for a in "ABCDEFGH" for b in "stuvw"]
    rows = [(i, *(draw.choice([None, "", *codes, *["Hub"] * 10]) for _ in LOOKUP_COLUMNS)) for i in range(4000)]
    flights = spark.createDataFrame(rows, f"id int, {', '.join(f'{c} string' for c in LOOKUP_COLUMNS)}")
    path = f"{scratch}/lookups"
    write_for_lookups(flights, path)
    written = spark.read.parquet(path)
    assert len(written.inputFiles()) <= 64 and sorted(map(str, written.collect())) == sorted(map(str, flights.collect()))
    read = rows_read_by_lookup(spark, path).collect()
    for k, column in enumerate(LOOKUP_COLUMNS, 1):
        values = {r["value"]: r for r in read if r["lookup_column"] == column}
        assert {v: r["n_rows"] for v, r in values.items()} == {v: sum(r[k] == v for r in rows) for v in {r[k] for r in rows} - {None}}
        assert all(r["n_rows"] <= r["n_rows_read"] for r in values.values())
        assert sum(r["n_rows_read"] for r in values.values()) / len(values) < 0.4 * len(rows)
    write_for_lookups(flights.limit(0), f"{scratch}/none")
    assert rows_read_by_lookup(spark, f"{scratch}/none").isEmpty()
