"""Numbered lines against a brute-force count, with files split into many blocks."""

import os

from skyledger.sources import read_numbered_lines
from tests.helpers import write_landing


def test_line_numbers_match_brute_force(spark, scratch):
    files = {
        "big.json": [f'{{"id":{i},"pad":"{"x" * (i % 50)}"}}' for i in range(3000)],
        "sub/cr.json": ["a\r", "", "b", "   ", "c\r"],
        "empty.json": [],
        "one.json": ["only"],
    }
    root = write_landing(scratch, files)
    key = "spark.sql.files.maxPartitionBytes"
    previous = spark.conf.get(key)
    spark.conf.set(key, "4096")
    try:
        got = sorted((r.file_name, r.line_no, r.line) for r in read_numbered_lines(spark, root).collect())
    finally:
        spark.conf.set(key, previous)
    expected = sorted(
        (name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)
    )
    assert got == expected


def test_relative_names_keep_subfolders(spark, scratch):
    root = write_landing(scratch, {"a/b/c.json": ["x"]})
    assert [r.file_name for r in read_numbered_lines(spark, os.path.join(root, "")).collect()] == ["a/b/c.json"]
