"""The command-line entry point on made-up landing files."""

import json
import os

from skyledger.cli import main, run
from tests.helpers import write_landing


def lines():
    return [json.dumps({"id": i, "airline_code": "AA", "flight_date": f"2019-05-0{1 + i % 3}"}) for i in range(6)]


def test_full_refresh_command(spark, scratch, capsys):
    src = write_landing(os.path.join(scratch, "landing"), {"2019-05-03_1.json": lines()})
    out = os.path.join(scratch, "out")
    assert main(["full-refresh", "--input", src, "--output", out, "--database", "cli_tests"]) == 0
    printed = [json.loads(line) for line in capsys.readouterr().out.splitlines() if line.startswith("{")]
    assert {r["sink"]: r["n_rows"] for r in printed} == {
        "flights_table": 6, "airline_table": 3, "route_table": 3, "csv": 6, "parquet": 6, "json": 6,
    }


def test_restage_command(spark, scratch):
    src = write_landing(os.path.join(scratch, "landing"), {"2019-05-03_1.json": lines()})
    rows = run(spark, ["restage", "--input", src, "--output", os.path.join(scratch, "staged")]).collect()
    assert len(rows) == 6 and {str(r.file_date) for r in rows} == {"2021-04-25"}


def test_stream_command_runs_once_and_resumes(spark, scratch):
    src = write_landing(os.path.join(scratch, "landing"), {"2019-05-03_1.json": lines()})
    args = ["stream-airline-counts", "--input", src, "--output", os.path.join(scratch, "t"),
            "--checkpoint", os.path.join(scratch, "ck"), "--table", "default.cli_stream_counts"]
    assert main(args) == 0
    write_landing(src, {"2019-05-04_2.json": lines()})
    assert main(args) == 0
    total = spark.table("default.cli_stream_counts").groupBy().sum("count").collect()[0][0]
    assert total == 12


def test_restage_prints_counts_per_date(spark, scratch, capsys):
    src = write_landing(os.path.join(scratch, "landing"), {"2019-05-03_1.json": lines()})
    assert main(["restage", "--input", src, "--output", os.path.join(scratch, "staged")]) == 0
    printed = [json.loads(line) for line in capsys.readouterr().out.splitlines() if line.startswith("{")]
    assert printed == [{"file_date": "2021-04-25", "lines": 6}]
