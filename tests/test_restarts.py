"""Each run a process of its own, whose catalog starts empty, as a scheduler would start them."""

import json
import os
import subprocess
import sys

import pytest

from tests.helpers import write_landing

# Run as a program: the folder, how many of the files have landed, and which job to run.
RUN = '''
import datetime as dt, sys
from pyspark.sql import SparkSession
from skyledger.plans.incremental import incremental_daily_upsert
from skyledger.schema import AIRLINE_KEYS
from skyledger.sinks.tables import ensure_database
from skyledger.streaming import start_daily_counts

root, landed, job = sys.argv[1], int(sys.argv[2]), sys.argv[3]
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
    .config("spark.sql.shuffle.partitions", "2").config("spark.sql.session.timeZone", "UTC")
    .config("spark.checkpoint.dir", root + "/checkpoints").config("spark.sql.warehouse.dir", root + "/catalog").getOrCreate())
if job == "upsert":
    rows = [(i, "landing", f"{i}.json", dt.datetime(2019, 5, 2 + i)) for i in range(landed)]
    listing = spark.createDataFrame(rows, "landing_id long, folder string, file_name string, landed_at timestamp")
    out = incremental_daily_upsert(spark, listing, root + "/landing", root + "/warehouse", "restarts")
    ids = sorted(r["id"] for r in spark.table("restarts.flights").collect())
    routes = spark.table("restarts.count_flight_travels_per_day").groupBy().sum("count").first()[0]
else:
    ensure_database(spark, "restarts", root + "/streamed/restarts.db")
    start_daily_counts(spark, root + "/landing", AIRLINE_KEYS, "restarts.counts", root + "/streamed/counts", root + "/streamed/log").awaitTermination()
    out, ids, routes = spark.table("restarts.counts"), None, None
print([sorted([str(r["flight_date"]), r["airline_code"], r["count"]] for r in out.collect()), ids, routes])
'''


def run(root, landed, job):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"PYTHONPATH": repo}
    done = subprocess.run([sys.executable, "-c", RUN, root, str(landed), job], capture_output=True, text=True, env=env, timeout=300)
    assert done.returncode == 0, done.stderr[-3000:]
    return eval(done.stdout.strip().splitlines()[-1])


@pytest.mark.parametrize("job", ["upsert", "stream"])
def test_runs_in_new_processes_add_up(scratch, job):
    files = {f"{i}.json": [json.dumps({"id": i, "airline_code": "AA", "flight_date": f"2019-05-0{1 + i % 2}"})] for i in range(3)}
    for landed in (1, 2, 3):
        write_landing(os.path.join(scratch, "landing"), dict(list(files.items())[:landed]))
        counts, ids, routes = run(scratch, landed, job)
        assert counts == [["2021-05-23", "AA", 1 + (landed == 3)], ["2021-05-24", "AA", 1]][: min(landed, 2)]
        assert ids in (None, list(range(landed))) and routes in (None, landed)
