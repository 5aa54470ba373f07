"""Physical plans: pruning, pushdown, partial aggregation, top-k, and no Python in the data path."""

import contextlib
import datetime as dt
import io
import os

from skyledger import jobs
from tests.helpers import write_landing

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def test_counts_prune_columns_and_aggregate_partially(spark, sf001):
    text = plan(jobs.airline_day_counts(spark, sf001))
    assert "ReadSchema: struct<airline_code:string,flight_date:date>" in text
    assert "partial_count" in text


def test_previews_are_top_k(spark, sf001):
    for job in (jobs.airline_counts_head, jobs.route_counts_head, jobs.shifted_flights_head):
        assert "TakeOrderedAndProject" in plan(job(spark, sf001))


def test_no_python_in_any_table_job(spark, sf001):
    for job in (
        jobs.shifted_flights,
        jobs.airline_day_counts,
        jobs.route_day_counts,
        jobs.sorted_airline_day_counts,
        jobs.sorted_route_day_counts,
        jobs.shifted_flights_head,
        jobs.listed_file_dates,
    ):
        text = plan(job(spark, sf001), mode="extended")
        assert not any(node in text for node in PYTHON_NODES), job.__name__


def test_line_numbers_join_a_broadcast_block_table(spark, scratch):
    from skyledger.sources import read_numbered_lines

    root = write_landing(scratch, {"a.json": ['{"id":1}', "bad"], "b/c.json": ["x"]})
    text = plan(read_numbered_lines(spark, root))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_exports_from_checkpoint_do_not_shuffle(spark, sf001):
    from skyledger.plans.refresh import checkpoint_by_day

    clustered = checkpoint_by_day(jobs.shifted_flights(spark, sf001))
    text = plan(clustered)
    assert "Exchange" not in text and "Scan ExistingRDD" in text
