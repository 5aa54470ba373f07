"""The monthly delay report against its SQL statement."""

import os

import pytest

from skyledger.jobs import airline_delays_by_month
from skyledger.operators.delays import MONTHLY_AIRLINE_DELAYS_SQL
from tests.helpers import duck_rows, spark_rows


def test_monthly_delays_match_sql(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = {r[:2]: r[2:] for r in spark_rows(airline_delays_by_month(spark, data_dir))}
    want = {r[:2]: r[2:] for r in duck_rows(MONTHLY_AIRLINE_DELAYS_SQL, data_dir)}
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert got[key] == pytest.approx(row), key
