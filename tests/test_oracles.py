"""Every job that has reference SQL returns exactly the rows of that SQL."""

import os

import pytest

from courierlog import jobs, oracles
from tests.oracle_compare import diff, duck, rows_of_spark, rows_of_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", oracles.names())
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    got = rows_of_spark(getattr(jobs, name)(spark, data_dir))
    want = rows_of_sql(duck(data_dir), oracles.sql_for(name))
    assert got == want, diff(got, want)
