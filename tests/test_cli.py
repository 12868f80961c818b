import os
import tempfile

import pyarrow.parquet as pq

from courierlog.__main__ import job_names, main


def test_cli_lists_and_runs_a_job(spark, data_root):
    assert "partner_monthly_stats" in job_names()
    out = os.path.join(tempfile.mkdtemp(prefix="cli-", dir="/tmp"), "top")
    assert main(["top_requestors", os.path.join(data_root, "sf0.001"), out]) == 0
    assert pq.read_table(out).num_rows == 10
