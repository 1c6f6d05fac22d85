"""The command-line runner lists every job and writes a job's result."""

from __future__ import annotations

import os
import tempfile

from lakeshape import cli


def test_list_names_every_job(capsys):
    assert cli.main(["list"]) == 0
    out = capsys.readouterr().out.splitlines()
    assert len(out) == len(cli.JOBS)
    assert all(": " in line and line.split(": ", 1)[1] for line in out)


def test_run_writes_parquet(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "revenue")
    assert cli.main(["run", "sales_revenue_by_period_region", sf0001, out]) == 0
    assert spark.read.parquet(out).count() == cli.JOBS["sales_revenue_by_period_region"](spark, sf0001).count()
