"""The command-line runner stores a job's result."""

from __future__ import annotations

import os

from epipulse import cli
from epipulse.plans import runs


def test_cli_runs_a_job_with_params(spark, sf001, scratch):
    out = os.path.join(scratch, "missing")
    cli.main(["missing_runs", "--root", sf001, "--out", out, "--param", "start=2020-06-01",
              "--param", "end=2020-06-30"])
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    want = sorted(tuple(r) for r in runs.missing_runs(spark, sf001, "2020-06-01", "2020-06-30").collect())
    assert got == want and got
