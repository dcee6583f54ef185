"""The daily entry point: skip completed and live runs, run the rest, record outcomes.

The ledger rows and step states are made up for the test; report and post
lines are copied from the regular test tables.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from epipulse.operators import runs as run_ops
from epipulse.plans import backfill


def _ledger(spark, rows):
    cols = [f.name for f in backfill.LEDGER_SCHEMA.fields]
    full = [tuple({**dict.fromkeys(cols), **r}[c] for c in cols) for r in rows]
    return spark.createDataFrame(full, backfill.LEDGER_SCHEMA)


def test_daily_run_skips_runs_and_records_outcomes(spark, sf001, scratch):
    root = os.path.join(scratch, "tables")
    for name in ("report_lines", "post_lines", "country_codes", "country_aliases"):
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).write.parquet(
            os.path.join(root, f"{name}.parquet"))
    day = "2020-10-28"
    _ledger(spark, [
        {"seq": 1, "date": day, "etl": 1, "status": "SUBMITTED", "step_id": "s-1", "submit_time": 1.0},
        {"seq": 2, "date": day, "etl": 1, "status": "COMPLETED", "app_runtime": 5},
        {"seq": 3, "date": day, "etl": 2, "status": "SUBMITTED", "step_id": "s-2", "submit_time": 2.0},
        {"seq": 4, "date": day, "etl": 2, "status": "RUNNING", "app_id": "a-2"},
        {"seq": 5, "date": day, "etl": 3, "status": "SUBMITTED", "step_id": "s-3", "submit_time": 3.0},
        {"seq": 6, "date": day, "etl": 3, "status": "RUNNING", "app_id": "a-3"},
    ]).write.parquet(os.path.join(root, "run_updates.parquet"))
    spark.createDataFrame(
        [("s-2", "j-1", "RUNNING", dt.datetime(2020, 10, 29, 9)), ("s-3", "j-1", "CANCELLED", dt.datetime(2020, 10, 29, 9))],
        "step_id string, cluster_id string, state string, checked_at timestamp",
    ).write.parquet(os.path.join(root, "step_states.parquet"))

    out = os.path.join(scratch, "out")
    first = {r["etl"]: (r["action"], r["status"]) for r in backfill.daily_run(spark, root, day, out=out, now=100.0).collect()}
    assert first == {1: ("skipped_completed", "COMPLETED"), 2: ("skipped_live", "RUNNING"), 3: ("ran", "COMPLETED")}
    weekly = spark.read.parquet(os.path.join(out, "weekly"))
    assert weekly.filter(F.col("as_of") == F.lit(day).cast("date")).count() > 0

    state = {r["etl"]: r for r in run_ops.run_state(backfill.ledger(spark, root, os.path.join(out, "ledger_updates"))).collect()}
    assert state[3]["status"] == "COMPLETED" and state[3]["previous_submits_on"] == [3.0]
    assert state[3]["app_id"] != "a-3" and state[3]["updates"] == 5

    second = {r["etl"]: r["action"] for r in backfill.daily_run(spark, root, day, out=out, now=200.0).collect()}
    assert second == {1: "skipped_completed", 2: "skipped_live", 3: "skipped_completed"}
