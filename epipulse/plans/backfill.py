"""Range jobs: rebuilding every output for a date range, and the daily entry point."""

from __future__ import annotations

import datetime as dt
import logging
import os
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epipulse.operators import runs as run_ops
from epipulse.plans import cases, posts, signals
from epipulse.plans.signals import write_weekly
from epipulse.session import job_folder, path_exists
from epipulse.sources import tables
from epipulse.sources.sinks import day_range

SPAN_START, SPAN_END = "2020-01-22", "2021-03-31"

log = logging.getLogger(__name__)


def backfill_range(spark: SparkSession, root: str, start: str = SPAN_START, end: str = SPAN_END,
                   out: str | None = None) -> DataFrame:
    """Rebuild case tables, daily digests and every Wednesday's weekly rows for ``[start, end]``.

    All days of the range run as one plan per table with the date as a
    grouping key, and every table is written with dynamic partition
    overwrite, so a rerun leaves the tables unchanged and a range run equals
    the union of single-day runs.  The weekly rows of a Wednesday cover the
    seven days before it, which may precede ``start``; they are computed from
    the inputs, not from the partial tables.
    """
    out = out or job_folder(spark, "backfill_range")
    codes, aliases = cases.country_tables(spark, root)
    days = day_range(start, end)
    cases.load_case_reports(spark, cases.report_lines(spark, root, start, end), codes, aliases, out, days)
    posts.write_digest(spark, posts.digest_rows(spark, root, start, end), os.path.join(out, "post_digest"), days)
    weekly = signals.weekly_history(spark, root, start, end)
    stored = write_weekly(spark, weekly, os.path.join(out, "weekly"), [d for d in days if d.weekday() == 2])
    return stored.select("as_of", "country", "date", "post_count", "confirmed", "deaths", "recovered")


# ------------------------------------------------------------- daily entry

LEDGER_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("etl", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("cluster_id", T.StringType()),
    T.StructField("step_id", T.StringType()),
    T.StructField("submit_time", T.DoubleType()),
    T.StructField("app_id", T.StringType()),
    T.StructField("app_starttime", T.DoubleType()),
    T.StructField("user", T.StringType()),
    T.StructField("ui_web_url", T.StringType()),
    T.StructField("queue", T.StringType()),
    T.StructField("app_endtime", T.DoubleType()),
    T.StructField("app_runtime", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
])
RESULT_SCHEMA = "date date, etl int, action string, status string"


@dataclass
class Decision:
    etl: int
    action: str
    status: str | None


def ledger(spark: SparkSession, root: str, appended: str) -> DataFrame:
    """The run ledger: the given updates plus those this job appended earlier."""
    base = tables.read_table(spark, root, tables.RUN_UPDATES).select(*LEDGER_SCHEMA.fieldNames())
    if path_exists(spark, appended):
        base = base.unionByName(spark.read.schema(LEDGER_SCHEMA).parquet(appended))
    return base


def _run_job(spark: SparkSession, root: str, etl: int, date: str, out: str) -> None:
    days = day_range(date, date)
    if etl == 1:
        codes, aliases = cases.country_tables(spark, root)
        cases.load_case_reports(spark, cases.report_lines(spark, root, date, date), codes, aliases, out, days)
    elif etl == 2:
        posts.write_digest(spark, posts.digest_rows(spark, root, date, date), os.path.join(out, "post_digest"), days)
    else:
        rows = signals.weekly_rows(spark, root, date).withColumn("as_of", F.lit(date).cast("date"))
        write_weekly(spark, rows, os.path.join(out, "weekly"), days)


def daily_run(spark: SparkSession, root: str, date: str = "2020-10-28", out: str | None = None,
              now: float | None = None, user: str = "etl_runner") -> DataFrame:
    """Run the day's expected jobs unless the ledger shows them completed or live.

    Jobs 1 (case load) and 2 (post digest) run every day and job 3 (weekly
    join) on Wednesdays.  A job is skipped when its current status is
    COMPLETED, or SUBMITTED/RUNNING on a step the cluster still reports as
    PENDING or RUNNING.  Otherwise it runs, replacing its outputs for the
    date.  SUBMITTED and RUNNING updates are appended to the ledger before the
    job starts and COMPLETED or FAILED when it ends, so a second run sees it at
    work and a crash leaves a trace; a new SUBMITTED after an unfinished one records the
    earlier submit time in the folded state.
    """
    out = out or job_folder(spark, "daily_run")
    appended = os.path.join(out, "ledger_updates")
    updates = ledger(spark, root, appended)
    state = run_ops.run_state(updates).filter(F.col("date") == date)
    steps = tables.read_table(spark, root, tables.STEP_STATES).select(
        "step_id", F.col("state").alias("step_state")
    )
    jobs = [1, 2] + ([3] if dt.date.fromisoformat(date).weekday() == 2 else [])
    # At most three (date, job) rows reach the driver.
    current = {
        r["etl"]: r for r in state.join(steps, "step_id", "left").select(
            "etl", "status", "step_id", "step_state"
        ).collect()
    }
    next_seq = (updates.agg(F.max("seq")).first()[0] or 0) + 1
    began = time.time()
    decisions = []

    def clock() -> float:
        return time.time() if now is None else now + time.time() - began

    def record(seq: int, etl: int, *changes: dict) -> None:
        """Append one ledger update per change, numbered from ``seq``."""
        written = dt.datetime.fromtimestamp(clock(), dt.timezone.utc).replace(tzinfo=None)
        blank = dict.fromkeys(LEDGER_SCHEMA.fieldNames())
        rows = [{**blank, **c, "seq": seq + i, "date": date, "etl": etl, "written_at": written}
                for i, c in enumerate(changes)]
        spark.createDataFrame(rows, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(appended)

    for etl in jobs:
        row = current.get(etl)
        status = row["status"] if row else None
        if status == run_ops.COMPLETED:
            decisions.append(Decision(etl, "skipped_completed", status))
            continue
        if status in run_ops.LIVE and row["step_state"] in run_ops.LIVE_STEP_STATES:
            decisions.append(Decision(etl, "skipped_live", status))
            continue
        started = clock()
        record(next_seq, etl,
               {"status": run_ops.SUBMITTED, "cluster_id": spark.sparkContext.master,
                "step_id": f"s-{date}-{etl}-{next_seq}", "submit_time": started},
               {"status": run_ops.RUNNING, "app_id": spark.sparkContext.applicationId, "app_starttime": started,
                "user": user, "queue": spark.sparkContext.getConf().get("spark.yarn.queue", "default")})
        try:
            _run_job(spark, root, etl, date, out)
            outcome = run_ops.COMPLETED
        except Exception:  # a failed job is logged and recorded in the ledger, and the others still run
            log.exception("job %s of %s failed", etl, date)
            outcome = run_ops.FAILED
        ended = clock()
        record(next_seq + 2, etl, {"status": outcome, "app_endtime": ended, "app_runtime": int(ended - started)})
        next_seq += 3
        decisions.append(Decision(etl, "ran", outcome))
    day = dt.date.fromisoformat(date)
    return spark.createDataFrame([(day, d.etl, d.action, d.status) for d in decisions], RESULT_SCHEMA)
