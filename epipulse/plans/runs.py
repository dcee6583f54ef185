"""Run-ledger jobs: current state, history, audits and chat messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epipulse.operators import runs as ops
from epipulse.sources import tables

SPAN_START, SPAN_END = "2020-01-22", "2021-03-31"


def updates(spark: SparkSession, root: str) -> DataFrame:
    """The run ledger's partial status updates."""
    return tables.read_table(spark, root, tables.RUN_UPDATES)


def current(spark: SparkSession, root: str) -> DataFrame:
    """Current state per (date, job), folded from the updates."""
    return ops.run_state(updates(spark, root))


def run_state_current(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every job run, with earlier submit times of resubmitted runs."""
    return current(spark, root)


def run_state_history(spark: SparkSession, root: str) -> DataFrame:
    """State of each job run after every ledger update, for auditing how runs progressed."""
    return ops.run_state_history(updates(spark, root))


def missing_runs(spark: SparkSession, root: str, start: str = SPAN_START,
                 end: str = SPAN_END) -> DataFrame:
    """Expected runs in ``[start, end]`` that are neither completed nor in flight."""
    return ops.missing_runs(spark, current(spark, root), start, end)


def runs_to_redo(spark: SparkSession, root: str, start: str = SPAN_START,
                 end: str = SPAN_END) -> DataFrame:
    """Runs to resubmit: missing ones plus in-flight ones whose step the cluster no longer runs."""
    steps = tables.read_table(spark, root, tables.STEP_STATES)
    return ops.runs_to_redo(spark, current(spark, root), steps, start, end)


def runs_in_status(spark: SparkSession, root: str, status: str = ops.RUNNING) -> DataFrame:
    """Runs whose current status is ``status`` (RUNNING by default), for resubmission."""
    return ops.runs_in_status(current(spark, root), status)


def run_board(spark: SparkSession, root: str, start: str = SPAN_START,
              end: str = SPAN_END) -> DataFrame:
    """One line per date with the status of the case, post and weekly jobs side by side."""
    return ops.run_board(spark, current(spark, root), start, end)


def run_runtime_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per job and month: runs, completions, failures and runtimes of completed runs."""
    return ops.runtime_stats(current(spark, root))


def stale_runs(spark: SparkSession, root: str) -> DataFrame:
    """Completed runs to rebuild because some of their input files landed after they had started."""
    return ops.stale_runs(
        current(spark, root), tables.read_table(spark, root, tables.REPORT_LINES),
        tables.read_table(spark, root, tables.POST_LINES))


def resubmitted_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs submitted more than once, with submit and failure counts and final status."""
    return ops.resubmitted_runs(updates(spark, root))


def status_messages(spark: SparkSession, root: str) -> DataFrame:
    """A chat message for each ledger change that carries a known status."""
    return ops.status_messages(tables.read_table(spark, root, tables.LEDGER_CHANGES))


def ledger_current_from_changes(spark: SparkSession, root: str) -> DataFrame:
    """Current ledger items rebuilt from the change feed; removals honoured, repeats ignored."""
    return ops.ledger_items(tables.read_table(spark, root, tables.LEDGER_CHANGES))
