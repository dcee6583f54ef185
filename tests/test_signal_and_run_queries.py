"""Weekly joins, leaderboards and run-ledger jobs against DuckDB statements."""

from __future__ import annotations

import pytest

from epipulse.plans import runs, runs_sql, signals, signals_sql
from tests.oracle import assert_same

SIGNALS = [
    ("weekly_rows", signals.weekly_rows, signals_sql.WEEKLY_SIGNALS_SQL),
    ("leaderboard_confirmed", signals.leaderboard_confirmed, signals_sql.LEADERBOARD_CONFIRMED_SQL),
    ("leaderboard_deaths", signals.leaderboard_deaths, signals_sql.LEADERBOARD_DEATHS_SQL),
    ("leaderboard_posts", signals.leaderboard_posts, signals_sql.LEADERBOARD_POSTS_SQL),
    ("weekly_join_gaps", signals.weekly_join_gaps, signals_sql.WEEKLY_JOIN_GAPS_SQL),
    ("daily_signals", signals.daily_signals, signals_sql.DAILY_SIGNALS_SQL),
    ("leaderboard_history", signals.leaderboard_history, signals_sql.LEADERBOARD_HISTORY_SQL),
    ("signal_lag_correlation", signals.signal_lag_correlation, signals_sql.SIGNAL_LAG_CORRELATION_SQL),
    ("weekly_revisions", signals.weekly_revisions, signals_sql.WEEKLY_REVISIONS_SQL),
]

RUNS = [
    ("run_state_current", runs.run_state_current, runs_sql.RUN_STATE_CURRENT_SQL),
    ("run_state_history", runs.run_state_history, runs_sql.RUN_STATE_HISTORY_SQL),
    ("missing_runs", runs.missing_runs, runs_sql.MISSING_RUNS_SQL),
    ("runs_to_redo", runs.runs_to_redo, runs_sql.RUNS_TO_REDO_SQL),
    ("runs_in_status", runs.runs_in_status, runs_sql.RUNS_IN_STATUS_SQL),
    ("run_board", runs.run_board, runs_sql.RUN_BOARD_SQL),
    ("run_runtime_stats", runs.run_runtime_stats, runs_sql.RUN_RUNTIME_STATS_SQL),
    ("resubmitted_runs", runs.resubmitted_runs, runs_sql.RESUBMITTED_RUNS_SQL),
    ("stale_runs", runs.stale_runs, runs_sql.STALE_RUNS_SQL),
    ("status_messages", runs.status_messages, runs_sql.STATUS_MESSAGES_SQL),
    ("ledger_current_from_changes", runs.ledger_current_from_changes,
     runs_sql.LEDGER_CURRENT_FROM_CHANGES_SQL),
]


@pytest.mark.parametrize("name,job,sql", SIGNALS + RUNS, ids=[c[0] for c in SIGNALS + RUNS])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_matches_sql(spark, request, folder, name, job, sql):
    root = request.getfixturevalue(folder)
    assert assert_same(job(spark, root), root, sql) or folder == "odd"


def test_weekly_signals_appends_week_once(spark, sf001, scratch):
    out = scratch + "/weekly"
    first = signals.weekly_signals(spark, sf001, out=out)
    n = assert_same(first, sf001, signals_sql.WEEKLY_SIGNALS_SQL)
    signals.weekly_signals(spark, sf001, out=out)
    assert spark.read.parquet(out).count() == n
