"""Plan shapes: no Python on the row path, group limits, pushed filters, broadcast lookups."""

from __future__ import annotations

from epipulse.plans import cases, posts, runs, signals


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def test_no_python_evaluation_in_jobs(spark, sf001):
    for df in (cases.case_trend(spark, sf001), posts.digest_rows(spark, sf001),
               signals.leaderboard_history(spark, sf001), runs.run_state_current(spark, sf001),
               runs.status_messages(spark, sf001), posts.word_counts_daily(spark, sf001)):
        text = optimized(df)
        assert not any(n in text for n in PYTHON_NODES), text[:2000]


def test_top_lists_use_partial_group_limit(spark, sf001):
    text = optimized(posts.digest_rows(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text
    board = optimized(signals.leaderboard_confirmed(spark, sf001))
    assert "WindowGroupLimit" in board


def test_day_range_reaches_the_post_scan(spark, sf001):
    text = optimized(posts.posts_in_range(spark, sf001, "2020-10-22", "2020-10-28"))
    assert "PushedFilters" in text
    assert "GreaterThanOrEqual(path,2020/10/22/)" in text and "LessThan(path,2020/10/29/)" in text
    assert "ReadSchema: struct<path:string,line_no:int,line:string>" in text


def test_country_lookups_are_broadcast(spark, sf001):
    text = optimized(cases.case_detail(spark, sf001))
    assert text.count("BroadcastHashJoin") >= 2
    assert "ReadSchema: struct<path:string,line_no:int,line:string>" in text
