"""Command-line runner: compute one job over a folder of tables and store the result.

    python -m epipulse case_trend --root /data/tables --out /lake/case_trend
    spark-submit epipulse/cli.py leaderboard_confirmed --root ... --out ... --param as_of=2020-10-28

Extra ``--param key=value`` pairs are passed to the job as keyword
arguments (dates as ISO text).  The result is written as Parquet, replacing
what ``--out`` held; without ``--out`` the first rows are printed.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from epipulse.plans import backfill, cases, posts, runs, signals
from epipulse.session import build_session

JOBS: dict[str, Callable[..., DataFrame]] = {
    # case reports
    "report_layouts": cases.report_layouts,
    "conform_report_rows": cases.conform_report_rows,
    "resolve_country_names": cases.resolve_country_names,
    "case_report_load": cases.case_report_load,
    "country_daily_totals": cases.country_daily_totals,
    "state_daily_totals": cases.state_daily_totals,
    "case_trend": cases.case_trend,
    "global_daily_trend": cases.global_daily_trend,
    "weekly_new_cases": cases.weekly_new_cases,
    "country_latest": cases.country_latest,
    "cases_per_100k": cases.cases_per_100k,
    "state_trend": cases.state_trend,
    "country_trend_by_alias_tier": cases.country_trend_by_alias_tier,
    "case_corrections": cases.case_corrections,
    "first_report_dates": cases.first_report_dates,
    "map_snapshot": cases.map_snapshot,
    "map_history": cases.map_history,
    "late_report_audit": cases.late_report_audit,
    "report_quality": cases.report_quality,
    "country_name_history": cases.country_name_history,
    "feed_overlap_daily": cases.feed_overlap_daily,
    "reporting_coverage_daily": cases.reporting_coverage_daily,
    # posts
    "parse_post_lines": posts.parse_post_lines_query,
    "posts_in_range": posts.posts_in_range,
    "tagged_posts": posts.tagged_posts,
    "post_digest_daily": posts.post_digest_daily,
    "hashtag_rows": posts.hashtag_rows,
    "word_counts_daily": posts.word_counts_daily,
    "hashtag_counts_daily": posts.hashtag_counts_daily,
    "global_digest_daily": posts.global_digest_daily,
    "weekly_hashtags": posts.weekly_hashtags,
    "post_language_mix": posts.post_language_mix,
    "hashtag_days": posts.hashtag_days,
    "post_volume_daily": posts.post_volume_daily,
    "late_post_audit": posts.late_post_audit,
    "approx_distinct_posts_daily": posts.approx_distinct_posts_daily,
    "approx_distinct_words_daily": posts.approx_distinct_words_daily,
    "approx_top_hashtags": posts.approx_top_hashtags,
    "followers_quantiles": posts.followers_quantiles,
    "post_country_quality": posts.post_country_quality,
    # weekly joins and leaderboards
    "weekly_signals": signals.weekly_signals,
    "leaderboard_confirmed": signals.leaderboard_confirmed,
    "leaderboard_deaths": signals.leaderboard_deaths,
    "leaderboard_posts": signals.leaderboard_posts,
    "weekly_join_gaps": signals.weekly_join_gaps,
    "daily_signals": signals.daily_signals,
    "leaderboard_history": signals.leaderboard_history,
    "signal_lag_correlation": signals.signal_lag_correlation,
    "weekly_revisions": signals.weekly_revisions,
    "chart_matrix": signals.chart_matrix,
    "weekly_to_database": signals.weekly_to_database,
    # run ledger
    "run_state_current": runs.run_state_current,
    "run_state_history": runs.run_state_history,
    "missing_runs": runs.missing_runs,
    "runs_to_redo": runs.runs_to_redo,
    "runs_in_status": runs.runs_in_status,
    "run_board": runs.run_board,
    "run_runtime_stats": runs.run_runtime_stats,
    "resubmitted_runs": runs.resubmitted_runs,
    "status_messages": runs.status_messages,
    "ledger_current_from_changes": runs.ledger_current_from_changes,
    # range and daily entry points
    "backfill_range": backfill.backfill_range,
    "daily_run": backfill.daily_run,
}


def run_job(spark: SparkSession, name: str, root: str, params: dict[str, str]) -> DataFrame:
    """Run the named job over ``root`` with ``params`` as keyword arguments."""
    if name not in JOBS:
        raise SystemExit(f"unknown job {name!r}; known: {', '.join(sorted(JOBS))}")
    return JOBS[name](spark, root, **params)


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run one job and store or print its result."""
    parser = argparse.ArgumentParser(prog="epipulse", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="job name, for example case_trend")
    parser.add_argument("--root", required=True, help="folder holding the input tables")
    parser.add_argument("--out", help="where to store the result as Parquet")
    parser.add_argument("--param", action="append", default=[], help="job argument as key=value")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(args.master)
    result = run_job(spark, args.job, args.root, params)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
