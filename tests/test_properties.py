"""Laws between queries, on the regular test tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from epipulse.operators import cases as case_ops
from epipulse.operators.signals import leaderboard
from epipulse.plans import backfill, cases, posts, runs, signals


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_results_do_not_depend_on_partition_count(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = rows(cases.case_trend(spark, sf001))
        d1 = rows(posts.digest_rows(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = rows(cases.case_trend(spark, sf001))
        d2 = rows(posts.digest_rows(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b and d1 == d2


def test_state_totals_add_up_to_country_totals(spark, sf001):
    state = cases.state_daily_totals(spark, sf001).groupBy("country", "date").agg(
        *[F.sum(m).alias(m) for m in case_ops.MEASURES]
    )
    assert rows(state) == rows(cases.country_daily_totals(spark, sf001))


def test_map_history_day_equals_snapshot(spark, sf001):
    hist = cases.map_history(spark, sf001)
    for day in ("2020-10-29", "2020-04-01", "2021-01-01"):
        d = dt.date.fromisoformat(day)
        snap = cases.map_snapshot(spark, sf001, as_of=(d + dt.timedelta(days=1)).isoformat())
        assert rows(hist.filter(F.col("date") == F.lit(day).cast("date"))) == rows(snap)


def test_weekly_join_and_gaps_cover_both_sides(spark, sf001):
    cases_side, posts_side = signals.week_inputs(spark, sf001, "2020-10-28")
    joined = {(r["country"], r["date"]) for r in signals.weekly_rows(spark, sf001).collect()}
    gaps = {(r["country"], r["date"]) for r in signals.weekly_join_gaps(spark, sf001).collect()}
    sides = cases_side.select("country", "date").unionByName(posts_side.select("country", "date"))
    both = {(r["country"], r["date"]) for r in sides.collect()}
    assert joined | gaps == both and not joined & gaps


def test_leaderboard_history_matches_single_weeks(spark, sf001):
    hist = signals.leaderboard_history(spark, sf001)
    for as_of in ("2020-10-28", "2020-03-04", "2021-01-06"):
        week = signals.weekly_rows(spark, sf001, as_of)
        want = rows(leaderboard(week, "confirmed"))
        got = rows(hist.filter(F.col("as_of") == F.lit(as_of).cast("date")).select("date", "rank", "country", "confirmed"))
        assert got == want


def test_word_counts_rank_to_top_words(spark, sf001):
    from pyspark.sql import Window

    counts = posts.word_counts_daily(spark, sf001)
    w = Window.partitionBy("date", "country").orderBy(F.desc("occurrences"), F.asc("word"))
    top = counts.withColumn("r", F.row_number().over(w)).filter("r <= 10").groupBy("date", "country").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("r", "word"))), lambda x: x["word"]).alias("top")
    )
    digest = posts.digest_rows(spark, sf001).filter(F.size("top_words") > 0).select(
        "date", "country", F.col("top_words").alias("top"))
    assert rows(top) == rows(digest)


def test_history_last_row_equals_current(spark, sf001):
    from pyspark.sql import Window

    hist = runs.run_state_history(spark, sf001)
    last = hist.withColumn("m", F.max("seq").over(Window.partitionBy("date", "etl"))) \
        .filter(F.col("seq") == F.col("m")).drop("seq", "m")
    assert rows(last) == rows(runs.run_state_current(spark, sf001))


def test_backfill_range_is_union_of_days_and_reruns_cleanly(spark, sf001, scratch):
    start, end = "2020-10-26", "2020-11-05"
    out = os.path.join(scratch, "range")
    whole = rows(backfill.backfill_range(spark, sf001, start, end, out=out))
    detail_path = os.path.join(out, "case_detail")
    detail_count = spark.read.parquet(detail_path).count()
    again = rows(backfill.backfill_range(spark, sf001, start, end, out=out))
    assert again == whole and spark.read.parquet(detail_path).count() == detail_count
    single = []
    d = dt.date.fromisoformat(start)
    while d <= dt.date.fromisoformat(end):
        single += rows(backfill.backfill_range(spark, sf001, d.isoformat(), d.isoformat(),
                                               out=os.path.join(scratch, "day-" + d.isoformat())))
        d += dt.timedelta(days=1)
    assert sorted(single) == whole
    assert {r[0] for r in whole} == {dt.date(2020, 10, 28), dt.date(2020, 11, 4)}


def test_results_do_not_depend_on_session_time_zone(spark, sf001):
    from epipulse.plans import cases_sql, posts_sql, runs_sql
    from tests.oracle import assert_same

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert_same(cases.late_report_audit(spark, sf001), sf001, cases_sql.LATE_REPORT_AUDIT_SQL)
        assert_same(posts.late_post_audit(spark, sf001), sf001, posts_sql.LATE_POST_AUDIT_SQL)
        assert_same(runs.status_messages(spark, sf001), sf001, runs_sql.STATUS_MESSAGES_SQL)
        assert_same(runs.run_board(spark, sf001), sf001, runs_sql.RUN_BOARD_SQL)
        assert_same(cases.weekly_new_cases(spark, sf001), sf001, cases_sql.WEEKLY_NEW_CASES_SQL)
        assert_same(runs.run_runtime_stats(spark, sf001), sf001, runs_sql.RUN_RUNTIME_STATS_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_chart_matrix_cells_equal_leaderboard_values(spark, sf001):
    for measure in ("confirmed", "post_count"):
        board = {(r["date"], r["country"]): r[measure]
                 for r in leaderboard(signals.weekly_rows(spark, sf001), measure).collect()}
        matrix = signals.chart_matrix(spark, sf001, measure=measure)
        cells = {}
        for r in matrix.collect():
            for country in matrix.columns[1:]:
                if r[country] is not None:
                    cells[(r["date"], country)] = r[country]
        assert cells == {k: float(v) if measure == "confirmed" else v for k, v in board.items()}


def test_weekly_to_database_rows_without_a_url(spark, sf001):
    got = rows(signals.weekly_to_database(spark, sf001).drop("as_of"))
    assert got == rows(signals.weekly_rows(spark, sf001))
