"""Reruns replace whole days and weeks, and the post pattern on unusual line ends.

All lines are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from epipulse.functions.numbers import count_int, float_value, whole_number
from epipulse.operators import runs as run_ops
from epipulse.plans import backfill, cases, posts, signals
from epipulse.sources.posts import parse_post_lines
from epipulse.sources.reports import clean_line

HEADER = "Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered"
DAY = dt.date(2020, 2, 3)


def test_a_rejected_rerun_clears_its_day(spark, sf001, scratch):
    codes, aliases = cases.country_tables(spark, sf001)

    def load(header):
        lines = [("feeds/a/02-03-2020.csv", 0, header), ("feeds/a/02-03-2020.csv", 1, ",France,x,5,1,0")]
        return cases.load_case_reports(
            spark, spark.createDataFrame(lines, "path string, line_no int, line string"), codes, aliases, scratch)

    assert load(HEADER).totals.collect() == [("FR", DAY, 5, 1, 0)]
    again = load("an,unknown,header")
    assert again.detail.count() == again.totals.count() == 0
    for table, schema in (("case_detail", cases.DETAIL_SCHEMA), ("case_daily", cases.DAILY_SCHEMA)):
        assert cases.read_partitioned(spark, os.path.join(scratch, table), schema).count() == 0


def test_a_day_and_a_week_without_rows_are_cleared(spark, scratch):
    path, other = os.path.join(scratch, "digest"), DAY + dt.timedelta(days=1)
    rows = spark.createDataFrame(
        [("FR", DAY, 3, ["a"], []), ("FR", other, 4, ["b"], [])],
        "country string, date date, post_count int, top_words array<string>, top_hashtags array<string>")
    assert posts.write_digest(spark, rows, path, [DAY, other]).count() == 2
    assert posts.write_digest(spark, rows.limit(0), path, [DAY]).count() == 0
    assert [r["date"] for r in posts.read_partitioned(spark, path, posts.DIGEST_SCHEMA).collect()] == [other]
    weekly = spark.createDataFrame([("FR", DAY, 3, 1, 1, 1, other)], signals.WEEKLY_SCHEMA)
    path = os.path.join(scratch, "weekly")
    stored = signals.write_weekly(spark, weekly, path, [other])
    assert stored.count() == 1
    assert signals.write_weekly(spark, weekly.limit(0), path, [other]).count() == 0


@pytest.mark.parametrize("text, end, matches", [
    ("plain", "", True), ("next\u0085line", "", True), ("a\u2028b", "", True), ("plain", "\r", False), ("plain", "\n", False)])
def test_post_lines_with_unusual_separators(spark, text, end, matches):
    line = f"1;'{text}';FR;2;3;['x']{end}"
    row = parse_post_lines(spark.createDataFrame(
        [("2020/02/03/a.txt", 0, line)], "path string, line_no int, line string")).first()
    assert (row["tweet"], row["hashtags"]) == ((text, "'x'") if matches else (None, None))


def test_daily_run_records_a_job_while_it_runs_and_its_failure(spark, sf001, scratch, monkeypatch, caplog):
    seen = {}

    def job(spark, root, etl, date, out):
        state = run_ops.run_state(backfill.ledger(spark, root, os.path.join(out, "ledger_updates")))
        seen[etl] = state.where(f"date = '{date}' AND etl = {etl}").first()["status"]
        if etl == 2:
            raise ValueError("made to fail")

    monkeypatch.setattr(backfill, "_run_job", job)
    day = "2031-01-01"  # a Wednesday that the ledger does not hold
    got = {r["etl"]: r["status"] for r in backfill.daily_run(spark, sf001, day, out=scratch).collect()}
    assert seen == {1: "RUNNING", 2: "RUNNING", 3: "RUNNING"}
    assert got == {1: "COMPLETED", 2: "FAILED", 3: "COMPLETED"}
    assert "made to fail" in caplog.text


def plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def test_post_counts_do_not_split_words(spark, sf001):
    for df in (signals.weekly_rows(spark, sf001), signals.daily_signals(spark, sf001), signals.weekly_history(spark, sf001),
               signals.weekly_join_gaps(spark, sf001), posts.hashtag_rows(spark, sf001), posts.hashtag_days(spark, sf001)):
        assert "split(lower(tweet" not in plan(df)
    assert "EndsWith(path,10-27-2020.csv)" in plan(cases.map_snapshot(spark, sf001, "2020-10-28"))


def test_post_lines_match_as_the_plain_pattern_does(spark):
    rng = random.Random(3)
    parts = [";", "'", ";'", "';", ";[", "]", "a", "\n"]
    lines = ["".join(rng.choice(parts) for _ in range(rng.randint(8, 22))) for _ in range(3000)]
    lines += [f"1;'{a}';FR;2;3;[{b}]" for a, b in zip(lines, lines[1:])]
    plain = re.compile(r"(.*?);'(.*?)';(.*?);(.*?);(.*?);\[(.*?)\]", re.DOTALL)
    rows = spark.createDataFrame([("2020/02/03/a.txt", i, x) for i, x in enumerate(lines)], "path string, line_no int, line string")
    got = {r["line_no"]: (r["tweet"], r["country"], r["hashtags"]) for r in parse_post_lines(rows).collect()}
    found = [plain.fullmatch(x) for x in lines]
    assert sum(m is not None for m in found) > 1000
    assert got == {i: (m[2], m[3], m[6]) if m else (None, None, None) for i, m in enumerate(found)}


def test_a_long_line_without_a_match_is_read_at_once(spark):
    rows = spark.createDataFrame([("2020/02/03/a.txt", 0, "1;" + "'a';" * 200_000)], "path string, line_no int, line string")
    started = time.monotonic()
    assert parse_post_lines(rows).first()["tweet"] is None
    assert time.monotonic() - started < 60


def test_numbers_before_a_line_separator_are_not_numbers(spark):
    texts = ["12", "12\r", "12\u2028", "12\n", " 12 "]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "i int, x string").select(
        "i", count_int("x").alias("count"), whole_number("x").alias("whole"), float_value("x").alias("float"), clean_line("x").alias("line"))
    got = [tuple(r)[1:4] for r in rows.orderBy("i").collect()]
    assert got == [(12, 12, 12.0), (None,) * 3, (None,) * 3, (None,) * 3, (12, None, 12.0)]
    assert spark.range(1).select(clean_line(F.lit("a\r\r"))).first()[0] == "a\r"
