"""Stored tables that rest on each other: pruned reads, the carried trend, the regular load and published names.

All report and post lines are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from epipulse.operators import cases as case_ops
from epipulse.operators.digest import post_counts, post_digest
from epipulse.plans import cases, signals, stored
from epipulse.sources.posts import parse_post_lines, tagged_posts
from epipulse.sources.sinks import replace_days
from epipulse.streaming import refresh
from epipulse.streaming.common import LINE_SCHEMA

HEADER = "Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered"
TOTALS = "country string, date date, confirmed long, deaths long, recovered long"


def day(n: int) -> dt.date:
    return dt.date(2020, 2, 25) + dt.timedelta(days=n)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(map(str, r)) for r in df.collect()))


def country_tables(spark):
    codes = spark.createDataFrame(
        [("US", "USA", "United States", None), ("FR", "FRA", "France", None)],
        "code string, alpha3 string, name string, official_name string")
    return codes, spark.createDataFrame([("Others", "XZ")], "name string, code string")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_day_is_read_from_its_folder(spark, scratch):
    rows = spark.createDataFrame([("US", day(i), i, 0, 0) for i in range(10)], TOTALS)
    replace_days(rows, [day(i) for i in range(10)], os.path.join(scratch, "case_daily"))
    got = stored.stored_table(spark, scratch, "case_daily", [day(3), day(7)])
    assert sorted(r["date"] for r in got.collect()) == [day(3), day(7)]
    filters = next(line for line in plan(got).splitlines() if "PartitionFilters" in line).split("PartitionFilters: ")[1]
    assert filters.startswith("[") and "month" in filters.split("]")[0] and "day" in filters.split("]")[0]
    last = plan(stored.recent_trend(stored.stored_table(spark, scratch, "case_daily"), day(7)))
    assert "PartitionFilters: []" not in last


@pytest.mark.parametrize("seed", range(3))
def test_carried_trend_equals_the_whole_trend_in_any_order_of_arrival(spark, scratch, seed):
    rng = random.Random(seed)
    known: dict[tuple[str, dt.date], tuple] = {}
    for _ in range(6):
        touched = sorted({day(rng.randrange(12)) for _ in range(rng.randint(1, 3))})
        for d in touched:  # rows come, change and go
            for country in ("US", "FR", "DE"):
                known.pop((country, d), None)
                if rng.random() < 0.6:
                    known[country, d] = (rng.randint(0, 99), rng.choice([None, 3, 5]), 1)
        now = spark.createDataFrame([(*k, *v) for k, v in known.items()], TOTALS)
        replace_days(now.where(now["date"].isin(touched)), touched, os.path.join(scratch, "case_daily"))
        stored.renew_trend(spark, scratch, touched)
    got = stored.stored_table(spark, scratch, "case_trend").drop("month", "day")
    assert rows_of(got) == rows_of(case_ops.case_trend(now))


def report(feed: str, n: int, landed: int, *data: str, header: str = HEADER):
    path = f"feeds/{feed}/{day(n):%m-%d-%Y}.csv"
    return [(path, i, line, dt.datetime(2020, 3, landed)) for i, line in enumerate([header, *data])]


def posts(name: str, n: int, landed: int, *texts: str, country: str = "US"):
    path = f"{day(n):%Y/%m/%d}/{name}.txt"
    return [(path, i, f"1;'{text}';{country};5;{i};['Tag{len(text)}', 'home']", dt.datetime(2020, 3, landed)) for i, text in enumerate(texts)]


REPORTS = [
    report("a", 0, 1, "S,US,t,5,0,1", ",France,t,2,0,0") + report("a", 1, 1, "S,US,t,9,1,1"),
    report("a", 3, 2, "S,US,t,20,1,1") + report("a", 2, 2, "x", header="unknown"),
    report("b", 0, 9, "S,US,t,5,0,1", "T,US,t,7,0,1") + report("b", 2, 9, ",France,t,4,1,0"),
]
POSTS = [
    posts("a", 0, 1, "Stay home", "stay safe") + posts("a", 1, 1, "hi", country="FR"),
    posts("a", 3, 2, "a b", "a") + posts("a", 2, 2, "oui", country="FR"),
    posts("late", 0, 9, "home again", "home again") + posts("b", 1, 9, "x"),
]


def land(spark, rows, folder):
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def expected(spark):
    lines = [spark.createDataFrame(sum(x, []), LINE_SCHEMA) for x in (REPORTS, POSTS)]
    totals = case_ops.country_totals(cases.detail_of(lines[0], *country_tables(spark)))
    tagged = tagged_posts(parse_post_lines(lines[1]))
    weekly = signals.by_week(totals, post_counts(tagged), signals.SPAN_START, signals.SPAN_END)
    return {"case_daily": totals.select("country", "date", *case_ops.MEASURES), "case_trend": case_ops.case_trend(totals),
            "post_digest": post_digest(tagged), "weekly": weekly.select(*signals.WEEKLY_SCHEMA.names)}


def files_under(folder):
    return {os.path.join(at, f): os.stat(os.path.join(at, f)).st_mtime_ns for at, _, names in os.walk(folder) for f in names}


@pytest.mark.parametrize("order, broken", [((0, 1, 2), None), ((2, 1, 0), "renew_trend"), ((1, 0, 2), "renew_weekly")])
def test_regular_load_keeps_all_tables_right(spark, scratch, monkeypatch, order, broken):
    out, reports, texts, checkpoint = (os.path.join(scratch, k) for k in ("out", "reports", "posts", "checkpoint"))
    codes, aliases = country_tables(spark)

    def load():
        return refresh.refresh_tables(spark, reports, texts, codes, aliases, out, checkpoint)

    for turn, i in enumerate(order):
        land(spark, REPORTS[i], reports)
        land(spark, POSTS[i], texts)
        if broken and turn == 1:  # the run stops between two tables

            def stop(*args):
                raise RuntimeError("stopped for the test")

            with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped for the test"):
                patch.setattr(refresh, broken, stop)
                load()
        result = load()
    for name, want in expected(spark).items():
        assert rows_of(stored.stored_table(spark, out, name).select(*want.columns)) == rows_of(want), name
    assert [r["path"] for r in result.rejected.collect()] == [f"feeds/a/{day(2):%m-%d-%Y}.csv"]
    before = files_under(out)
    assert rows_of(load().weekly) == rows_of(result.weekly) and files_under(out) == before


def test_raw_files_become_named_tables_and_views(spark, scratch):
    reports, texts = os.path.join(scratch, "r"), os.path.join(scratch, "p")
    for folder, waves in ((reports, REPORTS), (texts, POSTS)):
        for path, number, line, _ in sorted(sum(waves, [])):
            os.makedirs(os.path.dirname(os.path.join(folder, path)), exist_ok=True)
            with open(os.path.join(folder, path), "a", encoding="utf-8") as f:
                f.write(line + "\n")
    database = "published_for_test"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

    def publish():
        return rows_of(stored.publish_tables(spark, reports, texts, *country_tables(spark), os.path.join(scratch, "out"), database))

    first = publish()
    assert first == publish() and len(first) == 7
    want = expected(spark)
    for name in ("case_daily", "post_digest", "weekly"):
        found = spark.sql(f"SELECT {', '.join(want[name].columns)} FROM {database}.{name}")
        assert rows_of(found) == rows_of(want[name]), name
    assert rows_of(spark.sql("SELECT * FROM case_trend")) == rows_of(want["case_trend"])
    assert spark.sql(f"SELECT count(*) FROM {database}.case_detail").first()[0] == 6
    assert spark.sql("SELECT count(*) FROM map_snapshot").first()[0] == 0
    top = spark.sql("SELECT hashtag FROM hashtag_rows WHERE country = 'US' AND rank = 1 AND date = '2020-02-25'").collect()
    assert [r[0] for r in top] == ["home"]
