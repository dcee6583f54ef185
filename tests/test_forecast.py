"""Forecasts on held-out weeks, and on made-up countries with a plain course."""

from __future__ import annotations

import datetime as dt

from epipulse.operators import cases as case_ops
from epipulse.operators.forecast import forecast_cases
from epipulse.operators.signals import valid_country
from epipulse.plans.cases import country_daily
from epipulse.plans.posts import post_counts

START = dt.date(2020, 3, 2)
CASES, POSTS = "country string, date date, new_cases long", "country string, date date, post_count int"


def test_forecast_is_closer_than_last_week_repeated(spark, sf001):
    trend = case_ops.case_trend(country_daily(spark, sf001)).select("country", "date", "new_cases").collect()
    posts = valid_country(post_counts(spark, sf001)).select("country", "date", "post_count").collect()
    known = {(r["country"], r["date"]): r["new_cases"] for r in trend if r["new_cases"] is not None}
    cases = spark.createDataFrame(trend, CASES).coalesce(1).cache()
    posts = spark.createDataFrame(posts, POSTS).coalesce(1).cache()
    ours = repeated = 0
    for week in range(52):  # every Wednesday of a year
        as_of = dt.date(2020, 4, 1) + dt.timedelta(7 * week)
        for r in forecast_cases(cases, posts, as_of.isoformat()).collect():
            now, before = known.get((r["country"], r["date"])), known.get((r["country"], r["date"] - dt.timedelta(7)))
            if now is not None and before is not None:
                ours, repeated = ours + (r["new_cases"] - now) ** 2, repeated + (before - now) ** 2
    assert 0 < ours < repeated


def test_forecast_of_plain_courses(spark):
    days = [START + dt.timedelta(i) for i in range(140)]
    cases = [("even", d, 70) for d in days] + [("rising", d, int(10 * 1.3 ** (i / 7))) for i, d in enumerate(days)]
    cases += [("none", d, 0) for d in days] + [("unknown", days[-1], None), ("later", days[-1] + dt.timedelta(9), 5)]
    posts = [("even", d, 3) for d in days] + [("elsewhere", days[0], 3)]
    as_of = days[-1] + dt.timedelta(1)
    rows = forecast_cases(spark.createDataFrame(cases, CASES), spark.createDataFrame(posts, POSTS), as_of.isoformat()).collect()
    found = {}
    for r in rows:
        found.setdefault(r["country"], {})[r["date"]] = r["new_cases"]
    assert set(found) == {"even", "rising", "none", "unknown"}
    assert all(sorted(f) == [as_of + dt.timedelta(i) for i in range(7)] for f in found.values())
    assert all(abs(n - 70) < 0.2 for n in found["even"].values())
    assert set(found["none"].values()) == set(found["unknown"].values()) == {0.0}
    last_week = sum(n for c, d, n in cases if c == "rising" and d >= as_of - dt.timedelta(7))
    assert 1.05 * last_week < sum(found["rising"].values()) < 1.35 * last_week


def test_forecast_without_history_has_no_rows(spark):
    empty = forecast_cases(spark.createDataFrame([], CASES), spark.createDataFrame([], POSTS), "2021-01-01")
    assert empty.columns == ["country", "date", "new_cases"] and empty.count() == 0
