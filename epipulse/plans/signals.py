"""Weekly joins of case totals with post digests, leaderboards and their history."""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epipulse.functions.dates import due_at, folder_date, report_date
from epipulse.operators import cases as case_ops
from epipulse.operators import digest as digest_ops
from epipulse.operators import forecast
from epipulse.operators import signals as ops
from epipulse.plans.cases import country_daily, country_tables, detail_of, report_lines
from epipulse.plans.posts import post_counts, post_lines
from epipulse.session import job_folder
from epipulse.sources.posts import parse_post_lines, tagged_posts
from epipulse.sources.sinks import day_range, read_partitioned, replace_partitions, write_jdbc

# Default reporting week: the Wednesday whose week ends on 2020-10-27.
DEFAULT_AS_OF = "2020-10-28"
# Whole data span: first and last report day.
SPAN_START, SPAN_END = "2020-01-22", "2021-03-31"


WEEKLY_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("post_count", T.IntegerType()),
    T.StructField("confirmed", T.LongType()),
    T.StructField("deaths", T.LongType()),
    T.StructField("recovered", T.LongType()),
    T.StructField("as_of", T.DateType()),
])


def write_weekly(spark: SparkSession, rows: DataFrame, path: str, weeks: list[dt.date]) -> DataFrame:
    """Store rows by ``as_of`` as all that the table holds for ``weeks``; returns the stored rows."""
    replace_partitions(rows, path, ["as_of"], [(w.isoformat(),) for w in weeks])
    return read_partitioned(spark, path, WEEKLY_SCHEMA).where(F.col("as_of").isin(weeks))


def week_inputs(spark: SparkSession, root: str, as_of: str) -> tuple[DataFrame, DataFrame]:
    """Case totals and post digest of the week before ``as_of``; only that week is read."""
    start, end = ops.week_bounds(as_of)
    cases = ops.trailing_days(country_daily(spark, root, start, end), as_of)
    posts = ops.valid_country(ops.trailing_days(post_counts(spark, root, start, end), as_of))
    return cases, posts


def weekly_rows(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The week before ``as_of`` of case totals joined with post counts (the plan only)."""
    cases, posts = week_inputs(spark, root, as_of)
    return ops.join_signals(cases, posts)


def weekly_signals(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                   out: str | None = None) -> DataFrame:
    """The week's joined rows, appended to the weekly table under ``as_of``.

    The table is partitioned by ``as_of`` and written with dynamic overwrite,
    so rerunning a week replaces its rows instead of appending them twice.
    """
    out = out or os.path.join(job_folder(spark, "weekly_signals"), "weekly")
    rows = weekly_rows(spark, root, as_of).withColumn("as_of", F.lit(as_of).cast("date"))
    return write_weekly(spark, rows, out, day_range(as_of, as_of)).select(
        "country", "date", "post_count", "confirmed", "deaths", "recovered"
    )


def leaderboard_confirmed(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Top 10 countries per day of the week, ranked by confirmed, showing confirmed."""
    return ops.leaderboard(weekly_rows(spark, root, as_of), "confirmed")


def leaderboard_deaths(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Top 10 countries per day of the week, ranked by confirmed, showing deaths."""
    return ops.leaderboard(weekly_rows(spark, root, as_of), "deaths")


def leaderboard_posts(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Top 10 countries per day of the week, ranked by confirmed, showing post counts."""
    return ops.leaderboard(weekly_rows(spark, root, as_of), "post_count")


def weekly_join_gaps(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Country-days of the week found in the case totals or the digest, but not both."""
    cases, posts = week_inputs(spark, root, as_of)
    return ops.join_gaps(cases, posts)


def daily_signals(spark: SparkSession, root: str) -> DataFrame:
    """Daily new cases and deaths joined with the day's post count, over the whole history."""
    trend = case_ops.case_trend(country_daily(spark, root))
    posts = ops.valid_country(post_counts(spark, root)).select("country", "date", "post_count")
    return trend.join(posts, ["country", "date"]).select(
        "country", "date", "post_count", "confirmed", "new_cases", "new_deaths"
    )


def next_wednesday(date) -> F.Column:
    """The Wednesday among ``date + 1 .. date + 7``: the one weekly run whose week holds ``date``."""
    dow = F.dayofweek(date)
    ahead = (F.lit(4) - dow + 7) % 7
    return F.date_add(date, F.when(ahead == 0, F.lit(7)).otherwise(ahead))


def weekly_history(spark: SparkSession, root: str, start: str = SPAN_START,
                   end: str = SPAN_END) -> DataFrame:
    """weekly_signals(as_of) for every Wednesday ``as_of`` in ``[start, end]``, in one plan.

    The weeks of consecutive Wednesdays tile the calendar, so each country-day
    belongs to exactly one weekly run: tagging rows with that run's ``as_of``
    replaces one join per week with a single join over the whole span.
    """
    first_day, last_day = ops.week_bounds(start)[0], ops.week_bounds(end)[1]
    cases = country_daily(spark, root, first_day, last_day)
    return by_week(cases, post_counts(spark, root, first_day, last_day), start, end)


def by_week(cases: DataFrame, posts: DataFrame, start: str, end: str) -> DataFrame:
    """Case totals joined with post counts, under the Wednesday in ``[start, end]`` whose week holds the day."""
    joined = ops.join_signals(cases, ops.valid_country(posts)).withColumn("as_of", next_wednesday(F.col("date")))
    in_span = F.col("as_of").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    return joined.filter(in_span).select(
        "as_of", "country", "date", "post_count", "confirmed", "deaths", "recovered"
    )


def weekly_revisions(spark: SparkSession, root: str, start: str = SPAN_START,
                     end: str = SPAN_END) -> DataFrame:
    """Rows of the published weekly tables that late files have since added or changed.

    A weekly table is published at 08:05 UTC on the day after its Wednesday,
    from the files landed by then.  Each file's day belongs to one Wednesday,
    so one filter on the lines gives what all the published tables rested on.
    """
    first_day, last_day = ops.week_bounds(start)[0], ops.week_bounds(end)[1]

    def in_time(lines: DataFrame, date: Column) -> DataFrame:
        return lines.where(F.col("landed_at") < due_at(next_wednesday(date))).drop("landed_at")

    reports = in_time(report_lines(spark, root, first_day, last_day, landed=True), report_date(F.col("path")))
    posts = in_time(post_lines(spark, root, first_day, last_day, landed=True), folder_date(F.col("path")))
    totals = case_ops.country_totals(detail_of(reports, *country_tables(spark, root)))
    counts = digest_ops.post_counts(tagged_posts(parse_post_lines(posts)))
    keys, values = ["as_of", "country", "date"], ["post_count", "confirmed", "deaths", "recovered"]
    published = by_week(totals, counts, start, end).select(
        *keys, *[F.col(v).alias(f"published_{v}") for v in values], F.lit(True).alias("known"))
    both = weekly_history(spark, root, start, end).join(published, keys, "left")
    same = reduce(and_, [F.col(v).eqNullSafe(F.col(f"published_{v}")) for v in values])
    return both.where(F.col("known").isNull() | ~same).select(
        *keys, F.when(F.col("known"), "changed").otherwise("added").alias("change"),
        *values, *[f"published_{v}" for v in values])


def leaderboard_history(spark: SparkSession, root: str, start: str = SPAN_START,
                        end: str = SPAN_END, n: int = 10) -> DataFrame:
    """Top n per date of every Wednesday's weekly table, ranked by confirmed."""
    ranked = ops.rank_within(weekly_history(spark, root, start, end), by=("as_of", "date"), n=n)
    return ranked.select("as_of", "date", "rank", "country", "confirmed", "deaths", "post_count")


def chart_matrix(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                 measure: str = "confirmed") -> DataFrame:
    """Day-by-country matrix of a week's leaderboard: average confirmed or deaths, summed posts.

    Only leaderboard countries become columns, so the column count is bounded
    by n times the days of the week.
    """
    agg = "sum" if measure == "post_count" else "avg"
    board = ops.leaderboard(weekly_rows(spark, root, as_of), measure)
    return ops.series_matrix(board, "date", "country", measure, agg).orderBy("date")


def weekly_to_database(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                       url: str | None = None, table: str = "weekly_signals",
                       properties: dict[str, str] | None = None) -> DataFrame:
    """Append the week's joined rows to a relational table through JDBC.

    Without a ``url`` the rows are returned unwritten, so the job can be
    checked without a database.
    """
    rows = weekly_rows(spark, root, as_of).withColumn("as_of", F.lit(as_of).cast("date"))
    if url:
        write_jdbc(rows, url, table, properties)
    return rows


def signal_lag_correlation(spark: SparkSession, root: str, max_lag: int = 14) -> DataFrame:
    """How closely new cases and post volume move together when shifted by up to ``max_lag`` days.

    A high value at a positive lag means that posts follow cases.
    """
    posts = ops.valid_country(post_counts(spark, root))
    return ops.lag_correlation(case_ops.case_trend(country_daily(spark, root)), posts, max_lag)


def case_forecast(spark: SparkSession, root: str, as_of: str = "2021-04-01") -> DataFrame:
    """Expected new cases per country for the week from ``as_of`` on, from its earlier cases and post counts."""
    posts = ops.valid_country(post_counts(spark, root))
    return forecast.forecast_cases(case_ops.case_trend(country_daily(spark, root)), posts, as_of)
