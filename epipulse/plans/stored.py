"""Stored tables that rest on each other: detail, totals, digests, the daily trend and the weekly join.

They lie in one folder under their names.  A load tells which dates it touched,
and the tables that depend on them are renewed from the stored ones, for those
dates alone.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epipulse.functions.dates import folder_date
from epipulse.operators import cases as case_ops
from epipulse.operators.digest import post_digest, unnest_ranked
from epipulse.operators.signals import valid_country
from epipulse.plans.cases import DAILY_SCHEMA, DETAIL_SCHEMA, load_case_reports
from epipulse.plans.posts import DIGEST_SCHEMA, write_digest
from epipulse.plans.signals import SPAN_END, SPAN_START, WEEKLY_SCHEMA, by_week, write_weekly
from epipulse.sources.files import read_daily_reports, read_dated_dirs
from epipulse.sources.posts import parse_post_lines, tagged_posts
from epipulse.sources.sinks import days_of, in_days, publish_table, read_partitioned, register_views, replace_days, since

TREND_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("country", T.StringType()),
    T.StructField("confirmed", T.LongType()),
    T.StructField("new_cases", T.LongType()),
    T.StructField("deaths", T.LongType()),
    T.StructField("new_deaths", T.LongType()),
    T.StructField("recovered", T.LongType()),
    T.StructField("new_recovered", T.LongType()),
    T.StructField("active", T.LongType()),
    T.StructField("case_fatality_ratio", T.DecimalType(5, 2)),
    T.StructField("month", T.StringType()),
    T.StructField("day", T.StringType()),
])
SCHEMAS = {
    "case_detail": DETAIL_SCHEMA, "case_daily": DAILY_SCHEMA, "post_digest": DIGEST_SCHEMA,
    "case_trend": TREND_SCHEMA, "weekly": WEEKLY_SCHEMA,
}


def stored_table(spark: SparkSession, out: str, name: str, days: list[dt.date] | None = None) -> DataFrame:
    """The stored table ``name`` of the folder ``out``; with ``days`` only their folders are read."""
    return read_partitioned(spark, os.path.join(out, name), SCHEMAS[name], days)


def recent_trend(totals: DataFrame, first: dt.date) -> DataFrame:
    """Stored totals from ``first`` on, with each country's last row before it.

    That row is all that the later changes need of a country's history; it comes
    from one aggregation, without sorting the history.
    """
    measures = case_ops.MEASURES
    last = totals.where(~since(first)).groupBy("country").agg(
        F.max_by(F.struct("date", *measures), "date").alias("last")).select("country", "last.*")
    return last.unionByName(totals.where(since(first)).select("country", "date", *measures))


def renew_trend(spark: SparkSession, out: str, touched: list[dt.date]) -> list[dt.date]:
    """Bring the stored trend up to date after the totals of the dates ``touched`` have changed.

    A change also moves the next row of each country, whichever date that has.
    Returns the dates that were replaced.
    """
    if not touched:
        return []
    rows = recent_trend(stored_table(spark, out, "case_daily"), min(touched))
    before = F.lag("date").over(Window.partitionBy("country").orderBy("date"))
    changed = F.exists(F.array(*map(F.lit, touched)), lambda t: (t <= F.col("date")) & (F.coalesce(t >= F.col("before"), F.lit(True))))
    moved = days_of(rows.withColumn("before", before).where((F.col("date") >= min(touched)) & changed))
    days = sorted({*touched, *moved})
    replace_days(case_ops.case_trend(rows).where(F.col("date").isin(days)), days, os.path.join(out, "case_trend"))
    return days


def weekly_run(day: dt.date) -> dt.date:
    """The Wednesday after ``day``, whose weekly table holds it."""
    return day + dt.timedelta(days=(1 - day.weekday()) % 7 + 1)


def renew_weekly(spark: SparkSession, out: str, touched: list[dt.date],
                 start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Join the stored totals and digests again for the weeks that hold the dates ``touched``.

    Only weekly runs in ``[start, end]`` are stored, and only the seven day
    folders of each such week are read.  Returns the rows of these weeks.
    """
    first, last = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    weeks = sorted({w for w in map(weekly_run, touched) if first <= w <= last})
    days = [w - dt.timedelta(days=n) for w in weeks for n in range(1, 8)]
    rows = by_week(stored_table(spark, out, "case_daily", days), stored_table(spark, out, "post_digest", days), start, end)
    return write_weekly(spark, rows.select(*WEEKLY_SCHEMA.names), os.path.join(out, "weekly"), weeks)


# ----------------------------------------------------- from raw files to names

TABLES = {
    "case_detail": ["month", "day"], "case_daily": ["month", "day"], "post_digest": ["month", "day"], "weekly": ["as_of"],
}


def publish_names(spark: SparkSession, out: str, database: str = "default", as_of: str = "2020-10-30") -> dict[str, DataFrame]:
    """Make the stored tables and three views over them known to SQL users, by name.

    The tables enter the catalogue under ``database``.  The views ``case_trend``,
    ``map_snapshot`` (of the day before ``as_of``) and ``hashtag_rows`` read the
    tables anew in every query of this session.
    """
    for name, by in TABLES.items():
        publish_table(spark, f"{database}.{name}", os.path.join(out, name), SCHEMAS[name], by)
    tables = {name: spark.table(f"{database}.{name}").where("date IS NOT NULL") for name in TABLES}
    views = {
        "case_trend": case_ops.case_trend(tables["case_daily"]),
        "map_snapshot": case_ops.map_snapshot(
            tables["case_detail"].where(in_days([dt.date.fromisoformat(as_of) - dt.timedelta(days=1)])), as_of),
        "hashtag_rows": unnest_ranked(valid_country(tables["post_digest"], "alpha2")),
    }
    register_views(views)
    return tables | views


def _described(name: str, rows: DataFrame) -> DataFrame:
    """What a table or view holds: number of rows, first and last date, and its totals."""

    def total(column: str):
        value = F.sum(column) if column in rows.columns else F.lit(None)
        return value.cast("long").alias(column)

    return rows.agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        total("confirmed"), total("post_count"),
    ).select(F.lit(name).alias("name"), F.lit("table" if name in TABLES else "view").alias("kind"), "*")


def publish_tables(spark: SparkSession, reports: str, posts: str, codes: DataFrame, aliases: DataFrame, out: str,
                   database: str = "default", start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Build all stored tables from the raw files, publish them and the views over them, and describe each.

    ``reports`` is the folder of the report files (``<feeds>/<feed>/MM-DD-YYYY.csv``),
    ``posts`` that of the day folders with post files.  Running the job again
    replaces the same days and weeks.
    """
    load = load_case_reports(spark, read_daily_reports(spark, reports), codes, aliases, out)
    lines = read_dated_dirs(spark, posts)
    post_days = days_of(lines.select(folder_date(F.col("path")).alias("date")))
    write_digest(spark, post_digest(tagged_posts(parse_post_lines(lines))), os.path.join(out, "post_digest"), post_days)
    renew_weekly(spark, out, sorted({*days_of(load.totals), *post_days}), start, end)
    parts = [_described(name, rows) for name, rows in publish_names(spark, out, database).items()]
    return case_ops.union_batches(parts)
