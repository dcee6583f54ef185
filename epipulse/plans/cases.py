"""Case-report jobs: from landed report lines to typed detail, totals and trends."""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epipulse.functions.dates import due_at, report_date
from epipulse.operators import cases as ops
from epipulse.operators import nearby
from epipulse.operators.countries import MATCHES, CountryLookups, name_resolution, resolve_column
from epipulse.sources import tables
from epipulse.sources.reports import clean_line, conform_rows, report_files
from epipulse.sources.sinks import day_range, days_of, read_partitioned, replace_days
from epipulse.session import job_folder

DETAIL_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("state", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("last_update", T.StringType()),
    T.StructField("latitude", T.FloatType()),
    T.StructField("longitude", T.FloatType()),
    T.StructField("confirmed", T.IntegerType()),
    T.StructField("deaths", T.IntegerType()),
    T.StructField("recovered", T.IntegerType()),
    T.StructField("active", T.IntegerType()),
    T.StructField("incidence_rate", T.FloatType()),
    T.StructField("case_fatality_ratio", T.FloatType()),
    T.StructField("month", T.StringType()),
    T.StructField("day", T.StringType()),
])
DAILY_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("confirmed", T.LongType()),
    T.StructField("deaths", T.LongType()),
    T.StructField("recovered", T.LongType()),
    T.StructField("month", T.StringType()),
    T.StructField("day", T.StringType()),
])


def report_lines(spark: SparkSession, root: str, start: str | None = None,
                 end: str | None = None, landed: bool = False) -> DataFrame:
    """Landed report lines, optionally only of files dated ``[start, end]``."""
    cols = ["path", "line_no", "line"] + (["landed_at"] if landed else [])
    lines = tables.read_table(spark, root, tables.REPORT_LINES).select(*cols)
    if start and end and len(days := day_range(start, end)) <= 31:
        # The date is in the file name: in this form the test reaches the Parquet scan.
        lines = lines.filter(reduce(or_, [F.col("path").endswith(f"{d:%m-%d-%Y}.csv") for d in days]))
    if start or end:
        d = report_date(F.col("path"))
        if start:
            lines = lines.filter(d >= F.lit(start).cast("date"))
        if end:
            lines = lines.filter(d <= F.lit(end).cast("date"))
    return lines


def country_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The country dimension: codes with names, and the hand-made aliases."""
    codes = tables.read_table(spark, root, tables.COUNTRY_CODES)
    aliases = tables.read_table(spark, root, tables.COUNTRY_ALIASES)
    return codes, aliases


def conformed_rows(spark: SparkSession, root: str, start: str | None = None,
                   end: str | None = None) -> DataFrame:
    """Canonical raw text columns of the accepted report files (optionally of ``[start, end]``)."""
    return conform_rows(report_lines(spark, root, start, end))


def case_detail(spark: SparkSession, root: str, start: str | None = None,
                end: str | None = None) -> DataFrame:
    """Typed case-detail rows of every accepted report file (the plan, nothing written)."""
    return detail_of(report_lines(spark, root, start, end), *country_tables(spark, root))


def detail_of(lines: DataFrame, codes: DataFrame, aliases: DataFrame) -> DataFrame:
    """Typed case-detail rows of the given report lines."""
    return ops.type_detail(resolve_column(conform_rows(lines), codes, aliases))


def country_daily(spark: SparkSession, root: str, start: str | None = None,
                  end: str | None = None) -> DataFrame:
    """Per-country daily totals of the report files dated ``[start, end]`` (all when open)."""
    return ops.country_totals(case_detail(spark, root, start, end))


# ------------------------------------------------------------------ queries

def report_layouts(spark: SparkSession, root: str) -> DataFrame:
    """One row per report file with its header layout (0..4) or NULL when rejected."""
    return report_files(report_lines(spark, root))


def conform_report_rows(spark: SparkSession, root: str) -> DataFrame:
    """Data lines of accepted report files as canonical raw text columns."""
    return conformed_rows(spark, root)


def resolve_country_names(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw country text with its code, match tier and row count."""
    codes, aliases = country_tables(spark, root)
    return name_resolution(conformed_rows(spark, root), codes, aliases)


def country_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed, deaths and recovered per country and report date.

    Sums skip NULL and an all-NULL group gives NULL; every feed of a date
    counts.  This is the input of every trend, map and weekly job.
    """
    return country_daily(spark, root)


def state_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed, deaths and recovered per state, country and report date.

    'null' is an ordinary state or country text here; summing over states
    gives the country totals.
    """
    return ops.state_totals(case_detail(spark, root))


def case_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily new cases, deaths and recoveries, active cases and fatality ratio per country.

    Changes are taken against the country's previous report row, not the
    previous calendar day, and corrections (falls) count as 0 new cases.
    """
    return ops.case_trend(country_daily(spark, root))


def global_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """World totals per report date, with world changes summed from country changes."""
    return ops.global_trend(ops.case_trend(country_daily(spark, root)))


def weekly_new_cases(spark: SparkSession, root: str) -> DataFrame:
    """New cases and deaths per country and Monday-to-Sunday week, with the days reported."""
    return ops.weekly_new_cases(ops.case_trend(country_daily(spark, root)))


def country_latest(spark: SparkSession, root: str) -> DataFrame:
    """Each country's latest standing and its new cases over the last seven days."""
    return ops.country_latest(ops.case_trend(country_daily(spark, root)))


def state_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily new cases and deaths per state and country, from state-level totals."""
    return ops.state_trend(ops.state_totals(case_detail(spark, root)))


def case_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Country-days where a cumulative total fell, with the previous value and the drop.

    These are the corrections the trend clamps to zero new cases.
    """
    return ops.corrections(country_daily(spark, root))


def first_report_dates(spark: SparkSession, root: str) -> DataFrame:
    """Per country: first report date, first date with a case and first with a death."""
    return ops.first_report_dates(country_daily(spark, root))


def map_snapshot(spark: SparkSession, root: str, as_of: str = "2020-10-30") -> DataFrame:
    """Coordinate totals for ``as_of - 1``; only that date's report files are read."""
    day = (dt.date.fromisoformat(as_of) - dt.timedelta(days=1)).isoformat()
    return ops.map_snapshot(case_detail(spark, root, day, day), as_of)


def map_history(spark: SparkSession, root: str) -> DataFrame:
    """Case totals per country, date and coordinate pair, for every report date."""
    return ops.coordinate_totals(case_detail(spark, root))


def cases_nearby(spark: SparkSession, root: str, radius_km: float = 500.0) -> DataFrame:
    """New cases of the past seven days at each reported place and within ``radius_km`` of it.

    The changes per place are stored first, as both the places and their sums come from them.
    """
    stored = os.path.join(job_folder(spark, "cases_nearby"), "changes")
    nearby.place_changes(map_history(spark, root)).write.parquet(stored)
    return nearby.cases_nearby(spark.read.parquet(stored), radius_km)


def late_report_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per report date: files and data lines, and how many landed after the 08:05 UTC load."""
    lines = report_lines(spark, root, landed=True)
    files = lines.groupBy("path").agg(
        F.count_if(F.col("line_no") > 0).alias("data_lines"),
        F.max("landed_at").alias("landed_at"),
    ).withColumn("date", report_date(F.col("path")))
    late = F.col("landed_at") >= due_at(F.col("date"))
    return files.groupBy("date").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("data_lines").cast("bigint").alias("data_lines"),
        F.count_if(late).alias("late_files"),
        F.coalesce(F.sum(F.when(late, F.col("data_lines"))), F.lit(0)).cast("bigint").alias("late_data_lines"),
        F.max("landed_at").alias("last_landed"),
    )


def report_quality(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Per report file: repeated lines, unreadable counts and unresolved countries.

    Every line of a rejected file is written to ``quarantine`` with its path
    and the reason (default: a fresh job folder under the checkpoint dir).
    """
    lines = report_lines(spark, root)
    files = report_files(lines)
    quarantine = quarantine or os.path.join(job_folder(spark, "report_quality"), "quarantine")
    rejected = lines.join(files.filter(~F.col("accepted")).select("path"), "path", "left_semi")
    rejected.select(
        "path", "line_no", "line", F.lit("unknown header").alias("reason")
    ).write.mode("overwrite").parquet(quarantine)

    codes, aliases = country_tables(spark, root)
    conformed = conform_rows(lines)
    names = name_resolution(conformed, codes, aliases).filter(F.col("match") == "none")
    bad = sum(
        (F.col(c).isNotNull() & ops.count_int(F.col(c)).isNull()).cast("int")
        for c in ops.COUNT_COLUMNS
    )
    per_file = conformed.join(
        names.select(F.col("raw_name").alias("country"), F.lit(1).alias("_unresolved")),
        "country", "left",
    ).groupBy("path").agg(
        F.sum(bad).cast("bigint").alias("bad_counts"),
        F.count(F.col("_unresolved")).alias("unresolved"),
    )
    distinct_lines = lines.filter(F.col("line_no") > 0).groupBy("path").agg(
        F.count_distinct(clean_line(F.col("line"))).alias("distinct_lines")
    )
    out = files.join(per_file, "path", "left").join(distinct_lines, "path", "left")
    accepted = F.col("accepted")
    return out.select(
        "path", "date", "accepted", "data_lines",
        F.when(accepted, F.col("data_lines") - F.coalesce("distinct_lines", F.lit(0))).alias("duplicate_lines"),
        F.when(accepted, F.coalesce("bad_counts", F.lit(0)).cast("bigint")).alias("bad_counts"),
        F.when(accepted, F.coalesce("unresolved", F.lit(0)).cast("bigint")).alias("unresolved"),
    )


# ------------------------------------------------------------ loading job

@dataclass
class CaseLoad:
    """Result of a case-report load: stored detail and totals of the loaded dates."""

    detail: DataFrame
    totals: DataFrame
    rejected: DataFrame


def load_case_reports(spark: SparkSession, lines: DataFrame, codes: DataFrame,
                      aliases: DataFrame, out: str, days: list[dt.date] | None = None) -> CaseLoad:
    """Write case_detail and case_daily for ``days``: every report date in ``lines`` by default.

    Both tables are stored by ``month``/``day``: loading a date again replaces
    that date's rows, also when its files are now rejected.
    Files with an unknown header are left out and listed in ``rejected``.
    """
    files = report_files(lines)
    rejected = files.filter(~F.col("accepted")).select("path", "date")
    detail = detail_of(lines, codes, aliases)
    detail_path, daily_path = os.path.join(out, "case_detail"), os.path.join(out, "case_daily")
    days = days if days is not None else days_of(files)
    replace_days(detail, days, detail_path)
    stored = read_partitioned(spark, detail_path, DETAIL_SCHEMA, days)
    replace_days(ops.country_totals(stored), days, daily_path)
    totals = read_partitioned(spark, daily_path, DAILY_SCHEMA, days)
    return CaseLoad(
        detail=stored.select(*ops.DETAIL_COLUMNS),
        totals=totals.select("country", "date", *ops.MEASURES),
        rejected=rejected,
    )


def case_report_load(spark: SparkSession, root: str, out: str | None = None,
                     start: str | None = None, end: str | None = None) -> DataFrame:
    """Load report files (optionally of ``[start, end]``) into stored tables; return the detail."""
    out = out or job_folder(spark, "case_report_load")
    codes, aliases = country_tables(spark, root)
    days = day_range(start, end) if start and end else None
    return load_case_reports(spark, report_lines(spark, root, start, end), codes, aliases, out, days).detail


def country_name_history(spark: SparkSession, root: str) -> DataFrame:
    """When each raw country spelling was used, and what it resolves to.

    One row per distinct non-NULL raw country text of the accepted report
    rows: its code and match tier, the first and last report date carrying
    it, the number of report dates and the number of rows.  Renamed
    countries (an old spelling giving way to a new one) show as adjacent
    date ranges with the same code.
    """
    codes, aliases = country_tables(spark, root)
    conformed = conformed_rows(spark, root).filter(F.col("country").isNotNull())
    usage = conformed.groupBy(F.col("country").alias("raw_name")).agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count_distinct("date").alias("dates"), F.count(F.lit(1)).alias("rows"),
    )
    resolved = CountryLookups(codes, aliases).resolve(usage, "raw_name")
    return resolved.select(
        "raw_name", F.col("_code").alias("code"), F.col("_match").alias("match"),
        "first_date", "last_date", "dates", "rows",
    )


def feed_overlap_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per report date: feeds, accepted files, data rows and rows removed as repeats.

    Several feeds may report the same day; the case load keeps one of the
    rows that are equal in every field, across all files of the date.
    ``removed`` is how many data rows that dropped.
    """
    conformed = conformed_rows(spark, root)
    per_date = conformed.groupBy("date").agg(
        F.count_distinct(F.regexp_extract(F.col("path"), r"^(.*)/[^/]*$", 1)).alias("feeds"),
        F.count_distinct("path").alias("files"),
        F.count(F.lit(1)).alias("data_rows"),
    )
    kept = case_detail(spark, root).groupBy("date").agg(F.count(F.lit(1)).alias("detail_rows"))
    return per_date.join(kept, "date", "left").select(
        "date", "feeds", "files", "data_rows",
        F.coalesce("detail_rows", F.lit(0)).alias("detail_rows"),
        (F.col("data_rows") - F.coalesce("detail_rows", F.lit(0))).alias("removed"),
    )


def reporting_coverage_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per report date: countries reporting, and how many appeared or went silent since the previous date."""
    return ops.reporting_coverage(country_daily(spark, root))


def cases_per_100k(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed cases per 100,000 people by country and report date.

    A region's population follows from its own counts and incidence rate, so
    no population table is needed.  Regions without cases or without a rate
    above 0 count neither as cases nor as people; ``regions`` tells how many did.
    """
    rate = F.col("incidence_rate").cast("double")
    # NaN sorts above infinity in Spark, so the upper bound leaves out both.
    known = case_detail(spark, root).where((F.col("confirmed") > 0) & (rate > 0) & (rate < float("inf")))
    totals = known.groupBy("country", "date").agg(
        F.count(F.lit(1)).alias("regions"),
        F.sum("confirmed").alias("confirmed"),
        F.sum(F.col("confirmed") * F.lit(100000.0) / rate).alias("population"),
    )
    return totals.withColumn("cases_per_100k", F.col("confirmed") * F.lit(100000.0) / F.col("population"))


def country_trend_by_alias_tier(spark: SparkSession, root: str) -> DataFrame:
    """Daily trend per country, split by how its reported name was resolved, over all feeds.

    Shows how much of a country's figures rests on names matched in part only.
    """
    loose = tables.read_table(spark, root, tables.LOOSE_REPORT_LINES).select("path", "line_no", "line")
    rows = conform_rows(report_lines(spark, root).unionByName(loose))
    resolved = CountryLookups(*country_tables(spark, root)).resolve(rows, "country")
    named = resolved.withColumn("country", F.col("_code")).withColumn("match", F.coalesce("_match", F.lit("none")))
    return ops.trend_by_match(named.drop("_code", "_match"), MATCHES)
