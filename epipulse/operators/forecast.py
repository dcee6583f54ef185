"""Forecast of new cases: one small regression per country, from sums that Spark adds up.

The growth of a country's weekly cases from one week to the next is explained
by the growth of its cases and of its posts in the week before.  Both factors
come from five sums per country, so no history is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Added to the squares of both inputs: with little history the forecast stays near the last week's level.
SHRINK = 20.0
# Days whose weekdays give the pattern within a week.
PATTERN_DAYS = 28


def _growths(cases: DataFrame, posts: DataFrame) -> DataFrame:
    """Per country-day: log of the week's cases, its growth, that of posts, and the growth that came after."""
    both = cases.select("country", "date", "new_cases").join(
        posts.select("country", "date", "post_count"), ["country", "date"], "left")
    days = Window.partitionBy("country").orderBy(F.unix_date("date"))  # at most one row per day of the calendar

    def week(name: str, first: int) -> Column:
        return F.log1p(F.coalesce(F.sum(name).over(days.rangeBetween(first, first + 6)), F.lit(0)))

    return both.select(
        "country", "date", "new_cases", week("new_cases", -6).alias("size"),
        (week("new_cases", -6) - week("new_cases", -13)).alias("cases"),
        (week("post_count", -6) - week("post_count", -13)).alias("posts"),
        (week("new_cases", 1) - week("new_cases", -6)).alias("next"))


def forecast_cases(cases: DataFrame, posts: DataFrame, as_of: str) -> DataFrame:
    """Expected new cases per country for ``as_of`` and the six days after it.

    ``cases`` has ``country``, ``date`` and ``new_cases``, ``posts`` has
    ``post_count``, each with one row per country-day; only days before
    ``as_of`` are used.  Every country with such a day gets seven rows, one that
    stopped reporting from the week up to its last report.  Days without a row
    and NULL counts add nothing.
    """
    start = F.lit(as_of).cast("date")
    rows = _growths(cases.where(F.col("date") < start), posts)
    complete = F.col("date") < F.date_sub(start, 7)  # the week after it is known

    def total(a: str, b: str) -> Column:
        return F.coalesce(F.sum(F.when(complete, F.col(a) * F.col(b))), F.lit(0.0))

    recent = F.col("date") >= F.date_sub(start, PATTERN_DAYS)
    weekdays = [F.coalesce(F.sum(F.when(recent & (F.dayofweek("date") == d), F.col("new_cases"))), F.lit(0)) for d in range(1, 8)]
    sums = rows.groupBy("country").agg(
        (total("cases", "cases") + SHRINK).alias("cc"), (total("posts", "posts") + SHRINK).alias("pp"),
        total("cases", "posts").alias("cp"), total("cases", "next").alias("cn"), total("posts", "next").alias("pn"),
        F.max_by(F.struct("size", "cases", "posts"), "date").alias("last"), F.array(*weekdays).alias("pattern"))
    growth = (
        (F.col("pp") * F.col("cn") - F.col("cp") * F.col("pn")) * F.col("last.cases")
        + (F.col("cc") * F.col("pn") - F.col("cp") * F.col("cn")) * F.col("last.posts")
    ) / (F.col("cc") * F.col("pp") - F.col("cp") * F.col("cp"))
    coming = F.explode(F.sequence(start, F.date_add(start, 6))).alias("date")
    weeks = sums.select("country", (F.expm1("last.size") * F.exp(growth)).alias("expected"), "pattern", coming)
    month = F.aggregate("pattern", F.lit(0).cast("long"), lambda a, b: a + b)
    # Half of the weekday's own share, half of an even one, as four weeks are few.
    share = F.when(month > 0, F.get("pattern", F.dayofweek("date") - 1) / month / 2 + 1 / 14).otherwise(1 / 7)
    return weeks.select("country", "date", F.round(F.col("expected") * share, 1).alias("new_cases"))
