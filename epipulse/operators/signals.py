"""Joins of case totals with post digests, and the leaderboards built on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def week_bounds(as_of: str, days: int = 7) -> tuple[str, str]:
    """The trailing week ``as_of - days`` .. ``as_of - 1``, inclusive, as ISO dates."""
    d = dt.date.fromisoformat(as_of)
    return (d - dt.timedelta(days=days)).isoformat(), (d - dt.timedelta(days=1)).isoformat()


def trailing_days(df: DataFrame, as_of: str, days: int = 7, col: str = "date") -> DataFrame:
    """Rows dated ``as_of - days`` to ``as_of - 1``; works across month and year ends."""
    start, end = week_bounds(as_of, days)
    return df.filter(F.col(col).between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def valid_country(df: DataFrame, rule: str = "nonempty", col: str = "country") -> DataFrame:
    """``nonempty`` drops ''; ``alpha2`` keeps exactly two characters."""
    if rule == "nonempty":
        return df.filter(F.col(col) != "")
    if rule == "alpha2":
        return df.filter(F.length(col) == 2)
    raise ValueError(f"unknown country rule: {rule}")


def join_signals(cases: DataFrame, digest_rows: DataFrame) -> DataFrame:
    """Inner join on exact (country, date); one-sided country-days give no row."""
    posts = digest_rows.select("country", "date", "post_count")
    return cases.join(posts, ["country", "date"], "inner").select(
        "country", "date", "post_count", "confirmed", "deaths", "recovered"
    )


def weekly_signals(daily: DataFrame, digest_rows: DataFrame, as_of: str) -> DataFrame:
    """A week of case totals joined with the same week's post counts."""
    cases = trailing_days(daily, as_of)
    posts = valid_country(trailing_days(digest_rows, as_of))
    return join_signals(cases, posts)


def join_gaps(cases: DataFrame, posts: DataFrame) -> DataFrame:
    """(country, date, side) found on exactly one side of the signal join."""
    c = cases.select("country", "date").distinct().withColumn("_c", F.lit(True))
    p = posts.select("country", "date").distinct().withColumn("_p", F.lit(True))
    both = c.join(p, ["country", "date"], "full_outer")
    side = F.when(F.col("_p").isNull(), F.lit("cases_only")).when(
        F.col("_c").isNull(), F.lit("posts_only")
    )
    return both.select("country", "date", side.alias("side")).filter(F.col("side").isNotNull())


def rank_within(df: DataFrame, by=("date",), n: int | None = 10) -> DataFrame:
    """Rank rows per date by confirmed desc, post_count desc (NULLs last), country asc.

    With ``n`` the result keeps ranks 1..n; the filter on ``row_number`` is
    planned as a group limit, so only n rows per group survive each partition.
    """
    w = Window.partitionBy(*by).orderBy(
        F.col("confirmed").desc_nulls_last(), F.col("post_count").desc_nulls_last(),
        F.col("country").asc(),
    )
    ranked = df.withColumn("rank", F.row_number().over(w))
    return ranked if n is None else ranked.filter(F.col("rank") <= n)


def leaderboard(weekly: DataFrame, measure: str, n: int = 10) -> DataFrame:
    """Top n countries per date, always ranked by confirmed, showing ``measure``."""
    return rank_within(weekly, n=n).select("date", "rank", "country", measure)


def series_matrix(df: DataFrame, key: str = "date", group: str = "country",
                  value: str = "confirmed", agg: str = "avg") -> DataFrame:
    """Day-by-country matrix: one row per ``key``, one column per ``group`` value.

    The column values are taken from the data; a pivot with more distinct
    groups than ``spark.sql.pivotMaxValues`` fails rather than truncating.
    """
    fn = {"avg": F.avg, "sum": F.sum, "max": F.max, "min": F.min}[agg]
    return df.groupBy(key).pivot(group).agg(fn(value))


def lag_correlation(cases: DataFrame, posts: DataFrame, max_lag: int) -> DataFrame:
    """Pearson correlation of new cases with the post count some days later, per country and lag.

    Days that either side lacks form no pair.  The sums are exact decimals, so
    the result does not depend on the order of the rows, and a side that never
    changes is recognised as such and gives NULL.
    """
    lags = F.explode(F.sequence(F.lit(-max_lag), F.lit(max_lag))).alias("lag")
    moved = cases.select("country", "date", "new_cases", lags).select(
        "country", "lag", F.date_add("date", F.col("lag")).alias("date"), "new_cases")
    number = "decimal(18,0)"
    x = F.col("new_cases").cast(number)
    y = F.when(x.isNotNull(), F.col("post_count").cast(number))
    sums = moved.join(posts.select("country", "date", "post_count"), ["country", "date"]).groupBy("country", "lag").agg(
        F.count(F.lit(1)).alias("pairs"), F.count(y).alias("n"), F.sum(x).alias("x"), F.sum(y).alias("y"),
        F.sum(x * x).alias("xx"), F.sum(y * y).alias("yy"), F.sum(x * y).alias("xy"))

    def spread(both: str, a: str, b: str) -> Column:
        return F.col("n") * F.col(both) - F.col(a) * F.col(b)

    varied = (spread("xx", "x", "x") > 0) & (spread("yy", "y", "y") > 0)
    size = F.sqrt(spread("xx", "x", "x").cast("double")) * F.sqrt(spread("yy", "y", "y").cast("double"))
    return sums.select(
        "country", "lag", "pairs",
        F.when(varied, F.round(spread("xy", "x", "y").cast("double") / size, 6)).alias("correlation"))
