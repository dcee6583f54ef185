"""Case-report operators: typed detail rows, totals, deltas, trends and maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epipulse.functions.dates import week_start
from epipulse.functions.numbers import (
    active_cases, clamp_nonnegative, count_int, float_value, safe_percent,
)
from epipulse.sources.reports import RAW_COLUMNS

MEASURES = ["confirmed", "deaths", "recovered"]
COUNT_COLUMNS = ["confirmed", "deaths", "recovered", "active"]
FLOAT_COLUMNS = ["latitude", "longitude", "incidence_rate", "case_fatality_ratio"]
DETAIL_COLUMNS = [
    "date", "state", "country", "last_update", "latitude", "longitude", "confirmed", "deaths",
    "recovered", "active", "incidence_rate", "case_fatality_ratio",
]
# Text stored for a missing state, country or last update.
MISSING_TEXT = "null"


def fill_missing(df: DataFrame, cols=("state", "country", "last_update"),
                 token: str | None = MISSING_TEXT) -> DataFrame:
    """Replace NULL in the given text columns by ``token`` (``None`` keeps NULL)."""
    if token is None:
        return df
    return df.fillna(token, subset=list(cols))


def dedup_rows(df: DataFrame, cols=None) -> DataFrame:
    """Keep one of the rows equal in date and every raw text column."""
    return df.dropDuplicates(list(cols) if cols else ["date", *RAW_COLUMNS])


def cast_lenient(df: DataFrame, keep=()) -> DataFrame:
    """Typed detail columns from raw text, then those in ``keep``; unreadable values become NULL, never an error."""
    typed = {c: count_int(F.col(c)).alias(c) for c in COUNT_COLUMNS}
    typed.update({c: float_value(F.col(c)).alias(c) for c in FLOAT_COLUMNS})
    return df.select(*[typed.get(c, F.col(c)) for c in DETAIL_COLUMNS], *keep)


def type_detail(resolved: DataFrame, token: str | None = MISSING_TEXT) -> DataFrame:
    """Conformed rows with resolved country codes -> typed case-detail rows.

    The order matters: missing texts are filled and duplicates dropped while
    every field is still text (so ``1`` and ``1.0`` stay distinct, and two
    spellings of one country collapse), and only then are counts cast.
    """
    return cast_lenient(dedup_rows(fill_missing(resolved, token=token)))


def sum_measures(measures=MEASURES):
    """64-bit sums that skip NULL; an all-NULL group sums to NULL."""
    return [F.sum(F.col(m).cast("bigint")).alias(m) for m in measures]


def country_totals(detail: DataFrame) -> DataFrame:
    """confirmed, deaths and recovered per (country, date)."""
    return detail.groupBy("country", "date").agg(*sum_measures())


def state_totals(detail: DataFrame) -> DataFrame:
    """confirmed, deaths and recovered per (state, country, date)."""
    return detail.groupBy("state", "country", "date").agg(*sum_measures())


def deltas(df: DataFrame, by, cols, order: str = "date", suffix: str = "_change") -> DataFrame:
    """Difference to the previous row of the same key in ``order``; 0 on the first row.

    The previous row is used, not the previous calendar day, and gaps are not
    filled.  A NULL on either side gives NULL.
    """
    w = Window.partitionBy(*by).orderBy(order)
    first = F.row_number().over(w) == 1
    out = df
    for c in cols:
        out = out.withColumn(
            c + suffix,
            F.when(first, F.col(c) - F.col(c)).otherwise(F.col(c) - F.lag(c).over(w)),
        )
    return out


def case_trend(daily: DataFrame) -> DataFrame:
    """Daily new counts, active cases and fatality ratio per country."""
    d = deltas(daily, ["country"], MEASURES)
    return d.select(
        "date", "country",
        "confirmed", clamp_nonnegative(F.col("confirmed_change")).alias("new_cases"),
        "deaths", clamp_nonnegative(F.col("deaths_change")).alias("new_deaths"),
        "recovered", clamp_nonnegative(F.col("recovered_change")).alias("new_recovered"),
        active_cases("confirmed", "deaths", "recovered").alias("active"),
        safe_percent(F.col("deaths"), F.col("confirmed")).alias("case_fatality_ratio"),
    )


def trend_by_match(resolved: DataFrame, matches: list[str]) -> DataFrame:
    """Daily totals and new counts per country and way of resolving its name, with the share of the day's cases.

    ``resolved`` has the conformed rows with the resolved country and ``match``.
    Repeated rows may have spelled the country in different ways; the first of
    ``matches`` among them holds.  Its place is a minimum, so repeats collapse
    before they are shuffled.
    """
    tier = F.array_position(F.array(*map(F.lit, matches)), F.col("match"))
    rows = fill_missing(resolved).groupBy("date", *RAW_COLUMNS).agg(F.min(tier).alias("tier"))
    rows = rows.withColumn("match", F.element_at(F.array(*map(F.lit, matches)), F.col("tier").cast("int")))
    totals = cast_lenient(rows, keep=["match"]).groupBy("country", "date", "match").agg(
        F.count(F.lit(1)).alias("rows"), *sum_measures(["confirmed", "deaths"]))
    changes = deltas(totals, ["country", "match"], ["confirmed", "deaths"])
    whole = F.sum("confirmed").over(Window.partitionBy("date"))  # one row per country and match
    return changes.select(
        "country", "date", "match", "rows",
        "confirmed", clamp_nonnegative(F.col("confirmed_change")).alias("new_cases"),
        "deaths", clamp_nonnegative(F.col("deaths_change")).alias("new_deaths"),
        F.try_divide(F.col("confirmed").cast("double"), whole.cast("double")).alias("share"),
    )


def state_trend(state_daily: DataFrame) -> DataFrame:
    """Daily new cases and deaths per (state, country)."""
    d = deltas(state_daily, ["state", "country"], ["confirmed", "deaths"])
    return d.select(
        "state", "country", "date",
        "confirmed", clamp_nonnegative(F.col("confirmed_change")).alias("new_cases"),
        "deaths", clamp_nonnegative(F.col("deaths_change")).alias("new_deaths"),
    )


def global_trend(trend: DataFrame) -> DataFrame:
    """World totals per date; world changes are sums of the clamped country changes."""
    return trend.groupBy("date").agg(
        F.count(F.lit(1)).alias("countries"),
        *sum_measures(),
        *[F.sum(c).cast("bigint").alias(c) for c in ("new_cases", "new_deaths", "new_recovered")],
    )


def weekly_new_cases(trend: DataFrame) -> DataFrame:
    """New cases and deaths per country and Monday-to-Sunday week."""
    return trend.groupBy("country", week_start(F.col("date")).alias("week_start")).agg(
        F.count(F.lit(1)).cast("int").alias("days"),
        F.sum("new_cases").cast("bigint").alias("new_cases"),
        F.sum("new_deaths").cast("bigint").alias("new_deaths"),
    )


def country_latest(trend: DataFrame, days: int = 7) -> DataFrame:
    """Latest standing per country and new cases over its last ``days`` dates."""
    w = Window.partitionBy("country")
    t = trend.withColumn("last_date", F.max("date").over(w))
    latest = F.max_by(
        F.struct("confirmed", "deaths", "recovered", "active", "case_fatality_ratio"), F.col("date")
    )
    recent = F.col("date") >= F.date_sub(F.col("last_date"), days - 1)
    agg = t.groupBy("country", "last_date").agg(
        latest.alias("v"),
        F.sum(F.when(recent, F.col("new_cases")).otherwise(0)).cast("bigint").alias("new_cases_7d"),
    )
    return agg.select(
        "country", "last_date", "v.confirmed", "v.deaths", "v.recovered", "v.active",
        "v.case_fatality_ratio", "new_cases_7d",
    )


def corrections(daily: DataFrame) -> DataFrame:
    """Country-days where a cumulative total fell below the previous row's value."""
    w = Window.partitionBy("country").orderBy("date")
    prev = daily.select("country", "date", *MEASURES, *[F.lag(m).over(w).alias("_prev_" + m) for m in MEASURES])
    items = [
        F.struct(F.lit(m).alias("measure"), F.col("_prev_" + m).alias("previous"), F.col(m).alias("value"))
        for m in MEASURES
    ]
    rows = prev.select("country", "date", F.explode(F.array(*items)).alias("c")).select(
        "country", "date", "c.measure", "c.previous", "c.value"
    )
    return rows.filter(F.col("value") < F.col("previous")).withColumn(
        "drop", F.col("previous") - F.col("value")
    )


def first_report_dates(daily: DataFrame) -> DataFrame:
    """Per country: first date with a row, with a confirmed case and with a death."""
    return daily.groupBy("country").agg(
        F.min("date").alias("first_seen"),
        F.min(F.when(F.col("confirmed") > 0, F.col("date"))).alias("first_case"),
        F.min(F.when(F.col("deaths") > 0, F.col("date"))).alias("first_death"),
    )


def coordinate_totals(detail: DataFrame) -> DataFrame:
    """Sums per (country, date, latitude, longitude) over rows with both coordinates."""
    located = detail.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    sums = located.groupBy("country", "date", "latitude", "longitude").agg(*sum_measures())
    return sums.select(
        "country", "date", "latitude", "longitude", *MEASURES,
        active_cases("confirmed", "deaths", "recovered").alias("active"),
    )


def map_snapshot(detail: DataFrame, as_of: str) -> DataFrame:
    """Coordinate totals of the day before ``as_of``; the wall clock is never read."""
    day = F.date_sub(F.lit(as_of).cast("date"), 1)
    return coordinate_totals(detail.filter(F.col("date") == day))


def daily_totals(stored: DataFrame, by=("country",)) -> DataFrame:
    """Sums per key and date rebuilt from stored ``month`` (yyyy-MM) and ``day`` (dd).

    Works on stored country or state totals alike: summing again per
    (country, date) turns state rows into country rows.
    """
    date = F.to_date(F.concat(F.col("month"), F.lit("-"), F.col("day")), "yyyy-MM-dd")
    return stored.groupBy(*by, date.alias("date")).agg(*sum_measures())


def union_batches(frames) -> DataFrame:
    """Bag union of conformed batches by column name; columns a batch lacks are NULL."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def distinct_keys(df: DataFrame, cols=("country",)) -> DataFrame:
    """The distinct values of ``cols`` (for example, the countries that have posts)."""
    return df.select(*cols).distinct()


def reporting_coverage(daily: DataFrame) -> DataFrame:
    """Per report date: countries reporting, and those new or gone since the previous report date.

    A country that stops reporting for a day makes world totals dip and its
    own trend jump when it returns, so these counts explain many corrections.
    The previous report date comes from the distinct dates (bounded by the
    calendar); new and gone countries are found with anti-joins on
    (country, date), so no country's history is gathered in one place.
    """
    present = daily.select("country", "date").distinct()
    dates = present.select("date").distinct()
    prev = dates.withColumn("prev_date", F.lag("date").over(Window.orderBy("date")))
    keyed = present.join(prev, "date")
    earlier = present.select("country", F.col("date").alias("prev_date"))
    new = keyed.join(earlier, ["country", "prev_date"], "left_anti").groupBy("date").agg(
        F.count(F.lit(1)).alias("new_countries")
    )
    later = present.select("country", F.col("date").alias("next_date"))
    gone = (
        present.join(prev.select(F.col("prev_date").alias("date"), F.col("date").alias("next_date"))
                     .filter(F.col("date").isNotNull()), "date")
        .join(later, ["country", "next_date"], "left_anti")
        .groupBy(F.col("next_date").alias("date")).agg(F.count(F.lit(1)).alias("gone_countries"))
    )
    counts = present.groupBy("date").agg(F.count(F.lit(1)).alias("countries"))
    out = counts.join(prev, "date").join(new, "date", "left").join(gone, "date", "left")
    return out.select(
        "date", "prev_date", "countries",
        F.coalesce("new_countries", F.lit(0)).cast("bigint").alias("new_countries"),
        F.coalesce("gone_countries", F.lit(0)).cast("bigint").alias("gone_countries"),
    )
