"""Post jobs: parsing landed post lines, tag filtering, digests and post audits."""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epipulse.functions.dates import due_at, folder_date, month_start, week_start
from epipulse.functions.text import hashtag_tokens, word_tokens
from epipulse.operators import associations, location, sketches
from epipulse.operators import digest as dg
from epipulse.operators.signals import valid_country
from epipulse.session import job_folder
from epipulse.sources import tables
from epipulse.sources.posts import NO_TAGS_MARKER, in_folder_range, parse_post_lines
from epipulse.sources.posts import tagged_posts as keep_tagged
from epipulse.sources.sinks import day_range, days_of, read_partitioned, replace_days

DIGEST_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("post_count", T.IntegerType()),
    T.StructField("top_words", T.ArrayType(T.StringType())),
    T.StructField("top_hashtags", T.ArrayType(T.StringType())),
    T.StructField("month", T.StringType()),
    T.StructField("day", T.StringType()),
])


def post_lines(spark: SparkSession, root: str, start: str | None = None,
               end: str | None = None, landed: bool = False) -> DataFrame:
    """Landed post lines, optionally only of day folders in ``[start, end]``."""
    cols = ["path", "line_no", "line"] + (["landed_at"] if landed else [])
    lines = tables.read_table(spark, root, tables.POST_LINES).select(*cols)
    if start and end:
        lines = in_folder_range(lines, start, end)
    return lines


def parsed(spark: SparkSession, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Parsed post lines (optionally of day folders ``[start, end]``)."""
    return parse_post_lines(post_lines(spark, root, start, end))


def tagged(spark: SparkSession, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Parsed post lines whose raw tag list lacks the ``None`` marker, tags lower-cased."""
    return keep_tagged(parsed(spark, root, start, end))


def parsed_everywhere(spark: SparkSession, root: str) -> DataFrame:
    """Parsed lines of both post collectors."""
    intl = tables.read_table(spark, root, tables.INTL_POST_LINES).select("path", "line_no", "line")
    return parse_post_lines(post_lines(spark, root).unionByName(intl))


def digest_rows(spark: SparkSession, root: str, start: str | None = None,
                end: str | None = None, k: int = 10) -> DataFrame:
    """Per (country, folder date): post_count, top_words, top_hashtags (the plan only)."""
    return dg.post_digest(tagged(spark, root, start, end), k)


def post_counts(spark: SparkSession, root: str, start: str | None = None,
                end: str | None = None) -> DataFrame:
    """Per (country, folder date): the number of tagged posts (the plan only)."""
    return dg.post_counts(tagged(spark, root, start, end))


def hashtag_digest(spark: SparkSession, root: str) -> DataFrame:
    """Per (country, folder date): the top hashtags; words are not split (the plan only)."""
    return dg.digest(tagged(spark, root), ["country", "date"], words=False)


# ------------------------------------------------------------------ queries

def parse_post_lines_query(spark: SparkSession, root: str) -> DataFrame:
    """Every landed line parsed into typed fields, keyed by its folder date."""
    return parsed(spark, root)


def posts_in_range(spark: SparkSession, root: str, start: str = "2020-10-22",
                   end: str = "2020-10-28") -> DataFrame:
    """Parsed lines of the day folders in ``[start, end]``; other folders are not read."""
    return parsed(spark, root, start, end)


def tagged_posts(spark: SparkSession, root: str) -> DataFrame:
    """Posts kept for the digests: a tag list without the ``None`` marker, lower-cased.

    Unparseable lines drop (their tag list is NULL); repeated lines stay.
    """
    return tagged(spark, root)


def post_digest_daily(spark: SparkSession, root: str, out: str | None = None,
                      start: str | None = None, end: str | None = None) -> DataFrame:
    """Write the daily digest, replacing the rows of its dates, and return what was stored."""
    out = out or os.path.join(job_folder(spark, "post_digest_daily"), "post_digest")
    if start and end:
        days = day_range(start, end)
    else:
        days = days_of(post_lines(spark, root).select(folder_date(F.col("path")).alias("date")))
    return write_digest(spark, digest_rows(spark, root, start, end), out, days)


def write_digest(spark: SparkSession, rows: DataFrame, path: str, days: list[dt.date]) -> DataFrame:
    """Store digest rows as all there is for ``days``; returns the stored rows of those days."""
    replace_days(rows, days, path)
    stored = read_partitioned(spark, path, DIGEST_SCHEMA, days)
    return stored.select("country", "date", "post_count", "top_words", "top_hashtags")


def hashtag_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per element of the daily top-hashtag lists of two-letter countries."""
    return dg.unnest_ranked(valid_country(hashtag_digest(spark, root), "alpha2"))


def word_counts_daily(spark: SparkSession, root: str) -> DataFrame:
    """Full word frequencies per folder date and country over tagged posts.

    The top ten of these, by occurrences then word, are the digest's top words.
    """
    return dg.word_frequencies(tagged(spark, root))


def hashtag_counts_daily(spark: SparkSession, root: str) -> DataFrame:
    """Full hashtag frequencies per folder date and country over tagged posts.

    The top ten of these, by occurrences then tag, are the digest's top hashtags.
    """
    return dg.hashtag_frequencies(tagged(spark, root))


def global_digest_daily(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per folder date over all countries: post count and top words and hashtags."""
    return dg.digest(tagged(spark, root), ["date"], k)


def weekly_hashtags(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top hashtags per country and Monday-to-Sunday week, with the week's post count."""
    posts = tagged(spark, root).withColumn("week_start", week_start(F.col("date")))
    d = dg.digest(posts, ["country", "week_start"], k, words=False)
    return d.select("country", "week_start", "post_count", "top_hashtags")


def hashtag_days(spark: SparkSession, root: str) -> DataFrame:
    """For each hashtag that reached a daily top-ten list: how often, where, when, best rank."""
    return dg.hashtag_days(hashtag_digest(spark, root))


def post_volume_daily(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Validation counts per folder date; unmatched lines are written to ``quarantine``.

    A matched line always has a (possibly empty) tweet, so a NULL tweet marks
    a line that did not match the post pattern.
    """
    full = parse_post_lines(post_lines(spark, root), keep_line=True)
    unmatched = F.col("tweet").isNull()
    quarantine = quarantine or os.path.join(job_folder(spark, "post_volume_daily"), "quarantine")
    full.filter(unmatched).select("path", "line_no", "date", "line").write.mode("overwrite").parquet(quarantine)
    tagged_row = F.col("hashtags").isNotNull() & ~F.col("hashtags").contains(NO_TAGS_MARKER)
    return full.groupBy("date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(unmatched).alias("unmatched"),
        F.count_if(tagged_row).alias("tagged"),
        F.count_distinct("id").alias("distinct_ids"),
        (F.count(F.lit(1)) - F.count_distinct(F.unhex(F.sha2("line", 256)))).alias("repeated_lines"),
    )


def late_post_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per folder date: files and lines, and how many landed after the 08:05 UTC digest run."""
    lines = post_lines(spark, root, landed=True)
    files = lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"), F.max("landed_at").alias("landed_at")
    ).withColumn("date", folder_date(F.col("path")))
    late = F.col("landed_at") >= due_at(F.col("date"))
    return files.groupBy("date").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.count_if(late).alias("late_files"),
        F.coalesce(F.sum(F.when(late, F.col("lines"))), F.lit(0)).cast("bigint").alias("late_lines"),
        F.max("landed_at").alias("last_landed"),
    )


def approx_distinct_posts_daily(spark: SparkSession, root: str) -> DataFrame:
    """Exact tagged line counts and approximate distinct post ids per (date, country)."""
    posts = parsed(spark, root)
    kept = posts.filter(F.col("hashtags").isNotNull() & ~F.col("hashtags").contains(NO_TAGS_MARKER))
    return kept.groupBy("date", "country").agg(
        F.count(F.lit(1)).alias("lines"), sketches.distinct_estimate("id").alias("distinct_posts"))


def approx_distinct_words_daily(spark: SparkSession, root: str) -> DataFrame:
    """Approximate vocabulary size per (date, country); groups without words give 0."""
    t = tagged(spark, root)
    words = t.select("date", "country", F.explode_outer(dg.nonempty(word_tokens(F.col("tweet")))).alias("word"))
    return words.groupBy("date", "country").agg(sketches.distinct_estimate("word").alias("distinct_words"))


def hashtag_sketches(spark: SparkSession, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Per country and folder date: the number of hashtags and a sketch of the frequent ones, to be merged over days."""
    t = tagged(spark, root, start, end)
    tokens = t.select("country", "date", F.explode(dg.nonempty(hashtag_tokens(F.col("hashtags")))).alias("hashtag"))
    return sketches.token_sketches(tokens, ["country", "date"], "hashtag")


def approx_top_hashtags(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Hashtags holding about ``share`` of their country's hashtag tokens or more, over all dates."""
    return sketches.heavy_hitters(hashtag_sketches(spark, root), ["country"], "hashtag", share)


def followers_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of followers per country and month."""
    posts = parsed(spark, root).withColumn("month", month_start(F.col("date")))
    q = sketches.quantiles(posts, ["country", "month"], "followers")
    return q.select("country", "month", "posts", F.col("p50").cast("int"), F.col("p90").cast("int"))


def post_country_quality(spark: SparkSession, root: str) -> DataFrame:
    """How post country texts relate to the known country codes.

    One row per distinct country text of the parsed (matched) post lines:
    ``kind`` is ``code`` when it equals a known code, ``lower_case_code``
    when only its upper-cased form does, ``empty`` for '' and ``unknown``
    otherwise; with line and tagged-line counts and the first and last
    folder date.  The code list is joined after aggregation, so it meets one
    row per distinct text.
    """
    codes = tables.read_table(spark, root, tables.COUNTRY_CODES).select("code").distinct()
    p = parsed(spark, root).filter(F.col("tweet").isNotNull())
    tagged_row = F.col("hashtags").isNotNull() & ~F.col("hashtags").contains(NO_TAGS_MARKER)
    usage = p.groupBy("country").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(tagged_row).alias("tagged"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
    )
    exact = codes.select(F.col("code").alias("_exact"))
    upper = codes.select(F.col("code").alias("_upper"))
    joined = usage.join(exact, F.col("country") == F.col("_exact"), "left").join(
        upper, F.upper(F.col("country")) == F.col("_upper"), "left"
    )
    kind = (
        F.when(F.col("country") == "", F.lit("empty"))
        .when(F.col("_exact").isNotNull(), F.lit("code"))
        .when(F.col("_upper").isNotNull(), F.lit("lower_case_code"))
        .otherwise(F.lit("unknown"))
    )
    return joined.select("country", kind.alias("kind"), "lines", "tagged", "first_date", "last_date")


def post_language_mix(spark: SparkSession, root: str) -> DataFrame:
    """Share of post words per script, country and week, over the posts of both collectors.

    A word belongs to the script of its first letter, whatever digits, signs
    or emoji come before it; words without a letter are ``other``.
    """
    posts = keep_tagged(parsed_everywhere(spark, root)).withColumn("week_start", week_start(F.col("date")))
    words = posts.select("country", "week_start", F.explode(dg.nonempty(word_tokens(F.col("tweet")))).alias("word"))
    letter = F.regexp_extract("word", r"\p{L}", 0)
    script = reduce(
        lambda rest, name: F.when(letter.rlike(rf"\p{{Is{name}}}"), name.lower()).otherwise(rest),
        ["Cyrillic", "Greek", "Latin"], F.lit("other"))
    counts = words.groupBy("country", "week_start", script.alias("script")).agg(F.count(F.lit(1)).alias("words"))
    week = Window.partitionBy("country", "week_start")  # at most four rows
    return counts.withColumn("share", F.col("words") / F.sum("words").over(week))


def related_hashtags(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For each hashtag, the ``k`` others most often used in the same posts: topics, and further terms to collect."""
    return associations.related_hashtags(tagged(spark, root), k)


def distinctive_words(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` words that set a country's posts of a month apart from those of the others, from both collectors."""
    posts = valid_country(keep_tagged(parsed_everywhere(spark, root)), "alpha2")
    return associations.distinctive_words(posts.withColumn("month", month_start(F.col("date"))), k)


def locate_posts(spark: SparkSession, root: str, test_from: str = "2021-01-01") -> DataFrame:
    """Guess the country of each post that names none.

    The guesses are learned from the posts dated before ``test_from``.  Later
    posts with a country are guessed as well, to tell how far guesses can be trusted.
    """
    posts = parsed_everywhere(spark, root).where(F.col("tweet").isNotNull())
    known = F.coalesce(F.length("country") == 2, F.lit(False))
    later = F.coalesce(F.col("date") >= F.lit(test_from).cast("date"), F.lit(False))
    learned = location.country_clues(posts.where(known & (F.col("date") < F.lit(test_from).cast("date"))))
    return location.guess_countries(posts.where(~known | later), learned).select("path", "line_no", "date", "country", "guess")
