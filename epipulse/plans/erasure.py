"""Stored posts that honour deletion requests, with their daily digests.

One folder holds the tables ``posts`` and ``post_digest``, both by month and
day, and the deletion ``requests``.  Requested posts leave the first two, and
copies that land later never enter them.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from epipulse.operators.digest import post_digest
from epipulse.plans.posts import DIGEST_SCHEMA, write_digest
from epipulse.session import path_exists
from epipulse.sources.posts import POST_COLUMNS, parse_post_lines, tagged_posts
from epipulse.sources.sinks import days_of, read_partitioned, replace_days

POSTS_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("date", T.DateType()),
    T.StructField("time", T.LongType()),
    T.StructField("tweet", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("followers", T.IntegerType()),
    T.StructField("id", T.LongType()),
    T.StructField("hashtags", T.StringType()),
])
STORED_SCHEMA = T.StructType(POSTS_SCHEMA.fields + [T.StructField("month", T.StringType()), T.StructField("day", T.StringType())])
REQUEST_SCHEMA = T.StructType([T.StructField("id", T.LongType())])


def stored_posts(spark: SparkSession, out: str, days: list[dt.date] | None = None) -> DataFrame:
    """The posts kept in the folder ``out``; with ``days`` only their folders are read."""
    return read_partitioned(spark, os.path.join(out, "posts"), STORED_SCHEMA, days).select(*POST_COLUMNS)


def stored_digest(spark: SparkSession, out: str) -> DataFrame:
    """The digests of the posts kept in the folder ``out``."""
    return read_partitioned(spark, os.path.join(out, "post_digest"), DIGEST_SCHEMA).drop("month", "day")


def requested(spark: SparkSession, out: str) -> DataFrame:
    """The ids whose posts must not be kept."""
    path = os.path.join(out, "requests")
    return spark.read.schema(REQUEST_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], REQUEST_SCHEMA)


def _replace(spark: SparkSession, out: str, days: list[dt.date]) -> None:
    """Put the prepared posts in place of all that is stored for ``days``, and drop the preparation.

    The digests come first: as long as a requested post is stored, repeating its
    request finds the day again.
    """
    prepared = os.path.join(out, "prepared")
    rows = spark.read.schema(POSTS_SCHEMA).parquet(prepared)
    write_digest(spark, post_digest(tagged_posts(rows)), os.path.join(out, "post_digest"), days)
    replace_days(rows, days, os.path.join(out, "posts"))
    spark.createDataFrame([], POSTS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(prepared)


def _renew(spark: SparkSession, out: str, rows: DataFrame, days: list[dt.date]) -> None:
    """Store ``rows`` without the requested posts as all there is for ``days``."""
    if days:
        kept = rows.join(requested(spark, out), "id", "left_anti").select(*POST_COLUMNS)
        kept.write.mode("overwrite").parquet(os.path.join(out, "prepared"))
        _replace(spark, out, days)


def _finish(spark: SparkSession, out: str) -> None:
    """Complete a replacement that broke off: its days may be half gone, but they are still prepared."""
    if path_exists(spark, os.path.join(out, "prepared", "_SUCCESS")):
        days = days_of(spark.read.schema(POSTS_SCHEMA).parquet(os.path.join(out, "prepared")))
        if days:
            _replace(spark, out, days)


def add_posts(spark: SparkSession, lines: DataFrame, out: str) -> None:
    """Take in newly landed post files (whole files), but for the posts whose deletion was requested.

    A file that was taken in before is replaced, so a call that broke off is
    completed by repeating it.  Only the day folders of the files are rewritten;
    lines outside a day folder are not kept.
    """
    _finish(spark, out)
    new = parse_post_lines(lines).where("date IS NOT NULL")
    days = days_of(new)
    others = stored_posts(spark, out, days).join(new.select("path").distinct(), "path", "left_anti")
    _renew(spark, out, others.unionByName(new), days)


def erase_posts(spark: SparkSession, ids: DataFrame, out: str) -> None:
    """Remove every post with one of ``ids`` (column ``id``) and keep the request for copies still to come.

    Only days that hold such a post are rewritten, with their digests; they are
    found by the stored ids alone.  Lines without an id can't be named and stay.
    A call that broke off is completed by repeating it.
    """
    _finish(spark, out)
    ids = ids.select("id").where("id IS NOT NULL").distinct()
    ids.join(requested(spark, out), "id", "left_anti").write.mode("append").parquet(os.path.join(out, "requests"))
    days = days_of(stored_posts(spark, out).join(ids, "id", "left_semi"))
    _renew(spark, out, stored_posts(spark, out, days), days)
