"""Streaming post jobs: loading landed post files, live counts and digest refresh."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epipulse.functions.dates import due_at, folder_date
from epipulse.operators.digest import daily_digest, token_counts
from epipulse.sources.posts import parse_post_lines, tagged_posts
from epipulse.sources.sinks import read_partitioned, replace_days
from epipulse.streaming.common import (
    latest_per_key, read_batches, read_lines_stream, run_available, write_batch,
)

POSTS_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("time", T.LongType()),
    T.StructField("tweet", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("followers", T.IntegerType()),
    T.StructField("id", T.LongType()),
    T.StructField("hashtags", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("date", T.DateType()),
])
POST_COLUMNS = ["path", "line_no", "date", "time", "tweet", "country", "followers", "id", "hashtags"]
DIGEST_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("post_count", T.IntegerType()),
    T.StructField("top_words", T.ArrayType(T.StringType())),
    T.StructField("top_hashtags", T.ArrayType(T.StringType())),
    T.StructField("month", T.StringType()),
    T.StructField("day", T.StringType()),
])


@dataclass
class PostIngest:
    """The stored posts table and the folder dates that received files after their digest ran."""

    posts: DataFrame
    late_dates: DataFrame


def read_posts(spark: SparkSession, out: str) -> DataFrame:
    """The posts table written by :func:`ingest_new_posts` (only committed files)."""
    return read_partitioned(spark, out, POSTS_SCHEMA)


def late_dates(posts: DataFrame) -> DataFrame:
    """Folder dates with at least one line that landed after the date's digest was due."""
    return posts.filter(F.col("landed_at") >= due_at(F.col("date"))).select("date").distinct()


def ingest_new_posts(spark: SparkSession, source: str, out: str, checkpoint: str,
                     max_files: int | None = None) -> PostIngest:
    """Parse every newly landed post line file into ``out``, stored by folder date.

    The Parquet file sink commits each micro-batch atomically in its own log,
    and the checkpoint records which landed files were read, so calling the
    job again without new files adds nothing and a restart resumes exactly
    after the last committed batch.
    """
    parsed = parse_post_lines(read_lines_stream(spark, source, max_files), keep=("landed_at",))
    query = (
        parsed.writeStream.format("parquet").option("checkpointLocation", checkpoint)
        .partitionBy("date").trigger(availableNow=True).start(out)
    )
    run_available(query)
    posts = read_posts(spark, out)
    return PostIngest(posts=posts.select(*POST_COLUMNS), late_dates=late_dates(posts))


COUNT_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("country", T.StringType()),
    T.StructField("post_count", T.LongType()),
])


def read_post_counts(spark: SparkSession, out: str) -> DataFrame:
    """Current counts: the newest value of each (date, country) in the count log."""
    log = read_batches(spark, out, COUNT_SCHEMA)
    return latest_per_key(log, ["date", "country"], ["post_count"])


def post_counts_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                       max_files: int | None = None) -> DataFrame:
    """Keep tagged-post counts per (date, country) current as post files land.

    A streaming aggregation keeps the running counts in the checkpointed
    state store; there is no watermark, so a file landing weeks late still
    updates its own folder date.  Each micro-batch's changed counts are
    stored under its batch id, and readers take the newest value per key.
    """
    lines = read_lines_stream(spark, source, max_files)
    counts = tagged_posts(parse_post_lines(lines)).groupBy("date", "country").agg(
        F.count(F.lit(1)).alias("post_count")
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)

    query = (
        counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(store).trigger(availableNow=True).start()
    )
    run_available(query)
    return read_post_counts(spark, out)


COUNTS_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("token", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("log_date", T.DateType()),
])


def count_batch(batch: DataFrame, batch_id: int, counts_log: str, digest_out: str) -> dict[dt.date, dt.datetime]:
    """Take a micro-batch of post files into the digests; returns the folder dates it touched and their last arrival.

    The batch adds its own token counts to a log stored by folder date.  The
    digests of the touched dates then come from the sums of their counts, not
    from the text of all their posts.  Repeating a batch replaces its own counts.
    """
    spark = batch.sparkSession
    dated = batch.groupBy(folder_date(F.col("path")).alias("date")).agg(F.max("landed_at").alias("landed_at"))
    touched = {r["date"]: r["landed_at"] for r in dated.where("date IS NOT NULL").collect()}  # bounded by the calendar
    counts = token_counts(tagged_posts(parse_post_lines(batch)), ["country", "date"]).withColumnRenamed("date", "log_date")
    write_batch(counts, counts_log, batch_id, by=("log_date",))
    logged = read_batches(spark, counts_log, COUNTS_SCHEMA, upto=batch_id, by=("log_date",))
    sums = logged.where(F.col("log_date").isin(list(touched))).groupBy(
        "country", F.col("log_date").alias("date"), "kind", "token").agg(F.sum("n").alias("n"))
    replace_days(daily_digest(sums), sorted(touched), digest_out)
    return touched


@dataclass
class DigestRefresh:
    """The stored digest and the dates that were rebuilt for late files."""

    digest: DataFrame
    rebuilt_dates: DataFrame


def refresh_digests(spark: SparkSession, source: str, counts_log: str, digest_out: str,
                    rebuilt_log: str, checkpoint: str, max_files: int | None = None) -> DigestRefresh:
    """Keep the daily post digest correct as post files land, late ones included.

    Only the digests of dates that a micro-batch touches are renewed, from stored
    token counts (:func:`count_batch`).  Dates touched by a file that landed
    after the date's digest was due are recorded as rebuilt.  Replaying a batch
    repeats the same replacement.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        touched = count_batch(batch, batch_id, counts_log, digest_out)
        dates = spark.createDataFrame(list(touched.items()), "date date, landed_at timestamp")
        write_batch(dates.where(F.col("landed_at") >= due_at(F.col("date"))).select("date"), rebuilt_log, batch_id)

    query = (
        read_lines_stream(spark, source, max_files).writeStream
        .option("checkpointLocation", checkpoint).foreachBatch(apply)
        .trigger(availableNow=True).start()
    )
    run_available(query)
    digest = read_partitioned(spark, digest_out, DIGEST_SCHEMA).select(
        "country", "date", "post_count", "top_words", "top_hashtags"
    )
    rebuilt = read_batches(spark, rebuilt_log, T.StructType([T.StructField("date", T.DateType())]))
    return DigestRefresh(digest=digest, rebuilt_dates=rebuilt.select("date").distinct())
