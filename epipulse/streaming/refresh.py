"""The regular load: new files of both feeds in, then every stored table that they touch."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from epipulse.plans.signals import SPAN_END, SPAN_START
from epipulse.plans.stored import renew_trend, renew_weekly, stored_table
from epipulse.streaming.common import read_lines_stream, run_available
from epipulse.streaming.posts import count_batch
from epipulse.streaming.reports import load_report_batch, rejected_files


@dataclass
class Refresh:
    """The weekly table after the load, and the report files that were left out."""

    weekly: DataFrame
    rejected: DataFrame


def refresh_tables(spark: SparkSession, reports: str, posts: str, codes: DataFrame, aliases: DataFrame, out: str,
                   checkpoint: str, start: str = SPAN_START, end: str = SPAN_END, max_files: int | None = None) -> Refresh:
    """Take in the files that have landed in ``reports`` and ``posts`` and renew what they touch in ``out``.

    Report files renew the detail and totals of their dates, the trend from
    there to each country's next report, and the weekly rows of these weeks.
    Post files renew the digests of their folder dates and the weekly rows.  All
    of a batch is renewed before its files count as read: a run that stops
    between two tables repeats the batch, which replaces the same partitions.  A
    call without new files writes nothing.
    """

    def take_reports(batch: DataFrame, batch_id: int) -> None:
        touched = load_report_batch(batch, batch_id, codes, aliases, out)
        renew_trend(spark, out, touched)
        renew_weekly(spark, out, touched, start, end)

    def take_posts(batch: DataFrame, batch_id: int) -> None:
        touched = count_batch(batch, batch_id, os.path.join(out, "token_counts"), os.path.join(out, "post_digest"))
        renew_weekly(spark, out, sorted(touched), start, end)

    def drain(source: str, name: str, take: Callable[[DataFrame, int], None]) -> None:
        run_available(
            read_lines_stream(spark, source, max_files).writeStream
            .option("checkpointLocation", os.path.join(checkpoint, name)).foreachBatch(take).trigger(availableNow=True).start())

    drain(reports, "reports", take_reports)
    drain(posts, "posts", take_posts)
    weekly = stored_table(spark, out, "weekly").select("as_of", "country", "date", "post_count", "confirmed", "deaths", "recovered")
    return Refresh(weekly, rejected_files(spark, out))
