"""Streaming case-report load: landed report files into stored detail and totals."""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epipulse.functions.dates import report_date
from epipulse.operators.cases import DETAIL_COLUMNS, MEASURES
from epipulse.plans.cases import DAILY_SCHEMA, DETAIL_SCHEMA, load_case_reports
from epipulse.sources.sinks import read_partitioned
from epipulse.streaming.common import (
    BATCH, LINE_SCHEMA, read_batches, read_lines_stream, run_available, touched_values, write_batch,
)

# The line log, stored by report date so a batch reads only its dates' folders.
LOG_SCHEMA = T.StructType(LINE_SCHEMA.fields + [T.StructField("log_date", T.DateType())])


@dataclass
class ReportIngest:
    detail: DataFrame
    totals: DataFrame
    rejected: DataFrame


def load_report_batch(batch: DataFrame, batch_id: int, codes: DataFrame, aliases: DataFrame, out: str) -> list[dt.date]:
    """Take a micro-batch of whole report files into the stored tables in ``out``; returns the dates it touched.

    The lines are kept in a log stored by report date, and every date that the
    batch touches is reloaded from all its logged lines (only those folders are
    read), so rows repeated in several files of a date are removed however the
    files arrived.  Repeating a batch replaces the same partitions.
    """
    spark = batch.sparkSession
    lines_log = os.path.join(out, "lines_log")
    write_batch(batch.withColumn("log_date", report_date(F.col("path"))), lines_log, batch_id, by=("log_date",))
    logged = read_batches(spark, lines_log, LOG_SCHEMA, upto=batch_id, by=("log_date",))
    touched = sorted(touched_values(logged.where(F.col(BATCH) == batch_id), F.col("log_date")))
    day_lines = logged.where(F.col("log_date").isin(touched)).select("path", "line_no", "line")
    load = load_case_reports(spark, day_lines, codes, aliases, out, touched)
    write_batch(load.rejected, os.path.join(out, "rejected_log"), batch_id)
    return touched


def rejected_files(spark: SparkSession, out: str) -> DataFrame:
    """Report files left out for their unknown header: ``path`` and ``date``."""
    schema = T.StructType([T.StructField("path", T.StringType()), T.StructField("date", T.DateType())])
    return read_batches(spark, os.path.join(out, "rejected_log"), schema).select("path", "date").distinct()


def ingest_new_reports(spark: SparkSession, source: str, codes: DataFrame, aliases: DataFrame,
                       out: str, checkpoint: str, max_files: int | None = None) -> ReportIngest:
    """Load newly landed report files, keeping case_detail and case_daily current.

    Each file is loaded once, however late (:func:`load_report_batch`); replaying
    a batch after a failure repeats the same replacement.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        load_report_batch(batch, batch_id, codes, aliases, out)

    query = (
        read_lines_stream(spark, source, max_files).writeStream
        .option("checkpointLocation", checkpoint).foreachBatch(apply)
        .trigger(availableNow=True).start()
    )
    run_available(query)
    detail = read_partitioned(spark, os.path.join(out, "case_detail"), DETAIL_SCHEMA)
    totals = read_partitioned(spark, os.path.join(out, "case_daily"), DAILY_SCHEMA)
    return ReportIngest(
        detail=detail.select(*DETAIL_COLUMNS),
        totals=totals.select("country", "date", *MEASURES),
        rejected=rejected_files(spark, out),
    )
