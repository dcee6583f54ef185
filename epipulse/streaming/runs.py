"""Streaming run-ledger jobs: chat messages from the change feed and live run state."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epipulse.operators.runs import KEY, run_state, status_messages
from epipulse.sources.sinks import read_partitioned
from epipulse.streaming.common import latest_per_key, merge_batch, read_merged, run_available, touched_values

CHANGE_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("keys", T.StringType()),
    T.StructField("new_image", T.StringType()),
    T.StructField("old_image", T.StringType()),
])
UPDATE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("etl", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("cluster_id", T.StringType()),
    T.StructField("step_id", T.StringType()),
    T.StructField("submit_time", T.DoubleType()),
    T.StructField("app_id", T.StringType()),
    T.StructField("app_starttime", T.DoubleType()),
    T.StructField("user", T.StringType()),
    T.StructField("ui_web_url", T.StringType()),
    T.StructField("queue", T.StringType()),
    T.StructField("app_endtime", T.DoubleType()),
    T.StructField("app_runtime", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
])
# The update log, stored by data date so a batch reads only its dates' folders.
LOG_SCHEMA = T.StructType(UPDATE_SCHEMA.fields + [T.StructField("log_date", T.StringType())])
STATE_SCHEMA = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("etl", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("cluster_id", T.StringType()),
    T.StructField("step_id", T.StringType()),
    T.StructField("submit_time", T.DoubleType()),
    T.StructField("previous_submits_on", T.ArrayType(T.DoubleType())),
    T.StructField("app_id", T.StringType()),
    T.StructField("app_starttime", T.DoubleType()),
    T.StructField("user", T.StringType()),
    T.StructField("ui_web_url", T.StringType()),
    T.StructField("queue", T.StringType()),
    T.StructField("app_endtime", T.DoubleType()),
    T.StructField("app_runtime", T.LongType()),
    T.StructField("updates", T.LongType()),
])
STATE_COLUMNS = [f.name for f in STATE_SCHEMA.fields]
MESSAGE_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("etl", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("message", T.StringType()),
])


def status_messages_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                           max_files: int | None = None) -> DataFrame:
    """Render messages for landed change-feed files into a message table, once per change.

    Rendering is stateless per change row, and the Parquet file sink with its
    checkpoint makes each change row yield exactly one stored message across
    stops and restarts; repeated source rows stay repeated.
    """
    reader = spark.readStream.schema(CHANGE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    messages = status_messages(reader.parquet(source))
    query = (
        messages.writeStream.format("parquet").option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start(out)
    )
    run_available(query)
    return read_partitioned(spark, out, MESSAGE_SCHEMA)


def read_run_state(spark: SparkSession, out: str) -> DataFrame:
    """Current run state: the newest stored row of each (date, etl)."""
    log = read_merged(spark, os.path.join(out, "run_states"), STATE_SCHEMA)
    return latest_per_key(log, KEY, STATE_COLUMNS[2:]).select(*STATE_COLUMNS)


def run_state_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                     max_files: int | None = None) -> DataFrame:
    """Merge arriving ledger updates into a run-state table keyed by (date, etl).

    Each micro-batch is kept in an update log stored by data date; the keys it
    touches are folded again from all of their logged updates (a pruned read of
    their dates), so updates of one key may arrive in any batch.  Readers take
    the newest state per key.  Both logs merge their older batches, so what a
    batch or a reader opens hardly grows with the number of batches, and a
    replayed batch changes nothing.
    """
    updates_log, state_log = os.path.join(out, "run_updates"), os.path.join(out, "run_states")

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch.withColumn("log_date", F.col("date")), updates_log, batch_id, LOG_SCHEMA, by=("log_date",))
        dates = touched_values(batch, F.col("date"))
        logged = read_merged(batch.sparkSession, updates_log, LOG_SCHEMA, batch_id + 1)
        touched = batch.select(*KEY).distinct()
        day_updates = logged.filter(F.col("log_date").isin(dates)).select(*UPDATE_SCHEMA.fieldNames())
        folded = run_state(day_updates.join(touched, KEY, "left_semi"))
        merge_batch(folded, state_log, batch_id, STATE_SCHEMA, key=tuple(KEY))

    reader = spark.readStream.schema(UPDATE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    query = (
        reader.parquet(source).writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(apply).trigger(availableNow=True).start()
    )
    run_available(query)
    return read_run_state(spark, out)
