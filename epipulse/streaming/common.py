"""Shared pieces of the streaming jobs: line schema, batch logs and run helpers."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from epipulse.session import path_exists

LINE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

BATCH = "batch_id"
LEVEL = "level"


def read_lines_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Stream of landed line files under ``source`` (Parquet, :data:`LINE_SCHEMA`)."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain what has landed, surfacing its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_batch(df: DataFrame, path: str, batch_id: int, by: tuple[str, ...] = ()) -> None:
    """Store one micro-batch under ``<by...>/batch_id=<id>``, replacing a previous attempt of it.

    ``by`` names leading partition columns (such as a date), so later reads of
    a few dates prune the log to their folders.
    """
    out = df.withColumn(BATCH, F.lit(batch_id).cast("long"))
    if by:
        # About one file per folder; adaptive execution splits a hot date.
        out = out.hint("rebalance", *by)
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by, BATCH).parquet(path)


def read_batches(spark: SparkSession, path: str, schema: T.StructType,
                 upto: int | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Rows of a batch log (optionally of batches ``<= upto``); empty if nothing is stored yet.

    ``schema`` lists the stored columns, partition columns ``by`` included.
    """
    full = T.StructType(schema.fields + [T.StructField(BATCH, T.LongType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).parquet(path)
    return df if upto is None else df.filter(F.col(BATCH) <= upto)


def touched_values(batch: DataFrame, col) -> list:
    """The distinct values of a key column in one micro-batch (dates: bounded by the calendar)."""
    return [r[0] for r in batch.select(col.alias("_v")).distinct().collect() if r[0] is not None]


def latest_per_key(log: DataFrame, key, cols) -> DataFrame:
    """The row of the highest batch per key, from a log of absolute per-key values."""
    latest = F.max_by(F.struct(*cols), F.col(BATCH)).alias("_v")
    return log.groupBy(*key).agg(latest).select(*key, *[F.col("_v." + c).alias(c) for c in cols])


def held_in_levels(batches: int) -> Column:
    """Test for the rows of a merged log that count once ``batches`` batches are stored.

    Level ``n`` holds 2**n batches if that power of two is part of ``batches``,
    the higher levels the older ones.  What a level held earlier fails the test.
    """
    parts = [F.lit(False)]
    for level in range(batches.bit_length()):
        if batches >> level & 1:
            first = batches >> level + 1 << level + 1
            parts.append((F.col(LEVEL) == level) & F.col(BATCH).between(first, first + 2 ** level - 1))
    return reduce(or_, parts)


def read_merged(spark: SparkSession, path: str, schema: T.StructType, batches: int | None = None) -> DataFrame:
    """Rows of a log written by :func:`merge_batch`, each with its batch and level.

    With ``batches``, every row of the first so many batches comes once.
    Without, rows that were merged into a higher level may come from both.
    """
    full = T.StructType(schema.fields + [T.StructField(BATCH, T.LongType()), T.StructField(LEVEL, T.IntegerType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    log = spark.read.schema(full).parquet(path)
    return log if batches is None else log.where(held_in_levels(batches))


def merge_batch(df: DataFrame, path: str, batch_id: int, schema: T.StructType, by: tuple[str, ...] = (),
                key: tuple[str, ...] = ()) -> None:
    """Store one micro-batch in a log whose number of folders grows with the logarithm of the batches.

    Like a carry in a binary counter, every second batch takes the one before
    it along to level 1, every fourth the three before it to level 2, and so on.
    The level written to never holds rows that still count, and the levels read
    stay as they are, so an attempt that stops half-way loses nothing and the
    next one stores the same.  ``by`` names leading columns to prune reads by;
    with ``key``, merged levels keep only the newest row of each key.
    """
    level = (batch_id + 1 & -(batch_id + 1)).bit_length() - 1
    rows = df.select(*schema.fieldNames(), F.lit(batch_id).cast("long").alias(BATCH))
    if level:
        before = read_merged(df.sparkSession, path, schema, batch_id).where(F.col(LEVEL) < level)
        rows = before.drop(LEVEL).unionByName(rows)
        if key:
            rows = latest_per_key(rows, key, [c for c in rows.columns if c not in key])
    out = rows.withColumn(LEVEL, F.lit(level)).hint("rebalance", *by)
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(LEVEL, *by).parquet(path)
