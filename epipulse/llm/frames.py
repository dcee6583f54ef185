"""Steps that the corpus operators share: reading tables, storing intermediate ones, numbering rows."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipulse.session import job_folder

# White space of the word rules: space, tab, newline, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]+"

# A table of at most this many rows is broadcast; a larger one is joined by shuffling.
BROADCAST_ROWS = 200_000


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` (``documents``, ``pages``, ``benchmark``) of the folder ``root``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Cuts the lineage, so that later steps neither compute ``df`` again nor lose
    it with an executor, and fixes values that depend on the partitioning.
    """
    spark = df.sparkSession
    path = job_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Mark a stored table for broadcasting if it has at most :data:`BROADCAST_ROWS` rows."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def same(left: Column, right: Column) -> Column:
    """Equality that also holds between two nulls."""
    return left.eqNullSafe(right)


def whole_groups(keys: list[str], work: Callable[[pd.DataFrame], pd.DataFrame]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """``work`` on batches of rows sorted by ``keys``, each time with all rows of the groups that it gets.

    For many small groups this is far cheaper than a call for each.  The last
    group of a batch may go on in the next one, so it waits for that.
    """

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for rows in parts:
            rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
            last = (rows[keys] == rows[keys].iloc[-1]).all(axis=1)
            rest = rows[last].reset_index(drop=True)
            if not last.all():
                yield work(rows[~last])
        if rest is not None:
            yield work(rest)

    return run


def group_starts(rows: pd.DataFrame, keys: list[str]) -> list[int]:
    """Positions at which a new group begins, then the number of rows."""
    new = (rows[keys] != rows[keys].shift()).any(axis=1).to_numpy()
    return [*new.nonzero()[0].tolist(), len(rows)]


def numbered(rows: DataFrame, group: str, order: list[str], number: str) -> DataFrame:
    """Add ``number``: each row's 0-based position within its ``group``, by ``order``.

    A window over the group would sort all of it in one task.  Here rows are
    range-partitioned and sorted by group and order, so a large group spans many
    tasks; a row's position is its place in its partition plus the group's rows
    in earlier partitions.  Only one count per partition and group is combined.
    The columns ``_at`` and ``_part`` must be free.
    """
    laid = (
        rows.repartitionByRange(group, *order)
        .sortWithinPartitions(group, *order)
        .withColumn("_at", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_at", 33))
    )
    laid = stored(laid, "numbered")
    before = Window.partitionBy("_group").orderBy("_part_of").rowsBetween(Window.unboundedPreceding, -1)
    runs = (
        laid.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_part_of"))
        .agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
        .select(
            "_group",
            "_part_of",
            (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        )
    )
    runs = broadcast_if_small(stored(runs, "runs"))
    on = (laid["_part"] == runs["_part_of"]) & same(laid[group], runs["_group"])
    return laid.join(runs, on).select(*rows.columns, (F.col("_at") + F.col("_shift")).alias(number))
