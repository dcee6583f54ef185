"""Readers for raw landed files, producing the same line tables the jobs take.

On a cluster, report CSVs and post text files land as files rather than as a
line table.  These readers list only the files of the wanted dates and turn
them into ``(path, line_no, line, landed_at)`` rows, so every job runs
unchanged on either form:

* daily report files ``<root>/.../MM-DD-YYYY.csv``;
* post files in day folders ``<root>/yyyy/MM/dd/...``, subfolders included.

Line numbers follow the order of lines inside each file: Spark's text
source may split a large file across tasks, so lines are ordered by the
start offset of their split, then by their position within the split, and
a window over one file numbers them densely from 0.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipulse.session import path_exists


def _days(start: str, end: str) -> list[dt.date]:
    d0, d1 = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    return [d0 + dt.timedelta(days=i) for i in range((d1 - d0).days + 1)]


def _relative(path_col, root: str):
    prefix = root.rstrip("/") + "/"
    return F.regexp_replace(path_col, r"^.*?" + _escape(prefix.split("://")[-1].lstrip("/")), "")


def _escape(text: str) -> str:
    return "".join("\\" + c if c in r".^$*+?()[]{}|\\" else c for c in text)


def _numbered(lines: DataFrame, root: str) -> DataFrame:
    """(path, line_no, line, landed_at) from a text scan with file metadata."""
    w = Window.partitionBy("_file").orderBy("_block", "_offset")
    return lines.select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.monotonically_increasing_id().alias("_offset"),
        F.col("value").alias("line"),
    ).select(
        _relative(F.col("_file"), root).alias("path"),
        (F.row_number().over(w) - 1).cast("int").alias("line_no"),
        "line", "landed_at",
    )


def read_daily_reports(spark: SparkSession, root: str, start: str | None = None, end: str | None = None,
                       pattern: str = "*/*") -> DataFrame:
    """Lines of the report files named ``MM-DD-YYYY.csv`` under ``root``, all or those of ``[start, end]``.

    Only the files of those dates are listed, through one glob per day.
    ``pattern`` selects the feed folders below ``root`` (default ``*/*``, as in
    ``feeds/<feed>/``).
    """
    names = [d.strftime("%m-%d-%Y") for d in _days(start, end)] if start and end else ["*"]
    globs = [os.path.join(root, pattern, name + ".csv") for name in names]
    found = [g for g in globs if _matches(spark, g)]
    if not found:
        return spark.createDataFrame([], "path string, line_no int, line string, landed_at timestamp")
    return _numbered(spark.read.option("lineSep", "\n").text(found), root)


def read_dated_dirs(spark: SparkSession, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Lines of the post files in the day folders ``root/yyyy/MM/dd/``, all or those of ``[start, end]``.

    Folders are plain ``yyyy/MM/dd`` rather than ``key=value``, so partition
    discovery cannot prune them; listing the day folders does, and
    ``recursiveFileLookup`` takes files in their subfolders too.
    """
    folders = [os.path.join(root, d.strftime("%Y/%m/%d")) for d in _days(start, end)] if start and end else [root]
    found = [f for f in folders if path_exists(spark, f)]
    if not found:
        return spark.createDataFrame([], "path string, line_no int, line string, landed_at timestamp")
    text = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(found)
    return _numbered(text, root)


def _matches(spark: SparkSession, glob: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(glob)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    hits = fs.globStatus(p)
    return hits is not None and len(hits) > 0
