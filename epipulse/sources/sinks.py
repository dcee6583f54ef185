"""Writers for job outputs.

Tables are plain Parquet folders.  Outputs that pipelines rerun are
partitioned by date parts and written with dynamic partition overwrite, so a
rerun of a day replaces exactly that day's files and never duplicates rows.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from epipulse.session import files_in, path_exists


def with_date_parts(df: DataFrame, date: str = "date") -> DataFrame:
    """Adds ``month`` (yyyy-MM) and ``day`` (dd) storage columns from the report date."""
    d = F.col(date)
    return df.withColumn("month", F.date_format(d, "yyyy-MM")).withColumn("day", F.date_format(d, "dd"))


def write_partitioned(df: DataFrame, path: str, by=("month", "day"), mode: str = "overwrite",
                      table: str | None = None) -> None:
    """Write Parquet partitioned by ``by``; ``overwrite`` replaces only the partitions present.

    Rows are rebalanced on the partition columns first: adaptive execution
    then splits a partition that holds a hot day into several files and
    merges small ones, so file sizes stay even without a full sort.
    """
    writer = (
        df.hint("rebalance", *by).write.mode(mode)
        .option("partitionOverwriteMode", "dynamic").partitionBy(*by)
    )
    if table:
        writer.option("path", path).saveAsTable(table)
    else:
        writer.parquet(path)


def day_range(start: str, end: str) -> list[dt.date]:
    """The days from ``start`` to ``end`` (ISO dates, inclusive)."""
    first, last = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def days_of(dates: DataFrame) -> list[dt.date]:
    """The distinct days in a ``date`` column: as many as the calendar has, however large the input."""
    return sorted(r[0] for r in dates.select("date").where("date IS NOT NULL").distinct().collect())


def in_days(days: list[dt.date]) -> Column:
    """Whether a stored row is of one of ``days``, by its ``month`` and ``day``: other folders are not opened."""
    months: dict[str, list[str]] = {}
    for d in sorted(days):
        months.setdefault(f"{d:%Y-%m}", []).append(f"{d:%d}")
    return reduce(or_, [(F.col("month") == m) & F.col("day").isin(ds) for m, ds in months.items()], F.lit(False))


def since(day: dt.date) -> Column:
    """Whether a stored row is of ``day`` or later, by its ``month`` and ``day``."""
    return (F.col("month") > f"{day:%Y-%m}") | ((F.col("month") == f"{day:%Y-%m}") & (F.col("day") >= f"{day:%d}"))


def replace_partitions(rows: DataFrame, path: str, by: list[str], keys: list[tuple[str, ...]]) -> None:
    """Store ``rows`` partitioned by ``by`` as all that the table holds for the partitions ``keys``.

    Dynamic overwrite replaces only partitions that receive a row.  A partition
    whose old files are still there afterwards has none, so an empty file takes
    their place.  Only the folders of ``keys`` are looked at; a run that breaks
    off is completed by repeating it.
    """
    spark = rows.sparkSession
    folders = [os.path.join(path, *(f"{b}={v}" for b, v in zip(by, key))) for key in keys]
    old = {folder: files_in(spark, folder) for folder in folders}
    write_partitioned(rows, path, by)
    nothing = spark.createDataFrame([], StructType([f for f in rows.schema if f.name not in by])).coalesce(1)
    for folder, files in old.items():
        if files & files_in(spark, folder):
            nothing.write.mode("overwrite").parquet(folder)


def replace_days(rows: DataFrame, days: list[dt.date], path: str) -> None:
    """Store ``rows`` by month and day as all that the table holds for ``days``."""
    replace_partitions(with_date_parts(rows), path, ["month", "day"], [(f"{d:%Y-%m}", f"{d:%d}") for d in days])


def write_compact(df: DataFrame, path: str, files: int = 1, mode: str = "append") -> None:
    """Write a small result as ``files`` unpartitioned Parquet files per run."""
    df.repartition(files).write.mode(mode).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: StructType, days: list[dt.date] | None = None) -> DataFrame:
    """Read a stored output with an explicit schema, so ``day='05'`` stays text.

    With ``days`` only their folders are opened; the table is then one stored by
    ``month`` and ``day``.  Rows without a date are left out.  A table that was
    never written (an empty result writes no files) reads as no rows of the same
    schema.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(path).where("date IS NOT NULL")
    return rows if days is None else rows.where(in_days(days))


def publish_table(spark: SparkSession, name: str, path: str, schema: StructType, by: list[str]) -> None:
    """Make the stored table at ``path`` known to the catalogue as ``name`` (may name a database)."""
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY ({', '.join(by)}) LOCATION '{path}'")
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def register_views(tables: dict[str, DataFrame]) -> None:
    """Publish DataFrames under names for SQL users of the session."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               mode: str = "append") -> None:
    """Append rows to a relational table through JDBC (driver jar on the classpath)."""
    df.write.jdbc(url=url, table=table, mode=mode, properties=properties or {})
