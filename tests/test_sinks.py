"""Writers: partitioned tables replace only their dates; compact writes append; views publish."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from epipulse.sources.sinks import (
    read_partitioned, register_views, with_date_parts, write_compact, write_partitioned,
)

SCHEMA = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("confirmed", T.LongType()),
    T.StructField("month", T.StringType()),
    T.StructField("day", T.StringType()),
])


def _rows(spark, rows):
    return with_date_parts(spark.createDataFrame(rows, "country string, date date, confirmed bigint"))


def test_partitioned_write_replaces_only_present_days(spark, scratch):
    path = os.path.join(scratch, "daily")
    d1, d2 = dt.date(2020, 6, 5), dt.date(2020, 6, 6)
    write_partitioned(_rows(spark, [("US", d1, 1), ("FR", d1, 2), ("US", d2, 3)]), path, table="daily_totals_test")
    write_partitioned(_rows(spark, [("US", d1, 10)]), path)
    got = sorted((r["country"], r["date"], r["confirmed"], r["day"]) for r in read_partitioned(spark, path, SCHEMA).collect())
    assert got == [("US", d1, 10, "05"), ("US", d2, 3, "06")]
    assert spark.table("daily_totals_test").filter(F.col("day") == "06").count() == 1
    assert os.path.isdir(os.path.join(path, "month=2020-06", "day=05"))


def test_compact_write_appends_one_file_per_run(spark, scratch):
    path = os.path.join(scratch, "weekly")
    df = _rows(spark, [("US", dt.date(2020, 6, 5), 1), ("FR", dt.date(2020, 6, 5), 2)])
    write_compact(df, path)
    write_compact(df, path)
    files = [f for f in os.listdir(path) if f.endswith(".parquet")]
    assert len(files) == 2 and spark.read.parquet(path).count() == 4


def test_missing_table_reads_as_empty(spark, scratch):
    assert read_partitioned(spark, os.path.join(scratch, "never"), SCHEMA).count() == 0


def test_views_are_queryable(spark):
    register_views({"trend_view_test": spark.createDataFrame([("US", 1)], "country string, n int")})
    assert spark.sql("SELECT sum(n) FROM trend_view_test").first()[0] == 1
