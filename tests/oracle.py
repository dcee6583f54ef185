"""Run DuckDB SQL over a table folder and compare results with Spark DataFrames."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, root: str, sql: str, show: int = 5) -> int:
    """Assert the DataFrame equals the SQL result as a multiset of rows (same columns)."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(root, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    a = Counter(tuple(norm(v) for v in r) for r in s_rows)
    b = Counter(tuple(norm(v) for v in r) for r in d_rows)
    only_spark = list((a - b).elements())
    only_duck = list((b - a).elements())
    assert not only_spark and not only_duck, (
        f"{len(only_spark)} rows only in Spark, {len(only_duck)} only in SQL;\n"
        f"spark: {sorted(map(str, only_spark))[:show]}\nsql:   {sorted(map(str, only_duck))[:show]}"
    )
    return sum(a.values())
