"""Schema-on-read for text lines: capture groups of a pattern become typed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epipulse.functions.numbers import whole_number

# Separators used to return all groups from one regex pass; a line that
# already contains one of them takes the per-group path instead.
MARK, SEP = "\u0001", "\u0000"
_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _schema(schema) -> T.StructType:
    return T.StructType.fromDDL(schema) if isinstance(schema, str) else schema


def split_groups(line: Column, pattern: str, groups: int) -> Column:
    """One regex pass: a matching line becomes its groups, the first behind a marker."""
    template = MARK + SEP.join(f"${i}" for i in range(1, groups + 1))
    return F.split(F.regexp_replace(line, pattern, template), SEP, -1)


def with_groups(df: DataFrame, pattern: str, groups: int, line_col: str = "line") -> DataFrame:
    """Adds ``_parts`` (:func:`split_groups` of the line) through a one-row generator.

    Catalyst never moves a filter on a generator's output below the
    generator, so filters on parsed fields cannot drag the pattern down into
    the scan and evaluate it again there: it runs once per line, after any
    repartitioning of the input.
    """
    parts = split_groups(F.col(line_col), pattern, groups)
    return df.select("*", F.explode(F.array(parts)).alias("_parts"))


def group_columns(line: Column, parts: Column, pattern: str, schema) -> list[Column]:
    """Typed columns from the groups of a matched line; all NULL when the line does not match.

    Integral columns take a group only when it is exactly an optional sign
    and digits that fit the type; other types use a cast that yields NULL on
    bad input.  Lines containing the marker or separator characters are
    matched group by group, so every line gets exactly the match the pattern
    defines.
    """
    fields = _schema(schema).fields
    n = len(fields)
    plain = ~line.contains(MARK) & ~line.contains(SEP)
    fast_match = plain & (F.size(parts) == n) & parts.getItem(0).startswith(MARK)
    slow_match = ~plain & line.rlike(pattern)
    out = []
    for i, f in enumerate(fields, start=1):
        item = F.substring(parts.getItem(0), 2, 1 << 30) if i == 1 else parts.getItem(i - 1)
        raw = F.when(fast_match, item).when(slow_match, F.regexp_extract(line, pattern, i))
        if isinstance(f.dataType, _INTEGRAL):
            value = whole_number(raw, f.dataType.simpleString())
        elif isinstance(f.dataType, T.StringType):
            value = raw
        else:
            value = raw.try_cast(f.dataType)
        out.append(value.alias(f.name))
    return out


def parse_lines(df: DataFrame, pattern: str, schema, line_col: str = "line",
                keep_line: bool = False) -> DataFrame:
    """Split each line into typed columns, one per capture group of ``pattern``.

    ``schema`` (a StructType or DDL string) names and types the groups in
    order.  The other columns of ``df`` are kept in front; the line itself
    only when ``keep_line``.  A line that does not match yields NULL in every
    parsed column and still yields its row.
    """
    fields = _schema(schema)
    staged = with_groups(df, pattern, len(fields.fields), line_col)
    front = [c for c in df.columns if keep_line or c != line_col]
    return staged.select(*front, *group_columns(F.col(line_col), F.col("_parts"), pattern, fields))
