"""Approximate aggregates for large volumes: distinct counts, heavy hitters, quantiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tokens that a sketch of frequent tokens keeps.  The error of a count is at most 3.5 / 4096 of all tokens.
TRACKED = 3000


def distinct_estimate(col: str, precision: int = 14) -> Column:
    """Aggregate: the estimated number of distinct non-NULL values of ``col``, 0 without any.

    The sketch keeps small sets as they are and merges map-side, so a hot group
    costs one sketch per task; its standard error is under 1%.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, precision)).cast("double")


def token_sketches(tokens: DataFrame, by, token: str) -> DataFrame:
    """Per group: the exact number of tokens (``total``) and a sketch of the frequent ones.

    The sketch keeps at most TRACKED tokens whatever the vocabulary, and merges
    map-side.  Sketches can be stored, say by day, and merged later.
    """
    return tokens.groupBy(*by).agg(
        F.count(token).alias("total"), F.expr(f"approx_top_k_accumulate({token}, {TRACKED})").alias("sketch"))


def heavy_hitters(sketches: DataFrame, by, token: str, share: float = 0.01) -> DataFrame:
    """Tokens whose estimated count is at least ``share`` of their group's total.

    ``sketches`` has rows of :func:`token_sketches`, any number for each group.
    A count is off by less than 0.1% of the total, so a token within that
    distance of ``share`` may be in or out; the others are decided rightly.
    """
    merged = sketches.groupBy(*by).agg(
        F.sum("total").alias("total"), F.expr(f"approx_top_k_combine(sketch, {TRACKED})").alias("sketch"))
    most = min(TRACKED, int(2 / share))  # no more tokens than this can reach the share
    found = merged.select(*by, "total", F.explode(F.expr(f"approx_top_k_estimate(sketch, {most})")).alias("_t"))
    return found.where(F.col("_t.count") >= F.col("total") * share).select(
        *by, F.col("_t.item").alias(token), F.col("_t.count").alias("est_count"),
        (F.col("_t.count") / F.col("total")).alias("share"))


def quantiles(df: DataFrame, by, col: str, probs=(0.5, 0.9), accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles (values present in the group) and the exact row count."""
    q = F.percentile_approx(col, list(probs), accuracy)
    agg = df.filter(F.col(col).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("posts"), q.alias("_q")
    )
    names = [f"p{int(round(p * 100))}" for p in probs]
    return agg.select(*by, "posts", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
