"""Connected components of a large graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipulse.llm.frames import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link neighbours to the smallest node around ``a``: the larger ones (``large``) or the smaller ones.

    ``edges`` has rows (a, b).  A large step reads each edge from both ends, a
    small one from its larger end only, so no edge is ever lost.
    """
    if large:
        seen = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        seen = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = seen.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m")).select(
        "node", F.least("node", "m").alias("least"))
    joined = seen.join(least, F.col("a") == F.col("node"))
    if large:
        linked = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        linked = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return linked.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: rows (``node``, ``component``).

    ``edges`` has two columns of one ordered type; nodes without an edge do not
    appear.  The number of rounds grows with the logarithm of a component's
    length, and a node with many edges is only met by joins and partial
    aggregates, never gathered in one task.
    """
    a, b = edges.columns
    now = stored(edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b").distinct(), "edges")
    mark = None
    while True:
        now = stored(_star(_star(now, large=True), large=False), "edges")
        found = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == mark:
            break
        mark = found
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
