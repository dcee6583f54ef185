"""Exact copies of documents, found by sorting their content.

Sampled splitters range-partition the normalised texts, each partition is
sorted (on disk when it does not fit), so that equal texts lie next to each
other, and neighbours are compared in full.  Of equal texts the row with the
smallest identifier stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipulse.llm.frames import SPACE, corpus_table, same, stored

# A text held by more than one in so many rows is spread over SLICES sort ranges.
HOT_SHARE = 1000
SLICES = 64
# The splitters are drawn from this many leading characters and a hash, so that the sample stays small.
PREFIX = 24


def normalised(text: str):
    """White-space runs as single spaces; a null text counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SPACE, " ")


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its group of equal texts and whether it stays.

    Returns ``doc_id`` (the key), ``keep_id`` (smallest non-null key of the
    group), ``group_size``, ``kept`` and ``text_sha256``.  Null texts count as
    empty ones and form one group with them.  Rows that repeat the smallest key
    of a group are all marked as kept, as nothing tells them apart; a group
    whose keys are all null has a null ``keep_id`` and keeps its rows.  An
    empty table gives an empty result.

    A text held by a large share of all rows would fill one sort range.  The
    hashes of such texts (at most ``HOT_SHARE`` by arithmetic) are counted
    first; their rows are sorted and compared in ``SLICES`` ranges, and the
    winners of these ranges are matched by the SHA-256 of their texts.
    """
    rows = docs.select(F.col(key).alias("doc_id"), normalised(text).alias("body"))
    rows = rows.withColumn("hash", F.xxhash64("body"))
    limit = docs.count() // HOT_SHARE
    hot = (
        rows.groupBy("hash").count().where(F.col("count") > F.lit(max(limit, 1)))
        .select(F.col("hash").alias("hot_hash"))
    )
    # More than one row in HOT_SHARE each: at most HOT_SHARE hashes.
    rows = rows.join(F.broadcast(hot), F.col("hash") == F.col("hot_hash"), "left").select(
        "doc_id", "body", "hash", F.left("body", F.lit(PREFIX)).alias("prefix"),
        F.when(F.col("hot_hash").isNotNull(), F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)))
        .otherwise(F.lit(-1)).alias("slice"),
    )
    # The window's keys start with the range keys, so it needs no other exchange:
    # it sorts each range and compares each text with its neighbour.
    equal = Window.partitionBy("prefix", "hash", "slice", "body")
    compared = (
        rows.repartitionByRange("prefix", "hash", "slice")
        .select(
            "doc_id", "slice", F.sha2("body", 256).alias("text_sha256"),
            F.min("doc_id").over(equal).alias("slice_keep"),
            F.count(F.lit(1)).over(equal).alias("slice_size"),
        )
    )
    compared = stored(compared, "copies")
    # Each hot text has at most SLICES winners; at most HOT_SHARE texts are hot.
    winners = (
        compared.where("slice >= 0").groupBy(F.col("text_sha256").alias("hot_sha256"))
        .agg(F.min("slice_keep").alias("hot_keep"), F.count(F.lit(1)).alias("hot_size"))
    )
    found = compared.join(
        F.broadcast(winners),
        (F.col("slice") >= 0) & (F.col("text_sha256") == F.col("hot_sha256")), "left",
    )
    keep = F.when(F.col("hot_size").isNotNull(), F.col("hot_keep")).otherwise(F.col("slice_keep"))
    return found.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("hot_size", "slice_size").alias("group_size"),
        same(F.col("doc_id"), keep).alias("kept"),
        "text_sha256",
    )


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are exact copies of another, up to white space, and which one stays."""
    return exact_copies(corpus_table(spark, root, "documents"))


DOCUMENT_COPIES_SQL = r"""
WITH bodies AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS body FROM documents
), sized AS (
    SELECT doc_id, body, min(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size
    FROM bodies WINDOW w AS (PARTITION BY body)
)
SELECT doc_id, keep_id, group_size, doc_id IS NOT DISTINCT FROM keep_id AS kept, sha256(body) AS text_sha256
FROM sized
"""
