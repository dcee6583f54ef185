"""Mixing sources to target weights by systematic sampling.

Each document of a source is expected to be taken the same number of times:
the source's target over its size.  These expected copies are summed up along
the source, one random offset is added, and a document is emitted once for
every whole number that the sum crosses at it.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipulse.llm.frames import SPACE, broadcast_if_small, corpus_table, numbered, same, stored

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
SEED = 17


def word_count(text: str):
    """Number of words between white space; a null text has none."""
    trimmed = F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(" \t\n\v\f\r"))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, SPACE))).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Target of each source, from one row per source with its ``source_size``.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    the total size by weight.  No target exceeds ``most`` times its source's
    size; what is cut off goes to the others by weight.  Filling sources in the
    order in which they reach their limits, the common level per weight rises
    while a source is cut and falls afterwards, so its maximum is the solution.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), F.pmod(turn, F.lit(len(weights))) + 1)
    limit = F.col("source_size") * F.lit(most)
    everything = Window.partitionBy()
    full = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source"))
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    weights_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (
        sizes.withColumn("weight", weight).withColumn("limit", limit)
        .withColumn("level", left / weights_left)
        .withColumn("level", F.max("level").over(everything))
        .select(
            "source", "source_size",
            F.least(F.col("limit").cast("double"), F.col("weight") * F.col("level")).alias("target"),
        )
    )


def mix(docs: DataFrame, size, source: str = "source", tie: str = "doc_id", weights=WEIGHTS,
        most: int = MOST_COPIES, seed: int = SEED) -> DataFrame:
    """How often the mix takes each document.

    ``size`` is a column expression over ``docs``.  Returns ``row`` (the
    document's columns as a struct, so that no name clashes), ``size``,
    ``source_size``, ``target`` and ``copies``.  Null sources form one source;
    a source without words has target 0 and is not taken.  Documents are ranked
    by size within their source, which spreads the copies over all sizes and
    keeps the source's taken size next to its target; ``tie`` orders equal sizes.
    Only their sizes and keys are sorted, the documents themselves are stored once.  Reruns with the same ``seed`` agree.  An empty table gives an empty result.
    """
    rows = stored(docs.select(
        F.struct(*docs.columns).alias("row"), size.cast("long").alias("size"),
        F.col(source).alias("source"), F.col(tie).alias("tie"), F.monotonically_increasing_id().alias("at"),
    ), "sized-documents")
    ranked = numbered(rows.select("at", "size", "source", "tie"), "source", ["size", "tie"], "rank")
    sizes = ranked.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = broadcast_if_small(stored(source_targets(sizes, weights, most), "targets"))
    targets = targets.withColumnRenamed("source", "of_source")
    expected = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    offset = F.lit(random.Random(seed).random())
    crossed = F.floor((F.col("rank") + 1) * F.col("expected") + offset) - F.floor(
        F.col("rank") * F.col("expected") + offset)
    taken = (
        ranked.join(targets, same(F.col("source"), F.col("of_source")))
        .withColumn("expected", expected)
        .select(F.col("at").alias("of"), "source_size", "target", crossed.alias("copies"))
    )
    return rows.join(taken, F.col("at") == F.col("of")).select("row", "size", "source_size", "target", "copies")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    docs = corpus_table(spark, root, "documents").select("doc_id", "source", word_count("text").alias("words"))
    return mix(docs, F.col("words")).select(
        "row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "row.source",
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents as the mix takes them: repeated or left out, with their own columns."""
    taken = mix(docs, word_count("text")).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("row.*")
