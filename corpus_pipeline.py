"""Corpus preparation from end to end: five stages, each stored before the next one reads it.

Run as a script with the folder of the input tables:

    spark-submit corpus_pipeline.py /data/tables
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipulse.llm import contamination, language, mixing, sharding, simhash
from epipulse.llm.frames import corpus_table, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without text in a language."""
    return language.in_known_language(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave one document of each group of near copies."""
    return simhash.without_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return contamination.without_leaks(docs, corpus_table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their weights."""
    return mixing.mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Give each document a shard; all shards have nearly the same number of bytes."""
    return sharding.sharded(docs).select("row.*", F.col("shard").alias("shard_id"))


STAGES = [
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of the folder ``sf_dir``; the last stage's result is returned."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    from epipulse.session import build_session

    run(build_session(app_name="corpus-pipeline"), sys.argv[1]).groupBy("shard_id").count().show(100)
