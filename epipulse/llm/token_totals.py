"""Token totals of the corpus, kept up to date by signed changes.

A batch of changes is summed to one row per source, language and tokenizer:
inserted text adds its tokens, deleted text takes them away, and a revision does
both.  Each batch is stored under its name, so committing it again changes
nothing, and the totals are the sums over all batches.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epipulse.llm.frames import corpus_table
from epipulse.session import job_folder, path_exists

TOKENIZER = "byte_bpe_50k.tiktoken"
# How the byte-pair vocabularies split a text before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEYS = ["source", "lang", "tokenizer"]
# White space is encoded in pieces of at most this many characters; a run of a million would stop the tokenizer.
LONG_SPACE = re.compile(r"(\s{100000})")


def load_ranks(path: str) -> dict[bytes, int]:
    """Merge ranks of a ``.tiktoken`` vocabulary file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def number_of_tokens(encoding: tiktoken.Encoding, text: str | None) -> int:
    """Tokens of a text; a null text has none."""
    return sum(len(encoding.encode_ordinary(part)) for part in LONG_SPACE.split(text) if part) if text else 0


def token_count(ranks: dict[bytes, int], text: Column) -> Column:
    """Number of tokens of each text; a null text has none."""

    def count(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = tiktoken.Encoding("counted", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        for texts in parts:
            yield pd.Series([number_of_tokens(encoding, t) for t in texts], dtype="int64")

    return F.pandas_udf(count, "long")(text)


def commit(changes: DataFrame, store: str, batch: str, tokenizer: str) -> bool:
    """Add a batch of changes to the totals in the folder ``store``; False if it was committed before with this tokenizer.

    ``changes`` has two structs, ``before`` and ``after``, each with ``text``,
    ``source`` and ``lang``, and null where there was or is no document.
    ``tokenizer`` is the path of a vocabulary file; its name is the version that
    the totals are kept under; the same batch may be committed once with each.  A
    batch that broke off is written anew.  An empty batch changes no total.
    """
    version = os.path.basename(tokenizer).partition(".")[0]
    path = os.path.join(store, f"batch={batch}", f"tokenizer={version}")
    if path_exists(changes.sparkSession, os.path.join(path, "_SUCCESS")):
        return False
    signed = F.array(*[
        F.struct(F.col(side).isNotNull().alias("there"), F.lit(sign).cast("long").alias("sign"),
                 *[F.col(f"{side}.{c}").alias(c) for c in ("source", "lang", "text")])
        for side, sign in (("before", -1), ("after", 1))])
    rows = changes.select(F.explode(F.filter(signed, lambda x: x["there"])).alias("doc")).select("doc.*")
    (
        rows.select("source", "lang", "sign", token_count(load_ranks(tokenizer), F.col("text")).alias("tokens"))
        .groupBy("source", "lang").agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
        .write.mode("overwrite").parquet(path)
    )
    return True


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer over all committed batches."""
    schema = "source string, lang string, documents long, tokens long, batch string, tokenizer string"
    return (
        spark.read.schema(schema).parquet(store).groupBy(*KEYS)
        .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        .where("documents != 0 OR tokens != 0")
    )


def document_token_totals(spark: SparkSession, root: str, store: str | None = None, tokenizer: str | None = None) -> DataFrame:
    """Take all documents in as one batch of inserts and return the totals.

    Without a ``store`` a new one is started; ``tokenizer`` defaults to the
    byte-pair vocabulary in the folder that TOKENIZER_DIR names.
    """
    store = store or job_folder(spark, "token-totals")
    doc = F.struct("text", "source", "lang")
    changes = corpus_table(spark, root, "documents").select(F.lit(None).cast("struct<text: string, source: string, lang: string>").alias("before"), doc.alias("after"))
    commit(changes, store, "documents", tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return totals(spark, store)
