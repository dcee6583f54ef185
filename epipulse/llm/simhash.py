"""Near copies of documents: SimHash fingerprints joined by fuzzy Golay-code keys.

A 64-bit fingerprint is cut into three segments.  When two fingerprints differ
in at most two bits, one segment is equal and, for a suitable choice, the next
one differs in at most one bit.  The perfect binary Golay code maps a segment to
the indices of all codewords within four bits; two segments one bit apart share
such an index.  So (equal segment, codeword index of the next) finds every pair.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from epipulse.llm.components import components
from epipulse.llm.frames import corpus_table, same, stored

SHINGLE = 3
DISTANCE = 2
SEED = 42
# Segments of a fingerprint: lowest bit and width.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Generator polynomial of the (23, 12) Golay code.
GENERATOR = 0b110001110101
# Fingerprints that share a key are compared in pairs up to this many; more are linked by their neighbours.
PAIRED = 16


def fingerprint(text: str, width: int = SHINGLE) -> int:
    """Majority bits of the XXH64 of all word shingles, lower-cased in A-Z; 0 without words."""
    words = text.encode().lower().split()  # bytes: only ASCII letters and white space count
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) >= width else [b" ".join(words)]
    n = max(1, len(words) - width + 1)
    hashes = np.fromiter(map(xxh64_intdigest, shingles, itertools.repeat(SEED)), dtype="<u8", count=n)
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(n, 64)
    full = n - n % 255
    ones = bits[full:].sum(axis=0, dtype=np.int64)
    if full:  # byte-wide sums of 255 rows cannot overflow
        ones += bits[:full].reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


@F.pandas_udf(T.LongType())
def fingerprints(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """:func:`fingerprint` of each text as a signed integer; a null text counts as empty."""
    for texts in parts:
        yield pd.Series([fingerprint(x or "") for x in texts], dtype="int64")


def _golay() -> tuple[np.ndarray, np.ndarray]:
    """Syndrome of each 23-bit value, and for each syndrome the error patterns of up to four bits."""
    value = np.arange(1 << 23, dtype=np.int32)
    for bit in range(22, 10, -1):
        value ^= np.where(value >> bit & 1, GENERATOR << (bit - 11), 0).astype(np.int32)
    patterns = [sum(1 << i for i in bits) for n in range(5) for bits in itertools.combinations(range(23), n)]
    by_syndrome: list[list[int]] = [[] for _ in range(1 << 11)]
    for p in patterns:
        by_syndrome[value[p]].append(p)
    width = max(map(len, by_syndrome))
    table = np.array([x + [x[0]] * (width - len(x)) for x in by_syndrome], dtype=np.int32)
    return value.astype(np.int16), table


def golay_keys(prints: np.ndarray) -> np.ndarray:
    """Search keys of each signed fingerprint, one row each; repeats fill short rows."""
    syndromes, patterns = _golay_tables()
    values = prints.astype(np.int64).view(np.uint64)
    parts = [((values >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    keys = []
    for i in range(3):
        equal, near = parts[i], parts[(i + 1) % 3]
        codewords = near[:, None] ^ patterns[syndromes[near]]
        keys.append(i << 40 | equal[:, None] << 12 | codewords >> 11)
    return np.concatenate(keys, axis=1)


_TABLES: list = []


def _golay_tables():
    """The code's tables, made once per Python process."""
    if not _TABLES:
        _TABLES.extend(_golay())
    return _TABLES


@F.pandas_udf(T.ArrayType(T.LongType()))
def _keys(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for prints in parts:
        yield pd.Series(list(golay_keys(prints.to_numpy())))


def links(prints: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) that connect all distinct fingerprints ``print`` within two bits.

    A key shared by few fingerprints is joined pair by pair.  Fingerprints that
    share a key with many others are linked through the values one bit around
    them instead: two fingerprints within two bits have such a value in common,
    and all that surround one value are within two bits of each other, so each
    is linked to the smallest of them.  That grows in proportion to the rows.
    """
    keyed = stored(prints.select("print", F.explode(F.array_distinct(_keys("print"))).alias("key")), "keys")
    shared = keyed.groupBy(F.col("key").alias("shared")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    keyed = stored(keyed.join(shared, F.col("key") == F.col("shared")).select("print", "key", "n"), "shared-keys")
    few = keyed.where(F.col("n") <= PAIRED)
    pairs = (
        few.select("key", F.col("print").alias("a"))
        .join(few.select(F.col("key").alias("key_b"), F.col("print").alias("b")),
              (F.col("key") == F.col("key_b")) & (F.col("a") < F.col("b")))
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= DISTANCE).select("a", "b")
    )
    around = F.array(F.lit(0), *[F.lit(v) for v in np.left_shift(1, np.arange(64, dtype=np.int64)).tolist()])
    balls = (
        keyed.where(F.col("n") > PAIRED).select("print").distinct()
        .select("print", F.explode(around).alias("bit"))
        .select("print", F.col("print").bitwiseXOR(F.col("bit")).alias("centre"))
    )
    least = balls.groupBy("centre").agg(F.min("print").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    stars = balls.join(least.select(F.col("centre").alias("ball"), "b"), F.col("centre") == F.col("ball"))
    return pairs.union(stars.select(F.col("print").alias("a"), "b").where("a != b"))


def near_copies(rows: DataFrame) -> DataFrame:
    """Add ``component_id`` to rows (``id``, ``print``, ...): the smallest id reachable over links.

    Equal fingerprints are linked, as are those within two bits.  Null ids take
    part but never name a component, unless all its ids are null.  An empty
    table gives an empty result.
    """
    prints = stored(rows.groupBy("print").agg(F.min("id").alias("least_id")), "prints")
    joined = components(links(prints.select("print")))
    member = prints.join(joined, F.col("print") == F.col("node"), "left").select(
        "print", "least_id", F.coalesce("component", "print").alias("component"))
    named = member.groupBy(F.col("component").alias("named")).agg(F.min("least_id").alias("component_id"))
    member = member.join(named, F.col("component") == F.col("named")).select(
        F.col("print").alias("print_of"), "component_id", "component")
    return rows.join(member, F.col("print") == F.col("print_of")).drop("print_of")


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of each document and the group of near copies that it belongs to."""
    docs = corpus_table(spark, root, "documents")
    rows = stored(docs.select(F.col("doc_id").alias("id"), fingerprints("text").alias("print")), "fingerprints")
    return near_copies(rows).select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def without_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with one row left of each group of near copies, with their own columns.

    The row with the smallest key stays; among rows that repeat it, the one with
    the smallest text hash, and any one of rows that are equal in both.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = stored(docs.select(
        F.col(key).alias("id"), F.xxhash64(body).alias("hash"), fingerprints(text).alias("print")), "fingerprints")
    stays = near_copies(rows).groupBy("component").agg(
        F.min(F.struct(F.col("id").isNull(), "id", "hash")).alias("first")).select("first.id", "first.hash")
    packed = docs.select(F.struct(*docs.columns).alias("row"), F.col(key).alias("row_id"), F.xxhash64(body).alias("row_hash"))
    return (
        packed.join(stays, same(F.col("row_id"), F.col("id")) & (F.col("row_hash") == F.col("hash")), "left_semi")
        .groupBy("row_id", "row_hash").agg(F.first("row").alias("row")).select("row.*")
    )
