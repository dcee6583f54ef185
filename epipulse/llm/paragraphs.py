"""Similar paragraphs: MinHash bands, joined, then compared by their exact Jaccard similarity.

A paragraph is a line of at least PARAGRAPH words.  BANDS bands of ROWS MinHash
values each let 99.5 % of the pairs with a similarity of 0.8 meet, and more of
the closer ones.  Equal paragraphs are banded once, whatever their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from epipulse.llm.components import components
from epipulse.llm.frames import broadcast_if_small, group_starts, stored, whole_groups

PARAGRAPH = 50
SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 10, 4
BASE = 0x9E3779B97F4A7C15
# Odd factors; multiplying by each gives another order of the shingle hashes.
FACTORS = np.random.default_rng(1).integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
# Shingles of a paragraph that are multiplied at a time.
CHUNK = 4096
# Paragraphs of a band that are compared in one piece, what one comparison takes, and cells held in memory at a time.
BLOCK = 256
PLACE = ["band", "low", "high"]
CELLS = 1 << 22
# Spark's xxhash64 starts from this seed, so that a line has the same id in Python and in SQL functions.
SPARK_SEED = 42


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the high bits of each value over all of it."""
    values = (values ^ values >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ values >> np.uint64(32)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` word hashes: polynomials modulo 2**64, then mixed."""
    n = len(words) - length + 1
    power = np.uint64(pow(BASE, length, 1 << 64))
    if length > 8:  # from the hashes of all prefixes
        scale = np.cumprod(np.full(len(words) + 1, pow(BASE, -1, 1 << 64), dtype=np.uint64))
        prefix = np.concatenate([[np.uint64(0)], np.cumsum(words * scale[:-1])])
        total = (prefix[length:] - prefix[:-length]) * np.cumprod(np.full(n, BASE, dtype=np.uint64)) * power
    else:
        total = np.zeros(n, dtype=np.uint64)
        for i in range(length):
            total = total * np.uint64(BASE) + words[i:i + n]
    return mixed(total)


def signature(shingles: np.ndarray) -> np.ndarray:
    """One hash per band, each over ROWS MinHash values of the shingles."""
    shingles = shingles.astype(np.uint32)
    least = np.full(len(FACTORS), np.iinfo(np.uint32).max, dtype=np.uint32)
    for at in range(0, len(shingles), CHUNK):
        least = np.minimum(least, np.multiply.outer(FACTORS, shingles[at:at + CHUNK]).min(axis=1))
    total = np.arange(BANDS, dtype=np.uint64)
    for column in least.astype(np.uint64).reshape(BANDS, ROWS).T:
        total = mixed(total * np.uint64(BASE) + column)
    return total


def shingle_set(words: list[bytes]) -> np.ndarray:
    """The different shingles of a paragraph, as 32-bit hashes."""
    hashes = np.fromiter(map(xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    return np.unique(run_hashes(hashes, SHINGLE).astype(np.uint32))


def words_of(line: str) -> list[bytes]:
    """Lower-cased words of a line, between white space."""
    return line.lower().encode("utf-8", "replace").split()


def hashed(text: str) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """Hashes of the text's words, and id, first word and end of each line that is a paragraph."""
    words, lines = [], []
    for line in text.split("\n"):
        found = words_of(line)
        if len(found) >= PARAGRAPH:
            key = int(np.uint64(xxh64_intdigest(line.encode("utf-8", "replace"), SPARK_SEED)).view(np.int64))
            lines.append((key, len(words), len(words) + len(found)))
        words += found
    return np.fromiter(map(xxh64_intdigest, words), dtype=np.uint64, count=len(words)), lines


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _shingled(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for lines in parts:
        yield pd.Series([shingle_set(words_of(line)).view(np.int32) for line in lines])


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Number of shingles that each two of the sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, value, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, value = owner[times[value] > 1], value[times[value] > 1]
    value = np.unique(value, return_inverse=True)[1]
    total = np.zeros((len(sets), len(sets)))
    different = int(value.max(initial=-1)) + 1
    width = max(1, min(different, CELLS // len(sets)))
    for at in range(0, different, width):  # shingles by sets, some shingles at a time
        some = (value >= at) & (value < at + width)
        holds = np.zeros((len(sets), width), dtype=np.float32)
        holds[owner[some], value[some] - at] = 1
        total += holds @ holds.T
    return total


def joined_parts(rows: pd.DataFrame) -> pd.DataFrame:
    """Parts that similar paragraphs join: ``a`` and the smallest part ``b`` that it reaches in its band."""
    starts = group_starts(rows, PLACE)
    found = []
    for at, end in zip(starts, starts[1:]):
        part = rows["part"].to_numpy()[at:end]
        if (part == part[0]).all():
            continue
        sets = rows["shingles"].iloc[at:end].tolist()
        both, size = common_shingles(sets), np.array([len(x) for x in sets])
        near = both >= SIMILARITY * (size[:, None] + size[None, :] - both)
        near |= part[:, None] == part[None, :]
        root = part
        while True:
            lower = np.where(near, root[None, :], np.iinfo(np.int64).max).min(axis=1)
            if (lower == root).all():
                break
            root = lower
        found += set(zip(part[part != root].tolist(), root[part != root].tolist()))
    return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) of paragraph ids whose shingles have a Jaccard similarity of at least SIMILARITY."""
    both = pairs.distinct().join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b")
    common = F.size(F.array_intersect("left", "right"))
    return stored(
        both.where(common >= SIMILARITY * (F.size("left") + F.size("right") - common)).select("a", "b"), "similar-pairs")


def similar_groups(found: DataFrame, texts: DataFrame) -> DataFrame:
    """Groups of similar paragraphs: ``node`` (a paragraph's id) and ``component``, for those similar to another.

    Each band first compares its paragraphs with one of them, another one in
    each band.  That joins nearly all of a large group at a cost that grows with
    its size alone.  Then the bands whose paragraphs are still in different
    groups compare them all, block by block and within the task, so that no link
    between groups is lost and no pair becomes a row.  ``texts`` has the one column that ``found`` was made from;
    only lines that share a band go to Python again, to have their shingles stored.
    """
    banded = found.select("id", F.explode("bands").alias("band"))
    turned = F.col("id").bitwiseXOR(F.col("band"))  # another order of the ids in each band
    hubs = stored(
        banded.groupBy(F.col("band").alias("shared")).agg(F.min(turned).alias("low"), F.max(turned).alias("high"))
        .where("low < high").select("shared", F.col("low").bitwiseXOR(F.col("shared")).alias("hub")),
        "paragraph-hubs")
    met = stored(
        banded.join(broadcast_if_small(hubs), F.col("band") == F.col("shared")).select("band", "id", "hub").distinct(),
        "meeting-paragraphs")
    meeting = broadcast_if_small(stored(met.select(F.col("id").alias("meets")).distinct(), "meeting-ids"))
    lines = texts.select(F.explode(F.split(texts.columns[0], "\n")).alias("line")).where(F.length("line") >= 2 * PARAGRAPH - 1)
    sets = stored(
        lines.select(F.xxhash64("line").alias("id"), "line")
        .join(meeting, F.col("id") == F.col("meets")).groupBy("id").agg(F.first("line").alias("line"))
        .select("id", _shingled("line").alias("shingles")),
        "paragraph-shingles")
    groups = components(_verified(
        met.where("id != hub").select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")), sets))
    placed = met.join(groups, F.col("id") == F.col("node"), "left").select(
        "band", "id", F.coalesce("component", "id").alias("part"))
    split = placed.groupBy(F.col("band").alias("split")).agg(
        F.min("part").alias("first"), F.max("part").alias("last"), F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks")).where("first < last")
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    apart = placed.join(split, F.col("band") == F.col("split")).select(
        "band", "part", F.col("id").alias("member"), block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    apart = apart.select("band", "part", "member", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    rest = apart.join(sets, F.col("member") == F.col("id")).select(*PLACE, "part", "shingles")
    more = stored(
        rest.repartition(*PLACE).sortWithinPartitions(*PLACE).mapInPandas(whole_groups(PLACE, joined_parts), "a long, b long"),
        "joined-parts")
    return groups if more.isEmpty() else components(groups.toDF("a", "b").union(more))


def similar_paragraphs(found: DataFrame, texts: DataFrame) -> DataFrame:
    """Paragraphs that are similar to another: ``doc_id``, ``band`` (their group), ``start`` and ``end``.

    ``found`` is a stored table of all paragraphs (``doc_id``, ``id``, ``start``,
    ``end`` and their MinHash ``bands``); ``texts`` has the one column that they were found in.
    """
    groups = broadcast_if_small(stored(similar_groups(found, texts), "paragraph-groups"))
    return found.join(groups, F.col("id") == F.col("node")).select("doc_id", F.col("component").alias("band"), "start", "end")
