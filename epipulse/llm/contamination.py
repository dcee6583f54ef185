"""Benchmark decontamination by greedy string tiling.

A document and a benchmark item are compared when they share a seed, a run of
SEED_WORDS words.  Tiling then marks the longest common runs of words that do
not overlap, longest first, until no run of SEED_WORDS unmarked words is left.
The share of the item's words that is covered finds passages whose parts were
put in another order, too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipulse.llm.frames import corpus_table, stored

SEED_WORDS = 5
COVERAGE = 0.5
# Benchmark text that is compared with the corpus in one pass; a larger benchmark takes several.
BLOCK_BYTES = 32 * 1024 * 1024
# Pairs of equal runs held in memory at a time.
PAIRS = 1 << 21
BASE = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str) -> list[str]:
    """Lower-cased words without the punctuation around them."""
    return [w for w in (x.strip(".,;:!?\"'()[]|") for x in text.lower().split()) if w]


def run_hashes(ids: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hashes of all runs of ``length`` word ids, modulo 2**64."""
    n = len(ids) - length + 1
    total = np.zeros(max(n, 0), dtype=np.uint64)
    for i in range(length if n > 0 else 0):
        total = total * BASE + ids[i:i + n].astype(np.uint64)
    return total


def open_runs(free: np.ndarray, length: int) -> np.ndarray:
    """Starts of the runs of ``length`` free words."""
    taken = np.concatenate([[0], np.cumsum(~free)])
    return np.flatnonzero(taken[length:] == taken[:len(taken) - length]) if len(free) >= length else np.empty(0, np.int64)


def matches(item: np.ndarray, doc: np.ndarray, free_item: np.ndarray, free_doc: np.ndarray, length: int) -> np.ndarray:
    """Common runs of at least ``length`` free words: rows of their length, start in ``item`` and start in ``doc``.

    Runs of equal hashes are compared word by word.  A run starts where the words
    before it differ or are taken, so a refrain is not extended from each of its places.
    """
    at_item, at_doc = open_runs(free_item, length), open_runs(free_doc, length)
    found = [np.empty((0, 3), dtype=np.int64)]
    if not len(at_item) or not len(at_doc):
        return found[0]
    hashes = run_hashes(item, length)[at_item]
    order = np.argsort(hashes, kind="stable")
    hashes, at_item = hashes[order], at_item[order]
    wanted = run_hashes(doc, length)[at_doc]
    low, high = (np.searchsorted(hashes, wanted, side) for side in ("left", "right"))
    at_doc, low, many = at_doc[high > low], low[high > low], (high - low)[high > low]
    for some in np.array_split(np.arange(len(at_doc)), many.sum() // PAIRS + 1):
        d = np.repeat(at_doc[some], many[some])
        i = at_item[np.repeat(low[some] - np.cumsum(many[some]) + many[some], many[some]) + np.arange(len(d))]
        before = (i > 0) & (d > 0)
        before &= free_item[i - 1] & free_doc[d - 1] & (item[i - 1] == doc[d - 1])
        i, d = i[~before], d[~before]
        size, going = np.zeros(len(i), dtype=np.int64), np.arange(len(i))
        while len(going):
            x, y = i[going] + size[going], d[going] + size[going]
            inside = (x < len(item)) & (y < len(doc))
            going, x, y = going[inside], x[inside], y[inside]
            going = going[free_item[x] & free_doc[y] & (item[x] == doc[y])]
            size[going] += 1
        found.append(np.stack([size, i, d], axis=1)[size >= length])
    return np.concatenate(found)


def without(runs: np.ndarray, side: int, start: int, size: int, least: int) -> np.ndarray:
    """What is left of ``runs`` when ``size`` words from ``start`` on are taken on one side (1: item, 2: document)."""
    before, after = start - runs[:, side], runs[:, side] + runs[:, 0] - start - size
    whole = (before >= runs[:, 0]) | (after >= runs[:, 0])
    left, right = runs[~whole & (before >= least)], runs[~whole & (after >= least)]
    left[:, 0] = before[~whole & (before >= least)]
    rest = after[~whole & (after >= least)]
    right[:, 1:] += (right[:, 0] - rest)[:, None]
    right[:, 0] = rest
    return np.concatenate([runs[whole], left, right])


def tiles(item: np.ndarray, doc: np.ndarray, least: int = SEED_WORDS) -> int:
    """Words of ``item`` covered by greedy tiling with runs of ``doc``; -1 in ``doc`` matches nothing.

    The run length halves while no unmarked common run of that length exists.
    Runs that match are extended, and the longest are marked first.  What a longer
    tile leaves of a run, on either side, takes its turn by its new length.
    """
    free_item, free_doc = np.ones(len(item), dtype=bool), doc >= 0
    length = len(item)
    while length >= least:
        runs = matches(item, doc, free_item, free_doc, length)
        while len(runs):
            longest = runs[runs[:, 0] == runs[:, 0].max()]
            n, i, d = longest[np.lexsort((longest[:, 2], longest[:, 1]))[0]].tolist()
            free_item[i:i + n] = free_doc[d:d + n] = False
            runs = without(without(runs, 1, i, n, length), 2, d, n, length)
        length = length // 2 if length >= 2 * least else length - 1 if length == least else least
    return int((~free_item).sum())


class Seeds:
    """The seeds of a block of benchmark items, looked up for many documents."""

    def __init__(self, items: list[tuple[int, str]]):
        self.vocabulary: dict[str, int] = {}
        self.items = [
            (key, np.array([self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words_of(text)], dtype=np.int64))
            for key, text in items
        ]
        runs = [(h, i) for i, (_, ids) in enumerate(self.items)
                for h in set(run_hashes(ids + 1, min(SEED_WORDS, max(1, len(ids)))).tolist())]
        runs.sort()
        self.hashes = np.array([h for h, _ in runs], dtype=np.uint64)
        self.of = np.array([i for _, i in runs], dtype=np.int64)
        self.lengths = sorted({min(SEED_WORDS, len(ids)) for _, ids in self.items if len(ids)})

    def matches(self, text: str) -> Iterator[tuple[int, float]]:
        """Items that share a seed with ``text``, with the share of their words that it covers."""
        get = self.vocabulary.get
        words = words_of(text)
        ids = np.fromiter((get(w, -1) for w in words), dtype=np.int64, count=len(words))
        seen: set[int] = set()
        for length in self.lengths:
            hashes = run_hashes(ids + 1, length)
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            for h in np.unique(hashes[self.hashes[at] == hashes]):
                a, b = np.searchsorted(self.hashes, h, "left"), np.searchsorted(self.hashes, h, "right")
                seen.update(self.of[a:b].tolist())
        for i in sorted(seen):
            key, item = self.items[i]
            yield key, tiles(item, ids, min(SEED_WORDS, len(item))) / len(item)


def _compare(items: list[tuple[int, str]], coverage: float):
    """Text batches to the lists of items that each text contains, for one block of items."""

    def compare(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        seeds = Seeds(items)
        for texts in parts:
            yield pd.Series([
                [{"item_id": k, "coverage": c} for k, c in seeds.matches(t) if c >= coverage] if t else []
                for t in texts])

    return F.pandas_udf(compare, "array<struct<item_id: long, coverage: double>>")


def leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", coverage: float = COVERAGE) -> DataFrame:
    """Add to ``row`` (the document's columns as a struct) the ``leaks`` that it contains.

    ``leaks`` lists the benchmark items (``item_id``) of which at least
    ``coverage`` of the words are found in the document.  The benchmark is read
    in blocks of at most BLOCK_BYTES; each block is compared with every document
    and the result stored before the next is read, so what the driver and each
    task hold is bounded.  Null or empty texts and items
    match nothing.  Items shorter than a seed must occur as a whole.
    """
    rows = docs.select(
        F.struct(*docs.columns).alias("row"), F.array().cast("array<struct<item_id: long, coverage: double>>").alias("leaks"))

    def compared(rows: DataFrame, block: list[tuple[int, str]]) -> DataFrame:
        return rows.select("row", F.concat("leaks", _compare(block, coverage)(F.col(f"row.{text}"))).alias("leaks"))

    block, size = [], 0
    items = benchmark.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    for item in items.distinct().toLocalIterator():
        if not words_of(item["text"]):
            continue
        if block and size + len(item["text"]) > BLOCK_BYTES:
            rows, block, size = stored(compared(rows, block), "leaks"), [], 0
        block.append((item["item_id"], item["text"]))
        size += len(item["text"])
    return compared(rows, block) if block else rows


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document that contains a benchmark item, with the item and the share that is covered."""
    docs = corpus_table(spark, root, "documents").select("doc_id", "text")
    found = leaks(docs, corpus_table(spark, root, "benchmark"))
    return found.select("row.doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id", "leak.coverage")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with their own columns."""
    return leaks(docs, benchmark).where(F.size("leaks") == 0).select("row.*")
