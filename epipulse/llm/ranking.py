"""Ranked lexical search turned round: the searches are indexed and the documents stream past them.

The index lists for each term the search items that hold it.  It is broadcast,
and every task keeps the best documents of each item in a heap of bounded size
while it reads its documents once.  The heaps of all tasks are merged at the end.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from heapq import heappush, heapreplace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipulse.llm.frames import corpus_table, stored

BEST = 10
# Text of the items that are searched for in one pass; more items take several passes.
BLOCK_BYTES = 32 * 1024 * 1024
# Documents that are scored together.
CHUNK = 256
# ASCII capitals to small letters, other ASCII but letters and digits to spaces.
TERMS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def terms_of(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and any other characters beyond ASCII."""
    return text.translate(TERMS).split()


class Index:
    """The items of one block by term: ``starts`` bounds each term's part of ``items`` and ``times``."""

    def __init__(self, texts: list[list[bytes]]):
        self.size = len(texts)
        self.place: dict[bytes, int] = {}
        entries = []
        for item, parts in enumerate(texts):
            for term, times in Counter(t for text in parts for t in terms_of(text)).items():
                entries.append((self.place.setdefault(term, len(self.place)), item, times))
        table = np.array(sorted(entries), dtype=np.int64).reshape(-1, 3)
        self.items, self.times = table[:, 1], table[:, 2]
        self.starts = np.searchsorted(table[:, 0], np.arange(len(self.place) + 1))

    def counted(self, text: bytes) -> tuple[int, list[int], list[int]]:
        """Number of the text's terms, then places and occurrences of those that an item holds."""
        found = Counter(terms_of(text))
        known = found.keys() & self.place.keys()
        return found.total(), [self.place[t] for t in known], [found[t] for t in known]


def _statistics(index):
    """Batches of texts to counts by term; the last two are the documents with a term and all their terms."""

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = index.value
        totals = np.zeros(len(own.place) + 2, dtype=np.int64)
        for rows in parts:
            for text in rows["text"]:
                size, places, _ = own.counted(text)
                totals[places] += 1
                totals[-2:] += size > 0, size
        yield pd.DataFrame({"term": np.arange(len(totals)), "n": totals})

    return run


def scores(index: Index, weights: np.ndarray, lengths: np.ndarray, found: list[tuple[int, list[int], list[int]]]) -> np.ndarray:
    """Score of each document (row) for each item (column); ``lengths`` has each document's length factor."""
    doc = np.repeat(np.arange(len(found)), [len(places) for _, places, _ in found])
    term = np.array([p for _, places, _ in found for p in places], dtype=np.int64)
    times = np.array([n for _, _, many in found for n in many], dtype=np.int64)
    worth = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * lengths[doc]))
    spans = index.starts[term + 1] - index.starts[term]
    entry = np.arange(spans.sum()) + np.repeat(index.starts[term] - np.cumsum(spans) + spans, spans)
    cell = np.repeat(doc * index.size, spans) + index.items[entry]
    worth = np.repeat(worth, spans) * index.times[entry]
    # Sums of doubles are exact below 2**53, so the upper and the lower bits are added up apart.
    high, low = (np.bincount(cell, part, len(found) * index.size).astype(np.int64) for part in (worth >> 24, worth & 0xFFFFFF))
    return ((high << 24) + low).reshape(len(found), index.size)


def _best(index, weights: np.ndarray, documents: int, terms: int, most: int):
    """Batches of documents to the task's best ones of each item."""

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = index.value
        heaps: list[list[tuple[int, int]]] = [[] for _ in range(own.size)]
        least = np.ones(own.size, dtype=np.int64)
        for rows in parts:
            for at in range(0, len(rows), CHUNK):
                keys = rows["key"].iloc[at:at + CHUNK].tolist()
                found = [own.counted(text) for text in rows["text"].iloc[at:at + CHUNK]]
                lengths = np.array([25 + 75 * n * documents // max(terms, 1) for n, _, _ in found], dtype=np.int64)
                table = scores(own, weights, lengths, found)
                for d, i in zip(*(x.tolist() for x in np.nonzero(table >= least))):
                    entry = (int(table[d, i]), -keys[d])  # of equal scores the smaller key is better
                    if len(heaps[i]) < most:
                        heappush(heaps[i], entry)
                    elif entry > heaps[i][0]:
                        heapreplace(heaps[i], entry)
                    if len(heaps[i]) == most:
                        least[i] = heaps[i][0][0]
        yield pd.DataFrame(
            [(i, -key, score) for i, heap in enumerate(heaps) for score, key in heap], columns=["item", "doc_id", "score"])

    return run


def search(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
           item_text: str = "text", most: int = BEST) -> DataFrame:
    """The ``most`` documents with the highest score above 0 for each item: ``item``, ``rank``, ``doc_id``, ``score``.

    A document scores for each term of the item, repeats included, more for rare
    terms, for frequent ones in the document and in short documents.  Equal
    scores are ranked by key.  Null texts have no terms.  Documents without a key
    count in the statistics but are not ranked; rows that repeat a key are ranked
    each.  Rows that share an item key form one item of all their different
    texts.  Without documents or items the result is empty.

    What a task holds of the items is bounded by BLOCK_BYTES of their text: the
    items are dealt to as many blocks as that takes, and each block's result is
    stored before the next is read.
    """
    spark = docs.sparkSession
    body = F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text")
    rows = docs.select(F.col(key).cast("long").alias("key"), body)
    wanted = items.select(F.col(item).alias("item"), F.col(item_text).cast("binary").alias("body")).where("body IS NOT NULL").distinct()
    size = wanted.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    result = spark.createDataFrame([], wanted.select(F.col("item")).schema.add("doc_id", "long").add("score", "long"))
    for block in range(blocks):
        mine = wanted.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).groupBy("item").agg(F.collect_list("body").alias("texts"))
        mine = sorted(((r["item"], sorted(map(bytes, r["texts"]))) for r in mine.collect()), key=repr)
        if not mine:
            continue
        index = Index([texts for _, texts in mine])
        shared = spark.sparkContext.broadcast(index)
        sums = rows.mapInPandas(_statistics(shared), "term int, n long").groupBy("term").agg(F.sum("n").alias("n"))
        counts = dict(map(tuple, sums.collect()))  # one number per term of the block
        known = len(index.place)
        documents, terms = counts.get(known, 0), counts.get(known + 1, 0)
        weights = np.array(
            [math.floor(1000 * math.log((2 * documents + 2) / (2 * counts.get(t, 0) + 1))) for t in range(known)], dtype=np.int64)
        names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(mine)], wanted.select(
            F.lit(0).alias("at"), "item").schema)
        found = rows.where("key IS NOT NULL").mapInPandas(
            _best(shared, weights, documents, terms, most), "item int, doc_id long, score long")
        found = stored(found.withColumnRenamed("item", "place"), "best-documents").join(names, F.col("place") == F.col("at"))
        result = result.union(found.select("item", "doc_id", "score"))
        shared.unpersist()
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return result.withColumn("rank", place).where(F.col("rank") <= most).select(F.col("item").alias(item), "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The documents that are most like each benchmark item."""
    return search(corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark"))


BENCHMARK_SEARCH_SQL = r"""
WITH found AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
), wanted AS (
    SELECT item_id, unnest(regexp_extract_all(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
), counted AS (
    SELECT doc_id, term, count(*) AS tf FROM found GROUP BY doc_id, term
), sized AS (
    SELECT *, (sum(tf) OVER (PARTITION BY doc_id))::BIGINT AS n FROM counted
), corpus AS (
    SELECT count(DISTINCT doc_id) AS docs, count(*) AS terms FROM found
), weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counted, corpus GROUP BY term
), scored AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * docs) // terms))))::BIGINT AS score
    FROM wanted JOIN sized USING (term) JOIN weights USING (term), corpus GROUP BY item_id, doc_id
)
SELECT item_id, (row_number() OVER w)::INTEGER AS rank, doc_id, score FROM scored WHERE score > 0
WINDOW w AS (PARTITION BY item_id ORDER BY score DESC, doc_id) QUALIFY rank <= 10
"""
