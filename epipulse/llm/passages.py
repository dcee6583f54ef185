"""Passages that repeat across documents, found by MinHash over paragraphs.

Two kinds of paragraph are compared.  Lines of the text are compared as wholes
by :mod:`epipulse.llm.paragraphs`, which joins those with an equal MinHash band
and keeps the pairs whose word shingles are similar enough, edits included.

A passage may also stand anywhere inside a line or run over several.  For it, a
paragraph is any run of PARAGRAPH words.  Its MinHash is the smallest hash of
its word shingles, which also marks a place in the text; a passage of at least
PARAGRAPH words has the same places wherever it stands, whatever surrounds it.
Each place gives three bands of BAND words: from it onwards, around it and up to
it.  At least one of them lies within the repeated passage, so equal bands find
every such passage, and none that is shorter than a band.  These bands are equal
word for word, that is, their Jaccard similarity is 1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipulse.llm.components import components
from epipulse.llm.frames import corpus_table, stored
from epipulse.llm.paragraphs import PARAGRAPH, SHINGLE, hashed, run_hashes, signature, similar_paragraphs

# Words of a band, and where the bands of a place start.  A passage of 50 words with a place in it has at least 35
# words from the place on, or 15 before it and 20 from it on, or 30 before the end of the place's shingle.
BAND = 35
BAND_STARTS = (0, -15, SHINGLE - BAND)


def sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every window of ``width`` values, by doubling."""
    done = 1
    while 2 * done <= width:
        values, done = pick(values[:-done], values[done:]), 2 * done
    return pick(values[:len(values) - (width - done)], values[width - done:]) if done < width else values


def places(shingles: np.ndarray) -> np.ndarray:
    """Positions that hold the smallest shingle hash of at least one paragraph."""
    width = PARAGRAPH - SHINGLE + 1
    least = sliding(shingles, width, np.minimum)
    padded = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    return np.flatnonzero(sliding(padded, width, np.maximum) == shingles)


def bands(hashes: np.ndarray, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bands at the places of a text's paragraphs: their hash, first word and the word after the last.

    Places with the same band that touch or overlap give one row, so that words
    said again and again give few.
    """
    at = places(shingles)
    starts = np.unique(np.concatenate([at + shift for shift in BAND_STARTS]))
    starts = starts[(starts >= 0) & (starts + BAND <= len(hashes))]
    found = run_hashes(hashes, BAND)[starts].view(np.int64)
    order = np.lexsort((starts, found))
    found, starts = found[order], starts[order]
    apart = (found[1:] != found[:-1]) | (starts[1:] > starts[:-1] + BAND)
    opens, closes = np.append(True, apart), np.append(apart, True)
    return found[opens], starts[opens], starts[closes] + BAND


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts to rows of two kinds: paragraphs with their MinHash ``bands``, and bands of passages without."""
    for batch in batches:
        doc, ids, starts, ends, signatures = [], [], [], [], []
        for i, text in enumerate(batch.column("text").to_pylist()):
            hashes, lines = hashed(text)
            if len(hashes) < PARAGRAPH:
                continue
            shingles = run_hashes(hashes, SHINGLE)
            for key, start, end in lines:
                signatures.append(signature(np.unique(shingles[start:end - SHINGLE + 1].astype(np.uint32))))
                doc.append([i]), ids.append([key]), starts.append([start]), ends.append([end])
            found, first, last = bands(hashes, shingles)
            signatures += [()] * len(found)
            doc.append(np.full(len(found), i)), ids.append(found), starts.append(first), ends.append(last)
        if not doc:
            continue
        sizes = np.fromiter(map(len, signatures), dtype=np.int32, count=len(signatures))
        values = np.concatenate([s for s in signatures if len(s)] or [np.empty(0, np.uint64)]).view(np.int64)
        lists = pa.ListArray.from_arrays(pa.array(np.append(np.int32(0), np.cumsum(sizes, dtype=np.int32))), pa.array(values))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(np.concatenate(doc).astype(np.int64))), pa.array(np.concatenate(ids).astype(np.int64)),
             *(pa.array(np.concatenate(x).astype(np.int32)) for x in (starts, ends)), lists],
            ["doc_id", "id", "start", "end", "bands"])


def text_bands(docs: DataFrame) -> DataFrame:
    """Paragraphs and bands of passages of all texts (``doc_id``, ``text``), stored; see :func:`_bands`."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").mapInArrow(_bands, f"doc_id {kind}, id long, start int, end int, bands array<long>")
    return stored(rows, "bands")


def repeated(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every occurrence of a passage that more than one document holds, with small edits or none.

    Returns ``doc_id``, ``start`` and ``end`` (words between white space, the
    end excluded), ``passage_id`` and ``kept``.  Each band or group of similar
    paragraphs is kept in the document with the smallest key that holds it.  Only
    those of a document that are kept in the same one form a span where they
    touch or overlap; spans that share one, directly or over others, are one
    passage.  So one document keeps all of a passage, and removing the spans that
    are not kept takes no text from the whole collection.  Spans of two passages
    may overlap where one goes over into the other.  Texts of fewer than
    PARAGRAPH words, null texts and rows without a key have none.
    """
    docs = docs.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    found = text_bands(docs)
    rows = found.where(F.size("bands") == 0).select("doc_id", F.col("id").alias("band"), "start", "end").unionByName(
        similar_paragraphs(found.where(F.size("bands") > 0), docs.select("text")))
    shared = (
        rows.groupBy(F.col("band").alias("shared")).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .where("first < last").select("shared", "first")
    )
    inside = Window.partitionBy("doc_id", "first").orderBy("start", "end")  # at most as many rows as the document has places
    before = F.max("end").over(inside.rowsBetween(Window.unboundedPreceding, -1))
    rows = stored(
        rows.join(shared, F.col("band") == F.col("shared")).select("doc_id", "first", "band", "start", "end").distinct()
        .withColumn("opens", F.coalesce(F.col("start") > before, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("opens").over(inside))
        .withColumn("least", F.min("band").over(Window.partitionBy("doc_id", "first", "span"))),
        "repeated-bands")
    joined = components(rows.select("band", "least"))
    return (
        rows.join(joined, F.col("band") == F.col("node"), "left")
        .groupBy("doc_id", "first", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"),
             F.min(F.coalesce("component", "band")).alias("passage_id"))
        .select("doc_id", "start", "end", "passage_id", (F.col("doc_id") == F.col("first")).alias("kept"))
    )


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """The passages of the corpus that repeat across documents, and which occurrence to keep."""
    return repeated(corpus_table(spark, root, "documents"))
