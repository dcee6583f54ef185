"""How text filters overlap: what each removes in every order of application.

Two of the filters count words.  Their numbers come from a sparse
document-term matrix: all words of the corpus get a code from one dictionary,
and the documents are stored as shards of compressed sparse rows.  The sum of a
row is the number of the document's words, its entries that of different ones.
"""

from __future__ import annotations

import hashlib
import itertools
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipulse.llm.frames import corpus_table, stored

LEAST_WORDS = 100
# Percentages: different words of all words (at least), capitals of all characters (at most).
LEAST_VARIETY, MOST_CAPITALS = 80, 10
CAPITALS, MARKS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
INNER_BYTES = bytes(range(0x80, 0xC0))  # all but the first byte of a character in UTF-8
FILTERS = "ABCDE"
ORDERS = ["".join(p) for p in itertools.permutations(FILTERS)]

ROW = "struct<key: long, part: string, digest: binary, flags: string>"
SHARD = f"shard long, rows array<{ROW}>, starts array<int>, columns array<int>, counts array<int>, words array<binary>"


def character_flags(text: bytes) -> str:
    """Letters of the failed filters that look at characters: C (capitals) and D (marks)."""
    capitals = len(text) - len(text.translate(None, CAPITALS))
    marked = len(text.translate(None, MARKS)) < len(text)
    shouting = 100 * capitals > MOST_CAPITALS * len(text.translate(None, INNER_BYTES))
    return "C" * shouting + "D" * marked


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch of texts as one shard whose columns are places in its own list of words."""
    first = TaskContext.get().partitionId() << 32
    for number, batch in enumerate(batches):
        texts = batch.column("text").to_pylist()
        place = defaultdict()
        place.default_factory = place.__len__
        columns, counts, starts = [], [], [0]
        for text in texts:
            found = Counter(text.split())  # bytes: only ASCII white space counts
            columns += map(place.__getitem__, found)
            counts += found.values()
            starts.append(len(columns))
        rows = pa.StructArray.from_arrays(
            [batch.column("key"), batch.column("part"), pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary()),
             pa.array(map(character_flags, texts), pa.string())], ["key", "part", "digest", "flags"])

        def one(values: pa.Array) -> pa.Array:
            return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)

        yield pa.RecordBatch.from_arrays(
            [pa.array([first + number], pa.int64()), one(rows), one(pa.array(starts, pa.int32())), one(pa.array(columns, pa.int32())),
             one(pa.array(counts, pa.int32())), one(pa.array(list(place), pa.binary()))],
            ["shard", "rows", "starts", "columns", "counts", "words"])


def term_matrix(docs: DataFrame) -> DataFrame:
    """The sparse document-term matrix of ``docs`` (``key``, ``part``, ``text`` as bytes), one row per shard.

    Row ``i`` of a shard belongs to ``rows[i]``; its entries are those from
    ``starts[i]`` up to ``starts[i + 1]`` of ``columns`` (codes of different
    words in the dictionary of the whole corpus) and ``counts``.  A shard has the
    documents of one Arrow batch.  A word reaches the dictionary once per shard,
    however many documents hold it.
    """
    shards = stored(docs.mapInArrow(_shards, SHARD), "term-shards")
    words = shards.select("shard", F.posexplode("words").alias("place", "word"))
    dictionary = stored(
        words.select("word").distinct().select(F.col("word").alias("entry"), F.monotonically_increasing_id().alias("code")),
        "dictionary")
    coded = words.join(dictionary, F.col("word") == F.col("entry")).groupBy(F.col("shard").alias("of")).agg(
        F.array_sort(F.collect_list(F.struct("place", "code")))["code"].alias("codes"))  # as many as the shard has words
    return shards.join(coded, F.col("shard") == F.col("of"), "left").select(
        "shard", "rows", "starts", F.transform("columns", lambda c: F.get("codes", c)).alias("columns"), "counts")


def _row_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shards to one row per document with its row sum and number of entries."""
    for batch in batches:
        for i in range(batch.num_rows):
            rows, starts, counts = (batch.column(c).slice(i, 1).flatten() for c in ("rows", "starts", "counts"))
            starts = starts.to_numpy()
            sums = np.concatenate([[0], np.cumsum(counts.to_numpy(), dtype=np.int64)])[starts]
            yield pa.RecordBatch.from_arrays(
                [*rows.flatten(), pa.array(np.diff(sums), pa.int64()), pa.array(np.diff(starts), pa.int64())],
                ["key", "part", "digest", "flags", "words", "different"])


def failed_filters(docs: DataFrame, key: str, part: str, text: str) -> DataFrame:
    """Per document ``key``, ``part``, ``digest`` (SHA-256 of the text) and ``fails``: the letters A to D that it fails."""
    body = F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text")
    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(part), F.lit("")).alias("part"), body)
    counted = term_matrix(rows).select("rows", "starts", "counts").mapInArrow(
        _row_counts, "key long, part string, digest binary, flags string, words long, different long")
    short = F.when(F.col("words") < LEAST_WORDS, "A").otherwise("")
    plain = F.when(100 * F.col("different") < LEAST_VARIETY * F.col("words"), "B").otherwise("")
    return counted.select("key", "part", "digest", F.concat(short, plain, "flags").alias("fails"))


def audit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", part: str = "lang", text: str = "text") -> DataFrame:
    """What each of five filters removes from each part of the documents, in all orders of application.

    A document fails A with few words, B with few different ones, C with many
    capitals, D with one of the marks, and E if the same text has a smaller key
    somewhere in the table.  Returns for each ``part``, ``filter_order`` and
    ``step`` the documents ``kept`` after it, those ``removed`` by it and those
    ``redundant`` to it (removed before), those that only this filter would
    remove (``unique_fails``), the good and toxic ones that it removes, and the
    filter's removals summed over all orders (``shapley``).

    Null texts count as empty, null parts as ''.  A null key is not smaller than
    another and has no smaller one.  ``labels`` has ``doc_id``, ``quality`` and
    ``toxic``; of repeated rows, any with a 1 counts.  Steps without documents
    have zeros; an empty table gives an empty result.
    """
    marked = labels.where("quality = 1 OR toxic = 1").groupBy(F.col("doc_id").alias("of")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rows = failed_filters(docs, key, part, text).join(marked, F.col("key") == F.col("of"), "left").select(
        "key", "part", "digest", "fails", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"))
    # A frequent text is summed up by key first, then to a row per kind; only these few meet to find its first key.
    kind = ["digest", "part", "fails", "good", "toxic"]
    texts = rows.groupBy("key", *kind).agg(F.count(F.lit(1)).alias("n")).groupBy(*kind).agg(
        F.sum("n").alias("n"), F.min("key").alias("first"), F.min_by("n", "key").alias("at_first"),
        F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), F.lit(0)).alias("without_key"))
    first = F.min("first").over(Window.partitionBy("digest"))
    originals = F.col("without_key") + F.when(F.col("first") == first, F.col("at_first")).otherwise(0)
    texts = texts.withColumn("originals", originals)
    split = F.explode(F.array(
        F.struct(F.col("fails"), F.col("originals").alias("n")),
        F.struct(F.concat("fails", F.lit("E")).alias("fails"), (F.col("n") - F.col("originals")).alias("n"))))
    masks = stored(
        texts.select("part", "good", "toxic", split.alias("s")).groupBy("part", "good", "toxic", "s.fails").agg(F.sum("s.n").alias("n")),
        "failed-filters")  # at most 128 rows per part
    steps = masks.select("*", F.explode(F.array(*map(F.lit, ORDERS))).alias("filter_order")).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    before = F.substring("filter_order", F.lit(1), F.col("step") - 1)
    failed, gone = F.contains("fails", letter), F.expr("translate(before, fails, '') != before")

    def number(condition: Column, rows: Column = F.col("n")) -> Column:
        return F.sum(F.when(condition, rows).otherwise(0)).cast("long")

    removed = failed & ~gone
    counted = steps.withColumn("before", before).groupBy("part", "filter_order", "step").agg(
        number(~failed & ~gone).alias("kept"), number(removed).alias("removed"), number(failed & gone).alias("redundant"),
        number(F.col("fails") == letter).alias("unique_fails"), number(removed, F.col("n") * F.col("good")).alias("good_lost"),
        number(removed, F.col("n") * F.col("toxic")).alias("toxic_lost"))
    return counted.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", letter)))


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """How five quality filters would act on the documents of each language, in every order."""
    return audit(corpus_table(spark, root, "documents"), corpus_table(spark, root, "labels"))


DOCUMENT_FILTER_AUDIT_SQL = r"""
WITH bodies AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        list_filter(regexp_split_to_array(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda w: w != '') AS words
    FROM documents
), failed AS (
    SELECT b.part, coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic, [
        len(words) < 100,
        100 * len(list_distinct(words)) < 80 * len(words),
        100 * len(regexp_replace(body, '[^A-Z]', '', 'g')) > 10 * len(body),
        regexp_matches(body, '[#$%&*|]'),
        b.doc_id > min(b.doc_id) OVER (PARTITION BY body)] AS fails
    FROM bodies b LEFT JOIN labels l USING (doc_id)
), masks AS (
    SELECT part, good, toxic, fails, count(*) AS n FROM failed GROUP BY ALL
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS f
), orders AS (
    SELECT a.f || b.f || c.f || d.f || e.f AS filter_order FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.f, b.f, c.f, d.f, e.f])) = 5
), steps AS (
    SELECT part, filter_order, step, good, toxic, n, filter_order[step] AS letter,
        fails[ascii(filter_order[step]) - 64] AS failed,
        len(list_filter(range(1, step), lambda i: fails[ascii(filter_order[i]) - 64])) > 0 AS gone,
        len(list_filter(fails, lambda x: x)) = 1 AS sole
    FROM masks, orders, (SELECT unnest([1, 2, 3, 4, 5])::INTEGER AS step)
), counted AS (
    SELECT part, filter_order, step, any_value(letter) AS letter,
        coalesce(sum(n) FILTER (NOT failed AND NOT gone), 0)::BIGINT AS kept,
        coalesce(sum(n) FILTER (failed AND NOT gone), 0)::BIGINT AS removed,
        coalesce(sum(n) FILTER (failed AND gone), 0)::BIGINT AS redundant,
        coalesce(sum(n) FILTER (failed AND sole), 0)::BIGINT AS unique_fails,
        coalesce(sum(n) FILTER (failed AND NOT gone AND good), 0)::BIGINT AS good_lost,
        coalesce(sum(n) FILTER (failed AND NOT gone AND toxic), 0)::BIGINT AS toxic_lost
    FROM steps GROUP BY part, filter_order, step
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
    (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM counted
"""
