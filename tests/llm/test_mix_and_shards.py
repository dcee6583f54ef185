"""Mixing to target weights and byte-balanced shards over small rows and the test tables."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from epipulse.llm import mixing, sharding
from epipulse.llm.frames import corpus_table

DOCS = "doc_id long, text string, source string, size long, copies int, row string"
ODD = [(i % 30 if i % 7 else None, "word " * (i % 50) if i % 11 else None, [None, "a", "b", "é"][i % 4 * (i % 3 > 0)], i, 1, "r")
       for i in range(400)]


def plain_targets(sizes: dict) -> dict:
    """Share by weight and reshare the excess until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    total, capped = sum(sizes.values()), {}
    while True:
        left = [s for s in order if s not in capped]
        level = (total - sum(capped.values())) / max(1, sum(weight[s] for s in left))
        above = [s for s in left if weight[s] * level > 3 * sizes[s]]
        if not above:
            return capped | {s: weight[s] * level for s in left}
        capped |= {s: 3.0 * sizes[s] for s in above}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_mix_meets_targets(spark, tables, request):
    root = request.getfixturevalue(tables)
    got = mixing.document_mix(spark, root).collect()
    texts = corpus_table(spark, root, "documents").select("doc_id", "text", "source").collect()
    words = Counter((r["doc_id"], len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")), r["source"]) for r in texts)
    assert Counter((r["doc_id"], r["size"], r["source"]) for r in got) == words
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
        assert r["taken"] <= 3 * r["size"]
    targets = plain_targets(sizes)
    for r in got:
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(targets[r["source"]])
    for s, t in targets.items():
        assert abs(taken[s] - t) <= 2 * largest[s]
    again = mixing.document_mix(spark, root).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, got))


def test_mixed_documents_keep_their_columns(spark):
    docs = spark.createDataFrame(ODD, DOCS)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    known = Counter(ODD)
    assert all(n <= 3 * known[row] for row, n in Counter(map(tuple, mixed.collect())).items())
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_differencing_balances_and_tells_where_groups_went():
    rng = np.random.default_rng(5)
    loads = np.zeros((500, 8), dtype=np.int64)
    loads[:, 0] = rng.integers(1, 10_000, 500)
    total, went = sharding.difference(loads)
    summed = np.zeros(8, dtype=np.int64)
    np.add.at(summed, went[:, 0], loads[:, 0])
    assert summed.tolist() == total.tolist()
    assert total.max() - total.min() <= 20
    total, went = sharding.difference(rng.integers(0, 1000, (30, 8)))  # full partial partitions
    assert all(sorted(x) == list(range(8)) for x in went.tolist())


@pytest.mark.parametrize("per_task", [7, 20_000])
def test_shards_of_groups(spark, per_task):
    sizes = {bytes([i % 256, i // 256]): 100 + 37 * i % 1000 for i in range(600)}
    groups = spark.createDataFrame([(bytearray(k), v) for k, v in sizes.items()], "id binary, bytes long")
    got = {bytes(r["id"]): r["shard"] for r in sharding.balanced_groups(groups, 10, per_task).collect()}
    assert got.keys() == sizes.keys()
    total = Counter()
    for k, s in got.items():
        total[s] += sizes[k]
    assert len(total) == 10 and max(total.values()) - min(total.values()) < 0.02 * sum(total.values())


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_document_shards(spark, tables, request):
    root = request.getfixturevalue(tables)
    rows = sharding.document_shards(spark, root).collect()
    texts = corpus_table(spark, root, "documents").select("doc_id", "text").collect()
    assert Counter((r["doc_id"], r["size"]) for r in rows) == Counter(
        (r["doc_id"], len((r["text"] or "").encode()) + 16) for r in texts)
    by_text, slots, load = defaultdict(set), defaultdict(list), Counter()
    for r in rows:
        by_text[r["text_crc32"], r["size"]].add(r["shard"])
        slots[r["shard"]].append(r["slot"])
        load[r["shard"]] += r["size"]
    assert all(len(x) == 1 for x in by_text.values())
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    group = max(Counter((r["text_crc32"], r["size"]) for r in rows).items(), key=lambda x: x[0][1] * x[1])
    assert max(load.values()) <= max(group[0][1] * group[1], 1.05 * sum(load.values()) / 40)


def test_shards_of_odd_rows(spark):
    docs = spark.createDataFrame(ODD, DOCS)
    assert Counter(tuple(r["row"]) for r in sharding.sharded(docs).collect()) == Counter(ODD)
    assert sharding.sharded(docs.limit(0)).count() == 0


def test_words_end_at_ascii_white_space_alone(spark):
    texts = ["a \u2028", " a\tb\x0b", "", " \n ", None, "\x85", "x" + " " * 2_000_000 + "y"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r[0] for r in rows.orderBy("i").select(mixing.word_count("t")).collect()] == [2, 2, 0, 0, 0, 1, 2]
