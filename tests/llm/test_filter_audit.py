"""The filter audit against its SQL statement and on documents that the tests make up."""

from __future__ import annotations

import os

import pytest

from epipulse.llm import filter_audit
from tests.conftest import data_root
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_audit_matches_its_statement(spark, folder):
    root = os.path.join(data_root(), folder)
    assert assert_same(filter_audit.document_filter_audit(spark, root), root, filter_audit.DOCUMENT_FILTER_AUDIT_SQL) > 600


def rows_of(spark, docs, labels=()):
    docs = spark.createDataFrame(docs, "doc_id long, text string, lang string, words int, fails string, digest int")
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    return {(r["part"], r["filter_order"], r["step"]): r for r in filter_audit.audit(docs, labels).collect()}


def test_odd_rows(spark):
    words = " ".join(f"w{i}" for i in range(100))
    docs = [(i, text, lang, 0, "x", 1) for i, text, lang in [
        (1, words, "en"), (2, words, "en"), (2, words, "en"), (None, words, "en"), (1, words, "en"),  # 2 rows fail E
        (3, None, "en"), (4, "", None), (5, "A   b\u0085", ""), (6, "again " * 300_000, "en"), (7, words + " é|", "fr")]]
    got = rows_of(spark, docs, [(2, 1, 0), (2, 0, 1), (7, None, 1), (6, None, None)])
    assert len(got) == 600 * 3 and {k[0] for k in got} == {"", "en", "fr"}
    last = got["en", "ABCDE", 5]
    assert (last["kept"], last["removed"], last["redundant"], last["unique_fails"]) == (3, 2, 0, 2)
    assert (last["good_lost"], last["toxic_lost"], last["shapley"]) == (2, 2, 240)
    assert (got["en", "ABCDE", 1]["removed"], got["en", "ABCDE", 2]["removed"]) == (1, 1)
    assert (got["", "EDCBA", 1]["removed"], got["", "AEDCB", 2]["redundant"]) == (1, 1)  # null and empty texts are equal
    assert got["fr", "DABCE", 1]["toxic_lost"] == 1 and got["fr", "DABCE", 5]["kept"] == 0
    assert rows_of(spark, []) == {}


def test_matrix_rows_hold_the_words_of_their_document(spark):
    texts = ["b a b", "", "c\ta  b", "é é"]
    docs = spark.createDataFrame(list(enumerate(texts)), "key long, text string").repartition(3).selectExpr(
        "key", "'' AS part", "CAST(text AS binary) AS text")
    found, codes = {}, {}
    for shard in filter_audit.term_matrix(docs).collect():
        for row, a, b in zip(shard["rows"], shard["starts"], shard["starts"][1:]):
            entries = dict(zip(shard["columns"][a:b], shard["counts"][a:b]))
            found[row["key"]] = sorted(entries.values())
            codes[row["key"]] = set(entries)
    assert found == {0: [1, 2], 1: [], 2: [1, 1, 1], 3: [2]}
    assert codes[0] < codes[2] and not codes[3] & codes[2]
