"""Ranked search against its SQL statement and on documents that the tests make up."""

from __future__ import annotations

import os

import numpy as np
import pytest

from epipulse.llm import ranking
from tests.conftest import data_root
from tests.oracle import assert_same

DOCS = "doc_id long, text string, item_id string, score long, rank int"


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_search_matches_its_statement(spark, folder):
    root = os.path.join(data_root(), folder)
    assert assert_same(ranking.benchmark_search(spark, root), root, ranking.BENCHMARK_SEARCH_SQL) > 100


def found(spark, docs, items):
    items = spark.createDataFrame(items, "item_id string, text string, term int")
    got = ranking.search(spark.createDataFrame(docs, DOCS), items).collect()
    return sorted((r["item_id"] or "", r["rank"], r["doc_id"]) for r in got), got


def test_odd_rows_and_several_blocks(spark, monkeypatch):
    docs = [(i, text, "x", 1, 1) for i, text in [
        (1, "Blue sky"), (2, "blue, SKY"), (3, None), (4, ""), (5, "sea " * 200_000 + "blue"), (None, "blue sky"),
        (7, "Été 1"), (-3, "blue sky"), (9, "--"), *[(i, "grey") for i in range(20, 60)]]]
    items = [("a", "blue sky", 1), ("a", "blue sky", 1), ("b", "Été", 1), ("c", "été", 1), ("d", None, 1),
             ("e", "", 1), (None, "sea", 1), ("g", "GREY!", 1)]
    expected = [("", 1, 5), *[("a", r, d) for r, d in enumerate([-3, 1, 2, 5], 1)], ("b", 1, 7),
                *[("g", r, d) for r, d in enumerate(range(20, 30), 1)]]
    first, _ = found(spark, docs, items)
    assert first == expected
    monkeypatch.setattr(ranking, "BLOCK_BYTES", 6)
    again, _ = found(spark, docs, items)
    assert again == expected
    assert found(spark, [], items)[0] == [] and found(spark, docs, [])[0] == []


def test_scores_are_exact_beyond_the_range_of_doubles():
    index = ranking.Index([[b"a " * 7_000_001], [b"b"]])
    got = ranking.scores(index, np.array([30_001, 1]), np.array([25, 25]), [(3, [0], [3]), (1, [1], [1])])
    assert got.tolist() == [[30_001 * (3_000_000_000 // 3200) * 7_000_001, 0], [0, 1_000_000_000 // 1200]]
