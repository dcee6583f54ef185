"""Exact and near copies against plain rules over small rows."""

from __future__ import annotations

import re
from collections import Counter

import duckdb
import numpy as np
import pytest
from xxhash import xxh64_intdigest

from epipulse.llm import exact_copies, simhash
from epipulse.llm.components import components
from epipulse.llm.frames import corpus_table

DOCS = "doc_id long, text string, source string, component_id string, hash int"

# Made-up rows: nulls, empty texts, repeated rows, columns named like internal ones.
ODD = [
    (1, "one  two\tthree four", "a", "x", 1), (2, "one two three four", None, "x", 1),
    (2, "one two three four", None, "x", 1), (None, "one two three four", "b", None, None),
    (3, None, "a", None, 2), (4, "", "a", None, 2), (5, " \n", "a", None, 2), (None, None, None, None, None),
    (6, "word " * 40_000, "a", "y", 3), (7, "Zwölf große Wörter", "a", "y", 3), (8, "zwölf GROßE wörter", "a", "y", 3),
]


def same_text_rows(rows):
    """doc_id, keep_id, size and kept by the plain rule."""
    body = [re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "") for r in rows]
    out = []
    for r, b in zip(rows, body):
        ids = [x[0] for x, y in zip(rows, body) if y == b]
        keep = min((i for i in ids if i is not None), default=None)
        out.append((r[0], keep, len(ids), r[0] == keep))
    return Counter(out)


def test_exact_copies_follow_the_plain_rule(spark):
    got = exact_copies.exact_copies(spark.createDataFrame(ODD, DOCS)).drop("text_sha256").collect()
    assert Counter(map(tuple, got)) == same_text_rows(ODD)


def test_a_text_that_most_rows_share_forms_one_group(spark):
    rows = [(i, "shared text" if i % 3 else f"own {i}", None, None, None) for i in range(3000)]
    got = exact_copies.exact_copies(spark.createDataFrame(rows, DOCS)).drop("text_sha256").collect()
    assert {r["group_size"] for r in got} == {1, 2000}
    assert {r["keep_id"] for r in got if r["group_size"] > 1} == {1}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_exact_copies_match_sql(spark, tables, request):
    root = request.getfixturevalue(tables)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{root}/documents.parquet'")
    expected = Counter(con.execute(exact_copies.DOCUMENT_COPIES_SQL).fetchall())
    assert expected
    assert Counter(map(tuple, exact_copies.document_copies(spark, root).collect())) == expected


def plain_print(text):
    """The fingerprint rule, bit by bit."""
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows):
    """component id of each row over all pairs within two bits."""
    prints = [plain_print(r[1]) for r in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 2 and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {}
    for r, x in zip(rows, label):
        if r[0] is not None:
            least[x] = min(r[0], least.get(x, r[0]))
    return Counter((r[0], f"{p:016x}", least.get(x)) for r, p, x in zip(rows, prints, label))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_near_copies_match_all_pairs(spark, tables, request):
    root = request.getfixturevalue(tables)
    rows = [tuple(r) for r in corpus_table(spark, root, "documents").select("doc_id", "text").collect()]
    got = Counter(map(tuple, simhash.near_copy_groups(spark, root).collect()))
    assert got == plain_groups(rows)


def test_links_find_chains_and_crowded_values(spark):
    rng = np.random.default_rng(3)
    seeds = rng.integers(-(1 << 62), 1 << 62, 40)
    prints = set(seeds.tolist())
    for s in seeds[:20].tolist():  # pairs one or two bits apart
        a, b = rng.integers(0, 63, 2)
        prints.add(s ^ (1 << int(a)) ^ (1 << int(b) if a != b else 0))
    prints |= {int(seeds[0]) ^ (1 << i) for i in range(63)}  # a crowd around one value
    prints = sorted(prints)
    df = spark.createDataFrame([(p,) for p in prints], "print long")
    got = {r["node"]: r["component"] for r in components(simhash.links(df)).collect()}
    near = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 2
    for a in prints:
        for b in prints:
            if a != b and near(a, b):
                assert got[a] == got[b]
    assert len(set(got.values())) < len(got)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (501, 500), (7, 7)], "x long, y long")
    got = {r["node"]: r["component"] for r in components(edges).collect()}
    assert got == {**{i: 0 for i in range(201)}, 500: 500, 501: 500}


def test_one_row_of_each_near_copy_group_stays(spark):
    docs = spark.createDataFrame(ODD, DOCS)
    left = simhash.without_near_copies(docs)
    assert left.columns == docs.columns
    groups = plain_groups(ODD)
    assert sorted(r["doc_id"] for r in left.collect()) == sorted({c for _, _, c in groups})


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert exact_copies.exact_copies(none).count() == 0
    assert simhash.without_near_copies(none).count() == 0
