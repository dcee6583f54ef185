"""Repeated passages and benchmark leaks, with passages that the tests plant in made-up text."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest

from epipulse.llm import contamination, paragraphs, passages

DOCS = "doc_id long, text string, band long, item_id string, row int"


def made_up(rng, n):
    """n invented words."""
    return ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9))) for _ in range(n)]


def insert(words, passage, rng):
    at = rng.randrange(len(words) + 1)
    return " ".join(words[:at] + passage + words[at:])


def test_places_are_the_smallest_shingles_of_all_paragraphs():
    hashes = np.random.default_rng(1).integers(0, 1 << 60, 400).astype(np.uint64)
    width = passages.PARAGRAPH - passages.SHINGLE + 1
    plain = {i + int(np.argmin(hashes[i:i + width])) for i in range(len(hashes) - width + 1)}
    assert set(passages.places(hashes).tolist()) == plain


def test_run_hashes_depend_on_the_run_alone():
    words = np.random.default_rng(2).integers(0, 1 << 60, 200).astype(np.uint64)
    for length in (5, 25):
        assert (passages.run_hashes(words, length)[70:90] == passages.run_hashes(words[70:90 + length - 1], length)).all()


def bands_of(text):
    hashes, _ = paragraphs.hashed(text)
    return list(zip(*(x.tolist() for x in passages.bands(hashes, paragraphs.run_hashes(hashes, passages.SHINGLE)))))


def test_a_refrain_has_one_row_for_each_of_its_bands():
    refrain = "never gonna stop the song "
    assert len(bands_of(refrain * 1000)) <= 5
    assert {(a, b) for _, a, b in bands_of("again " * 700)} == {(0, 700)}


def test_bands_find_all_shared_runs_of_a_paragraph_and_none_of_30_words():
    rng = random.Random(5)
    for n, expected in ((50, 1.0), (30, 0.0)):
        met = 0
        for _ in range(300):
            shared = made_up(rng, n)
            a, b = (made_up(rng, rng.randrange(80)) + shared + made_up(rng, rng.randrange(30, 80)) for _ in "ab")
            met += bool({x[0] for x in bands_of(" ".join(a))} & {x[0] for x in bands_of(" ".join(b))})
        assert met / 300 == expected


def test_planted_passages_are_found_and_clean_documents_left_alone(spark):
    rng = random.Random(7)
    rows, planted = [], {}
    for i in range(60):
        words = made_up(rng, rng.randint(60, 300))
        if i < 40:  # twenty passages, in two documents each
            passage = planted.setdefault(i // 2, made_up(rng, 51))
            rows.append((i, insert(words, passage, rng), 0, "x", 1))
        else:
            rows.append((i, " ".join(words), 0, "x", 1))
    rows += [(100, None, 0, "x", 1), (101, "", 0, "x", 1), (102, "again " * 5000, 0, "x", 1),
             (103, "again " * 900, 0, "x", 1), (None, rows[0][1], 0, "x", 1), rows[5]]
    got = passages.repeated(spark.createDataFrame(rows, DOCS)).collect()
    assert {r["doc_id"] for r in got} == {*range(40), 102, 103}
    again = sorted((r["doc_id"], r["start"], r["end"], r["kept"]) for r in got if r["doc_id"] > 100)
    assert again == [(102, 0, 5000, True), (103, 0, 900, False)]
    for a in range(0, 40, 2):
        spans = {r["doc_id"]: r for r in got if r["doc_id"] in (a, a + 1)}
        assert spans[a]["passage_id"] == spans[a + 1]["passage_id"]
        assert spans[a]["kept"] and not spans[a + 1]["kept"]
        text = rows[a][1].split()[spans[a]["start"]:spans[a]["end"]]
        assert " ".join(text) in " ".join(planted[a // 2])
    assert passages.repeated(spark.createDataFrame([], DOCS)).count() == 0


def test_removal_leaves_every_text_somewhere(spark):
    a, u, v = ([f"{name}{i}" for i in range(80)] for name in "auv")
    texts = {1: a, 2: a + u, 5: a + u, 7: u + v, 9: v + a}
    docs = spark.createDataFrame([(i, " ".join(t), 0, "x", 1) for i, t in texts.items()], DOCS)
    left = {i: dict(enumerate(t)) for i, t in texts.items()}
    keepers = {}
    for r in passages.repeated(docs).collect():
        if r["kept"]:
            keepers.setdefault(r["passage_id"], set()).add(r["doc_id"])
        else:
            for at in range(r["start"], r["end"]):
                left[r["doc_id"]].pop(at, None)
    assert {w for words in left.values() for w in words.values()} == {*a, *u, *v}
    assert all(len(x) == 1 for x in keepers.values()) and {min(x) for x in keepers.values()} == {1, 2, 7}
    assert len(left[1]) == 80 and len(left[5]) < 50


def jaccard(a, b):
    """Similarity of two word lists by their five-word shingles."""
    a, b = ({tuple(x[i:i + 5]) for i in range(len(x) - 4)} for x in (a, b))
    return len(a & b) / len(a | b)


def test_bands_meet_nearly_always_at_the_limit_of_similarity():
    rng = np.random.default_rng(3)
    met = 0
    for _ in range(1000):
        values = rng.integers(0, 1 << 60, 120, dtype=np.uint64)  # 96 of 120 in common
        met += bool(set(paragraphs.signature(values[:108]).tolist()) & set(paragraphs.signature(values[12:]).tolist()))
    assert met >= 980


def similar(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    return paragraphs.similar_paragraphs(passages.text_bands(docs).where("size(bands) > 0"), docs.select("text")).collect()


def test_a_crowded_band_loses_no_link(spark, monkeypatch):
    monkeypatch.setattr(paragraphs, "BLOCK", 16)
    rng = random.Random(12)
    head = made_up(rng, 40)  # half of each line is common to all, so most share a band but few are similar
    texts = [head + made_up(rng, 40) for _ in range(60)]
    texts += [[*t[:-3], "edited", *t[-2:]] for t in texts[:40]]
    got = {r["doc_id"]: r["band"] for r in similar(spark, [(i, " ".join(t), 0, "x", 1) for i, t in enumerate(texts)])}
    assert set(got) == {*range(40), *range(60, 100)} and all(got[i] == got[i + 60] for i in range(40)) and len(set(got.values())) == 40


def test_edited_paragraphs_group_as_by_comparing_all_pairs(spark):
    rng = random.Random(11)
    texts = []
    for family in range(12):  # made-up lines, each copied with more and more words replaced
        line = made_up(rng, rng.randint(50, 90))
        for edits in range(6):
            texts.append(line)
            line = list(line)
            for at in rng.sample(range(len(line)), edits % 3):
                line[at] = "edited" + str(rng.random())
    rng.shuffle(texts)
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if jaccard(texts[i], texts[j]) >= 0.8 and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    plain = {i: g for i, g in enumerate(group) if group.count(g) > 1}
    rows = [(i, "\n".join(["One short line.", " ".join(t), f"end {i}"]), 0, "x", 1) for i, t in enumerate(texts)]
    got = similar(spark, rows)
    differing = {i for i, g in plain.items() if len({tuple(texts[j]) for j in plain if plain[j] == g}) > 1}
    assert {r["doc_id"] for r in got} == differing
    assert len({(plain[r["doc_id"]], r["band"]) for r in got}) == len({r["band"] for r in got}) == len({plain[i] for i in differing})
    assert all((r["start"], r["end"]) == (3, 3 + len(texts[r["doc_id"]])) for r in got)


def test_tiling_covers_reordered_parts():
    item = np.arange(40)
    doc = np.concatenate([[-1, 99], item[20:40], [-1, 7, -1], item[:20], [5, 6]])
    assert contamination.tiles(item, doc) == 40
    assert contamination.tiles(item, np.concatenate([item[:10], [-1], item[30:34]])) == 10
    assert contamination.tiles(item, np.array([-1, -1, 3])) == 0


def plain_tiles(item, doc, least):
    """Longest unmarked common run, again and again."""
    a, b, covered = list(item), list(doc), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(a)):
            for j in range(len(b)):
                n = 0
                while i + n < len(a) and j + n < len(b) and a[i + n] is not None and a[i + n] == b[j + n]:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < least:
            return covered
        a[i:i + n], b[j:j + n] = [None] * n, [None] * n
        covered += n


@pytest.mark.parametrize("seed", range(6))
def test_tiling_matches_the_plain_rule(seed):
    rng = np.random.default_rng(seed)
    item = rng.permutation(30)
    cuts = np.split(item, np.sort(rng.choice(np.arange(1, 30), 3, replace=False)))
    doc = np.concatenate([np.append(cuts[i], -1) for i in rng.permutation(4)])
    assert contamination.tiles(item, doc) == plain_tiles(item.tolist(), doc.tolist(), 5)
    item = np.arange(1, 21)  # the longer part takes the last word of the other one
    doc = np.concatenate([item[7:16], [-1], item[:8]])
    assert contamination.tiles(item, doc) == plain_tiles(item.tolist(), doc.tolist(), 5) == 16


def test_tiling_of_refrains_takes_seconds():
    item = np.zeros(199, dtype=np.int64)
    started = time.monotonic()
    assert contamination.tiles(item, np.zeros(400_000, dtype=np.int64)) == 199
    assert contamination.tiles(item, np.tile([0] * 20 + [-1], 20_000)) == 199 // 20 * 20 + 199 % 20
    assert contamination.tiles(np.arange(200) % 7, np.tile(np.arange(7), 50_000)[3:]) == 200
    assert time.monotonic() - started < 60


@pytest.mark.parametrize("seed", range(20))
def test_tiling_of_repetitive_words_matches_the_plain_rule(seed):
    rng = np.random.default_rng(seed)
    item, doc = rng.integers(0, 2, 24), rng.integers(-1, 2, 40)
    assert contamination.tiles(item, doc) == plain_tiles(item.tolist(), [x if x >= 0 else "none" for x in doc.tolist()], 5)


def test_leaks_are_found_and_dropped(spark, monkeypatch):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", 400)  # several blocks
    rng = random.Random(9)
    items = [made_up(rng, 30) for _ in range(10)]
    rows = []
    for i in range(40):
        words, item = made_up(rng, 100), items[i % 10]
        parts = [item, item[15:] + made_up(rng, 4) + item[:15], item[:8], []][i // 10]
        rows.append((i, insert(words, parts, rng), 0, "x", 1))
    rows += [(50, None, 0, None, None), (51, "", 0, "x", 1), (None, " ".join(items[0]).upper() + ".", 0, "x", 1)]
    docs = spark.createDataFrame(rows, DOCS)
    bench = spark.createDataFrame(
        [(i, " ".join(x)) for i, x in enumerate(items)] + [(90, None), (91, ""), (None, "a b c"), (0, " ".join(items[0]))],
        "item_id long, text string")
    found = {r["row"]["doc_id"]: [x["item_id"] for x in r["leaks"]] for r in contamination.leaks(docs, bench).collect()}
    assert found == {**{i: [i % 10] for i in range(20)}, **{i: [] for i in range(20, 40)}, 50: [], 51: [], None: [0]}
    left = contamination.without_leaks(docs, bench)
    assert left.columns == docs.columns and {r["doc_id"] for r in left.collect()} == {*range(20, 40), 50, 51}
    assert contamination.without_leaks(docs, bench.limit(0)).count() == len(rows)


def test_a_line_has_the_same_id_in_python_and_in_spark(spark):
    lines = ["Sixty  words " + " ".join(f"w{i}é" for i in range(58)), " ".join(f"日本{i}" for i in range(70)) + "\r"]
    found = [key for key, *_ in paragraphs.hashed("short\n" + "\n".join(lines))[1]]
    rows = spark.createDataFrame([(x,) for x in lines], "line string").selectExpr("xxhash64(line) AS id").collect()
    assert found == [r["id"] for r in rows]
