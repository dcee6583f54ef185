"""Secret scan, URL rules and token totals on made-up rows."""

from __future__ import annotations

import base64
import os
import random
import re
import time
from collections import Counter
from hashlib import sha256

import pytest
import tiktoken

from epipulse.llm import secret_scan, token_totals, url_rules
from epipulse.llm.frames import corpus_table


def plain_base(text):
    """Spans of the known formats by the plain rule."""
    spans = []
    for kind, pattern, flags, good in (
        ("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A,
         lambda m: len(m[2]) >= 6),
        ("access", r"AKIA[A-Z0-9]+", 0, lambda m: len(m[0]) >= 20),
        ("hex", r"[0-9a-f]+", 0, lambda m: len(m[0]) >= 24),
    ):
        spans += [(m.start(), ("assign", "access", "hex").index(kind), kind, m.end())
                  for m in re.finditer(pattern, text or "", flags) if good(m)]
    return [(kind, f"{kind}:{a}:{b}") for a, _, kind, b in sorted(spans)]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_known_formats_match_the_plain_rule(spark, tables, request):
    root = request.getfixturevalue(tables)
    expected = Counter()
    for r in corpus_table(spark, root, "documents").collect():
        base = plain_base(r["text"])
        n = Counter(k for k, _ in base)
        expected[r["doc_id"], n["assign"], n["access"], n["hex"], sha256(",".join(s for _, s in base).encode()).hexdigest()] += 1
    assert sum(k[1] + k[2] + k[3] for k in expected) > 0
    assert Counter(tuple(r)[:5] for r in secret_scan.document_secrets(spark, root).collect()) == expected


def test_random_tokens_are_told_from_words(spark):
    """The keys here are drawn for the test."""
    rng = random.Random(5)
    letters = secret_scan.ENCODINGS[3]
    rows = []
    for i in range(400):
        key = "".join(rng.choice(letters) for _ in range(40))
        word = "".join(rng.choice(["ing", "the", "tion", "and", "er"]) for _ in range(12))
        rows.append((i, f"é {word} then {key} end" if i % 2 else f"only {word} here"))
    rows += [(900, None), (901, ""), (None, "zzzz" * 20_000)]
    got = {r["id"]: r["spans"] for r in secret_scan.secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    found = sum(bool(got[i]) for i in range(1, 400, 2))
    assert found > 150
    assert sum(bool(got[i]) for i in range(0, 400, 2)) <= 0.06 * found
    for i in range(1, 400, 2):
        for s in got[i]:
            assert rows[i][1][s["start"]:s["end"]].strip(letters) == ""
    assert got[900] == got[901] == got[None] == []


def test_copies_do_not_move_the_limits(spark):
    """The keys here are drawn for the test."""
    rng = random.Random(6)
    keys = ["".join(rng.choice(secret_scan.ENCODINGS[3]) for _ in range(40)) for _ in range(300)]
    copied = next(k for k in keys if 0.25 < secret_scan.randomness(k) < 0.35)
    once = [(i, k) for i, k in enumerate(keys)]
    spans = lambda rows: {r["id"]: r["spans"] for r in secret_scan.secrets(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    expected, got = spans(once), spans(once + [(1000 + i, copied) for i in range(200)])
    assert sum(map(bool, expected.values())) > 250
    assert {i: got[i] for i in expected} == expected
    assert all(got[1000 + i] for i in range(200))


def test_url_rules(spark):
    urls = {
        "http://a.example.net/en/1": ("example.net/en/", "allow"), "https://EXAMPLE.net/en/?q": ("example.net/en/", "allow"),
        "http://a.net/x": ("net/", "block"), "http://example.net/EN/": ("net/", "block"), "http://internet/x": (None, "allow"),
        "http://example.com/de/7#top": ("example.com/de/", "block"), "http://example.com/dex": (None, "allow"),
        "http://b.org/fr/": ("org/fr/", "allow"), "http://casino-win.example.com/en/": (None, "block"),
        "http://x.com/?u=http://a.net/": (None, "allow"), "no scheme": (None, "allow"), "": (None, "allow"), None: (None, "allow"),
        "http://a.net": (None, "allow"), "x://h\nost.net/a\nb?c": ("net/", "block"),
    }
    pages = spark.createDataFrame([(i % 9, u, "h") for i, u in enumerate(urls)] * 2, "page_id long, url string, host string")
    rules = spark.createDataFrame(url_rules.SITE_RULES + url_rules.FALLBACK_RULES + [(None, "block", True)], url_rules.RULES)
    got = url_rules.verdicts(pages, rules).collect()
    split = lambda u: re.match(r"(?s).*?://([^/?#]*)([^?#]*)", u or "")
    expected = Counter()
    for i, (u, v) in enumerate(urls.items()):
        m = split(u)
        expected[i % 9, m[1].lower() if m else "", m[2] if m else "", *v] += 2
    assert Counter(map(tuple, got)) == expected
    assert url_rules.verdicts(pages.limit(0), rules).count() == 0
    assert {r["verdict"] for r in url_rules.verdicts(pages, rules.limit(0)).collect()} == {"allow"}


def test_indexed_rules_judge_as_trying_every_rule(spark):
    rng = random.Random(8)
    words = ["shop", "news", "a", "b2", "Img", "cdn", "x", "de", "en", "ads"]

    def some(sign, n, ends):
        return sign.join(rng.choice(words) for _ in range(rng.randint(1, n))) + rng.choice(ends)

    patterns = {some(rng.choice([".", "-", ".*", "*."]), 3, [".com", ".net", "*", "."]) + rng.choice(["", "/", "/" + some(rng.choice("/-*"), 3, ["", "/", "*"])])
                for _ in range(14_000)}
    rules = [(p, rng.choice(["allow", "block"]), rng.random() < 0.5) for p in sorted(patterns)][:10_000]
    urls = ["http://" + some(rng.choice(".-"), 3, [".com", ".net", ".x"]) + "/" + some(rng.choice("/-"), 4, ["", "/", ".html"]) for _ in range(150)]
    got = url_rules.verdicts(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), spark.createDataFrame(rules, url_rules.RULES)).collect()
    compiled = [(re.compile(url_rules.regular_expression(p)), p, v, named) for p, v, named in rules]
    assert len(got) == len(urls)
    for row in got:
        place = row["host"] + row["path"]
        best = max(((named, len(p), p, v) for x, p, v, named in compiled if x.search(place)), default=(False, 0, None, "allow"))
        assert (row["rule"], row["verdict"]) == (best[2] if best[0] else None, best[3]), place


def test_pages_are_judged_by_the_longest_site_rule(spark, odd):
    rules = [p.partition("/") for p, _, _ in url_rules.SITE_RULES]
    got = url_rules.page_verdicts(spark, odd).collect()
    assert len(got) == corpus_table(spark, odd, "pages").count()
    for row in got:
        fitting = [h + "/" + p for h, _, p in rules if ("." + row["host"]).endswith("." + h) and row["path"].startswith("/" + p)]
        assert row["rule"] == max(fitting, key=len, default=None)


def test_a_batch_counts_once_with_each_tokenizer_and_long_blanks_pass(spark, scratch):
    folder, store = os.environ["TOKENIZER_DIR"], os.path.join(scratch, "totals")
    changes = spark.createDataFrame(
        [(None, ("a b " + " " * 1_500_000, "s", "en"))],
        "before struct<text: string, source: string, lang: string>, after struct<text: string, source: string, lang: string>")
    for name in ("byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"):
        assert token_totals.commit(changes, store, "a", os.path.join(folder, name))
        assert not token_totals.commit(changes, store, "a", os.path.join(folder, name))
    assert sorted((r["tokenizer"], r["documents"]) for r in token_totals.totals(spark, store).collect()) == [
        ("byte_bpe_50k", 1), ("byte_bpe_multi_50k", 1)]


def test_a_long_hex_dump_is_scanned_at_once():
    started = time.monotonic()
    found = secret_scan.scan(" ".join(f"{i:032x}" for i in range(60_000)))
    assert len(found["base"]) == 60_000 and not found["tokens"] and time.monotonic() - started < 60


def test_token_totals_follow_changes_once(spark, scratch):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], token_totals.TOKENIZER)
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(tokenizer, "rb"))}
    encoding = tiktoken.Encoding("t", pat_str=token_totals.PIECES, mergeable_ranks=ranks, special_tokens={})
    doc = lambda i, text: (text, f"s{i % 3}" if i % 5 else None, "en")
    first = [(None, doc(i, f"some text {i} " * i)) for i in range(20)] + [(None, doc(20, None))]
    second = [(first[3][1], None), (first[4][1], doc(4, "revised")), (None, doc(30, "new")), (None, None)]
    schema = "before struct<text: string, source: string, lang: string>, after struct<text: string, source: string, lang: string>"
    store = os.path.join(scratch, "totals")
    for name, changes in (("a", first), ("b", second)):
        assert token_totals.commit(spark.createDataFrame(changes, schema), store, name, tokenizer)
        assert not token_totals.commit(spark.createDataFrame(changes, schema), store, name, tokenizer)
    expected = Counter()
    for before, after in first + second:
        for sign, d in ((-1, before), (1, after)):
            if d:
                expected[d[1], "docs"] += sign
                expected[d[1], "tokens"] += sign * len(encoding.encode_ordinary(d[0] or ""))
    got = token_totals.totals(spark, store).collect()
    assert {(r["source"], r["lang"], r["tokenizer"]): (r["documents"], r["tokens"]) for r in got} == {
        (s, "en", "byte_bpe_50k"): (expected[s, "docs"], expected[s, "tokens"]) for s in {k[0] for k in expected}}
