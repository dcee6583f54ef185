"""Secrets in document texts: known formats, and tokens that look random.

A long token is tested for randomness under the encoding that its characters
suggest: a chi-squared test that its symbols use the alphabet evenly, a runs
test and a test of serial correlation.  Real keys pass all three, words fail.
Among the tokens of one length class the limit is then set so that the expected
share of ordinary tokens among those reported stays small.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from epipulse.llm.frames import corpus_table, stored

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
NAMES = ("passw", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}+")
TOKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}+")
KINDS = ("assign", "access", "hex", "random")
# Alphabets of the encodings, the narrowest first; the last also takes the URL-safe symbols.
ENCODINGS = ("0123456789abcdef", "0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
             "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/")
# Length classes: 20 to 31 characters, 32 to 63, and so on.
CLASSES = 6
BINS = 50
# Largest expected share of ordinary tokens among the reported ones.
FALSE_SHARE = 0.05


def known_formats(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of assigned passwords and keys, access key ids and long hexadecimal numbers."""
    found = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def normal_tail(z: float) -> float:
    """Two-sided p-value of a standard normal value."""
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(token: str) -> float:
    """p-value of the hypothesis that ``token`` is drawn evenly and independently from its encoding's alphabet."""
    token = token.replace("-", "+").replace("_", "/")
    alphabet = next(a for a in ENCODINGS if set(token) <= set(a))
    values = np.array([alphabet.index(c) for c in token])
    n, size = len(values), len(alphabet)
    # Ranges of the alphabet, an odd number of them: the tail of chi-squared is then a short sum.
    ranges = 3 if n < 32 else 5 if n < 64 else 9
    edges = np.arange(ranges + 1) * size // ranges
    expected = np.diff(edges) * n / size
    half = (((np.histogram(values, edges - 0.5)[0] - expected) ** 2) / expected).sum() / 2
    even = math.exp(-half) * sum(half ** i / math.factorial(i) for i in range(ranges // 2))
    above = values >= size // 2
    ups, downs = int(above.sum()), int((~above).sum())
    if not ups or not downs:
        return 0.0
    runs = 1 + int((above[1:] != above[:-1]).sum())
    mean = 1 + 2 * ups * downs / n
    spread = (mean - 1) * (mean - 2) / (n - 1)
    turns = normal_tail((runs - mean) / math.sqrt(spread)) if spread > 0 else 0.0
    steps = values - values.mean()
    serial = normal_tail(float((steps[1:] * steps[:-1]).sum() / (steps * steps).sum()) * math.sqrt(n))
    return 1 - (1 - min(even, turns, serial)) ** 3


def scan(text: str) -> dict:
    """Spans of known formats, and the other long tokens with their length class, p-value and hash."""
    base = known_formats(text)
    tokens, at, reach = [], 0, 0
    for m in TOKEN.finditer(text):
        while at < len(base) and base[at][0] < m.end():  # both are in the order of their starts
            at, reach = at + 1, max(reach, base[at][2])
        if reach <= m.start():
            tokens.append({
                "start": m.start(), "kind": 3, "end": m.end(),
                "length": min(CLASSES - 1, (m.end() - m.start()).bit_length() - 5), "p": randomness(m[0]),
                "hash": xxh64_intdigest(m[0]) - (1 << 63)})
    return {"base": [{"start": a, "kind": k, "end": b} for a, k, b in base], "tokens": tokens}


SPAN = "start: int, kind: int, end: int"
FOUND = f"struct<base: array<struct<{SPAN}>>, tokens: array<struct<{SPAN}, length: int, p: double, hash: long>>>"


def _scan(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in parts:
        yield pd.DataFrame([scan(t or "") for t in texts], columns=["base", "tokens"])


def limits(tokens: DataFrame, share: float = FALSE_SHARE) -> dict[int, float]:
    """Smallest p-value that is reported, per length class, from the p-values of all tokens of the corpus.

    Each different token (``length``, ``p`` and ``hash``) counts once: copies
    share one p-value, and counting them would bend the spread.
    Random tokens have evenly spread p-values, so twice those above one half
    estimates their number, and what exceeds their even spread above a limit is
    ordinary.  A class in which no limit is good enough reports nothing.
    """
    counts = np.zeros((CLASSES, BINS))
    bins = F.least(F.floor(F.col("p") * BINS), F.lit(BINS - 1)).alias("bin")
    for r in tokens.select("length", "p", "hash").distinct().groupBy("length", bins).count().collect():  # at most CLASSES * BINS rows
        counts[r["length"], r["bin"]] = r["count"]
    found = {}
    for length, row in enumerate(counts):
        random = 2 * row[BINS // 2:].sum()
        for b in range(1, BINS // 2 + 1):
            reported = row[b:].sum()
            if reported and (reported - random * (1 - b / BINS)) <= share * reported:
                found[length] = b / BINS
                break
    return found


def secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of secrets per document: ``id``, ``base`` (known formats) and ``spans`` (with random tokens added).

    A span has ``start``, ``kind`` (its place in KINDS) and ``end``, in code
    points, the end excluded; both lists are sorted.  A null text counts as
    empty; a document without secrets has empty lists.
    """
    scanned = stored(docs.select(F.col(key).alias("id"), F.pandas_udf(_scan, FOUND)(text).alias("found")), "secrets")
    limit = limits(scanned.select(F.explode("found.tokens").alias("token")).select("token.*"))
    least = F.create_map(*[F.lit(x) for n in range(CLASSES) for x in (n, limit.get(n, 2.0))])
    random = F.filter("found.tokens", lambda t: t["p"] >= F.element_at(least, t["length"]))
    plain = F.transform(random, lambda t: F.struct(t["start"].alias("start"), t["kind"].alias("kind"), t["end"].alias("end")))
    return scanned.select("id", F.col("found.base").alias("base"), F.array_sort(F.concat("found.base", plain)).alias("spans"))


def _written(spans: str):
    """Spans as text, like ``hex:10:42``, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Numbers and places of the secrets in each document."""
    found = secrets(corpus_table(spark, root, "documents"))
    number = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")
    return found.select(
        F.col("id").alias("doc_id"), number(0), number(1), number(2),
        F.sha2(_written("base"), 256).alias("base_sha256"), _written("spans").alias("spans"))
