"""URL filtering with pattern rules that are indexed by their rarest literal token.

A rule names a host and the start of a path, such as ``example.com/de/``.  It
fits that host and all its subdomains; ``*`` stands for any characters, and a
pattern without a slash says nothing of what follows.  A rule's literal tokens
are the words that every URL must hold that it fits.  The token that fewest URLs
hold becomes the rule's index entry.  A URL's tokens fetch the rules that can
match it, and only these are tried.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epipulse.llm.frames import corpus_table, stored

LOWER = (string.ascii_uppercase, string.ascii_lowercase)
RULES = "pattern string, verdict string, named boolean"
SITE_RULES = [
    ("net/", "block", True), ("example.net/en/", "allow", True), ("example.com/de/", "block", True), ("org/fr/", "allow", True),
]
# Trades whose hosts rarely hold text worth keeping.
HOST_WORDS = ["adult", "ads", "bets", "casino", "pills", "porn", "spam", "viagra"]
# A word is a part of a host name between dots and hyphens.
PLACES = ["{}.", "{}-", "*-{}.", "*-{}-"]
FALLBACK_RULES = [(place.format(word), "block", False) for word in HOST_WORDS for place in PLACES]


def regular_expression(pattern: str) -> str:
    """The expression that finds a rule's pattern in a host and path; ``*`` does not leave the host."""
    host, slash, path = pattern.partition("/")
    parts = ["[^/]*".join(map(re.escape, host.lower().split("*"))), ".*".join(map(re.escape, path.split("*")))]
    return r"(?s)^([^/]*\.)?" + slash.join(parts)


def literal_tokens(pattern: str) -> list[str]:
    """Lower-cased words of a pattern that stand whole in every match: no wildcard or open end touches them."""
    return [m[0].lower() for m in re.finditer(r"(?<![*A-Za-z0-9])[A-Za-z0-9]+(?![*A-Za-z0-9]|$)", pattern)]


def _compiled(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rules in parts:
        yield rules.assign(expression=rules["pattern"].map(regular_expression), literals=[
            literal_tokens(p) or [""] for p in rules["pattern"]])


def host_and_path(url: str) -> tuple[Column, Column]:
    """Lower-cased host and the path of a URL column; both empty without ``://``."""
    rest = r"^(?s).*?://"
    known = F.coalesce(F.col(url).contains("://"), F.lit(False))
    host = F.translate(F.regexp_extract(url, rest + r"([^/?#]*)", 1), *LOWER)
    path = F.regexp_extract(url, rest + r"[^/?#]*([^?#]*)", 1)
    return F.when(known, host).otherwise(""), F.when(known, path).otherwise("")


def verdicts(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url") -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``pattern``, ``verdict`` and ``named``.  Of the named rules that
    match, the longest pattern decides and is given as ``rule``; without one, the
    longest other rule that matches does, and else the page is allowed.  Equal
    hosts and paths are judged once.  Null urls have an empty host and path;
    rules without a pattern are left out.
    """
    host, path = host_and_path(url)
    rows = pages.select(F.col(key).alias("page_id"), host.alias("host"), path.alias("path"))
    # Every place has the token '', under which rules without a literal are found.
    tokens = F.array_distinct(F.split(F.translate(F.concat(F.lit("/"), "host", F.lit("/"), "path"), *LOWER), "[^a-z0-9]+"))
    seen = rows.groupBy("host", "path").count().select("host", "path", "count", F.explode(tokens).alias("token"))
    table = stored(
        rules.select("pattern", "verdict", "named").where("pattern IS NOT NULL").distinct()
        .mapInPandas(_compiled, RULES + ", expression string, literals array<string>")
        .withColumn("id", F.monotonically_increasing_id()), "url-rules")
    literals = table.select("id", F.explode("literals").alias("literal"))
    used = seen.join(literals.select("literal").distinct(), F.col("token") == F.col("literal")).groupBy("literal").agg(
        F.sum("count").alias("urls"))
    index = literals.join(used, "literal", "left").groupBy("id").agg(
        F.min(F.struct(F.coalesce("urls", F.lit(0)), "literal"))["literal"].alias("literal"))
    index = stored(table.join(index, "id").select("pattern", "verdict", "named", "expression", "literal"), "rule-index")
    matched = (
        seen.join(index, F.col("token") == F.col("literal"))
        .where(F.regexp_like(F.concat("host", "path"), F.col("expression")))
        .groupBy(F.col("host").alias("of_host"), F.col("path").alias("of_path"))
        .agg(F.max(F.struct("named", F.length("pattern").alias("length"), "pattern", "verdict")).alias("best"))
    )
    return rows.join(matched, (F.col("host") == F.col("of_host")) & (F.col("path") == F.col("of_path")), "left").select(
        "page_id", "host", "path", F.when(F.col("best.named"), F.col("best.pattern")).alias("rule"),
        F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the URL of each crawled page is allowed or blocked, and by which rule."""
    return verdicts(corpus_table(spark, root, "pages"), spark.createDataFrame(SITE_RULES + FALLBACK_RULES, RULES))
