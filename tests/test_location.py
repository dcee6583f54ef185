"""Guessed countries: held-out accuracy, equal texts, and nothing to learn from."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from epipulse.operators import location
from epipulse.plans import posts


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_guesses_beat_the_most_frequent_country(spark, request, folder):
    root = request.getfixturevalue(folder)
    out = posts.locate_posts(spark, root).collect()
    assert len({(r["path"], r["line_no"]) for r in out}) == len(out)
    assert all(r["guess"] is not None and len(r["guess"]) == 2 for r in out)
    intl = {r["path"] for r in spark.read.parquet(root + "/intl_post_lines.parquet").select("path").distinct().collect()}
    tests = [r for r in out if r["path"] in intl and r["country"] is not None and len(r["country"]) == 2]
    assert tests and min(r["date"] for r in tests).isoformat() >= "2021-01-01"
    right = sum(r["guess"] == r["country"] for r in tests)
    most = Counter(r["country"] for r in tests).most_common(1)[0][1]
    assert right >= 2 * most, f"{right} of {len(tests)} right; the most frequent country has {most}"


def test_equal_texts_get_equal_guesses_and_unknown_ones_the_largest_country(spark):
    # Made-up posts of two countries.
    known = spark.createDataFrame(
        [("guten tag", "['hallo']", "DE")] * 5 + [("bonjour monde", "['salut']", "FR")] * 8,
        "tweet string, hashtags string, country string")
    learned = location.country_clues(known)
    rows = [("tag", "[]", None), ("tag", "[]", "FR"), ("", "[]", None), ("Monde", "", ""), ("你", "['好']", None)]
    asked = spark.createDataFrame(rows, "tweet string, hashtags string, country string")
    got = [(r["tweet"], r["guess"]) for r in location.guess_countries(asked, learned).collect()]
    assert sorted(got) == sorted([("tag", "DE"), ("tag", "DE"), ("", "FR"), ("Monde", "FR"), ("你", "FR")])
    nothing = location.country_clues(known.where(F.lit(False)))
    assert location.guess_countries(asked, nothing).count() == 0


def test_rare_clues_count_as_much_as_common_ones(spark, monkeypatch):
    # Made-up posts of three countries.
    texts = [("guten tag", "['hallo']", "DE"), ("guten abend", "['welt']", "DE"), ("bonjour monde", "['salut']", "FR"), ("god dag", "['hej']", "SE")]
    known = spark.createDataFrame(texts * 3 + texts[2:3], "tweet string, hashtags string, country string")
    learned = location.country_clues(known)
    rows = [(a, b, None) for a, b, _ in texts] + [("abend", "[]", None), ("dag dag", "['hej']", None), ("", "[]", None), ("abend", "[]", None)]
    asked = spark.createDataFrame(rows, "tweet string, hashtags string, country string")
    whole = sorted(map(tuple, location.guess_countries(asked, learned).select("tweet", "guess").collect()))
    assert len(whole) == len(rows) and {guess for _, guess in whole} == {"DE", "FR", "SE"}
    for held in (1, 7, 20):
        monkeypatch.setattr(location, "COMMON", held)
        assert sorted(map(tuple, location.guess_countries(asked, learned).select("tweet", "guess").collect())) == whole


def test_votes_of_common_clues_are_not_shuffled(spark, capsys):
    # Made-up posts of two countries.
    known = spark.createDataFrame([("guten tag", "[]", "DE"), ("bonjour", "[]", "FR")], "tweet string, hashtags string, country string")
    location.guess_countries(known, location.country_clues(known)).explain()
    assert "Exchange" not in capsys.readouterr().out
