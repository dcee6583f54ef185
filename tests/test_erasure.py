"""Deletion requests: any order of arrival, copies that land later, and calls that break off."""

from __future__ import annotations

import pytest

from epipulse.operators.digest import post_digest
from epipulse.plans import erasure
from epipulse.sources.posts import parse_post_lines, tagged_posts

# Made-up posts: (folder day, file, id, word); id 7 comes again in a later file, id x is unreadable.
POSTS = [
    ("2020/03/01", "a", "7", "gone"), ("2020/03/01", "a", "8", "stays"), ("2020/03/01", "a", "x", "nameless"),
    ("2020/03/02", "a", "7", "gone"), ("2020/03/03", "a", "9", "stays"), ("2020/03/03", "b", "7", "gone"),
]


def lines_of(spark, posts):
    rows = [(f"{day}/{file}.txt", i, f"1;'{word} all';GB;5;{id_};['{word}']") for i, (day, file, id_, word) in enumerate(posts)]
    return spark.createDataFrame(rows, "path string, line_no int, line string")


def state(spark, out):
    posts = sorted(map(str, erasure.stored_posts(spark, out).drop("line_no").collect()))
    return posts, sorted(map(str, erasure.stored_digest(spark, out).collect()))


@pytest.fixture()
def expected(spark):
    kept = parse_post_lines(lines_of(spark, [p for p in POSTS if p[2] != "7"]))
    digest = post_digest(tagged_posts(kept))
    return sorted(map(str, kept.drop("line_no").collect())), sorted(map(str, digest.collect()))


def test_requests_hold_in_any_order(spark, scratch, expected):
    ids = spark.createDataFrame([(7,), (7,), (None,), (12345,)], "id bigint")
    first, later = lines_of(spark, POSTS[:5]), lines_of(spark, POSTS[5:])
    late = scratch + "/late"
    erasure.add_posts(spark, first, late)
    assert "gone" in str(state(spark, late))
    erasure.erase_posts(spark, ids, late)
    erasure.add_posts(spark, later, late)
    assert state(spark, late) == expected
    erasure.erase_posts(spark, ids, late)
    erasure.add_posts(spark, first, late)
    assert state(spark, late) == expected

    early = scratch + "/early"
    erasure.erase_posts(spark, ids, early)
    erasure.add_posts(spark, later, early)
    erasure.add_posts(spark, first, early)
    assert state(spark, early) == expected
    assert erasure.requested(spark, early).count() == 2


@pytest.mark.parametrize("lost", [False, True])
def test_a_broken_erasure_is_completed_by_the_next_call(spark, scratch, expected, monkeypatch, lost):
    ids = spark.createDataFrame([(7,)], "id bigint")
    erasure.add_posts(spark, lines_of(spark, POSTS), scratch)
    replace = erasure.replace_days

    def breaks_off(rows, days, path):
        if lost:  # the old files are gone, the new ones not yet there
            replace(rows.limit(0), days, path)
        raise RuntimeError("executor lost")

    monkeypatch.setattr(erasure, "replace_days", breaks_off)
    with pytest.raises(RuntimeError):
        erasure.erase_posts(spark, ids, scratch)
    monkeypatch.setattr(erasure, "replace_days", replace)
    erasure.erase_posts(spark, ids, scratch)
    assert state(spark, scratch) == expected
    assert "gone" not in str(spark.read.parquet(scratch + "/prepared").collect())
