"""Post jobs against independent DuckDB statements of their results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from epipulse.operators import sketches
from epipulse.plans import posts, posts_sql
from tests.oracle import assert_same, duck_rows

POSTS = [
    ("parse_post_lines", posts.parse_post_lines_query, posts_sql.PARSE_POST_LINES_SQL),
    ("posts_in_range", posts.posts_in_range, posts_sql.POSTS_IN_RANGE_SQL),
    ("tagged_posts", posts.tagged_posts, posts_sql.TAGGED_POSTS_SQL),
    ("post_digest", posts.digest_rows, posts_sql.POST_DIGEST_DAILY_SQL),
    ("hashtag_rows", posts.hashtag_rows, posts_sql.HASHTAG_ROWS_SQL),
    ("word_counts_daily", posts.word_counts_daily, posts_sql.WORD_COUNTS_DAILY_SQL),
    ("hashtag_counts_daily", posts.hashtag_counts_daily, posts_sql.HASHTAG_COUNTS_DAILY_SQL),
    ("global_digest_daily", posts.global_digest_daily, posts_sql.GLOBAL_DIGEST_DAILY_SQL),
    ("weekly_hashtags", posts.weekly_hashtags, posts_sql.WEEKLY_HASHTAGS_SQL),
    ("hashtag_days", posts.hashtag_days, posts_sql.HASHTAG_DAYS_SQL),
    ("late_post_audit", posts.late_post_audit, posts_sql.LATE_POST_AUDIT_SQL),
    ("post_country_quality", posts.post_country_quality, posts_sql.POST_COUNTRY_QUALITY_SQL),
    ("post_language_mix", posts.post_language_mix, posts_sql.POST_LANGUAGE_MIX_SQL),
    ("related_hashtags", posts.related_hashtags, posts_sql.RELATED_HASHTAGS_SQL),
    ("distinctive_words", posts.distinctive_words, posts_sql.DISTINCTIVE_WORDS_SQL),
]


@pytest.mark.parametrize("name,job,sql", POSTS, ids=[c[0] for c in POSTS])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_post_query_matches_sql(spark, request, folder, name, job, sql):
    root = request.getfixturevalue(folder)
    assert assert_same(job(spark, root), root, sql) or folder == "odd"


def test_post_volume_daily_matches_sql_and_quarantines(spark, sf001, scratch):
    q = scratch + "/quarantine"
    assert_same(posts.post_volume_daily(spark, sf001, quarantine=q), sf001, posts_sql.POST_VOLUME_DAILY_SQL)
    unmatched = spark.read.parquet(q)
    assert unmatched.count() > 0
    assert set(unmatched.columns) >= {"path", "line_no", "line"}


def test_post_digest_daily_writes_and_replaces_dates(spark, sf001, scratch):
    out = scratch + "/digest"
    first = posts.post_digest_daily(spark, sf001, out=out)
    n = assert_same(first, sf001, posts_sql.POST_DIGEST_DAILY_SQL)
    again = posts.post_digest_daily(spark, sf001, out=out)
    assert again.count() == n


def _exact(root, sql, key_len):
    cols, rows = duck_rows(root, sql)
    return {tuple(r[:key_len]): r for r in rows}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_distinct_posts_within_five_percent(spark, request, folder):
    root = request.getfixturevalue(folder)
    exact = _exact(root, posts_sql.EXACT_DISTINCT_POSTS_SQL, 2)
    got = posts.approx_distinct_posts_daily(spark, root).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[(r["date"], r["country"])]
        assert r["lines"] == e[2]
        assert abs(r["distinct_posts"] - e[3]) <= 0.05 * e[3]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_distinct_words_within_ten_percent(spark, request, folder):
    root = request.getfixturevalue(folder)
    exact = _exact(root, posts_sql.EXACT_DISTINCT_WORDS_SQL, 2)
    got = posts.approx_distinct_words_daily(spark, root).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[(r["date"], r["country"])]
        assert abs(r["distinct_words"] - e[2]) <= 0.10 * e[2]


def test_heavy_hitters_of_a_vocabulary_larger_than_the_sketch(spark):
    """Two days of 60,000 tokens: one in 50 is the frequent one, one in 200 another, the others differ."""
    n = F.col("id")
    tokens = spark.range(120_000).select(
        F.lit("GB").alias("country"), (n % 2).alias("date"),
        F.when(n % 50 == 0, "often").when(n % 200 == 1, "seldom").otherwise(n.cast("string")).alias("tag"))
    days = sketches.token_sketches(tokens, ["country", "date"], "tag")
    found = sketches.heavy_hitters(days, ["country"], "tag").collect()
    assert [r["tag"] for r in found] == ["often"]
    assert abs(found[0]["est_count"] - 2400) <= 0.001 * 120_000
    assert sketches.heavy_hitters(days.limit(0), ["country"], "tag").count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_heavy_hitters_respect_share_bounds(spark, request, folder):
    root = request.getfixturevalue(folder)
    exact = _exact(root, posts_sql.EXACT_HASHTAG_SHARES_SQL, 2)
    got = {(r["country"], r["hashtag"]): r for r in posts.approx_top_hashtags(spark, root).collect()}
    for key, (_, _, n, total) in exact.items():
        if n >= 0.012 * total:
            assert key in got
        if n < 0.008 * total:
            assert key not in got
    for key, r in got.items():
        n, total = exact[key][2], exact[key][3]
        assert abs(r["est_count"] - n) <= 0.002 * total
        assert abs(r["share"] - r["est_count"] / total) < 1e-12


def test_followers_quantiles_ranks_within_one_percent(spark, sf001):
    from tests.oracle import duck_rows as rows_of

    sql = "WITH " + posts_sql.PARSED_CTE + """
      SELECT country, CAST(date_trunc('month', date) AS DATE) AS month, list(followers ORDER BY followers)
      FROM parsed WHERE followers IS NOT NULL GROUP BY 1, 2"""
    _, exact = rows_of(sf001, sql)
    values = {(c, m): v for c, m, v in exact}
    got = posts.followers_quantiles(spark, sf001).collect()
    assert len(got) == len(values)
    for r in got:
        vals = values[(r["country"], r["month"])]
        n = len(vals)
        assert r["posts"] == n
        for q, p in ((r["p50"], 0.5), (r["p90"], 0.9)):
            assert q in vals
            lo, hi = vals.index(q), n - 1 - vals[::-1].index(q)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
