"""Post digests: counts and ranked word and hashtag lists per group.

All lists come from one scan of the posts: each post becomes one ``post``
unit plus one unit per word and per hashtag; a partial aggregation counts
them, a row-number window with a limit keeps the k best per group (planned as
a partial ``WindowGroupLimit`` before the shuffle, so a hot group never sends
its whole vocabulary to one task), and a final aggregation builds the ordered
arrays.  Ties are broken by token ascending (code point order).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epipulse.functions.text import hashtag_tokens, word_tokens

POST, WORD, TAG = "post", "word", "tag"


def nonempty(tokens: Column) -> Column:
    """The array without empty tokens (splitting at single spaces leaves them)."""
    return F.filter(tokens, lambda t: t != "")


def _units(kind: str, tokens: Column) -> Column:
    return F.transform(tokens, lambda t: F.struct(F.lit(kind).alias("kind"), t.alias("token")))


def token_units(tagged: DataFrame, by, words: bool = True, tags: bool = True) -> DataFrame:
    """by + kind + token: one ``post`` unit per post, then its words and hashtags."""
    parts = [F.array(F.struct(F.lit(POST).alias("kind"), F.lit(None).cast("string").alias("token")))]
    if words:
        parts.append(_units(WORD, nonempty(word_tokens(F.col("tweet")))))
    if tags:
        parts.append(_units(TAG, nonempty(hashtag_tokens(F.col("hashtags")))))
    return tagged.select(*by, F.explode(F.concat(*parts)).alias("u")).select(*by, "u.kind", "u.token")


def token_counts(tagged: DataFrame, by, words: bool = True, tags: bool = True) -> DataFrame:
    """How often each token occurs: by + kind + token + n.  Counts of several batches add up."""
    return token_units(tagged, by, words, tags).groupBy(*by, "kind", "token").agg(F.count(F.lit(1)).alias("n"))


def top_tokens(counts: DataFrame, by, k: int = 10) -> DataFrame:
    """The k most frequent tokens per (by, kind): count desc, token asc; adds the rank."""
    w = Window.partitionBy(*by, "kind").orderBy(F.desc("n"), F.asc("token"))
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def _ordered(kind: str) -> Column:
    items = F.collect_list(F.when(F.col("kind") == kind, F.struct("rank", "token")))
    return F.transform(F.array_sort(items), lambda x: x.getField("token"))


def digest(tagged: DataFrame, by, k: int = 10, words: bool = True, tags: bool = True) -> DataFrame:
    """by + post_count (bigint) + top_words + top_hashtags (never NULL, maybe empty)."""
    return digest_of_counts(token_counts(tagged, by, words, tags), by, k, words, tags)


def digest_of_counts(counts: DataFrame, by, k: int = 10, words: bool = True, tags: bool = True) -> DataFrame:
    """The digest from token counts (by + kind + token + n, one row per token)."""
    ranked = top_tokens(counts, by, k)
    cols = [F.sum(F.when(F.col("kind") == POST, F.col("n"))).alias("post_count")]
    if words:
        cols.append(_ordered(WORD).alias("top_words"))
    if tags:
        cols.append(_ordered(TAG).alias("top_hashtags"))
    return ranked.groupBy(*by).agg(*cols)


def post_digest(tagged: DataFrame, k: int = 10) -> DataFrame:
    """Per (country, date): post_count, top_words, top_hashtags."""
    return daily_digest(token_counts(tagged, ["country", "date"]), k)


def daily_digest(counts: DataFrame, k: int = 10) -> DataFrame:
    """Per (country, date): post_count, top_words, top_hashtags, from token counts."""
    d = digest_of_counts(counts, ["country", "date"], k)
    return d.select(
        "country", "date", F.col("post_count").cast("int").alias("post_count"),
        "top_words", "top_hashtags",
    )


def post_counts(tagged: DataFrame) -> DataFrame:
    """Number of posts per (country, date); no text is split."""
    return tagged.groupBy("country", "date").agg(F.count(F.lit(1)).cast("int").alias("post_count"))


def token_frequencies(tagged: DataFrame, tokens: Column, name: str,
                      by=("date", "country")) -> DataFrame:
    """Full frequencies per (by, token): occurrences and number of posts containing it.

    Each post's tokens are sorted once; a token that differs from its
    neighbour is the first of its kind, so both counts come from one
    aggregation without a per-post shuffle.
    """
    def marked(ordered: Column) -> Column:
        return F.transform(ordered, lambda t, i: F.struct(
            t.alias("token"), F.coalesce(F.get(ordered, i - 1) != t, F.lit(True)).alias("first")))

    # The one-element array binds the sorted tokens, so they are sorted once per post.
    found = F.flatten(F.transform(F.array(F.array_sort(nonempty(tokens))), marked))
    exploded = tagged.select(*by, F.explode(found).alias("_t"))
    return exploded.groupBy(*by, F.col("_t.token").alias(name)).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_if(F.col("_t.first")).alias("posts"),
    )


def word_frequencies(tagged: DataFrame) -> DataFrame:
    """Per (date, country, word): occurrences and posts containing the word."""
    return token_frequencies(tagged, word_tokens(F.col("tweet")), "word")


def hashtag_frequencies(tagged: DataFrame) -> DataFrame:
    """Per (date, country, hashtag): occurrences and posts containing the tag."""
    return token_frequencies(tagged, hashtag_tokens(F.col("hashtags")), "hashtag")


def unnest_ranked(digest_rows: DataFrame, array_col: str = "top_hashtags",
                  name: str = "hashtag") -> DataFrame:
    """One row per list element with its 1-based rank; empty lists give no row."""
    return digest_rows.select(
        "country", "date", F.posexplode(array_col).alias("_pos", name)
    ).select("country", "date", (F.col("_pos") + 1).cast("int").alias("rank"), name)


def hashtag_days(digest_rows: DataFrame) -> DataFrame:
    """Per hashtag seen in any daily top list: count, spread, first and last day, best rank."""
    rows = unnest_ranked(digest_rows)
    return rows.groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("country_days"),
        F.count_distinct("country").alias("countries"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min("rank").alias("best_rank"),
    )
