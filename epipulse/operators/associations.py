"""What goes together in posts: hashtags used side by side, and words that set a country apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epipulse.functions.text import hashtag_tokens, word_tokens
from epipulse.operators.digest import nonempty


def related_hashtags(tagged: DataFrame, k: int = 10) -> DataFrame:
    """For each hashtag, the ``k`` others that most posts use with it, and the share of its posts that do.

    Each pair of a post is formed once and counted before the shuffle; the counts
    are mirrored afterwards.  A hashtag paired with itself counts all its posts,
    so it ranks first and brings the divisor of the shares along.
    """
    tags = tagged.select(F.array_sort(F.array_distinct(nonempty(hashtag_tokens(F.col("hashtags"))))).alias("tags"))
    firsts = tags.select("tags", F.posexplode("tags").alias("place", "a"))
    pairs = firsts.select("a", F.explode(F.slice("tags", F.col("place") + 1, F.size("tags"))).alias("b"))
    counts = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("together"))

    def row(hashtag: str, related: str):
        return F.struct(F.col(hashtag).alias("hashtag"), F.col(related).alias("related"))

    both = F.when(F.col("a") == F.col("b"), F.array(row("a", "b"))).otherwise(F.array(row("a", "b"), row("b", "a")))
    mirrored = counts.select(F.explode(both).alias("pair"), "together").select("pair.*", "together")
    order = Window.partitionBy("hashtag").orderBy(F.desc(F.col("related") == F.col("hashtag")), F.desc("together"), "related")
    best = mirrored.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    posts = F.first("together").over(order)
    return best.withColumn("share", F.col("together") / posts).where(F.col("place") > 1).select(
        "hashtag", (F.col("place") - 1).alias("rank"), "related", "together", "share")


def distinctive_words(tagged: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words per country and month that are most surely more frequent there than in the other countries.

    ``tagged`` has the posts with their ``month``.  The score is the log-likelihood
    ratio of a word's counts here and elsewhere against one common rate, so neither
    filler, frequent everywhere, nor a word seen once ranks high.  A month that
    only one country has words in gives no rows.
    """
    words = tagged.select("country", "month", F.explode(nonempty(word_tokens(F.col("tweet")))).alias("word"))
    counts = words.groupBy("country", "month", "word").agg(F.count(F.lit(1)).alias("occurrences"))
    # At most one row per country in a group of either window.
    everywhere = F.sum("occurrences").over(Window.partitionBy("month", "word"))
    sizes = counts.groupBy("country", "month").agg(F.sum("occurrences").alias("here"))
    sizes = sizes.withColumn("there", F.sum("here").over(Window.partitionBy("month")) - F.col("here"))
    rows = counts.withColumn("elsewhere", everywhere - F.col("occurrences")).join(sizes, ["country", "month"])

    a, b, here, there = (F.col(c).cast("double") for c in ("occurrences", "elsewhere", "here", "there"))
    rate = (a + b) / (here + there)
    gain = a * F.ln(a / (here * rate)) + F.when(b > 0, b * F.ln(b / (there * rate))).otherwise(0.0)
    frequent = rows.where(F.col("there") > 0).where(a / here > b / there).withColumn("score", F.round(2 * gain, 6))
    order = Window.partitionBy("country", "month").orderBy(F.desc("score"), "word")
    return frequent.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "country", "month", "rank", "word", "occurrences", "elsewhere", "score")
