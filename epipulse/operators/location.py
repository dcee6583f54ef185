"""Guessing the country of a post from its words, hashtags and letters."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epipulse.functions.text import hashtag_tokens, word_tokens
from epipulse.operators.digest import nonempty

# Countries that a clue votes for: those that use it most.
VOTES = 10
# Clues whose votes every task holds: the most used ones.  The votes of the others are joined.
COMMON = 100_000


def clues() -> Column:
    """The different words and hashtags of a post, and the letters that they are written in."""
    tokens = F.array_union(nonempty(word_tokens(F.col("tweet"))), nonempty(hashtag_tokens(F.lower("hashtags"))))
    return F.array_union(tokens, nonempty(F.split(F.array_join(tokens, ""), "")))


def country_clues(posts: DataFrame) -> DataFrame:
    """What posts with a known country teach: per clue, the countries that use it most and their ``share`` of its ``posts``.

    The clue NULL, which every post has, stands for the posts of each country.
    """
    found = F.explode(F.concat(clues(), F.array(F.lit(None).cast("string"))))
    counts = posts.select("country", found.alias("clue")).groupBy("clue", "country").agg(F.count(F.lit(1)).alias("n"))
    clue = Window.partitionBy("clue")  # one row per country
    shares = counts.withColumn("posts", F.sum("n").over(clue)).withColumn("share", F.col("n") / F.col("posts"))
    return shares.withColumn("place", F.row_number().over(clue.orderBy(F.desc("n"), "country"))).where(
        F.col("place") <= VOTES).select("clue", "country", "share", "posts")


def _judge(clues: list[str], votes: list[list], names: list[str]) -> Callable[..., Column]:
    """Function of a post's clues, and of further votes for it: the country with the most votes, NULL without any.

    ``votes`` has those of each of ``clues``, ``names`` all countries in order.
    """
    code = {name: i for i, name in enumerate(names)}
    countries, shares = np.zeros((len(clues), VOTES), dtype=np.int64), np.zeros((len(clues), VOTES))
    for i, row in enumerate(votes):
        countries[i, :len(row)] = [code[v["country"]] for v in row]
        shares[i, :len(row)] = [v["share"] for v in row]

    @F.pandas_udf("string")
    def judge(parts: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        known, named = pd.Index(clues, dtype=object), np.array(names, dtype=object)
        for asked, more_countries, more_shares in parts:
            asked = asked.explode().dropna()
            at = known.get_indexer(asked)
            post, at = asked.index.to_numpy()[at >= 0], at[at >= 0]
            found = pd.DataFrame({
                "post": np.repeat(post, VOTES), "country": countries[at].ravel(), "share": shares[at].ravel()})
            more = pd.DataFrame({"country": more_countries, "share": more_shares}).rename_axis("post").dropna()
            if len(more):
                more = more.explode(["country", "share"]).reset_index()
                found = pd.concat([found, more.assign(country=more["country"].map(code), share=more["share"].astype(float))])
            totals = found[found["share"] > 0].groupby(["post", "country"], as_index=False)["share"].sum()
            totals["share"] = totals["share"].round(6)  # the last digits depend on the order of the votes
            best = totals.sort_values(["post", "share", "country"], ascending=[True, False, True]).drop_duplicates("post")
            yield pd.Series(named[best["country"]], index=best["post"], dtype=object).reindex(more_countries.index)

    return judge


def _rare_votes(posts: DataFrame, learned: DataFrame, common: list[str]) -> DataFrame:
    """Per text the votes (``more``) of its clues that are not ``common``."""
    listed = F.broadcast(posts.sparkSession.createDataFrame(pd.DataFrame({"clue": common}), "clue string"))
    rare = learned.where("clue IS NOT NULL").join(listed, "clue", "left_anti")
    found = posts.select("text_id", F.explode("clues").alias("clue")).join(listed, "clue", "left_anti").distinct()
    votes = F.array_sort(F.collect_list(F.struct("country", "share")))
    return found.join(rare, "clue").groupBy("text_id").agg(votes.alias("more"))


def guess_countries(posts: DataFrame, learned: DataFrame) -> DataFrame:
    """The posts with the country that gets the most votes of their clues (``guess``).

    ``learned`` has the rows of :func:`country_clues`; without any there are no
    guesses and no rows.  A clue gives each country its share, so a letter that
    all use says little.  Equal texts get equal guesses.  A text without a known
    clue gets the country with the most posts.

    Every task holds the votes of the :data:`COMMON` most used clues and adds
    them up post by post, so neither clues nor votes are shuffled.  Only clues
    beyond those are joined.
    """
    votes = learned.groupBy("clue").agg(
        F.max("posts").alias("posts"), F.sort_array(F.collect_list(F.struct((-F.col("share")).alias("less"), "country", "share"))).alias("votes"))
    # The clue NULL, which every post has, comes first.
    common = votes.orderBy(F.desc("posts"), F.asc_nulls_first("clue")).limit(COMMON + 2).collect()
    if not common:
        return posts.where(F.lit(False)).withColumn("guess", F.lit(None).cast("string"))
    largest, common, beyond = common[0]["votes"][0]["country"], common[1:COMMON + 1], len(common) > COMMON + 1
    clue_list = [row["clue"] for row in common]
    asked = posts.withColumn("clues", clues())
    if beyond:
        names = {row["country"] for row in learned.select("country").distinct().collect()}  # as many as there are countries
        # A digest stands for the text while its clues are shuffled.
        asked = asked.withColumn("text_id", F.unhex(F.sha2(F.concat("tweet", F.lit("\n["), "hashtags"), 256)))
        asked = asked.join(_rare_votes(asked, learned, clue_list), "text_id", "left").drop("text_id")
    else:
        names = {v["country"] for row in common for v in row["votes"]}
        asked = asked.withColumn("more", F.lit(None).cast("array<struct<country:string,share:double>>"))
    judge = _judge(clue_list, [row["votes"] for row in common], sorted(names))
    guess = judge("clues", F.col("more.country"), F.col("more.share"))
    return asked.withColumn("guess", F.coalesce(guess, F.lit(largest))).drop("clues", "more")
