"""Resolution of free-form country names to country codes.

Every lookup is an equi-join against a table derived from the (small, fixed)
country list, so resolving a name costs a hash probe and the rows being
resolved are never shuffled:

1. ``alias``: the raw text equals a hand-made alias exactly.
2. ``exact``: the normalised text equals a normalised code, alpha-3, name or
   official name.
3. ``substring``: the normalised text occurs inside a normalised name or
   official name; the earliest start, then the shorter name, then the lower
   code wins.  Instead of a theta join, every substring of every country name
   is listed with its (position, length, code) and merged with the exact keys
   into one table holding the best country per text, so this too is an
   equi-join.
4. ``none``: the raw text is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipulse.functions.text import normalize_name


def exact_keys(codes: DataFrame) -> DataFrame:
    """(key, code): normalised code, alpha3, name and official name of each country."""
    keys = codes.select(
        "code",
        F.explode(
            F.array(
                normalize_name(F.col("code")),
                normalize_name(F.col("alpha3")),
                normalize_name(F.col("name")),
                normalize_name(F.col("official_name")),
            )
        ).alias("key"),
    )
    return keys.filter(F.col("key").isNotNull() & (F.col("key") != ""))


def substring_keys(codes: DataFrame) -> DataFrame:
    """(key, pos, len, code): every substring of every normalised name and official name.

    A name of length n has n(n+1)/2 substrings, so the table stays in the
    hundreds of thousands of rows for a full country list.
    """
    names = codes.select(
        "code",
        F.explode(F.array(normalize_name(F.col("name")), normalize_name(F.col("official_name"))))
        .alias("norm"),
    ).filter(F.col("norm").isNotNull() & (F.length("norm") > 0))
    n = F.length("norm")
    starts = names.select("code", "norm", n.alias("len"), F.explode(F.sequence(F.lit(1), n)).alias("pos"))
    spans = starts.select(
        "code", "norm", "len", "pos",
        F.explode(F.sequence(F.col("pos"), F.col("len"))).alias("stop"),
    )
    return spans.select(
        F.expr("substring(norm, pos, stop - pos + 1)").alias("key"), "pos", "len", "code"
    )


def name_keys(codes: DataFrame) -> DataFrame:
    """(key, tier, code): the best country for each normalised text.

    Exact keys (tier 1) beat substrings (tier 2); among substrings the
    earliest start, then the shorter name, then the lower code wins; among
    exact keys the lower code.  One row per key, so the join never fans out.
    """
    exact = exact_keys(codes).select(
        "key", F.lit(1).alias("tier"), F.lit(0).alias("pos"), F.lit(0).alias("len"), "code"
    )
    subs = substring_keys(codes).select("key", F.lit(2).alias("tier"), "pos", "len", "code")
    best = F.min(F.struct("tier", "pos", "len", "code"))
    return exact.unionByName(subs).groupBy("key").agg(best.alias("b")).select(
        "key", F.col("b.tier").alias("tier"), F.col("b.code").alias("key_code")
    )


def lookup_size_bound(codes: DataFrame) -> int:
    """Upper bound on the rows of the lookup tables built from ``codes``.

    The substring table dominates: a name of length n yields n(n+1)/2 rows.
    Computed on the small dimension table only.
    """
    n = F.length(F.col("name")) + F.coalesce(F.length(F.col("official_name")), F.lit(0))
    row = codes.agg(F.sum(n * (n + 1) / 2).alias("subs"), F.count(F.lit(1)).alias("rows")).first()
    return int((row["subs"] or 0) + 4 * (row["rows"] or 0))


# Lookup tables up to this many rows are broadcast to every task; beyond it
# the joins fall back to shuffled hash or sort-merge joins.
BROADCAST_ROW_LIMIT = 500_000

# Size checks already made in this process, keyed by the plans of the two
# dimension tables, so repeated jobs over the same tables check once.
_checked: dict[tuple[int, int], bool] = {}


def _bounded(codes: DataFrame, aliases: DataFrame) -> bool:
    key = (codes.semanticHash(), aliases.semanticHash())
    if key not in _checked:
        _checked[key] = lookup_size_bound(codes) + aliases.count() <= BROADCAST_ROW_LIMIT
    return _checked[key]


class CountryLookups:
    """Alias, exact and substring lookup tables derived from the country dimension.

    Their size depends only on the country list, never on the data, so they
    are broadcast (after checking the bound) and the rows being resolved are
    never shuffled for resolution.
    """

    def __init__(self, codes: DataFrame, aliases: DataFrame, broadcast: bool | None = None):
        if broadcast is None:
            broadcast = _bounded(codes, aliases)
        wrap = F.broadcast if broadcast else (lambda d: d)
        self.alias = wrap(aliases.select(F.col("name").alias("_alias"), F.col("code").alias("alias_code"))
                          .dropDuplicates(["_alias"]))
        self.names = wrap(name_keys(codes))

    def resolve(self, df: DataFrame, col: str) -> DataFrame:
        """Adds ``_code`` and ``_match`` for the text in ``col`` (NULL text gives NULL)."""
        normed = df.withColumn("_norm", normalize_name(F.col(col)))
        joined = (
            normed.join(self.alias, F.col(col) == F.col("_alias"), "left")
            .join(self.names, F.col("_norm") == F.col("key"), "left")
        )
        match = (
            F.when(F.col(col).isNull(), F.lit(None).cast("string"))
            .when(F.col("alias_code").isNotNull(), F.lit("alias"))
            .when(F.col("tier") == 1, F.lit("exact"))
            .when(F.col("tier") == 2, F.lit("substring"))
            .otherwise(F.lit("none"))
        )
        code = F.coalesce("alias_code", "key_code", col)
        return joined.withColumn("_code", code).withColumn("_match", match).drop(
            "_norm", "_alias", "alias_code", "key", "tier", "key_code"
        )


# How a name was resolved, the surest way first.
MATCHES = ["alias", "exact", "substring", "none"]


def name_resolution(rows: DataFrame, codes: DataFrame, aliases: DataFrame,
                    col: str = "country") -> DataFrame:
    """One row per distinct non-NULL ``col`` text: raw_name, code, match, rows."""
    counts = rows.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("raw_name")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    resolved = CountryLookups(codes, aliases).resolve(counts, "raw_name")
    return resolved.select(
        "raw_name", F.col("_code").alias("code"), F.col("_match").alias("match"), "rows"
    )


def resolve_column(rows: DataFrame, codes: DataFrame, aliases: DataFrame,
                   col: str = "country") -> DataFrame:
    """Replace ``col`` by its resolved code; unmatched names pass through, NULL stays NULL."""
    resolved = CountryLookups(codes, aliases).resolve(rows, col)
    return resolved.select(
        *[F.col("_code").alias(col) if c == col else F.col(c) for c in rows.columns]
    )
