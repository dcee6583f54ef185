"""Text expressions: tokenizers and country-name normalisation."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_tokens(text) -> Column:
    """Lower-case with full Unicode rules and split at every single space.

    Empty tokens stay in the array (so positions are kept); callers drop them.
    """
    return F.split(F.lower(_col(text)), " ")


# The outer brackets and every apostrophe of a printed tag list such as
# "['covid19', 'stayhome']".
_TAG_NOISE = r"^\[|\]\z|'"


def hashtag_tokens(tags) -> Column:
    """Tokens of a printed, already lower-cased tag list, split at each ', '."""
    return F.split(F.regexp_replace(_col(tags), _TAG_NOISE, ""), ", ")


def _accent_table() -> tuple[str, str]:
    """Source and target strings for ``translate`` that drop accents.

    Built from a rule rather than written out: every BMP letter whose
    canonical decomposition is one base character plus combining marks maps to
    that base character, and combining marks themselves are deleted.
    """
    src, dst, marks = [], [], []
    for cp in range(0x00C0, 0x3000):
        ch = chr(cp)
        if unicodedata.combining(ch):
            marks.append(ch)
            continue
        base = "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c))
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    # translate() deletes source characters that have no target position.
    return "".join(src) + "".join(marks), "".join(dst)


_ACCENT_SRC, _ACCENT_DST = _accent_table()
# Curly single quotes and their straight replacement.
_CURLY_QUOTES, _STRAIGHT_QUOTES = "‘’", "''"


def normalize_name(name) -> Column:
    """Trim, lower-case, drop accents and straighten curly apostrophes."""
    v = F.lower(F.trim(_col(name)))
    v = F.translate(v, _ACCENT_SRC, _ACCENT_DST)
    return F.translate(v, _CURLY_QUOTES, _STRAIGHT_QUOTES)
