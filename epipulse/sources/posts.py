"""Post text lines: parsing and day-folder selection.

Post files land in day folders ``yyyy/MM/dd/``; the folder, not the line's own
time field, gives the collection day of every line in the file.  A line is
``time;'tweet';country;followers;id;[hashtags]``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipulse.functions.dates import folder_date, folder_prefix
from epipulse.sources.lines import parse_lines

# The line pattern of a post record.  Each field ends at the first separator that
# can end it; a later one would only leave less of the line for the others.  The
# atomic groups say so, and spare a line that does not match all combinations.  A
# dot also matches line separators within a text, and the match ends where the line does.
POST_LINE_PATTERN = r"(?s)^(?>(.*?);')(?>(.*?)';)(?>(.*?);)(?>(.*?);)(?>(.*?);\[)(.*)\]\z"

# Parsed post columns, in output order.
POST_COLUMNS = [
    "path", "line_no", "date", "time", "tweet", "country", "followers", "id", "hashtags",
]

# Marker that the post collector prints for a post without tags.
NO_TAGS_MARKER = "None"


# Typed fields of a post line, one per capture group of the pattern.
POST_FIELDS = "time bigint, tweet string, country string, followers int, id bigint, hashtags string"


def parse_post_lines(lines: DataFrame, keep=(), keep_line: bool = False) -> DataFrame:
    """One parsed row per landed line (path, line_no, line), keyed by its folder date.

    The whole line, untrimmed, is matched once against
    :data:`POST_LINE_PATTERN`; a line that does not match gives NULL in all
    six fields.  Columns named in ``keep`` (such as ``landed_at``) are carried
    along at the end, and the raw line too with ``keep_line``.
    """
    extra = list(keep) + (["line"] if keep_line else [])
    base = lines.select("path", "line_no", "line", *keep)
    parsed = parse_lines(base, POST_LINE_PATTERN, POST_FIELDS, keep_line=True)
    return parsed.select(
        "path", "line_no", folder_date(F.col("path")).alias("date"),
        "time", "tweet", "country", "followers", "id", "hashtags", *extra,
    )


def in_folder_range(lines: DataFrame, start: str, end: str) -> DataFrame:
    """Lines whose day folder lies in ``[start, end]`` (ISO dates, inclusive).

    Because folder paths are fixed-width ``yyyy/MM/dd/``, the date range is
    also a lexicographic range on ``path``; that form is pushed into the
    Parquet scan and skips row groups and files of other days.  The exact date
    test follows, so paths without a day folder never slip through.
    """
    after_end = (dt.date.fromisoformat(end) + dt.timedelta(days=1)).isoformat()
    lo, hi = folder_prefix(start), folder_prefix(after_end)
    path = F.col("path")
    day = folder_date(path)
    return lines.filter((path >= lo) & (path < hi)).filter(
        day.between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    )


def tagged_posts(posts: DataFrame, marker: str = NO_TAGS_MARKER) -> DataFrame:
    """Posts whose raw tag list does not contain ``marker`` (case-sensitive), tags lower-cased.

    A NULL tag list (an unmatched line) is dropped; ``'none'`` and ``[]`` stay.
    """
    tags = F.col("hashtags")
    return posts.filter(tags.isNotNull() & ~tags.contains(marker)).select(
        "path", "line_no", "date", "country", "tweet", F.lower(tags).alias("hashtags")
    )
