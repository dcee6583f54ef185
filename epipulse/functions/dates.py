"""Date expressions: dates from paths, week starts, due times and epoch text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Daily job schedule: each day's jobs run at 08:05 UTC on the following day.
DUE_HOUR, DUE_MINUTE = 8, 5


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def folder_date(path) -> Column:
    """Date of a post file from its leading ``yyyy/MM/dd/`` folders; NULL if absent."""
    p = _col(path)
    text = F.regexp_extract(p, r"^([0-9]{4}/[0-9]{2}/[0-9]{2})/", 1)
    return F.when(text != "", F.try_to_date(text, "yyyy/MM/dd"))


def folder_prefix(day: str) -> str:
    """``yyyy/MM/dd/`` folder prefix of an ISO date, for pushable path predicates."""
    return day.replace("-", "/") + "/"


def report_date(path) -> Column:
    """Report date from a file name ``MM-DD-YYYY.csv``; NULL if the name has none."""
    text = F.regexp_extract(_col(path), r"([0-9]{2}-[0-9]{2}-[0-9]{4})\.csv\z", 1)
    return F.when(text != "", F.try_to_date(text, "MM-dd-yyyy"))


def week_start(date) -> Column:
    """Monday of the ISO week (weeks run Monday to Sunday)."""
    d = _col(date)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def month_start(date) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(date), "month")


def is_wednesday(date) -> Column:
    """dayofweek counts Sunday as 1, so Wednesday is 4."""
    return F.dayofweek(_col(date)) == 4


def due_at(date) -> Column:
    """08:05 UTC on the day after ``date``, as a timestamp independent of the session zone."""
    seconds = (
        F.unix_date(_col(date)).cast("bigint") + 1
    ) * 86400 + DUE_HOUR * 3600 + DUE_MINUTE * 60
    return F.timestamp_seconds(seconds)


def epoch_text(seconds) -> Column:
    """Epoch seconds (fraction allowed) as UTC ``yyyy-MM-dd HH:mm:ss``, truncated.

    Computed arithmetically so the result does not depend on the session zone.
    """
    secs = _col(seconds)
    # Years 0001 to 9999 only; other values (and NaN) give NULL instead of an error.
    in_range = (secs >= -62135596800) & (secs < 253402300800)
    whole = F.floor(F.when(in_range, secs)).cast("bigint")
    days = F.floor(whole / 86400).cast("int")
    rest = whole - days.cast("bigint") * 86400
    day_text = F.date_format(F.date_from_unix_date(days), "yyyy-MM-dd")
    hh = F.lpad(F.floor(rest / 3600).cast("string"), 2, "0")
    mm = F.lpad(F.floor((rest % 3600) / 60).cast("string"), 2, "0")
    ss = F.lpad((rest % 60).cast("string"), 2, "0")
    return F.concat(day_text, F.lit(" "), hh, F.lit(":"), mm, F.lit(":"), ss)
