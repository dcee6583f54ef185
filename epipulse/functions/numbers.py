"""Numeric column expressions: lenient casts, safe ratios and clamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The patterns end in \z, as $ also matches before a final line separator.
# Count text: optional sign, digits, optional dot with digits; at least one digit.
_COUNT_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Float text: decimal with an optional exponent.
_FLOAT_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Whole-number text: optional sign and digits only.
_WHOLE_TEXT = r"^[+-]?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_int(c) -> Column:
    """Lenient count cast: ``' 12'``, ``'12.0'``, ``'12.'`` and ``'.5'`` give 12, 12, 12 and 0.

    The trimmed text must be an optional sign, digits and an optional dot with
    digits; the value is truncated toward zero.  Anything else, or a value out
    of the 32-bit range, is NULL.  This is the legacy non-ANSI string-to-int
    behaviour, written so that it never raises under ANSI mode.
    """
    t = F.trim(_col(c))
    sign = F.regexp_extract(t, r"^([+-]?)", 1)
    whole = F.regexp_extract(t, r"^[+-]?([0-9]*)", 1)
    digits = F.when(whole == "", F.lit("0")).otherwise(whole)
    return F.when(t.rlike(_COUNT_TEXT), F.concat(sign, digits).try_cast("int"))


def float_value(c) -> Column:
    """Trimmed decimal or exponent text to a 32-bit float, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_FLOAT_TEXT), t.try_cast("float"))


def whole_number(c, type_name: str = "bigint") -> Column:
    """Exact optional-sign-and-digits text to an integer type; else NULL (also on overflow)."""
    v = _col(c)
    return F.when(v.rlike(_WHOLE_TEXT), v.try_cast(type_name))


def clamp_nonnegative(c) -> Column:
    """Negative and NULL values become 0."""
    v = _col(c)
    return F.when(v > 0, v).otherwise(F.lit(0).cast("bigint"))


def active_cases(confirmed, deaths, recovered) -> Column:
    """confirmed - deaths - recovered; NULL when any input is NULL, never clamped."""
    return _col(confirmed) - _col(deaths) - _col(recovered)


def safe_percent(numerator, denominator) -> Column:
    """``numerator / denominator * 100`` as decimal(5,2), 0.00 when undefined or >= 1000.

    The ratio is computed in double precision and rounded half up from the
    exact binary value of that double.  Spark's own double-to-decimal cast
    rounds from the shortest decimal string instead, which turns
    1.00499999999999989... (201/20000) into 1.01; so the double is split into
    two exactly representable integer parts and rounded in exact decimal
    arithmetic.
    """
    num = _col(numerator).cast("double")
    den = _col(denominator).cast("double")
    pct = F.when(den != 0, num / den * F.lit(100.0))
    mag = F.abs(pct)
    # mag = (hi * 2^44 + lo) / 2^64 exactly whenever mag >= 2^-12; smaller
    # values round to 0.00 in any case.
    scaled = mag * F.lit(float(2**20))
    hi = F.floor(scaled)
    lo = F.floor((scaled - hi) * F.lit(float(2**44)))
    exact = _dec(hi) * _dec(2**44) + _dec(lo)
    # hundredths = floor((exact * 100 + 2^63) / 2^64), i.e. rounded half up,
    # as an exact integer division: subtract the remainder first.
    top = exact * _dec(100) + _dec(2**63)
    hundredths = ((top - F.pmod(top, _dec(2**64))) / _dec(2**64)).cast("bigint")
    signed = F.when(pct < 0, -hundredths).otherwise(hundredths)
    value = (_dec(signed) / _dec(100)).cast("decimal(5,2)")
    ok = pct.isNotNull() & ~F.isnan(pct) & (mag < 1e6) & (F.abs(signed) < 100000)
    return F.when(ok, value).otherwise(F.lit(0).cast("decimal(5,2)"))


def _dec(v) -> Column:
    """An exact decimal(38,0) from a Column or a Python int (which may exceed 64 bits)."""
    if isinstance(v, int):
        return F.lit(str(v)).cast("decimal(38,0)")
    return v.cast("decimal(38,0)")
