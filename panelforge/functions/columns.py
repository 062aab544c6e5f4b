"""Scalar column expressions.

Every helper returns a ``Column`` built from Spark built-ins, so it is evaluated on the
executors inside whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code prefix of aggregate pseudo-entities (world, continents, income groups). It is tested
# literally with ``startswith``: a LIKE pattern would treat the underscore as a wildcard.
AGGREGATE_PREFIX = "AGG_"

# The six continent labels a valid entity row may carry, spelled exactly.
CONTINENTS = ("Africa", "Asia", "Europe", "North America", "South America", "Oceania")

# Three capital letters, optionally a dash and six digits (a subnational area). ``\z`` anchors
# at the true end of the text; ``$`` would also accept a trailing line break.
NATIONAL_CODE_PATTERN = r"^[A-Z]{3}(-[0-9]{6})?\z"

_ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c: str | Column) -> Column:
    """Text ``YYYY-MM-DD`` naming a real calendar day as a date; anything else gives NULL.

    ``try_to_date`` never raises under ANSI mode, and the pattern guard rejects texts the
    formatter would read leniently (other widths, signs, padding).
    """
    c = _col(c)
    return F.when(c.rlike(_ISO_DAY_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def nan_to_null(c: str | Column) -> Column:
    """NaN means missing: turn it into NULL, so comparisons and aggregates skip it."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def is_aggregate(code: str | Column, prefix: str = AGGREGATE_PREFIX) -> Column:
    """True for codes that start with the aggregate prefix; NULL codes give False."""
    return F.coalesce(_col(code).startswith(prefix), F.lit(False))


def round_half_even(c: str | Column, digits: int = 0) -> Column:
    """Scale, round half to even, unscale: ``rint(x * 10^d) / 10^d``.

    This is how array libraries round binary doubles (``1.015`` becomes ``1.01``); Spark's
    ``bround`` rounds the decimal expansion instead and would give ``1.02``.
    """
    c = _col(c)
    if digits == 0:
        return F.rint(c)
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def round_to_long(c: str | Column, zero_fill: bool = True) -> Column:
    """Whole count: optional NULL-to-zero fill, half-even rounding, cast to a 64-bit integer."""
    c = _col(c)
    if zero_fill:
        c = F.coalesce(c, F.lit(0.0))
    return F.rint(c).cast("long")


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den``, NULL when the divisor is zero or NULL (no ANSI division error)."""
    return F.try_divide(_col(num), _col(den))


def month_label(d: str | Column) -> Column:
    """Calendar month label such as ``2020-05``."""
    return F.date_format(_col(d), "yyyy-MM")


def quarter_label(d: str | Column) -> Column:
    """Calendar quarter label such as ``2021Q3``."""
    d = _col(d)
    return F.concat(F.year(d).cast("string"), F.lit("Q"), F.quarter(d).cast("string"))


def audit_text(c: str | Column) -> Column:
    """A number as plain decimal text with at least one fractional digit and no exponent.

    ``-1500.0``, ``0.0`` and ``12.25`` stay as written; ``1.0E7`` becomes ``10000000.0`` and
    ``1.5E-4`` becomes ``0.00015``. All digits are kept, so the text reads back as the same double.
    """
    text = _col(c).cast("double").cast("string")
    parts = r"^(-?)([0-9])\.([0-9]+?)0*E(-?[0-9]+)\z"
    power = F.regexp_extract(text, parts, 4).try_cast("int")
    digits = F.concat(F.regexp_extract(text, parts, 2), F.regexp_extract(text, parts, 3))
    whole = F.rpad(F.substring(digits, F.lit(1), power + 1), power + 1, "0")
    rest = F.substring(digits, power + 2, F.length(digits))
    large = F.concat(whole, F.lit("."), F.when(rest == "", "0").otherwise(rest))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), F.regexp_replace(digits, "0+\\z", ""))
    plain = F.concat(F.regexp_extract(text, parts, 1), F.when(power >= 0, large).otherwise(small))
    return F.when(text.contains("E"), plain).otherwise(text)
