"""Strict date parsing for the feed layouts.

Each reader first checks the exact shape of the text with a regular expression
and only then parses it with ``try_to_date``.  The shape check keeps the parse
strict (no surrounding spaces, no extra digits), and ``try_to_date`` turns
impossible calendar dates such as 30 February into NULL instead of failing
under ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierline.functions.text import _col


def strict_date(c, pattern: str, shape: str) -> Column:
    """Parse ``c`` with ``pattern`` when it matches the regex ``shape``; else NULL."""
    c = _col(c)
    return F.when(c.rlike(shape), F.try_to_date(c, pattern)).cast("date")


def iso_date(c) -> Column:
    """``yyyy-MM-dd`` (USA layout)."""
    return strict_date(c, "yyyy-MM-dd", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def compact_ymd_date(c) -> Column:
    """``yyyyMMdd`` (formal layout and redemption feeds)."""
    return strict_date(c, "yyyyMMdd", r"^[0-9]{8}$")


def compact_dmy_date(c) -> Column:
    """Day-first ``ddMMyyyy`` (formal layout birth dates)."""
    return strict_date(c, "ddMMyyyy", r"^[0-9]{8}$")


def month_first_slash_date(c) -> Column:
    """``M/d/yyyy`` with one- or two-digit month and day (IND layout)."""
    return strict_date(c, "M/d/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$")


def month_first_digits_date(c) -> Column:
    """``MMddyyyy`` where the month's leading zero may be missing (AUS layout).

    Only values of exactly seven characters are padded; longer values are never
    cut, and anything that is not then eight digits is NULL.
    """
    c = _col(c)
    padded = F.when(F.length(c) == 7, F.concat(F.lit("0"), c)).otherwise(c)
    return strict_date(padded, "MMddyyyy", r"^[0-9]{8}$")
