"""Parsing of raw text fields into typed values, as Spark column expressions.

Everything here stays inside whole-stage code generation: regular-expression
tests guard the casts, so a malformed value becomes NULL instead of failing
the query under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed decimal number: optional sign, digits with an optional fraction,
# or a bare fraction.  No exponent, no inner spaces.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# Eight digits, the only date layout the observation files use (yyyyMMdd).
DATE_DIGITS_PATTERN = r"^[0-9]{8}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal(text: str | Column) -> Column:
    """True when ``text`` is a signed decimal number (no trimming)."""
    return _col(text).rlike(DECIMAL_PATTERN)


def decimal_or_null(text: str | Column, trim: bool = False) -> Column:
    """The number written in ``text``, or NULL when it is not a decimal.

    With ``trim`` the surrounding spaces are removed first ("  35" is 35).
    """
    t = F.trim(_col(text)) if trim else _col(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def date_or_null(text: str | Column) -> Column:
    """The calendar date written as exactly eight digits yyyyMMdd, else NULL.

    The pattern parser is strict, so impossible days such as 18930631 or
    18850230 give NULL as well.
    """
    t = _col(text)
    return F.when(t.rlike(DATE_DIGITS_PATTERN), F.try_to_date(t, "yyyyMMdd"))


def empty_to_null(text: str | Column) -> Column:
    """NULL for empty text, the text otherwise."""
    t = _col(text)
    return F.when(t != "", t)


def split_csv_fields(line: str | Column) -> Column:
    """Split a line at every comma: no quoting, no trimming, empty fields kept."""
    return F.split(_col(line), ",", -1)
