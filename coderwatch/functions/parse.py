"""Parsing printed numbers and dates, and rounding percentages for display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_number(text) -> Column:
    """The first number in printed text, ignoring thousands separators and surrounding text.

    '1,234.5 visits' -> 1234.5; '(12)' -> 12.0; text without digits -> NULL.
    """
    t = F.regexp_replace(_c(text), ",", "")
    num = F.regexp_extract(t, r"[-+]?[0-9]*\.?[0-9]+", 0)
    return F.when(num != "", num.try_cast("double"))


def parse_date(text, fmt: str = "M/d/yyyy") -> Column:
    """Printed date such as '3/7/2018' as a date; NULL when it does not parse."""
    return F.try_to_date(F.trim(_c(text)), fmt)


def round_percent(fraction) -> Column:
    """A fraction shown as a percentage with two decimals, rounded half to even."""
    return F.bround(_c(fraction) * 100, 2)
