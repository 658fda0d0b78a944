"""Hire-time text slicing. Hire times are stored as text and never parsed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_text(c: Column) -> Column:
    """Characters 1-4 of the hire time, by code point; shorter text gives less."""
    return F.substring(c, 1, 4)


def month_text(c: Column) -> Column:
    """Characters 6-7 of the hire time: the month of an ISO-8601 text."""
    return F.substring(c, 6, 2)


def year_literal(year: int) -> str:
    """The four-digit text a hire time must start with to fall in ``year``."""
    return f"{int(year):04d}"


def in_year(c: Column, year: int) -> Column:
    """True when the text's first four characters are the year's digits.

    ``startswith`` is exactly the four-character prefix test, and unlike a
    ``substring(...) = y`` comparison Catalyst pushes it into the Parquet scan
    as a ``StringStartsWith`` filter, so row groups outside the year are
    skipped by their statistics.
    """
    return c.startswith(year_literal(year))


def has_digit_year(c: Column) -> Column:
    """True when the first four characters are all ASCII digits."""
    return year_text(c).rlike(r"^[0-9]{4}\z")
