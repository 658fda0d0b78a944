"""Missing-value markers and the integer rule of uploads and landing files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The missing-value markers of pandas' CSV reader (its default ``na_values``),
# matched exactly after unquoting; the empty string is one of them.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_DIGITS = r"^[+-]?[0-9]+\z"


def is_missing(value: Column) -> Column:
    """True for null and for the exact missing-value markers."""
    return value.isNull() | value.isin(*MISSING_TOKENS)


def normalize_missing(value: Column) -> Column:
    """The value, or null when it is a missing-value marker."""
    return F.when(~is_missing(value), value)


def upload_integer(value: Column) -> Column:
    """The 64-bit value of an uploaded integer text, or null when it is not one.

    Leading and trailing spaces are dropped, then one trailing dot followed
    only by zeros (``12.0`` is 12). What is left must be an optional sign and
    ASCII digits fitting a signed 64-bit integer, so ``2.5``, ``1e2``,
    ``0x1F`` and ``9223372036854775808`` are refused.
    """
    s = F.regexp_replace(F.trim(value, F.lit(" ")), r"\.0*\z", "")
    return F.when(s.rlike(_DIGITS), s.try_cast("bigint"))


def landing_integer(value: Column) -> Column:
    """The 64-bit value of a landing INTEGER field: sign and digits only."""
    return F.when(value.rlike(_DIGITS), value.try_cast("bigint"))
