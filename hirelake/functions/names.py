"""Upload file names: stem, extension and the table a file loads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake.schemas import TABLE_NAMES

# The last dot and what follows, when something other than dots precedes it.
_EXTENSION = r"(?s)^\.*[^.].*(\.[^.]*)\z"


def extension(name: Column) -> Column:
    """The last extension with its dot and case; empty when there is none."""
    return F.regexp_extract(name, _EXTENSION, 1)


def stem(name: Column) -> Column:
    """The name without its last extension; stem followed by extension is the name."""
    ext = extension(name)
    return F.substring(name, F.lit(1), F.length(name) - F.length(ext))


def route_status(name: Column) -> Column:
    """'invalid_name' unless the stem is a table name (exact case), then
    'unsupported_format' unless the extension is exactly '.csv', else 'ok'."""
    return (
        F.when(~stem(name).isin(*TABLE_NAMES), F.lit("invalid_name"))
        .when(extension(name) != F.lit(".csv"), F.lit("unsupported_format"))
        .otherwise(F.lit("ok"))
    )
