"""Rows rendered as JSON records keyed by column name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_KEEP_NULLS = {"ignoreNullFields": "false"}


def json_record(*cols: str) -> Column:
    """A JSON object text of the named columns; nulls are written, not omitted."""
    return F.to_json(F.struct(*cols), _KEEP_NULLS)


def json_object(keys: Column, values: Column) -> Column:
    """A JSON object text from parallel key and value arrays, nulls written."""
    return F.to_json(F.map_from_arrays(keys, values), _KEEP_NULLS)


def reject_line(ordinal: Column, record_json: Column) -> Column:
    """'Row <ordinal>: <record>', the line of the incomplete-row log."""
    return F.concat(F.lit("Row "), ordinal.cast("string"), F.lit(": "), record_json)
