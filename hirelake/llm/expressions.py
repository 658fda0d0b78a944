"""Small helpers for SQL expressions."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used, also in lambdas."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def set_aside(rows: DataFrame, names: set[str]) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Rename the columns that bear one of an operator's own ``names``; also returns what names them back."""
    renamed = {column: f"{column}_{uuid.uuid4().hex}" for column in rows.columns if column.lower() in names}
    if not renamed:
        return rows, lambda out: out
    return rows.withColumnsRenamed(renamed), lambda out: out.withColumnsRenamed({new: old for old, new in renamed.items()})
