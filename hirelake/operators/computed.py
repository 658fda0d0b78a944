"""Columns whose expression must be evaluated once per row.

Catalyst substitutes a column's defining expression wherever the column is
used: into filters pushed below the projection, and into lambdas of higher-
order functions, which run once per array element. For a cheap expression
that is harmless; for a regex split of every record it multiplies the work
by the number of uses. Producing the column from a generator (``inline``
over a one-element array) stops that: later expressions read the generated
column and cannot re-evaluate its definition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """``df.withColumn(name, expr)``, with ``expr`` evaluated once per row."""
    kept = [F.col(c) for c in df.columns if c != name]
    return df.select(*kept, F.inline(F.array(F.struct(expr.alias(name)))))
