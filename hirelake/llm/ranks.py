"""The first rows of every group, found without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts that a group is dealt to for the first selection.
PARTS = 64


def first_rows(rows: DataFrame, groups: list[str], order: list[Column], most: int, name: str = "rank") -> DataFrame:
    """The ``most`` first rows of each group by ``order``, with their rank from 1.

    A group is dealt to several parts; only the first rows of each part can be
    among the first of the group, so that is all that meets in one task.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*rows.columns), F.lit(PARTS)))
    place = F.row_number().over(Window.partitionBy(*groups, "_part").orderBy(*order))
    few = dealt.withColumn("_place", place).where(F.col("_place") <= most).drop("_part", "_place")
    ranked = few.withColumn(name, F.row_number().over(Window.partitionBy(*groups).orderBy(*order)))
    return ranked.where(F.col(name) <= most)
