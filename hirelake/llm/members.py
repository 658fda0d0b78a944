"""Thin out the large side of a join before it is shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of the broadcast table at most, each with 64 marks: some 8 MB, whatever the number of keys.
WORDS = 1 << 18


def _word() -> Column:
    return F.pmod(F.xxhash64("marked"), F.lit(WORDS))


def _mark() -> Column:
    return F.expr("shiftleft(1L, cast(pmod(shiftright(xxhash64(marked), 40), 64) as int))")


def likely_members(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The ``rows`` whose ``column`` may be among the values of ``keys`` (one column).

    No member is lost; a few others stay, and more of them as the keys
    outgrow the marks. So a join must follow, which then shuffles far fewer rows.
    """
    marks = keys.toDF("marked").groupBy(_word().alias("word")).agg(F.bit_or(_mark()).alias("marks"))
    held = rows.select(F.struct("*").alias("row"), F.col(column).alias("marked"))
    return (
        held.join(F.broadcast(marks), _word() == F.col("word"))
        .where(F.col("marks").bitwiseAND(_mark()) != 0)
        .select("row.*")
    )


def split_by_members(rows: DataFrame, column: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The :func:`likely_members` among ``rows``, and all other rows, which need no join."""
    marks = keys.toDF("marked").groupBy(_word().alias("word")).agg(F.bit_or(_mark()).alias("marks"))
    held = rows.select(F.struct("*").alias("row"), F.col(column).alias("marked"))
    likely = F.coalesce(F.col("marks").bitwiseAND(_mark()) != 0, F.lit(False))
    told = held.join(F.broadcast(marks), _word() == F.col("word"), "left").select("row", likely.alias("likely"))
    return told.where("likely").select("row.*"), told.where("not likely").select("row.*")
