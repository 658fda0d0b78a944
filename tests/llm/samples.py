"""Small made-up texts and tables for the tests of the text operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng: random.Random, n: int, letters: str = "aeioubdklmnrst") -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n)]


def documents(spark: SparkSession, texts: list, first: int = 0) -> DataFrame:
    """A documents table whose ids count up from ``first``."""
    rows = [(first + i, t, "en", f"s{i % 3}", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Nulls in every column, empty and very long texts, repeated rows, and further columns."""
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "s", 0),
        (3, " \n\t ", "en", "s", 4),
        (4, "one two", "en", "s", 7),
        (4, "one two", "en", "s", 7),
        (None, "one two", "en", None, 7),
        (5, "long words " * 60_000, "en", "s", 660_000),
        (6, "éß \U0001f600 " * 30, "fr", "s", 150),
    ]
    extra = ", text_2 string, score double, n_words long, kept boolean, hits long, h long, node long"
    return spark.createDataFrame([(*r, "x", 0.5, 1, True, 9, 9, 9) for r in rows], DOCUMENTS + extra)
