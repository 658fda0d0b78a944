"""Remove passages that repeat across documents, by windows of three lines.

Texts are cut into short lines: at line feeds, after sentences, and inside long
sentences after words chosen by their hash. Whether a line ends at a word depends
only on the words beside it, so a passage is cut alike wherever it stands. Three
consecutive lines are one window, or more where they are very short; windows
overlap. Every window that occurred before, in a document with a smaller doc_id
or earlier in the same one, covers its place, and covered places go. The first
occurrence stays whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hirelake.llm.expressions import once, set_aside
from hirelake.llm.members import likely_members, split_by_members
from hirelake.llm.words import Words, find_words, slices
from hirelake.sources.paths import fresh_folder
from hirelake.sources.staging import materialize

LINES = 3
#: Words a window holds at least, in as many more lines as that takes; shorter ones recur by chance.
LEAST_WORDS = 12
#: A line ends at a word whose hash is the smallest among this many words on both sides.
NEAR = 4
#: First bytes of characters that are words by themselves: CJK, kana and beyond.
_IDEOGRAPHS = 0xE3


def _words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words of some rows; scripts without spaces give one for each character."""
    alone = np.flatnonzero(data >= _IDEOGRAPHS)
    after = alone + np.where(data[alone] >= 0xF0, 4, 3)
    words = find_words(data, np.unique(np.concatenate([offsets, alone, np.minimum(after, len(data))])))
    words.first = np.searchsorted(words.starts, offsets)
    return words


def _line_ends(data: np.ndarray, words: Words, row: np.ndarray) -> np.ndarray:
    """Whether a line ends after each word, where ``row`` is the row of each word."""
    weight = words.hashes | np.uint64(1)
    last = data[words.ends - 1]
    weight[(last == ord(".")) | (last == ord("!")) | (last == ord("?"))] = 0
    before = np.searchsorted(words.starts, np.flatnonzero(data == ord("\n"))) - 1
    weight[before[before >= 0]] = 0
    ends = np.ones(len(row), bool)
    for k in range(1, min(NEAR, len(row) - 1) + 1):
        apart = row[k:] != row[:-k]
        ends[k:] &= apart | (weight[k:] <= weight[:-k])
        ends[:-k] &= apart | (weight[:-k] <= weight[k:])
    ends[words.first[1:][np.diff(words.first) > 0] - 1] = True
    return ends


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(row, hash, first byte, end byte) of every window; the bytes count from the row's start."""
    words = _words(data, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
    if not len(row):
        return row, words.hashes, row, row
    ends = np.flatnonzero(_line_ends(data, words, row)) + 1
    starts = np.concatenate([[0], ends[:-1]])
    of = row[starts]
    lines = np.searchsorted(of, np.arange(len(offsets)))
    line = np.arange(len(of))
    # From each line on, the third line ends the window, or the first that makes it long enough.
    last = np.maximum(line + LINES - 1, np.searchsorted(ends, starts + LEAST_WORDS))
    whole = last < lines[of + 1]
    # A text of fewer lines is one window, if it is long enough.
    few = (line == lines[of]) & ~whole & (words.first[of + 1] - starts >= LEAST_WORDS)
    last[few] = lines[of[few] + 1] - 1
    # Up to each line likewise, so that a passage is covered to its end where its last lines are short.
    first = np.minimum(line - LINES + 1, np.searchsorted(starts, ends - LEAST_WORDS, side="right") - 1)
    more = np.flatnonzero(first >= lines[of])
    more = more[last[first[more]] != more]
    kept = np.flatnonzero(whole | few)
    first, last = np.concatenate([kept, first[more]]), np.concatenate([last[kept], more])
    of, start, end = of[first], starts[first], ends[last]
    # A window reaches to the next word, or to the end of its text.
    until = np.where(end < words.first[of + 1], np.append(words.starts, 0)[end], offsets[of + 1])
    return of, words.runs(start, end), words.starts[start] - offsets[of], until - offsets[of]


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in slices(batch.column("text")):
            row, window, start, until = _windows(data, offsets)
            own = batch.slice(first, end - first)
            yield pa.RecordBatch.from_pydict(
                {
                    "window": window.view(np.int64),
                    "doc_id": own.column("doc_id").take(pa.array(row)),
                    "version": own.column("version").take(pa.array(row)),
                    "start": pa.array(start, pa.int32()),
                    "until": pa.array(until, pa.int32()),
                }
            )


def repeated_passages(documents: DataFrame) -> DataFrame:
    """(doc_id, version, spans): the places that repeat an earlier passage, in order.

    A span has the bytes ``start`` to ``until`` of the text; spans may overlap.
    ``version`` is a hash of the text. Windows are counted before they meet,
    so a passage that most documents share is no burden to one task.
    """
    spark = documents.sparkSession
    texts = documents.where("doc_id is not null and text is not null")
    texts = texts.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), "text")
    found = texts.mapInArrow(_find, "window long, doc_id long, version long, start int, until int")
    windows = materialize(found, fresh_folder(spark, "windows"))
    again = windows.groupBy("window").agg(F.min("doc_id").alias("origin"), F.count("*").alias("n")).where("n > 1")
    again = materialize(again.select("window", "origin"), fresh_folder(spark, "repeated"))
    met = likely_members(windows, "window", again.select("window")).join(again, "window")
    place = F.rank().over(Window.partitionBy("window", "doc_id").orderBy("start"))
    same = met.where("doc_id = origin").withColumn("place", place).where("place > 1").drop("place")
    later = met.where("doc_id > origin").unionByName(same)
    return later.groupBy("doc_id", "version").agg(F.array_sort(F.collect_set(F.struct("start", "until"))).alias("spans"))


def _without(text: Column, spans: Column) -> Column:
    """The text without the bytes of ``spans``, whose starts and ends both ascend."""

    def left(data: Column) -> Column:
        def piece(i: Column) -> Column:
            start = F.coalesce(F.get(spans, i - 1)["until"], F.lit(0))
            until = F.coalesce(F.get(spans, i)["start"], F.octet_length(data))
            return F.substring(data, start + 1, F.greatest(until - start, F.lit(0))).cast("string")

        return F.array_join(F.transform(F.sequence(F.lit(0), F.size(spans)), piece), "")

    return once(text.cast("binary"), left)


def without_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated passages cut out of their texts.

    Adds n_chars_removed. All rows and columns stay; n_chars, if there, is
    brought up to date. Null, empty and short texts stay as they are, and so
    do rows without a doc_id. Rows that share a doc_id count as one document:
    an equal copy of a row is no repeat of it. A text that says the same over and
    over keeps the first time.
    """
    documents, named_back = set_aside(documents, {"_of", "_version", "_spans", "_text_version", "_left"})
    found = repeated_passages(documents).select(F.col("doc_id").alias("_of"), F.col("version").alias("_version"), F.col("spans").alias("_spans"))
    found = materialize(found, fresh_folder(documents.sparkSession, "spans"))
    # Only texts that may hold a repeat are moved to meet their spans.
    held, others = split_by_members(documents, "doc_id", found.select(F.col("_of").cast(documents.schema["doc_id"].dataType)))
    held = held.withColumn("_text_version", F.xxhash64("text"))
    joined = held.join(found, (held.doc_id == found["_of"]) & (held["_text_version"] == found["_version"]), "left")
    cut = F.col("_spans").isNotNull()
    result = joined.withColumn("_left", F.when(cut, _without(F.col("text"), F.col("_spans"))).otherwise(F.col("text")))
    removed = F.when(cut, F.length("text") - F.length("_left")).otherwise(0).cast("long").alias("n_chars_removed")
    own = {"text": F.col("_left").alias("text")}
    if "n_chars" in documents.columns:
        chars = F.length("_left").cast(documents.schema["n_chars"].dataType)
        own["n_chars"] = F.when(cut, chars).otherwise(F.col("n_chars")).alias("n_chars")
    kept = [c for c in documents.columns if c != "n_chars_removed"]
    result = result.select(*[own.get(c, F.col(f"`{c}`")) for c in kept], removed)
    return named_back(result.unionByName(others.select(*[F.col(f"`{c}`") for c in kept], F.lit(0).cast("long").alias("n_chars_removed"))))


def without_repeats_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`without_repeats` of the whole ``documents`` table."""
    return without_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
