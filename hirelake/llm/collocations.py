"""Mine phrases whose words belong together, from short phrases to longer ones.

A phrase can only be frequent if the shorter phrases inside it are. So each
pass over the documents counts the phrases of one size whose parts have proved
frequent, exactly, by 64-bit hashes. Only a bitmap of fixed size travels from
pass to pass (see :mod:`hirelake.llm.tallies`).

The text of a phrase is needed once, however many tasks find it. So the
documents are dealt to shards by a hash of their text, every frequent phrase
names one shard that holds it, and a last pass reads its text there alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.ranks import first_rows
from hirelake.llm.tallies import Part, batches_of, cut, lower, mark, marked, no_marks, tallied
from hirelake.llm.words import find_words, mix, slices
from hirelake.sources.paths import fresh_folder
from hirelake.sources.staging import materialize

#: Words of the longest phrase.
MOST_WORDS = 4
#: Parts that the documents are dealt to; the more there are, the fewer documents give a phrase's text.
SHARDS = 1 << 12

_BLANKS = b" \t"
_MARKS = b".,;:!?\n\x0b\x0c\r"
_ENDS_PIECE = np.zeros(256, np.int64)
_ENDS_PIECE[list(_MARKS)] = 1
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _phrases(data: np.ndarray, offsets: np.ndarray, languages: np.ndarray):
    """The words of some rows, and keys[k][i] and whole[k][i]: the hash of the
    k + 1 words from word i on, and whether they lie in one piece of text."""
    words = find_words(data, offsets, _BLANKS + _MARKS)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
    ended = np.concatenate([[0], np.cumsum(_ENDS_PIECE[data])])
    follows = (ended[words.starts[1:]] == ended[words.ends[:-1]]) & (row[1:] == row[:-1])
    keys, whole = [mix(words.hashes + languages[row])], [np.ones(len(row), bool)]
    for k in range(1, min(MOST_WORDS, len(row))):
        keys.append(mix(keys[-1][:-1] * _STEP + words.hashes[k:]))
        whole.append(whole[-1][:-1] & follows[k - 1 :])
    return words, row, keys, whole


def _mined(size: int, known):
    """(shard, key, n) for phrases of ``size`` words whose parts are known to be frequent."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Part]:
        marks = known.value
        for batch in batches:
            languages, shards = batch["language"].to_numpy().view(np.uint64), batch["shard"].to_numpy()
            for start, end, data, offsets in slices(batch["text"]):
                _, row, keys, whole = _phrases(data, offsets, languages[start:end])
                if len(keys) < size:
                    continue
                likely = whole[size - 1]
                if size > 1:
                    frequent = marked(keys[size - 2], marks)
                    likely = likely & frequent[:-1] & frequent[1:]
                at = np.flatnonzero(likely)
                yield keys[size - 1][at], np.ones((1, len(at)), np.int64), pa.table({"shard": shards[start + row[at]]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, sums, shards in tallied(parts(batches)):
            yield from batches_of({"key": keys.view(np.int64), "n": sums[0]}, shards)

    return run


def _named(known):
    """(lang, phrase, key, n) for every phrase that may be known in its document's shard.

    The phrase '' counts all words; n is 0 for the others.
    """

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Part]:
        marks = known.value
        for batch in batches:
            languages, names = batch["language"].to_numpy().view(np.uint64), batch["lang"]
            shards = batch["shard"].to_numpy().astype(np.uint64)
            for start, end, data, offsets in slices(batch["text"]):
                words, row, keys, whole = _phrases(data, offsets, languages[start:end])
                text = lower(data)
                yield (
                    languages[start:end],
                    np.diff(words.first)[None],
                    pa.table({"lang": names[start:end], "phrase": pa.array([""] * (end - start))}),
                )
                places = shards[start + row]
                places = places << np.uint64(52) ^ places << np.uint64(26)
                for k in range(len(keys)):
                    at = np.flatnonzero(whole[k] & marked(keys[k] ^ places[: len(keys[k])], marks[k]))
                    at = at[np.unique(keys[k][at], return_index=True)[1]]
                    phrase = cut(text, words.starts[at], words.ends[at + k])
                    labels = pa.table({"lang": names.take(pa.array(start + row[at])), "phrase": phrase})
                    yield keys[k][at], np.zeros((1, len(at)), np.int64), labels

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, sums, labels in tallied(parts(batches)):
            yield from batches_of({"key": keys.view(np.int64), "n": sums[0]}, labels)

    return run


def phrase_counts(documents: DataFrame, support: int = 30, shards: int = SHARDS) -> DataFrame:
    """(lang, phrase, n): how often each phrase of 1 to 4 words is found, if ``support`` times or more.

    A row with the phrase '' counts all words of the language. Words are
    joined by one space. See :func:`collocations` for what a phrase is.
    """
    spark = documents.sparkSession
    lang = F.coalesce(F.col("lang"), F.lit("und"))
    shard = F.pmod(F.xxhash64("text"), F.lit(shards)).cast("int").alias("shard")
    texts = documents.select(lang.alias("lang"), F.xxhash64(lang).alias("language"), shard, "text")
    folder, known, places, found = fresh_folder(spark, "frequent"), no_marks(), [], []
    for size in range(1, MOST_WORDS + 1):
        mined = texts.mapInArrow(_mined(size, spark.sparkContext.broadcast(known)), "shard int, key long, n long")
        sums = mined.groupBy("key").agg(F.sum("n").alias("found"), F.min("shard").alias("shard"))
        frequent = materialize(sums.where(F.col("found") >= support), f"{folder}/{size}")
        known = mark(frequent.select("key"))
        # The key, moved to another place of the bitmap by the shard.
        places.append(mark(frequent.selectExpr("key ^ shiftleft(cast(shard as long), 52) ^ shiftleft(cast(shard as long), 26)")))
        found.append(frequent.select("key", "found"))
    named = texts.mapInArrow(_named(spark.sparkContext.broadcast(places)), "lang string, phrase string, key long, n long")
    # Words of a phrase may be parted by several blanks.
    phrase = F.regexp_replace("phrase", "[ \t]+", " ").alias("phrase")
    once = named.groupBy("key", "lang", phrase).agg(F.sum("n").alias("n"))
    n = F.when(F.col("phrase") == "", F.col("n")).otherwise(F.col("found")).alias("n")
    return once.join(reduce(DataFrame.union, found), "key", "left").select("lang", "phrase", n).where("n is not null")


def collocations(
    documents: DataFrame, support: int = 30, most: int = 2000, within: int = 80, shards: int = SHARDS
) -> DataFrame:
    """Each language's best phrases: lang, rank, phrase, a, l, r, n and score.

    Texts end in pieces at ``.,;:!?`` and line ends, and pieces part into words
    at blanks; A-Z count as lower case. A phrase is 2 to 4 words of one piece
    found ``support`` times or more (``a``). Cut in two, its parts are found
    ``l`` and ``r`` times, and it scores floor(2000000 a / (l + r)); the
    lowest-scoring cut counts, the earliest of equal ones. ``n`` counts the
    language's words. Phrases that lie inside a longer one with ``within``
    percent of their count or more are left out. The ``most`` best come back,
    equal scores by ``a``, then by phrase.

    Every row is a document of its own, repeated ones too. A null text has no
    words, a null language is ``und``, and other columns play no part.
    """
    spark = documents.sparkSession
    counts = materialize(phrase_counts(documents, support, shards), fresh_folder(spark, "phrases"))
    words = F.split("phrase", " ")
    phrases = counts.where(F.instr("phrase", " ") > 0).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))

    inner = F.expr(
        "flatten(transform(sequence(2, size(words) - 1), k ->"
        " transform(sequence(1, size(words) - k + 1), i -> array_join(slice(words, i, k), ' '))))"
    )
    longer = phrases.where(F.size("words") > 2).select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
    longest = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    covered = F.coalesce(F.lit(100) * F.col("longer") >= F.lit(within) * F.col("a"), F.lit(False))
    alone = phrases.join(longest, ["lang", "phrase"], "left").where(~covered)

    cuts = alone.select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k",
        F.expr("array_join(slice(words, 1, k), ' ')").alias("left"),
        F.expr("array_join(slice(words, k + 1, size(words) - k), ' ')").alias("right"),
    )
    known = counts.where("phrase <> ''")
    lefts = known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    rights = known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    # In decimals, as the product may pass 64 bits.
    score = F.expr("(2000000BD * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + r)").alias("score")
    scored = cuts.join(lefts, ["lang", "left"]).join(rights, ["lang", "right"]).select("lang", "phrase", "a", "k", "l", "r", score)
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best = first_rows(
        lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"),
        ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], most,
    )
    totals = counts.where("phrase = ''").select("lang", "n")
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`collocations` of the ``documents`` table."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
