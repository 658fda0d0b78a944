"""Score texts by the difference of two language models' cross-entropies.

A target model learns from texts one wants more of, a background model from
all texts. Both are n-gram models over the bytes of UTF-8, so they can be
compared on any text and language without unknown tokens. A text that the
target model finds easier than the background model does is close to the
target.

Every n-gram is counted exactly, in a table that grows with the texts.
Documents are dealt into bundles, and each bundle counts its distinct n-grams.
These counts move twice: by n-gram, to be added up and to meet the target's,
and back to their bundle, which is scored with the sums. So no task and no
driver ever holds the whole table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hirelake.llm.words import slices
from hirelake.sources.paths import fresh_folder
from hirelake.sources.staging import materialize

#: Bytes of the longest n-grams; up to 7 fit a 64-bit key.
ORDER = 5
#: Bytes of text, about, that are scored together.
BUNDLE_BYTES = 1 << 23
#: How many imagined tokens the shorter context weighs in a probability.
WEIGHT = 4.0
SCORES = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("loss_target", pa.float64()), ("loss_background", pa.float64()), ("score", pa.float64())])


def _grams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, the keys of the n-grams that end at each byte, and where these are whole.

    A key is the n-gram read as a number with digits from 1 to 256, so no two
    n-grams share one. Where a text has too few bytes before one, its n-gram
    isn't whole.
    """
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    gram = np.zeros(len(data), np.int64)
    for order in range(ORDER):
        gram[order:] += (data[: max(0, len(data) - order)].astype(np.int64) + 1) * 257**order
        yield gram, place >= order


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(bundle, gram, n) of texts in bundles; a bundle's n-gram may come in several rows."""

    def rows(bundle: int, parts: list) -> pa.RecordBatch:
        keys, n = _merged(parts)
        return pa.RecordBatch.from_pydict({"bundle": np.full(len(keys), bundle), "gram": keys, "n": n})

    held, size, now = [], 0, None
    for batch in batches:
        bundles = batch.column("bundle").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(bundles)) + 1).tolist(), len(bundles)]
        for first, end in zip(cuts, cuts[1:], strict=False):
            if first == end:
                continue
            if held and (now != bundles[first] or size > BUNDLE_BYTES):
                yield rows(now, held)
                held, size = [], 0
            now = bundles[first]
            for _, _, data, offsets in slices(batch.column("text").slice(first, end - first)):
                found = [np.unique(gram[whole], return_counts=True) for gram, whole in _grams(data, offsets)]
                held.append(tuple(np.concatenate(x) for x in zip(*found, strict=True)))
                size += len(data)
    if held:
        yield rows(now, held)


def _bundled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each row the number of its bundle, counted from the number of the task's first row."""
    size, bundle = 0, None
    for batch in batches:
        numbers = batch.column("number")
        if not len(numbers):
            continue
        bundle = numbers[0].as_py() if bundle is None else bundle
        lengths = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        ends = size + np.cumsum(lengths.astype(np.int64) + 1)
        size = int(ends[-1])
        columns = [pa.array(bundle + ends // BUNDLE_BYTES), numbers, batch.column("doc_id"), batch.column("text")]
        yield pa.RecordBatch.from_arrays(columns, ["bundle", "number", "doc_id", "text"])


def member_rows(held: DataFrame, members: DataFrame) -> DataFrame:
    """The rows of ``held`` (number, doc_id, text) whose doc_id is among ``members``, found without moving a text.

    Only ids are joined. The numbers of the rows found go to every task as one
    bit each, 64 to a word, so they take little even for many documents.
    """
    ids = members.select(F.col("doc_id").cast("long").alias("doc_id"))
    word, mark = F.shiftright("number", 6), F.expr("shiftleft(1L, cast(number & 63 as int))")
    found = held.select("number", "doc_id").join(ids, "doc_id", "left_semi")
    marks = found.groupBy(word.alias("word")).agg(F.bit_or(mark).alias("marks"))
    return held.join(F.broadcast(marks), word == F.col("word")).where(F.col("marks").bitwiseAND(mark) != 0).select(*held.columns)


def counts(texts: DataFrame) -> DataFrame:
    """(bundle, gram, n): how often each bundle of ``texts`` (bundle, text) has each of its n-grams.

    An n-gram of a bundle may come in several rows, whose n add up.
    """
    return texts.select("bundle", "text").mapInArrow(_count, "bundle long, gram long, n long")


def losses(grams: np.ndarray, model: np.ndarray, total: float) -> np.ndarray:
    """A model's loss in bits for the last byte of each n-gram.

    ``grams`` are in order, so shorter ones come first, and have all their
    prefixes and suffixes among them; ``model`` has their counts.
    """
    shares = np.zeros(len(grams))
    ends = np.searchsorted(grams, [257**n for n in range(ORDER + 1)])
    for n, (first, end) in enumerate(zip(ends, ends[1:], strict=False)):
        own, found = grams[first:end], model[first:end]
        shorter = shares[np.searchsorted(grams, own % 257**n)] if n else 1 / 256
        context = model[np.searchsorted(grams, own // 257)] if n else total
        shares[first:end] = (found + WEIGHT * shorter) / (np.maximum(context, found) + WEIGHT)
    return -np.log2(shares)


def score_likeness(documents: DataFrame, target: DataFrame) -> DataFrame:
    """Score how much closer each document is to the ``target`` texts than to all documents.

    ``target`` has the texts in a column text, or only the doc_id of documents
    whose texts to take; these are then read in place.

    The background counts are scaled to the target's size, so that neither
    model is surer for having seen more. Returns one row per input row: doc_id,
    n_tokens, loss_target and loss_background (bits per token) and score, the
    background's loss less the target's: higher is closer to the target. A null
    or empty text has no tokens, no losses and a score of 0; with an empty
    target every token costs that model 8 bits.
    """
    spark = documents.sparkSession
    rows = documents.select(F.monotonically_increasing_id().alias("number"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    held = materialize(rows.mapInArrow(_bundled, "bundle long, number long, doc_id long, text string"), fresh_folder(spark, "bundles"))
    target = target if "text" in target.columns else member_rows(held, target)
    own = counts(target.select(F.lit(0).cast("long").alias("bundle"), "text")).groupBy("gram").agg(F.sum("n").alias("target"))
    own = materialize(own, fresh_folder(spark, "target"))
    totals = [float(own.where(F.col("gram") <= 256).agg(F.sum("target")).first()[0] or 0)]
    totals.append(float(held.agg(F.sum(F.octet_length("text"))).first()[0] or 0))
    scale = totals[0] / max(1.0, totals[1])
    everywhere = F.sum("n").over(Window.partitionBy("gram"))
    known = counts(held).select("bundle", "gram", everywhere.alias("background")).join(own, "gram", "left")
    known = known.select("bundle", "gram", F.coalesce("target", F.lit(0)).alias("target"), "background")

    def run(texts: pa.Table, table: pa.Table) -> pa.Table:
        grams = table["gram"].to_numpy()
        order = np.argsort(grams)
        grams = grams[order]
        bits = [losses(grams, table["target"].to_numpy()[order].astype(float), totals[0])]
        bits.append(losses(grams, table["background"].to_numpy()[order] * scale, totals[1] * scale))
        parts = []
        for batch in texts.select(["doc_id", "text"]).to_batches():
            for start, end, data, offsets in slices(batch.column("text")):
                n = np.diff(offsets)
                none = n == 0
                means = []
                longest = np.zeros(len(data), np.int64)
                for gram, whole in _grams(data, offsets):
                    np.copyto(longest, gram, where=whole)
                at = np.searchsorted(grams, longest)
                for loss in bits:
                    total = np.concatenate([[0.0], np.cumsum(loss[at])])
                    means.append((total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(n, 1))
                parts.append(
                    pa.RecordBatch.from_pydict(
                        {
                            "doc_id": batch.column("doc_id").slice(start, end - start),
                            "n_tokens": n,
                            "loss_target": pa.array(means[0], mask=none),
                            "loss_background": pa.array(means[1], mask=none),
                            "score": means[1] - means[0],
                        }
                    )
                )
        return pa.Table.from_batches(parts, SCORES)

    columns = "doc_id long, n_tokens long, loss_target double, loss_background double, score double"
    return held.drop("number").groupBy("bundle").cogroup(known.groupBy("bundle")).applyInArrow(run, columns)


def score_likeness_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all ``documents`` by their likeness to those that ``labels`` marks as good and not toxic."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    good = spark.read.parquet(f"{tables_dir}/labels.parquet").where("quality = 1 and toxic = 0").select("doc_id")
    return score_likeness(documents, good)
