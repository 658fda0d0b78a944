"""Score the quality of texts with a small neural network over word vectors.

Word vectors come from random indexing: every word has a fixed, sparse random
index vector, and its context vector is the sum of the index vectors of its
neighbours over all documents. A document is the mean and the spread of its
words' vectors, and how close each vector is to the one before. A two-layer network learns labels from a bounded sample of
such rows, and a temperature fitted on labels it has not learned from turns
its output into probabilities.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.words import WHITE_SPACE, Words, find_words, slices

#: Words are hashed to so many rows of the vector table, which bounds it.
BUCKETS = 8192
DIMENSIONS = 32
#: Neighbours on each side that count as context.
REACH = 2
#: Labelled documents, about, that the network is fitted on.
SAMPLE = 12_000
HIDDEN = 24
LEAST_SCORE = 0.3

_MARKS = string.punctuation.encode()


def _buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray]:
    """Words (each punctuation mark is one) and their rows of the vector table."""
    found = find_words(data, offsets, WHITE_SPACE, _MARKS)
    return found, (found.hashes % np.uint64(BUCKETS)).astype(np.int64)


def _context(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of index vectors, one (cell, total) row for each cell that isn't 0."""
    up = np.random.default_rng(11).integers(0, DIMENSIONS, (2, BUCKETS))
    total = np.zeros(BUCKETS * DIMENSIONS, np.int64)
    for batch in batches:
        for _, _, data, offsets in slices(batch.column(0)):
            found, bucket = _buckets(data, offsets)
            row = np.repeat(np.arange(len(offsets) - 1), np.diff(found.first))
            for step in range(1, REACH + 1):
                near = row[step:] == row[:-step]
                left, right = bucket[:-step][near], bucket[step:][near]
                for word, other in ((left, right), (right, left)):
                    for sign, place in zip((1, -1), up, strict=True):
                        total += sign * np.bincount(word * DIMENSIONS + place[other], minlength=len(total))
    cells = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"cell": cells.astype(np.int32), "total": total[cells]})


def word_vectors(texts: DataFrame) -> np.ndarray:
    """The context vectors (``BUCKETS`` x ``DIMENSIONS``, each of length 1) of all words of ``text``.

    Tasks send sums, which Spark adds up; the driver gets the finished table.
    """
    rows = texts.select("text").mapInArrow(_context, "cell int, total long").groupBy("cell").agg(F.sum("total").alias("total"))
    vectors = np.zeros(BUCKETS * DIMENSIONS)
    for r in rows.collect():
        vectors[r.cell] = r.total
    vectors = vectors.reshape(BUCKETS, DIMENSIONS)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(texts: pa.Array, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, matrix): the pooled word vectors of each text.

    A row has their mean, their spread, the mean closeness of neighbours, the
    share of neighbours that are equal, and the number of words on a log scale.
    """
    for start, end, data, offsets in slices(texts):
        found, bucket = _buckets(data, offsets)
        n = np.diff(found.first)
        out = np.zeros((end - start, 2 * DIMENSIONS + 3))
        full = np.flatnonzero(n)
        if len(full):
            words = vectors[bucket]
            mean = np.add.reduceat(words, found.first[full], axis=0, dtype=np.float64) / n[full, None]
            square = np.add.reduceat(words * words, found.first[full], axis=0, dtype=np.float64) / n[full, None]
            close = np.einsum("ij,ij->i", words, words[np.maximum(np.arange(len(words)) - 1, 0)])
            close[found.first[full]] = 0
            near = np.stack([close, close > 0.999], axis=1)
            near = np.add.reduceat(near, found.first[full], axis=0, dtype=np.float64) / n[full, None]
            out[full] = np.hstack([mean, np.sqrt(np.maximum(0, square - mean**2)), near, np.log1p(n[full, None]) / 5])
        yield start, out


@dataclass
class Network:
    """Two layers, on inputs shifted and scaled, with a temperature."""

    shift: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        w1, b1, w2, b2 = self.weights
        hidden = np.maximum(0, x @ w1 + b1)
        return hidden, hidden @ w2 + b2

    def score(self, rows: np.ndarray) -> np.ndarray:
        _, out = self._forward((rows - self.shift) / self.scale)
        return 1 / (1 + np.exp(-np.clip(out / self.temperature, -30, 30)))


def fit(x: np.ndarray, good: np.ndarray) -> Network:
    """Fit the network on four fifths of the rows, and its temperature on the rest."""
    rng = np.random.default_rng(5)
    shift, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    inputs = (x - shift) / scale
    limits = np.sqrt(2 / x.shape[1]), np.sqrt(2 / HIDDEN)
    net = Network(shift, scale, [rng.normal(0, limits[0], (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, limits[1], HIDDEN), np.zeros(1)])
    order = rng.permutation(len(x))
    held, learned = order[: len(x) // 5], order[len(x) // 5 :]
    mean = [np.zeros_like(w) for w in net.weights]
    square = [np.zeros_like(w) for w in net.weights]
    step = 0
    for _ in range(60):
        for part in np.array_split(rng.permutation(learned), max(1, len(learned) // 64)):
            hidden, out = net._forward(inputs[part])
            error = (1 / (1 + np.exp(-np.clip(out, -30, 30))) - good[part]) / len(part)
            back = np.outer(error, net.weights[2]) * (hidden > 0)
            slopes = [inputs[part].T @ back, back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]
            step += 1
            for k, slope in enumerate(slopes):
                slope = slope + 1e-4 * net.weights[k]
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.999 * square[k] + 0.001 * slope**2
                net.weights[k] -= 0.003 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    if len(held):
        _, out = net._forward(inputs[held])
        sign = np.where(good[held] > 0, 1, -1)
        net.temperature = min(np.geomspace(0.5, 10, 40), key=lambda t: np.logaddexp(0, -sign * out / t).mean())
    return net


def train(documents: DataFrame, labels: DataFrame, vectors: np.ndarray) -> Network | None:
    """Fit the network on about ``SAMPLE`` labelled documents, chosen by a hash of doc_id.

    Returns None if there is nothing to learn from.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, matrix in pooled(batch.column(0), vectors):
                packed = [r.tobytes() for r in matrix.astype(np.float32)]
                yield pa.RecordBatch.from_pydict({"row": pa.array(packed, pa.binary()), "quality": batch.column(1).slice(start, len(packed))})

    draw = F.pmod(F.xxhash64("doc_id", F.lit("quality sample")), F.lit(1_000_000)) / 1_000_000
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    n = known.count()
    sample = known.where(draw < min(1.0, SAMPLE / max(1, n)))
    found = documents.join(F.broadcast(sample), "doc_id").select("text", "quality").mapInArrow(rows, "row binary, quality int").collect()
    if not found:
        return None
    return fit(np.array([np.frombuffer(r.row, np.float32) for r in found], float), np.array([r.quality for r in found], float))


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document's text by what ``labels`` (doc_id, quality) mark as good.

    Only documents whose ``crc32(doc_id) % 5`` is not 0 are learned from; the
    others are held out. Returns one row per input row: doc_id, held_out,
    score (0 to 1, higher for better) and predicted (1 from ``LEAST_SCORE``
    on). Null and wordless texts are scored as texts of no words. Without any
    label to learn from, every score is 0.5.
    """
    rest = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(rest == 0, F.lit(True)).alias("held_out"))
    vectors = word_vectors(texts)
    network = train(texts.where("not held_out"), labels.select("doc_id", "quality").where(rest != 0), vectors)
    shared = documents.sparkSession.sparkContext.broadcast((vectors, network))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, network = shared.value
        for batch in batches:
            for start, matrix in pooled(batch.column("text"), vectors):
                score = network.score(matrix) if network else np.full(len(matrix), 0.5)
                own = [batch.column(c).slice(start, len(matrix)) for c in ("doc_id", "held_out")]
                predicted = (score >= LEAST_SCORE).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*own, pa.array(score), pa.array(predicted)], ["doc_id", "held_out", "score", "predicted"])

    return texts.mapInArrow(run, "doc_id long, held_out boolean, score double, predicted int")


def score_quality_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`score_quality` of the whole ``documents`` table by the ``labels`` table."""
    return score_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet"))
