"""Identify the language of texts: first its family, then the language.

Both steps use linear support vector machines over hashed character n-grams.
Languages are told apart inside a family by one machine for each pair, which
has to know only what parts two close relatives; the pairs vote. Models are
fitted on a bounded sample of labelled texts and applied to every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.words import slices

#: Families of common languages; any other language is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr"),
}
UNKNOWN = "und"
#: Labelled texts per language, about, that the models are fitted on.
SAMPLE = 800
FEATURES = 4096
#: Texts counted together: few, so that their counts stay in a processor's cache.
_AT_ONCE = 16

_FOLD = np.full(256, 32, np.uint64)
_FOLD[128:] = np.arange(128, 256)
_FOLD[65:91] = _FOLD[97:123] = np.arange(97, 123)
_HASHED = _FOLD * np.uint64(0x9E3779B97F4A7C15)


def family(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


def _counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row for each text ``data[offsets[i]:offsets[i + 1]]``: how many of its n-grams fall into each bucket."""
    rows, lengths = len(offsets) - 1, np.diff(offsets)
    own = _HASHED[data]
    row = np.repeat(np.arange(rows, dtype=np.uint64) * np.uint64(FEATURES), lengths)
    gram = np.zeros(len(data), np.uint64)
    total = np.zeros(rows * FEATURES + 1, np.int64)
    for size in range(4):
        gram *= np.uint64(257)
        gram[size:] += own[: len(own) - size]
        cell = gram >> np.uint64(52)
        cell += row
        for k in range(size):  # an n-gram that would begin before its text counts in a cell of no row
            cell[offsets[:-1][lengths > k] + k] = rows * FEATURES
        total += np.bincount(cell.view(np.int64), minlength=len(total))
    return total[:-1].reshape(rows, FEATURES)


def features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, matrix) for slices of a text column: square roots of n-gram shares, of length 1.

    The n-grams are of one to four bytes, letters lower-cased and all but letters read as blanks.
    """
    for start, end, data, offsets in slices(texts):
        for low in range(0, end - start, 500):
            ends = offsets[low : low + 501]
            matrix = np.empty((len(ends) - 1, FEATURES))
            for at in range(0, len(matrix), _AT_ONCE):
                own = ends[at : at + _AT_ONCE + 1]
                roots = np.sqrt(_counts(data[own[0] : own[-1]], own - own[0]))
                matrix[at : at + _AT_ONCE] = roots / np.maximum(np.linalg.norm(roots, axis=1, keepdims=True), 1e-9)
            yield start + low, matrix


def fit_machine(x: np.ndarray, positive: np.ndarray) -> np.ndarray:
    """Weights (and bias, last) of a linear support vector machine with squared hinge loss."""
    x = np.hstack([x, np.ones((len(x), 1))])
    sign = np.where(positive, 1.0, -1.0)
    weight = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum()))
    w = momentum = np.zeros(x.shape[1])
    for _ in range(200):
        short = np.maximum(0, 1 - sign * (x @ w))
        momentum = 0.9 * momentum + x.T @ (weight * sign * short) - 1e-4 * w
        w = w + 0.2 * momentum
    return w


@dataclass
class Model:
    """Machines for pairs of families, and for pairs of languages in each family."""

    families: dict[str, list[str]] = field(default_factory=dict)
    machines: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)

    def _vote(self, x: np.ndarray, names: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The index in ``names`` with most votes for each row, and its confidence."""
        votes = np.zeros((len(x), len(names)))
        for a, b in combinations(range(len(names)), 2):
            w = self.machines[names[a], names[b]]
            sure = 1 / (1 + np.exp(-3 * (x @ w[:-1] + w[-1])))
            votes[:, a] += sure
            votes[:, b] += 1 - sure
        best = votes.argmax(axis=1)
        return best, votes[np.arange(len(x)), best] / max(1, len(names) - 1) if len(names) > 1 else np.ones(len(x))

    def predict(self, x: np.ndarray) -> tuple[list[str], np.ndarray]:
        names = sorted(self.families)
        chosen, score = self._vote(x, names)
        languages = np.full(len(x), UNKNOWN, object)
        for k, name in enumerate(names):
            rows = np.flatnonzero(chosen == k)
            own, sure = self._vote(x[rows], self.families[name])
            languages[rows] = np.array(self.families[name], object)[own]
            score[rows] *= sure
        return list(languages), score


def fit(x: np.ndarray, labels: np.ndarray) -> Model:
    """Fit all machines on feature rows and their languages."""
    model = Model()
    for language in sorted(set(labels)):
        model.families.setdefault(family(language), []).append(language)
    of = np.array([family(language) for language in labels])
    for groups, names in ((of, sorted(model.families)), *((labels, own) for own in model.families.values())):
        for a, b in combinations(names, 2):
            rows = (groups == a) | (groups == b)
            model.machines[a, b] = fit_machine(x[rows], groups[rows] == a)
    return model


def train(labelled: DataFrame) -> Model:
    """Fit a model on about ``SAMPLE`` texts of each language of ``labelled`` (doc_id, text, lang).

    The sample goes by a hash of doc_id. Its texts are read whole; only their
    feature rows, of a fixed size, come to the driver.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, matrix in features(batch.column(0)):
                packed = [r.tobytes() for r in matrix.astype(np.float16)]
                yield pa.RecordBatch.from_pydict({"row": pa.array(packed, pa.binary()), "lang": batch.column(1).slice(start, len(packed))})

    known = labelled.where("lang is not null and text is not null").select(
        "text", "lang", (F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1_000_000)) / 1_000_000).alias("draw")
    )
    counts = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return Model()
    share = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, SAMPLE / n))])
    sample = known.where(F.col("draw") < share[F.col("lang")]).select("text", "lang")
    found = sample.mapInArrow(rows, "row binary, lang string").collect()
    x = np.array([np.frombuffer(r.row, np.float16) for r in found], np.float64).reshape(len(found), FEATURES)
    return fit(x, np.array([r.lang for r in found], object))


def _identify(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = batch.column("text")
            for start, matrix in features(texts):
                own = texts.slice(start, len(matrix))
                readable = np.array([any(map(str.isalpha, t.as_py() or "")) for t in own]) & bool(model.families)
                languages, score = model.predict(matrix) if model.families else ([UNKNOWN] * len(own), np.zeros(len(own)))
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column("doc_id").slice(start, len(own)),
                        "held_out": batch.column("held_out").slice(start, len(own)),
                        "lang_pred": pa.array([v if ok else UNKNOWN for v, ok in zip(languages, readable, strict=True)], pa.string()),
                        "score": np.where(readable, score, 0.0),
                    }
                )

    return run


def identify_languages(documents: DataFrame) -> DataFrame:
    """Predict the language of every document from its text alone.

    Models learn from the texts with a ``lang`` whose ``crc32(doc_id) % 3`` is
    not 1; the others are held out. Returns one row per input row: doc_id,
    held_out, lang_pred (a learned language, or ``und`` for a text that is null
    or has no letter, or if nothing could be learned) and score (0 to 1, 0 for
    ``und``). A row without a doc_id is predicted but not learned from.
    """
    rest = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang", F.coalesce(rest == 1, F.lit(True)).alias("held_out"))
    shared = documents.sparkSession.sparkContext.broadcast(train(texts.where("not held_out")))
    return texts.drop("lang").mapInArrow(_identify(shared), "doc_id long, held_out boolean, lang_pred string, score double")


def identify_languages_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`identify_languages` of the whole ``documents`` table."""
    return identify_languages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
