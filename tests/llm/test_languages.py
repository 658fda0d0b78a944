"""Language identification: accuracy on held-out documents and odd rows."""

from __future__ import annotations

import tracemalloc
import zlib

import numpy as np
import pyarrow as pa

from hirelake.llm.languages import FEATURES, family, features, identify_languages, identify_languages_table
from tests.llm.samples import odd_documents


def test_held_out_accuracy(spark, sf01):
    lang = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang").collect()}
    rows = identify_languages_table(spark, sf01).collect()
    assert sorted(r.doc_id for r in rows) == sorted(lang)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    held = [r for r in rows if r.held_out and lang[r.doc_id]]
    right = sum(r.lang_pred == lang[r.doc_id] for r in held)
    assert right >= 0.97 * len(held)
    assert all(0 <= r.score <= 1 for r in rows)


def test_features_do_not_depend_on_neighbours():
    texts = ["Der Hund", None, "", "le chien " * 50, "12 %"]
    together = np.vstack([m for _, m in features(pa.array(texts))])
    alone = np.vstack([m for t in texts for _, m in features(pa.array([t], pa.string()))])
    assert np.allclose(together, alone)


def test_features_are_shares_of_ngrams():
    texts = ["Der Hund!", None, "", "a", "ab", "abc", "caf\u00e9 12", "abcd " * 300] * 5
    found = np.vstack([m for _, m in features(pa.array(texts))])
    assert len(found) == len(texts)
    for text, row in zip(texts, found, strict=True):
        folded = [c if c > 127 else ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in (text or "").encode()]
        counts = np.zeros(FEATURES)
        for size in range(1, 5):
            for i in range(len(folded) - size + 1):
                gram = sum(c * 257**k for k, c in enumerate(folded[i : i + size]))
                counts[gram * 0x9E3779B97F4A7C15 % 2**64 >> 52] += 1
        assert np.allclose(row, np.sqrt(counts / max(1, counts.sum())))


def test_features_take_little_memory():
    texts = pa.array(["le chien et le chat " * 100] * 500)
    tracemalloc.start()
    rows = sum(len(matrix) for _, matrix in features(texts))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # A matrix of 500 rows takes 16 MB.
    assert rows == 500 and peak < 40e6


def test_unlisted_languages_are_families():
    assert family("de") == family("en") != family("fr") and family("eu") == "eu"


def test_odd_rows(spark):
    rows = identify_languages(odd_documents(spark)).collect()
    assert len(rows) == 8
    assert {r.lang_pred for r in rows if r.doc_id in (1, 2, 3)} == {"und"}
    learned = {r.lang for r in odd_documents(spark).collect() if r.doc_id and r.text and zlib.crc32(str(r.doc_id).encode()) % 3 != 1}
    assert {r.lang_pred for r in rows if r.doc_id in (4, 5, 6)} <= (learned or {"und"})
    assert identify_languages(odd_documents(spark).limit(0)).count() == 0
    unlabelled = odd_documents(spark).selectExpr("doc_id", "text", "cast(null as string) lang")
    assert {r.lang_pred for r in identify_languages(unlabelled).collect()} == {"und"}
