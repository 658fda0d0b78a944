"""The quality model: held-out accuracy, and odd rows."""

from __future__ import annotations

import os
import zlib

from hirelake.llm.quality_model import score_quality, score_quality_table
from tests.conftest import data_root
from tests.llm.samples import odd_documents


def test_held_out_documents_are_told_apart(spark):
    tables = os.path.join(data_root(), "sf0.1")
    quality = {r.doc_id: r.quality for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    rows = score_quality_table(spark, tables).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id in quality]
    good = sorted(r.score for r in held if quality[r.doc_id] == 1)
    bad = sorted(r.score for r in held if quality[r.doc_id] == 0)
    ordered = sum(g > b for g in good for b in bad) / (len(good) * len(bad))
    right = sum(r.predicted == quality[r.doc_id] for r in held) / len(held)
    caught = sum(r.predicted == 0 for r in held if quality[r.doc_id] == 0) / len(bad)
    print(ordered, right, caught)
    assert ordered > 0.97 and right > 0.97 and caught > 0.85


def test_odd_rows(spark):
    labels = spark.createDataFrame([(5, 0), (6, 1), (4, 1), (4, 1), (3, None), (None, 1), (2, 1)], "doc_id long, quality int")
    rows = score_quality(odd_documents(spark), labels).collect()
    assert len(rows) == 8 and all(0 <= r.score <= 1 for r in rows)
    assert {r.score for r in score_quality(odd_documents(spark), labels.limit(0)).collect()} == {0.5}
    assert score_quality(odd_documents(spark).limit(0), labels).count() == 0
