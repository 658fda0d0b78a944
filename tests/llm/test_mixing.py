"""Mixing rates: targets are met, labels are predicted, and odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hirelake.llm.mixing import mix, mix_languages_table
from tests.llm.samples import documents, odd_documents


def shares(rows) -> dict[str, float]:
    total = sum(r.rate * r.n_tokens for r in rows)
    return {d: sum(r.rate * r.n_tokens * r.domains[d] for r in rows) / total for d in rows[0].domains}


def test_languages_get_equal_shares(spark, sf01):
    rows = mix_languages_table(spark, sf01).collect()
    stored = spark.read.parquet(f"{sf01}/documents.parquet")
    assert len(rows) == stored.count()
    assert all(share == pytest.approx(0.25, abs=0.002) for share in shares(rows).values())
    sure = [r for r in rows if r.lang and r.n_tokens >= 20]
    assert sum(max(r.domains, key=r.domains.get) == r.lang for r in sure) >= 0.97 * len(sure)
    assert all(r.rate >= 0 and abs(r.copies - r.rate) < 1 for r in rows)


def test_unwanted_domains_get_nothing(spark):
    table = documents(spark, [f"{'red green blue' if i % 3 else 'uno dos tres'} " * (5 + i % 4) for i in range(90)])
    labelled = table.where("doc_id < 60").select("doc_id", F.when(F.col("text").startswith("red"), "colour").otherwise("number").alias("domain"))
    rows = mix(table, labelled, {"colour": 1.0}).collect()
    assert shares(rows)["colour"] > 0.99
    assert all(r.rate < 0.05 for r in rows if r.text.startswith("uno"))


def test_keeping_all_thins_out_no_document(spark):
    kinds = ["red green blue"] * 6 + ["uno dos tres"] * 2 + ["red uno green dos"] * 2
    table = documents(spark, [f"{kinds[i % 10]} " * (5 + i % 4) for i in range(200)])
    first = F.when(F.col("text").startswith("red green"), "colour").when(F.col("text").startswith("uno"), "number")
    rows = mix(table, table.select("doc_id", first.alias("domain")), keep_all=True).collect()
    assert all(r.rate >= 1 and r.copies >= 1 for r in rows)
    assert shares(rows) == {"colour": pytest.approx(0.5, abs=0.002), "number": pytest.approx(0.5, abs=0.002)}
    alike = documents(spark, ["red green blue"] * 20)
    halves = alike.select("doc_id", F.when(F.col("doc_id") < 15, "a").otherwise("b").alias("domain"))
    assert {r.rate for r in mix(alike, halves, keep_all=True).collect()} == {1.0}


def test_odd_rows(spark):
    table = odd_documents(spark)
    labelled = table.select("doc_id", F.col("lang").alias("domain"))
    rows = mix(table, labelled).collect()
    assert len(rows) == 8 and all(r.rate >= 0 for r in rows)
    assert {r.rate for r in mix(table, labelled.limit(0)).collect()} == {1.0}
    assert mix(table.limit(0), labelled).count() == 0
    assert mix(table, labelled, {"xx": 1.0}).where("rate <> 1").count() == 0
