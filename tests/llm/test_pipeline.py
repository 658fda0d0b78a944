"""The corpus pipeline from end to end."""

from __future__ import annotations

import corpus_pipeline
from hirelake.llm.decontamination import without_benchmark
from hirelake.llm.quality_rules import kept_documents
from hirelake.llm.repeated_lines import without_repeats
from tests.llm.samples import documents


def test_stages_follow_each_other(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, n = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
        assert docs.columns == columns
    result = corpus_pipeline.run(spark, sf001)
    assert result.columns[: len(columns)] == columns and {"rate", "copies"} <= set(result.columns)
    assert 0.3 * n < result.count() < n
    assert result.select("doc_id").distinct().count() == result.count()


def test_stages_keep_columns_that_bear_their_own_names(spark):
    # Made-up rows with a column for every name that the stages use inside.
    names = ["_of", "_version", "_lines", "_text_version", "rules", "rules_before", "hits"]
    text = " ".join(f"Word{i} and more." for i in range(30))
    rows = documents(spark, [text, None, "", text]).selectExpr("*", *[f"'{n}' as `{n}`" for n in names])
    benchmark = spark.createDataFrame([(1, "nothing of this")], "item_id long, text string")
    for stage in (kept_documents, lambda d: without_repeats(d).drop("n_chars_removed"), lambda d: without_benchmark(d, benchmark)):
        out = stage(rows)
        assert out.columns == rows.columns
        found = out.collect()
        assert found and all(row[name] == name for row in found for name in names)
