"""Repeated passages, compared with a plain search for shared runs of words."""

from __future__ import annotations

import random
import re

from hirelake.llm.repeated_lines import without_repeats, without_repeats_table
from tests.llm.samples import documents, odd_documents, words

PASSAGE = 50


def runs(text: str | None, size: int) -> list[tuple[str, ...]]:
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return [tuple(found[i : i + size]) for i in range(len(found) - size + 1)]


def recall(before: dict[int, str | None], after: dict[int, str | None]) -> tuple[int, int]:
    """How many texts shared a passage with an earlier one, and how many still do."""
    seen, shared, left = set(), 0, 0
    for doc in sorted(before):
        if not seen.isdisjoint(runs(before[doc], PASSAGE)):
            shared += 1
            left += not seen.isdisjoint(runs(after[doc], PASSAGE))
        seen.update(runs(before[doc], PASSAGE))
    return shared, left


def cleaned(rows) -> dict[int, str | None]:
    return {r.doc_id: r.text for r in rows.collect()}


def test_long_passages_go_wherever_they_stand(spark):
    rng = random.Random(4)
    prose = lambda n: " ".join(w + rng.choice(["", "", "", "", ",", ".", ".\n"]) for w in words(rng, n))
    passages = [" ".join(words(rng, 60)) for _ in range(8)] + [prose(60) for _ in range(8)]
    texts = [f"{prose(rng.randint(0, 90))} {rng.choice(passages)} {prose(rng.randint(0, 90))}" for _ in range(150)]
    after = cleaned(without_repeats(documents(spark, texts)))
    shared, left = recall(dict(enumerate(texts)), after)
    assert shared > 100
    assert left <= 0.03 * shared


def test_stored_documents(spark, sf001):
    before = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = without_repeats_table(spark, sf001)
    after = cleaned(rows)
    shared, left = recall(before, after)
    assert left <= 0.1 * shared
    for row in rows.collect():
        assert row.n_chars_removed == len(before[row.doc_id] or "") - len(row.text or "")
        assert row.n_chars == len(row.text) or not row.n_chars_removed


def test_only_repeats_go(spark):
    rng = random.Random(5)
    fresh = [" ".join(f"{w}{i}{k}" for k, w in enumerate(words(rng, 80))) for i in range(30)]
    assert cleaned(without_repeats(documents(spark, fresh))) == dict(enumerate(fresh))
    passage = "One two three four. Five six seven eight.\nNine ten eleven twelve. Thirteen fourteen.\n"
    texts = [f"Alpha beta.\n{passage}Gamma.", f"Été à la mer.\n{passage}Größe.", passage + passage]
    assert cleaned(without_repeats(documents(spark, texts))) == {0: texts[0], 1: "Été à la mer.\nGröße.", 2: ""}


def test_short_lines_and_texts_without_spaces(spark):
    verse = "Rain on the sea,\nwind in the tree,\nsalt on the stone,\nnobody home.\n"
    chinese = "山中下了一夜的雨\n早上溪水漫过石桥\n樵夫坐在门前等候\n云散以后才肯出门\n"
    unbroken = "山中下了一夜的雨早上溪水漫过石桥樵夫坐在门前等候云散以后才肯出门他把斧头磨了又磨直到太阳照进院子"
    for passage, most in ((verse, 0), (chinese, 12), (unbroken, 24)):
        texts = [f"First.\n{passage}", f"Second.\n{passage}"]
        after = cleaned(without_repeats(documents(spark, texts)))
        assert after[0] == texts[0]
        assert after[1].startswith("Second.")
        assert len(after[1]) <= len("Second.\n") + most


def test_odd_rows(spark):
    table = odd_documents(spark)
    rows = without_repeats(table)
    assert rows.columns == [*table.columns, "n_chars_removed"]
    # Two of the texts say the same over and over.
    same = "doc_id is null or doc_id < 5"
    assert sorted(map(str, rows.where(same).drop("n_chars_removed").collect())) == sorted(map(str, table.where(same).collect()))
    whole = {r.doc_id: r.text for r in table.where("doc_id >= 5").collect()}
    for row in rows.where("doc_id >= 5").collect():
        assert 0 < len(row.text) < 100
        assert row.n_chars_removed == len(whole[row.doc_id]) - len(row.text)
        assert whole[row.doc_id].startswith(row.text[:20])
    assert without_repeats(table.limit(0)).count() == 0
