"""Benchmark passages in documents, compared with a search for each window."""

from __future__ import annotations

import hashlib
import random
import re

from hirelake.llm import decontamination
from tests.llm.samples import documents, odd_documents, words

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def by_search(text: str | None, items: list[tuple], size: int) -> tuple:
    held = re.findall(WORD, lower(text or ""))
    hit, found = set(), set()
    for item, item_text in items:
        own = re.findall(WORD, lower(item_text or ""))
        for i in range(max(1, len(own) - size + 1) if own else 0):
            window = own[i : i + size]
            for k in range(len(held) - len(window) + 1):
                if held[k : k + len(window)] == window:
                    hit.update(range(k, k + len(window)))
                    found.add(str(item))
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(held), len(hit), len(found), digest, bool(hit)


def sample(seed: int):
    rng = random.Random(seed)
    items = [(k, " ".join(words(rng, rng.choice([3, 9, 10, 11, 25])))) for k in range(30)]
    items += [(30, items[4][1].upper() + " more"), (31, None), (32, "?!"), (33, "é"), (34, items[0][1])]
    texts = []
    for _ in range(60):
        body = words(rng, rng.randint(0, 40))
        part = rng.choice(items)[1] or ""
        cut = part.split()[rng.randint(0, 2) :]
        body[rng.randint(0, len(body)) : 0] = cut
        texts.append(rng.choice([" ", ", ", "-\n"]).join(body))
    return items, [*texts, None, "", "é É", "aéa"]


def test_matches_a_search_for_each_window(spark, monkeypatch):
    items, texts = sample(1)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = {i: by_search(t, items, 10) for i, t in enumerate(texts)}
    for most in (decontamination.MOST_CHARACTERS, 500):
        monkeypatch.setattr(decontamination, "MOST_CHARACTERS", most)
        got = decontamination.benchmark_hits(documents(spark, texts), benchmark).collect()
        assert {r.doc_id: tuple(r)[1:6] for r in got} == expected


def test_spans_point_into_the_original(spark):
    text = "Été -- The QUICK brown fox, ok"
    benchmark = spark.createDataFrame([(1, "the quick; brown")], "item_id long, text string")
    row = decontamination.benchmark_hits(documents(spark, [text]), benchmark).first()
    assert [text[s.start : s.end] for s in row.spans] == ["The QUICK brown"]


def test_clean_documents_stay_as_they_are(spark):
    items, texts = sample(2)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    table = documents(spark, texts)
    kept = decontamination.without_benchmark(table, benchmark)
    assert kept.schema == table.schema
    assert {r.doc_id for r in kept.collect()} == {i for i, t in enumerate(texts) if not by_search(t, items, 10)[4]}


def test_odd_rows(spark):
    benchmark = spark.createDataFrame([(None, "one two"), (2, None)], "item_id long, text string")
    rows = decontamination.benchmark_hits(odd_documents(spark), benchmark).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit) for r in rows) == [
        (0, 2, 2), (1, 0, 0), (2, 0, 0), (3, 0, 0), (4, 2, 2), (4, 2, 2), (5, 120_000, 0), (6, 60, 0),
    ]
    assert decontamination.without_benchmark(odd_documents(spark), benchmark).count() == 5
    assert decontamination.benchmark_hits(odd_documents(spark), benchmark.limit(0)).count() == 8
    assert decontamination.benchmark_hits(odd_documents(spark).limit(0), benchmark).count() == 0
