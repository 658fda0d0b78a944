"""Near-duplicate documents, compared with all pairs on small tables."""

from __future__ import annotations

import random
import re

import numpy as np

from hirelake.llm import ngram_join
from hirelake.llm.signature_tree import link
from tests.llm.samples import documents, odd_documents, words


def shingles(text: str | None, size: int = 4) -> set:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()


def by_all_pairs(texts: dict[int, str | None], threshold: int = 85, size: int = 4) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(t, size) for i, t in texts.items()}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= threshold * len(a | b):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return {i: (len(s), root(i)) for i, s in sets.items()}


def edited(rng: random.Random, text: list[str], n: int) -> list[str]:
    out = list(text)
    for _ in range(n):
        out[rng.randrange(len(out))] = words(rng, 1)[0]
    return out


def sample_texts(seed: int, groups: int, copies: int) -> list[str]:
    rng = random.Random(seed)
    texts = []
    for _ in range(groups):
        base = words(rng, rng.randint(5, 150))
        texts += [" ".join(edited(rng, base, rng.randint(0, 1 + len(base) // 25))) for _ in range(copies)]
    rng.shuffle(texts)
    return texts


def found(df) -> dict[int, tuple[int, int]]:
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_matches_all_pairs(spark):
    texts = sample_texts(1, 40, 6) + ["The  END.\nof it", "the end. OF it", "of it the end.", "É a b c", "é a b c", "", None]
    got = found(ngram_join.near_duplicates(documents(spark, texts), 4, 85))
    assert got == by_all_pairs(dict(enumerate(texts)))


def test_large_neighbourhoods_are_compared_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 8)
    texts = sample_texts(2, 3, 60)
    got = found(ngram_join.near_duplicates(documents(spark, texts), 4, 85))
    assert got == by_all_pairs(dict(enumerate(texts)))


def test_stored_documents_match_all_pairs(spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    got = found(ngram_join.near_duplicates_table(spark, sf001))
    assert got == by_all_pairs({r.doc_id: r.text for r in table.collect()})


def test_one_document_of_each_component_stays(spark):
    texts = sample_texts(4, 10, 5) + [None, ""]
    expected = {i for i, (_, component) in by_all_pairs(dict(enumerate(texts)), 80, 5).items() if i == component}
    table = documents(spark, texts)
    kept = ngram_join.without_near_duplicates(table)
    assert kept.columns == table.columns and {r.doc_id for r in kept.collect()} == expected


def test_odd_rows(spark):
    rows = ngram_join.near_duplicates(odd_documents(spark)).collect()
    assert len(rows) == 8
    assert [(r.n_shingles, r.component_id) for r in rows if r.doc_id == 4] == [(1, 4)] * 2
    assert [(r.n_shingles, r.component_id) for r in rows if r.doc_id is None] == [(1, 4)]
    assert {r.doc_id: r.n_shingles for r in rows if r.doc_id in (1, 2, 3, 5)} == {1: 0, 2: 0, 3: 0, 5: 2}
    assert ngram_join.near_duplicates(odd_documents(spark).limit(0)).count() == 0


def test_tree_links_what_all_pairs_link():
    rng = np.random.default_rng(3)
    pools = [rng.integers(0, 1 << 63, 60, dtype=np.uint64) for _ in range(8)]
    sets = [np.unique(rng.choice(pools[k % 8], rng.integers(40, 60), replace=False)) for k in range(120)]
    labels = link(np.concatenate(sets), np.cumsum([0, *map(len, sets)]), np.arange(120), 70)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            common = len(np.intersect1d(a, b))
            if 100 * common >= 70 * (len(a) + len(b) - common):
                assert labels[i] == labels[j]
    assert len(set(labels)) >= 8
