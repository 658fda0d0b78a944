"""The source audit, compared with plain dictionaries over small made-up corpora."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from hirelake.llm import divergence
from tests.llm.samples import DOCUMENTS, odd_documents, words

TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"


def by_dictionary(rows: list[tuple], least: int, most: int) -> set[tuple]:
    found, holders, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(TERM, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        groups[lang].add(source)
        found[lang, source].update(terms)
        holders[lang].update(set(terms))
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in holders[lang].items() if n >= least]

        def rates(count: Counter, kept=kept) -> dict:
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        rate = {s: rates(found[lang, s]) for s in sources}
        q = rates(sum((found[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(o, sum((rate[s][t] - rate[o][t]) ** 2 // rate[o][t] for t in kept)) for o in sources - {s}]
            terms = [(t, (rate[s][t] - q[t]) ** 2 // q[t]) for t in kept if found[lang, s][t] and rate[s][t] > q[t]]
            for part, items, end in (("pair", pairs, None), ("term", terms, most)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                out |= {(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(items[:end])}
    return out


def corpus(seed: int) -> list[tuple]:
    draw = random.Random(seed)
    vocabulary = words(draw, 150, "aeéktß") + ["internationalis", "internationally", "international", "Ab", "aB"]
    rows = []
    for i in range(120):
        text = draw.choice([" ", "-", ", 7 "]).join(draw.choices(vocabulary, k=draw.randint(0, 60)))
        rows.append((i, text, draw.choice(["en", "en", "fr", None]), f"s{draw.choice([0, 0, 0, 1, 2, 3])}", 0))
    return [*rows, (200, None, "de", "s0", 0), (201, "only here", "de", None, 0), (202, "", "de", "", 0)]


def test_matches_plain_dictionaries(spark, monkeypatch):
    rows = corpus(1)
    table = spark.createDataFrame(rows, DOCUMENTS).repartition(5)
    expected = by_dictionary(rows, 3, 7)
    for block, prefixes in ((divergence.BLOCK, divergence.PREFIXES), (20, (1, 2, 5))):
        monkeypatch.setattr(divergence, "BLOCK", block)
        got = divergence.source_divergence(table, 3, 7, prefixes).collect()
        assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_odd_rows(spark):
    table = odd_documents(spark)
    got = {tuple(r) for r in divergence.source_divergence(table).collect()}
    assert got == by_dictionary([tuple(r) for r in table.collect()], 3, 200)
    assert divergence.source_divergence(table.limit(0)).count() == 0
