"""Phrase mining, compared with a plain count of all phrases of made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from hirelake.llm import collocations
from hirelake.llm.tallies import mark, no_marks
from tests.llm.samples import documents, odd_documents, words


def by_counting(rows: list[tuple], support: int, most: int) -> set[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            held = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(held)
            for k in range(1, 5):
                counts[lang].update(tuple(held[i : i + k]) for i in range(len(held) - k + 1))
    out = set()
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        covered = {
            p[i : i + k]
            for p, a in frequent.items()
            for k in range(2, len(p))
            for i in range(len(p) - k + 1)
            if 100 * a >= 80 * frequent[p[i : i + k]]
        }
        scored = []
        for p, a in frequent.items():
            if p not in covered:
                cuts = [(2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:most], 1):
            out.add((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return out


def texts(seed: int) -> list[str]:
    draw = random.Random(seed)
    vocabulary = words(draw, 12, "abé")
    fixed = [["New", "york", "city", "Hall"], ["in", "spite", "of"], ["a", "a"]]
    out = []
    for _ in range(150):
        parts = [p for _ in range(draw.randint(0, 12)) for p in draw.choice([*fixed, [draw.choice(vocabulary)]])]
        out.append("".join(p + draw.choice([" ", " ", " ", "  ", "\t", ", ", "\n", ".", " - "]) for p in parts))
    return out


def test_matches_a_plain_count(spark):
    table = documents(spark, texts(3)).selectExpr(
        "doc_id", "text", "if(doc_id % 3 = 0, null, if(doc_id % 3 = 1, 'und', 'en')) as lang"
    )
    rows = [tuple(r) for r in table.collect()]
    for support, most, shards in ((30, 2000, 4), (7, 5, 3), (3, 50, 1)):
        got = collocations.collocations(table.repartition(6), support, most, shards=shards).collect()
        expected = by_counting(rows, support, most)
        assert expected and len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_odd_rows(spark):
    table = odd_documents(spark)
    got = {tuple(r) for r in collocations.collocations(table).collect()}
    assert got == by_counting([tuple(r) for r in table.collect()], 30, 2000)
    assert collocations.collocations(table.limit(0)).count() == 0


def test_the_text_of_a_phrase_is_read_in_one_shard(spark):
    rows = [(f"in spite of {i}", "en", 7, i) for i in range(40)]  # one made-up text in each shard
    table = spark.createDataFrame(rows, "text string, lang string, language long, shard int").repartition(8)
    share = spark.sparkContext.broadcast
    mined = table.mapInArrow(collocations._mined(1, share(no_marks())), "shard int, key long, n long")
    found = mined.groupBy("key").agg(F.sum("n").alias("n"), F.min("shard").alias("shard")).where("n >= 30")
    places = found.selectExpr("key ^ shiftleft(cast(shard as long), 52) ^ shiftleft(cast(shard as long), 26)")
    known = share([mark(places), no_marks(), no_marks(), no_marks()])
    named = table.mapInArrow(collocations._named(known), "lang string, phrase string, key long, n long")
    assert sorted(r.phrase for r in named.where("phrase <> ''").collect()) == ["in", "of", "spite"]
