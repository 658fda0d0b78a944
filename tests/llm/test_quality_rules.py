"""Quality rules: figures against a plain count, and verdicts on labelled documents."""

from __future__ import annotations

import random
import re
from collections import Counter

from hirelake.llm.quality_rules import kept_documents, quality_rules, quality_rules_table
from tests.llm.samples import documents, odd_documents, words


def by_counting(text: str | None) -> tuple:
    text = text or ""
    held = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(held[i : i + 8]) for i in range(len(held) - 7)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(held) < 20 or 100 * len(repeated) > 30 * len(held)
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(held), sum(map(len, held)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def figures(df) -> dict[int, tuple]:
    return {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in df.collect()}


def test_figures_match_a_plain_count(spark, sf001):
    rng = random.Random(5)
    texts = []
    for _ in range(150):
        pool = [" ".join(words(rng, rng.randint(0, 12), "ab\x85 é|#")) for _ in range(4)]
        texts.append(rng.choice(["\n", " ", "\r\n", "\t"]).join(rng.choices(pool, k=rng.randint(0, 12))))
    texts += [None, "", "\n\n", "a " * 50, "\U0001f600 x" * 9]
    assert figures(quality_rules(documents(spark, texts))) == {i: by_counting(t) for i, t in enumerate(texts)}
    stored = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    assert figures(quality_rules_table(spark, sf001)) == {r.doc_id: by_counting(r.text) for r in stored}


def test_verdicts_follow_labels(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet").select("doc_id", "quality")
    rows = quality_rules_table(spark, sf01).join(labels, "doc_id").where("n_words >= 20").collect()
    good = [r for r in rows if r.quality == 1]
    bad = [r for r in rows if r.quality == 0]
    assert sum(r.kept for r in good) >= 0.98 * len(good)
    assert sum(not r.kept for r in bad) >= 0.9 * len(bad)


def test_failing_lines_go_and_columns_stay(spark):
    good = "\n".join(" ".join(words(random.Random(k), 30)) + "." for k in range(3))
    table = documents(spark, [good + "\nHome | News | Shop | Contact | Help", "buy !! now !! " * 30, None])
    kept = kept_documents(table)
    assert kept.dtypes == table.dtypes
    assert [(r.doc_id, r.text, r.n_chars) for r in kept.collect()] == [(0, good, len(good))]


def test_boilerplate_is_a_matter_of_share(spark):
    article = " ".join([*words(random.Random(1), 60), "their privacy policy says", *words(random.Random(2), 60)])
    notices = ["All rights reserved.", "See our terms of use and privacy policy here"]
    kept = kept_documents(documents(spark, [article, "\n".join([article, *notices])]))
    assert {r.doc_id: r.text for r in kept.collect()} == {0: article, 1: article}


def test_menus_of_one_link_a_line_go(spark):
    article = " ".join([*words(random.Random(3), 60), "and so on."])
    menu = ["Home", "Latest news", "", "Shop", "About us", "Help and contact"]
    items = ["2 eggs", "100 g flour", "1 pinch of salt", "3 apples"]
    verse = ["The rain it falls,", "the wind it blows,", "and no one calls,", "and no one knows."]
    texts = ["\n".join([*menu, article]), "\n".join([article, *menu[:2], *items, *verse]), "\n".join(["three short words"] * 40)]
    kept = {r.doc_id: r.text for r in kept_documents(documents(spark, texts)).collect()}
    assert kept == {0: "\n" + article, 1: texts[1]}
    lists = documents(spark, ["\n".join(f"link {a} {b}" for a in "abcdefg" for b in "hijklmn")])
    (row,) = quality_rules(lists).collect()
    assert not row.base_failed and not row.kept and row.clean_text == ""


def test_lines_are_judged_by_marks_and_ends(spark):
    article = " ".join([*words(random.Random(4), 150), "and so on."])
    gone = [
        "The council met on Monday to talk about the bridge ... Read more",
        "© 2021 Example Press",
        "12 comments",
        "Home » Sports » Football » Results",
    ]
    stays = ["A heading without a full stop", "He paused ... and read more of it.", "We read 12 comments on it."]
    table = documents(spark, ["\n".join([article, *gone]), "\n".join([article, *stays])])
    assert {r.doc_id: r.text for r in kept_documents(table).collect()} == {0: article, 1: "\n".join([article, *stays])}


def test_odd_rows(spark):
    rows = quality_rules(odd_documents(spark)).collect()
    assert len(rows) == 8 and not any(r.kept for r in rows if r.doc_id != 6)
    assert kept_documents(odd_documents(spark)).columns == odd_documents(spark).columns
    assert quality_rules(odd_documents(spark).limit(0)).count() == 0
