"""Main text of web pages. The pages are made up for the tests."""

from __future__ import annotations

import html
import re

from hirelake.llm.page_text import align, blocks, expression, folded, page_text, page_text_table

PAGE = """<!doctype html><html><head><title>T</title><script>if (a < b) "</p>"</script></head><body class="has-sidebar">
<header><h2>Site</h2></header><nav><ul><li><a href=/>Home</a><li><a href='/b'>B &gt; C</a></ul></nav>
<div class="notice">We moved</div><article class=post><h1>Title {n}</h1><p>First&nbsp;line<br>of <b>text {n}
<p>Second &amp; last &lt;one&gt;<div class="comments"><p>Nice!</p></div><form><p>Your mail</p></form></article>
<aside><p>More</p></aside><footer>&copy; Site</footer></body>"""
PLAIN = """<html><body><div class=menu><a href=/>Home</a></div><div><p>Always here</p></div><div class=text><p>Only {n}</p>{more}</div></body></html>"""


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def texts(df) -> dict:
    return {r.page_id: r.text for r in df.collect()}


def test_article_without_what_surrounds_it(spark):
    rows = [(n, f"https://a.example/{n}", PAGE.replace("{n}", str(n))) for n in range(3)]
    assert texts(page_text(pages(spark, rows))) == {n: f"Title {n}\nFirst line of text {n}\nSecond & last <one>" for n in range(3)}


def test_wrapper_tells_template_from_content(spark):
    rows = [(n, "http://b.example/x", PLAIN.format(n=n, more="<p>More</p>" * (n % 3))) for n in range(8)]
    assert texts(page_text(pages(spark, rows))) == {n: "\n".join([f"Only {n}", *["More"] * (n % 3)]) for n in range(8)}


def test_wrapper_chooses_inside_articles_too(spark):
    page = """<body><div class="layout has-sidebar"><article><header class="article-header"><h1>Title {n}</h1></header>
<p class=slogan>Read us daily</p><p>Text {n}</p>{more}</article></div><div class=summary>In short: {n}</div><div class=sidebar>Teaser {n}</div></body>"""
    rows = [(n, "http://e.example/x", page.format(n=n, more="<h2>Sources</h2>" * (n % 2))) for n in range(12)]
    expected = {n: "\n".join([f"Title {n}", "Read us daily", f"Text {n}", *["Sources"] * (n % 2), f"In short: {n}"]) for n in range(12)}
    assert texts(page_text(pages(spark, rows))) == expected
    copies = [(n, "http://f.example/x", page.format(n=1, more="")) for n in range(9)]
    assert set(texts(page_text(pages(spark, copies))).values()) == {"Title 1\nRead us daily\nText 1\nIn short: 1"}


def test_constant_text_of_an_article_stays(spark):
    page = "<body><div>Our town</div><article><h1>Title {n}</h1><div class=meta><p>By Ann</p></div><p>Text {n}</p></article></body>"
    sizes = {"g": 4, "h": 5, "i": 50}
    rows = [(100 * k + n, f"http://{host}.example", page.format(n=n)) for k, (host, size) in enumerate(sizes.items()) for n in range(size)]
    assert texts(page_text(pages(spark, rows))) == {i: f"Title {i % 100}\nBy Ann\nText {i % 100}" for i, *_ in rows}


def test_streams_align_to_one_expression():
    first, second = folded(["h", "p", "p", "f"]), folded(["h", "d", "p", "f", "a", "b", "a", "b"])
    assert expression(align(first, second)) == "(h) (d)? (p)+ (f) (a b)+?"
    assert align(align(first, second), first) == align(first, second)


def test_stored_articles(spark, sf001):
    stored = spark.read.parquet(f"{sf001}/pages.parquet").collect()
    expected = {}
    for r in stored:
        article = re.search("<article>(.*?)</article>", r.html or "", re.S)[1]
        lines = [" ".join(html.unescape(re.sub("<[^>]*>", " ", x)).split()) for x in re.split("</?(?:p|h1)>", article)]
        expected[r.page_id] = "\n".join(x for x in lines if x)
    assert texts(page_text_table(spark, sf001)) == expected


def test_odd_rows(spark):
    odd = [(1, None, None), (2, "", ""), (None, "x", "<p>a"), (3, "http://c.example", "plain < text > &amp; <"), (3, "http://c.example", "plain < text > &amp; <")]
    odd += [(4, "http://c.example", "<p>" + "word " * 100_000), (5, "http://d.example", '<p class="x>open</p><p>next</p>')]
    table = pages(spark, odd).selectExpr("*", "'x' text", "1 blocks", "2 host", "3 main")
    rows = page_text(table).collect()
    assert len(rows) == 7 and all(r.n_chars == len(r.text) for r in rows)
    assert [r.text for r in rows if r.page_id == 3] == ["plain < text > & <"] * 2
    assert [r.text for r in rows if r.page_id is None] == ["a"]
    assert page_text(table.limit(0)).count() == 0
    assert blocks("<b>" * 5000 + "x") == [("", "x")]
