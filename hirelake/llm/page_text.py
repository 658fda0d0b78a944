"""Extract the main text of web pages with wrappers inferred for each host.

A page is read as a stream of text slots, each named by the elements around
it. Pages of one host are made by few templates, so their streams are aligned
one after the other into a union-free regular expression, the host's wrapper:
what only some pages have becomes an optional group, what comes again and
again a repeated group, and text that differs between pages a slot. The
wrapper tells template from content: the slots that only some pages have or
whose text varies mark the region of the content, and all text in it is a
page's text.

Streams are made equal by folding repeats before they meet, so a host brings
as many streams to one task as it has templates, not pages; those of a large
host are folded in parts first.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from hashlib import blake2b

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.sources.paths import fresh_folder
from hirelake.sources.staging import materialize

#: Tasks that a host's streams are first folded in.
PARTS = 16

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|select)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-zA-Z][a-zA-Z0-9:-]*)(?P<attributes>(?:\"[^\"<]*\"|'[^'<]*'|[^>\"'])*+)>"
    r"|<[!?/][^>]*>"
    r"|[^<]+|<",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; all others part blocks.
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: An opening tag of these ends an open one of the same kind.
_ALONE = frozenset("p li dt dd tr td th option".split())
_ASIDE = frozenset("head title nav footer aside form button menu dialog header".split())
#: Whole names of classes, ids and roles, without digits: "has-sidebar" is no sidebar.
_ASIDE_NAMES = re.compile(
    r"ads?|advert\w*|ad-(?:banner|box|container|slot)|banner|breadcrumbs?|comments?|comments?-(?:area|list)|replies|cookies?|cookie-(?:banner|notice)|consent"
    r"|complementary|contentinfo|(?:site-)?(?:footer|header)|masthead|(?:main-|site-)?(?:menu|nav\w*)|modal|newsletter|notices?|pagination|popup|promo\w*"
    r"|related|related-(?:articles|posts)|share|share-buttons|sharing|sidebar|social|social-links|sponsor\w*|subscribe|toolbar|widget",
    re.I,
)
_ASIDE_SLOT = re.compile("!@?$")
_MAIN = re.compile(r"(?:^|/)(?:article|main)(?:$|[/.])|\.(?:articleBody|main)(?:$|[/.])")


def blocks(page: str | None) -> list[tuple[str, str]]:
    """(slot, text) of each block of text on a page, in order.

    A slot is named by the block elements around it, with their classes and
    roles (digits left out). It ends in ``!`` within menus, forms, adverts and
    the like, and in ``@`` if all its text is links.
    """
    found: list[tuple[str, str]] = []
    path: list[tuple[str, str, bool]] = []  # element, slot part, aside
    text: list[str] = []
    linked = plain = False

    def end_block() -> None:
        nonlocal linked, plain
        line = " ".join(html.unescape("".join(text)).split())
        if line:
            slot = "/".join(part for name, part, _ in path if name not in _INLINE)
            found.append((slot + "!" * any(aside for *_, aside in path) + "@" * (linked and not plain), line))
        text.clear()
        linked = plain = False

    for m in _TOKEN.finditer(page or ""):
        name = (m["name"] or "").lower()
        if not name:
            if m[0][0] != "<" or m[0] == "<":
                text.append(m[0])
                if m[0].strip():
                    inside = any(element == "a" for element, *_ in path)
                    linked, plain = linked or inside, plain or not inside
            continue
        if name not in _INLINE:
            end_block()
        elif name == "br":
            text.append(" ")
        if m["close"]:
            depth = next((k for k in range(len(path) - 1, -1, -1) if path[k][0] == name), None)
            # A closing inline tag never ends the block elements opened since.
            if depth is not None and (name not in _INLINE or all(p[0] in _INLINE for p in path[depth:])):
                del path[depth:]
        elif name not in _EMPTY:
            if name in _ALONE:
                depth = next((k for k in range(len(path) - 1, -1, -1) if path[k][0] == name), None)
                if depth is not None and all(p[0] in _INLINE or p[0] == name for p in path[depth:]):
                    del path[depth:]
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(m["attributes"])) if m["attributes"] else ""
            words = re.sub(r"\d+", "", names).split()
            marks = {word.strip("-_.").lower() for word in words if name not in ("html", "body", "main")}
            aside = {mark for mark in marks if _ASIDE_NAMES.fullmatch(mark)} | ({name} & _ASIDE)
            if any(p[0] in ("article", "main") for p in path):
                aside.discard("header")  # it holds the article's title
            path.append((name, ".".join([name, *words]), bool(aside)))
    end_block()
    return found


Wrapper = list[list]  # of [group of slots, repeated, optional]


def folded(slots: list[str]) -> Wrapper:
    """The stream of one page: groups of slots, with repeats of a group folded into one."""
    items: Wrapper = [[[slot], False, False] for slot in slots]
    for size in (1, 2, 3, 4):
        out: Wrapper = []
        at = 0
        while at < len(items):
            group = items[at : at + size]
            end = at + size
            while len(group) == size and [g[0] for g in items[end : end + size]] == [g[0] for g in group]:
                end += size
            if end > at + size:
                out.append([[slot for g in group for slot in g[0]], True, False])
                at = end
            else:
                out.append(items[at])
                at += 1
        items = out
    return items


def align(wrapper: Wrapper, other: Wrapper) -> Wrapper:
    """The wrapper that matches all that either of two wrappers matches.

    Groups found in both stay, repeated or optional if they are so in one;
    where the two differ, each side's groups become optional.
    """
    out: Wrapper = []
    a, b = ([tuple(group) for group, *_ in w] for w in (wrapper, other))
    for kind, i, i_end, j, j_end in SequenceMatcher(None, a, b, autojunk=False).get_opcodes():
        if kind == "equal":
            out += [[x[0], x[1] or y[1], x[2] or y[2]] for x, y in zip(wrapper[i:i_end], other[j:j_end], strict=True)]
        else:
            here = {tuple(x[0]) for x in wrapper[i:i_end]}
            out += [[x[0], x[1], True] for x in wrapper[i:i_end]]
            out += [[y[0], y[1], True] for y in other[j:j_end] if tuple(y[0]) not in here]
    return out


def expression(wrapper: Wrapper) -> str:
    """A wrapper written as a regular expression over slots."""
    return " ".join(f"({' '.join(group)}){'+' * again}{'?' * maybe}" for group, again, maybe in wrapper)


def _fold(rows: pd.DataFrame) -> pd.DataFrame:
    wrapper = None
    for stream in sorted(rows["stream"], key=lambda s: (-len(s), s)):
        wrapper = json.loads(stream) if wrapper is None else align(wrapper, json.loads(stream))
    return pd.DataFrame({"host": [rows["host"].iloc[0]], "stream": [json.dumps(wrapper)]})


def infer_wrappers(streams: DataFrame) -> DataFrame:
    """(host, stream): one wrapper for each host, from the distinct streams of its pages."""
    kind = "host string, stream string"
    parts = streams.select("host", "stream").distinct().withColumn("part", F.pmod(F.xxhash64("stream"), F.lit(PARTS)))
    return parts.groupBy("host", "part").applyInPandas(_fold, kind).groupBy("host").applyInPandas(_fold, kind)


def _texts(page: list[tuple[str, str]]) -> list[dict]:
    """Each slot of a page that isn't aside, with a hash of all its text there."""
    held: dict[str, list[str]] = {}
    for slot, text in page:
        if not _ASIDE_SLOT.search(slot):
            held.setdefault(slot, []).append(text)
    hashed = lambda lines: int.from_bytes(blake2b("\n".join(lines).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)
    return [{"slot": slot, "text": hashed(lines)} for slot, lines in held.items()]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = pa.list_(pa.struct([("slot", pa.string()), ("text", pa.int64())]))
    for batch in batches:
        pages = [blocks(page.as_py()) for page in batch.column("html")]
        streams = pa.array([json.dumps(folded([slot for slot, _ in page])) for page in pages])
        texts = pa.array([_texts(page) for page in pages], hashes)
        yield pa.RecordBatch.from_arrays([batch.column("host"), streams, texts], ["host", "stream", "texts"])


def _chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for page, slots in zip(batch.column("html"), batch.column("slots").to_pylist(), strict=True):
            held = set(slots or ())
            texts.append("\n".join(text for slot, text in blocks(page.as_py()) if slot in held))
        columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text"])


def _slots(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The slots of each wrapper, each with whether it is repeated and whether it is optional."""
    for part in rows:
        wrappers = zip(part["host"], part["stream"], strict=True)
        found = [(host, slot, again, maybe) for host, stream in wrappers for group, again, maybe in json.loads(stream) for slot in group]
        yield pd.DataFrame(found, columns=["host", "slot", "again", "maybe"])


def content_slots(pages: DataFrame) -> DataFrame:
    """(host, slots): the slots of a host's wrapper that hold content.

    The content lies in the smallest element around all slots that only some
    pages have or whose text differs between pages. Slots outside it that are
    the same everywhere are the template's; where no slot differs, none is.
    Slots that are aside hold no content, nor do repeated links outside an article.
    """
    seen = pages.select("host", F.explode("texts").alias("t")).groupBy("host", "t.slot")
    seen = seen.agg((F.min("t.text") == F.max("t.text")).alias("same"))
    slots = infer_wrappers(pages).mapInPandas(_slots, "host string, slot string, again boolean, maybe boolean")
    slots = slots.groupBy("host", "slot").agg(F.max("again").alias("again"), F.min("maybe").alias("maybe")).join(seen, ["host", "slot"])
    links = F.col("slot").endswith("@") & F.col("again") & ~F.col("slot").rlike(_MAIN.pattern)
    slots = slots.where(~links).withColumn("varies", ~F.col("same") | F.col("maybe"))
    # What the first and the last of some paths share, all of them share.
    ends = slots.where("varies").groupBy("host").agg(F.split(F.min("slot"), "/").alias("a"), F.split(F.max("slot"), "/").alias("b"))
    steps = F.expr("sequence(0, least(size(a), size(b)) - 1)")
    parted = F.array_position(F.transform(steps, lambda i: (F.get("a", i) == F.get("b", i)) & (i < F.least(F.size("a"), F.size("b")) - 1)), False)
    region = ends.select("host", F.concat(F.array_join(F.slice("a", F.lit(1), parted - 1), "/"), F.when(parted > 1, "/").otherwise("")).alias("region"))
    kept = F.col("varies") | F.col("region").isNull() | F.startswith("slot", "region")
    return slots.join(region, "host", "left").where(kept).groupBy("host").agg(F.collect_set("slot").alias("slots"))


def page_text(pages: DataFrame) -> DataFrame:
    """The main text of each page of ``pages`` (page_id, url, html).

    Returns one row per input row: page_id, url, text and n_chars. The text
    has the blocks of the page's content slots, in page order and parted by
    line feeds; references are decoded and white space inside a block is one
    space. A null or empty page
    has an empty text. Pages without a url, or with one that names no host,
    share a wrapper. Repeated rows are returned as often as they occur.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", host.alias("host"), "html")
    spark = pages.sparkSession
    read = rows.select("host", "html").mapInArrow(_read, "host string, stream string, texts array<struct<slot: string, text: long>>")
    read = materialize(read.distinct(), fresh_folder(spark, "pages"))
    slots = materialize(content_slots(read), fresh_folder(spark, "slots"))
    # The pages are read a second time, which costs less than to store all their blocks.
    texts = rows.join(slots, "host", "left").select("page_id", "url", "html", "slots").mapInArrow(_chosen, "page_id long, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_text_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`page_text` of the whole ``pages`` table."""
    return page_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
