"""Find benchmark passages in documents with an Aho-Corasick automaton.

The benchmark's texts are normalised and cut into windows of consecutive
words. One automaton over all windows scans each normalised document once;
what it finds is mapped back to words and offsets of the original text. The
automaton is broadcast, so a benchmark beyond ``MOST_CHARACTERS`` is dealt
out to several automata, and the documents pass through one after the other.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.expressions import set_aside

#: Benchmark text of one automaton (its windows take some 30 bytes a character in each worker).
MOST_CHARACTERS = 2_000_000

#: Bytes that part words: all of ASCII but digits and letters.
_BETWEEN = bytes(b for b in range(128) if not chr(b).isalnum())
_TO_SPACE = bytes(32 if b in _BETWEEN else b for b in range(256))
_WORD = re.compile(b"[^" + re.escape(_BETWEEN) + b"]+")

HITS = "hits struct<words: array<int>, items: array<string>>"


def normal_words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8, ASCII letters lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(_TO_SPACE).split()


def automaton(items: list[tuple[str, str]], size: int) -> ahocorasick.Automaton:
    """An automaton over the windows of ``size`` words of (item_id, text) pairs.

    Each window's value is its number of words and the items that hold it.
    """
    windows = defaultdict(set)
    for item, text in items:
        words = normal_words(text)
        for i in range(max(1, len(words) - size + 1) if words else 0):
            windows[tuple(words[i : i + size])].add(item)
    found = ahocorasick.Automaton()
    for window, holders in windows.items():
        found.add_word(f" {b' '.join(window).decode('latin-1')} ", (len(window), tuple(holders)))
    found.make_automaton()
    return found


def scan(text: str | None, windows: ahocorasick.Automaton) -> tuple[set[int], set[str]]:
    """Positions of the words inside any found window, and the items found."""
    words = normal_words(text)
    hit, items = set(), set()
    if not words or not len(windows):
        return hit, items
    line = f" {b' '.join(words).decode('latin-1')} "
    place, at = 0, 0  # words that end before offset ``at``
    for end, (length, holders) in windows.iter(line):
        place += line.count(" ", at, end)
        at = end
        hit.update(range(place - length, place))
        items.update(holders)
    return hit, items


def _scanner(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, size = shared.value
        windows = automaton(items, size)
        for batch in batches:
            hits = []
            for text, before in zip(batch.column("text"), batch.column("hits").to_pylist(), strict=True):
                hit, found = scan(text.as_py(), windows)
                hits.append({"words": sorted(hit.union(before["words"])), "items": sorted(found.union(before["items"]))})
            at = batch.schema.get_field_index("hits")
            yield batch.set_column(at, batch.schema.field(at), pa.array(hits, batch.schema.field(at).type))

    return run


def mark_benchmark(documents: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Add to each document the struct ``hits``: word positions and item ids.

    A word (a run of digits, letters and non-ASCII characters) is hit if it
    lies in a window of ``size`` consecutive words of an item; an item of
    fewer words is one window. All columns and rows of ``documents`` stay; a
    column ``hits`` of its own is replaced. Null and wordless texts, of
    documents or items, hit nothing; an item without an id has the id "".
    """
    spark = documents.sparkSession
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").where("text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = -(-total // MOST_CHARACTERS)
    none = "named_struct('words', cast(array() as array<int>), 'items', cast(array() as array<string>))"
    marked = documents.withColumn("hits", F.expr(none))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        shared = spark.sparkContext.broadcast(([tuple(r) for r in rows], size))
        marked = marked.mapInArrow(_scanner(shared), marked.schema)
    return marked


def spans(text: str, positions: list[int]) -> list[tuple[int, int]]:
    """Where runs of hit words stand in the original text: (start, end) characters."""
    data = text.encode("utf-8", "surrogatepass")
    words = [m.span() for m in _WORD.finditer(data)]
    runs: list[tuple[int, int]] = []
    for k in positions:
        if runs and k == runs[-1][1]:
            runs[-1] = (runs[-1][0], k + 1)
        else:
            runs.append((k, k + 1))
    length = lambda end: len(data[:end].decode("utf-8", "surrogatepass"))
    return [(length(words[a][0]), length(words[b - 1][1])) for a, b in runs]


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Say how much of each document is benchmark text.

    Returns one row per document: doc_id, n_words, n_hit (words inside a found
    window), n_items, items_sha256 (of the sorted, comma-joined ids of the items found),
    contaminated (whether any word is hit) and spans (the hit runs of words as
    character offsets of the original text). See :func:`mark_benchmark` for
    what counts as a window and for odd rows.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, hits = batch.column("text").to_pylist(), batch.column("hits").to_pylist()
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_words": [len(normal_words(t)) for t in texts],
                    "n_hit": [len(h["words"]) for h in hits],
                    "n_items": [len(h["items"]) for h in hits],
                    "items_sha256": [hashlib.sha256(",".join(h["items"]).encode()).hexdigest() for h in hits],
                    "contaminated": [bool(h["words"]) for h in hits],
                    "spans": pa.array(
                        [[{"start": a, "end": b} for a, b in spans(t, h["words"])] if h["words"] else [] for t, h in zip(texts, hits, strict=True)],
                        pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])),
                    ),
                }
            )

    columns = "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean"
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return mark_benchmark(texts, benchmark, size).mapInArrow(digest, columns + ", spans array<struct<start: int, end: int>>")


def without_benchmark(documents: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """The documents that hold no benchmark window, with their columns."""
    documents, named_back = set_aside(documents, {"hits"})
    texts = mark_benchmark(documents, benchmark, size)
    return named_back(texts.where(F.size("hits.words") == 0).select(*documents.columns))


def benchmark_hits_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`benchmark_hits` of the ``documents`` against the ``benchmark`` table."""
    return benchmark_hits(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
