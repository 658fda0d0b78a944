"""Audit how the sources of each language differ in their use of words.

Only terms in enough documents of a language count. They are found by
refining prefixes: the first bytes of all terms are counted by the distinct
documents that hold them, prefixes in too few documents are dropped with all
that they begin, the others are extended to the next length, and complete
terms are counted at the end. Rare words, most of any vocabulary, are so given
up early, as short prefixes, and never shuffled as terms.

Between levels only a bitmap of fixed size travels (see
:mod:`hirelake.llm.tallies`). Terms are told apart by 64-bit hashes inside a
task, and by their text after that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.llm.ranks import first_rows
from hirelake.llm.tallies import Part, batches_of, cut, lower, mark, marked, tallied
from hirelake.llm.words import find_words, mix, slices
from hirelake.sources.paths import fresh_folder
from hirelake.sources.staging import materialize

#: Lengths in bytes, 8 at most, to which prefixes are extended before whole terms are counted.
PREFIXES = (4, 8)
#: Terms of a language that one task compares between all its sources.
BLOCK = 4096
#: Shares are whole parts of this number.
SCALE = 1_000_000_000

#: Bytes that part terms: all of ASCII but letters.
_BETWEEN = bytes(b for b in range(128) if not chr(b).isalpha())
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _prefixes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int, languages: np.ndarray) -> np.ndarray:
    """A key per term for its language and first ``size`` bytes (all of a shorter term)."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    first = np.lib.stride_tricks.sliding_window_view(padded, 8)[starts].view(">u8")[:, 0].astype(np.uint64)
    unused = 8 - np.minimum(ends - starts, size)
    return mix(mix(first >> (unused * 8).astype(np.uint64)) + languages)


def _terms(batch: pa.RecordBatch):
    """Slices of a batch: first row, lower-cased bytes, terms, and the row of each term."""
    for start, end, data, offsets in slices(batch["text"]):
        terms = find_words(data, offsets, _BETWEEN)
        yield start, lower(data), terms, np.repeat(np.arange(start, end), np.diff(terms.first))


def _counted_prefixes(size: int, before: int, kept):
    """(key, documents) for each prefix of ``size`` bytes whose first ``before`` bytes were kept."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Part]:
        for batch in batches:
            languages = batch["language"].to_numpy().view(np.uint64)
            for _, text, terms, row in _terms(batch):
                starts, ends = terms.starts, terms.ends
                if before:
                    go_on = marked(_prefixes(text, starts, ends, before, languages[row]), kept.value)
                    starts, ends, row = starts[go_on], ends[go_on], row[go_on]
                keys = _prefixes(text, starts, ends, size, languages[row])
                # A document counts once for a prefix, however many of its terms begin so.
                _, once = np.unique(mix(keys + row.astype(np.uint64) * _STEP), return_index=True)
                yield keys[once], np.ones((1, len(once)), np.int64), None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, sums, _ in tallied(parts(batches)):
            yield from batches_of({"key": keys.view(np.int64), "documents": sums[0]})

    return run


def _counted_terms(before: int, kept):
    """(lang, source, term, documents, n) for each whole term whose prefix was kept."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Part]:
        for batch in batches:
            languages = batch["language"].to_numpy().view(np.uint64)
            sources = batch["source_key"].to_numpy().view(np.uint64)
            for _, text, terms, row in _terms(batch):
                go_on = marked(_prefixes(text, terms.starts, terms.ends, before, languages[row]), kept.value)
                hashes, row = terms.hashes[go_on], row[go_on]
                # Once per document and term, with the term's occurrences there.
                _, once, n = np.unique(
                    mix(hashes + row.astype(np.uint64) * _STEP), return_index=True, return_counts=True
                )
                at, row = np.flatnonzero(go_on)[once], row[once]
                keys = mix(mix(hashes[once] + languages[row]) + sources[row])
                where = pa.array(row)
                labels = {"lang": batch["lang"].take(where), "source": batch["source"].take(where)}
                labels["term"] = cut(text, terms.starts[at], terms.ends[at])
                yield keys, np.stack([np.ones(len(n), np.int64), n]), pa.table(labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sums, labels in tallied(parts(batches)):
            yield from batches_of({"documents": sums[0], "n": sums[1]}, labels)

    return run


def _named(documents: DataFrame) -> DataFrame:
    lang, source = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source"))
    return documents.select(lang, source, "text")


def kept_terms(documents: DataFrame, least: int = 3, prefixes: tuple[int, ...] = PREFIXES) -> DataFrame:
    """(lang, term, uses) for the terms in ``least`` documents of a language or more.

    ``uses`` lists each source that has the term with its number ``n`` of occurrences.
    """
    spark = documents.sparkSession
    texts = _named(documents).select(
        "*", F.xxhash64("lang").alias("language"), F.xxhash64("source").alias("source_key")
    )
    before, kept = 0, None
    for size in prefixes:
        found = texts.mapInArrow(_counted_prefixes(size, before, kept), "key long, documents long")
        frequent = found.groupBy("key").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= least)
        before, kept = size, spark.sparkContext.broadcast(mark(frequent.select("key")))
    counted = texts.mapInArrow(
        _counted_terms(before, kept), "lang string, source string, term string, documents long, n long"
    )
    by_source = counted.groupBy("lang", "term", "source").agg(F.sum("documents").alias("documents"), F.sum("n").alias("n"))
    return (
        by_source.groupBy("lang", "term")
        .agg(F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("uses"))
        .where(F.col("documents") >= least)
        .select("lang", "term", "uses")
    )


def _share(count: str, total: str) -> Column:
    """1 + floor(SCALE * (count + 1) / (total + terms)), in decimals as the product may pass 64 bits."""
    whole = f"(cast({SCALE} as decimal(10, 0)) * (cast({count} as decimal(20, 0)) + 1)) div (cast({total} as decimal(20, 0)) + terms)"
    return F.expr(f"1 + {whole}")


def _compared(key: tuple, terms: pa.Table, sources: pa.Table) -> pa.Table:
    """Sums of the divergence between all sources of a language over a block of its terms."""
    names = sources["source"].to_pylist()
    shares = np.tile(sources["unused"].to_numpy(), (len(terms), 1))
    column = {name: i for i, name in enumerate(names)}
    uses = terms["uses"].combine_chunks()
    held = uses.flatten()
    row = np.repeat(np.arange(len(terms)), uses.value_lengths().to_numpy()) if len(terms) else np.zeros(0, int)
    shares[row, [column[s] for s in held.field("source").to_pylist()]] = held.field("p").to_numpy()
    out = [np.sum((shares[:, i : i + 1] - shares) ** 2 // shares, axis=0, dtype=np.int64) for i in range(len(names))]
    pairs = [(i, j) for i in range(len(names)) for j in range(len(names)) if i != j]
    return pa.table(
        {
            "lang": pa.array([key[0].as_py()] * len(pairs), pa.string()),
            "source": pa.array([names[i] for i, _ in pairs], pa.string()),
            "item": pa.array([names[j] for _, j in pairs], pa.string()),
            "value": pa.array([int(out[i][j]) for i, j in pairs], pa.int64()),
        }
    )


def source_divergence(documents: DataFrame, least: int = 3, most: int = 200, prefixes: tuple[int, ...] = PREFIXES) -> DataFrame:
    """How far each source of a language is from the others, and by which terms.

    Terms are runs of letters and non-ASCII characters, A-Z in lower case; a
    language keeps those in ``least`` or more of its documents. With c
    occurrences of a kept term, N of all of them and V kept terms, a source (and
    the language as a whole) uses the term at the rate p = 1 + floor(10^9 (c + 1) / (N + V)).
    Rates p and q diverge by floor((p - q)^2 / q).

    Returns lang, source, part, item, value and rank (from 1 per source and
    part, highest value first, then by item):

    * part ``pair``: each other source of the language, with the divergence
      from it summed over all kept terms;
    * part ``term``: the ``most`` terms that the source uses at a higher rate
      than the language, with their divergence from it.

    Every row is a document of its own, repeated ones too. Null texts,
    languages and sources count as empty ones; other columns play no part. The
    work and result of ``pair`` grow with the square of a language's sources.
    """
    spark = documents.sparkSession
    kept = materialize(kept_terms(documents, least, prefixes), fresh_folder(spark, "terms"))
    sizes = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    used = kept.select("lang", "term", F.inline("uses"))
    groups = (
        _named(documents).select("lang", "source").distinct()
        .join(used.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(sizes, "lang", "left")
        .fillna(0, ["total", "terms"])
    )
    groups = materialize(groups, fresh_folder(spark, "sources"))
    languages = groups.groupBy("lang").agg(F.sum("total").alias("all_total"))

    rated = used.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "n", "terms", _share("n", "total").alias("p")
    )
    rated = materialize(rated, fresh_folder(spark, "rates"))
    in_language = kept.select("lang", "term", F.expr("aggregate(uses, 0L, (s, u) -> s + u.n)").alias("all_n"))
    q = in_language.join(languages, "lang").join(sizes, "lang").select("lang", "term", _share("all_n", "all_total").alias("q"))
    apart = rated.join(q, ["lang", "term"]).where("p > q").select(
        "lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value")
    )
    order = [F.desc("value"), F.asc("item")]
    terms = first_rows(apart, ["lang", "source"], order, most)

    # Every block of a language's terms meets all its sources, which the result pairs anyway.
    blocks = -(-(sizes.agg(F.max("terms")).first()[0] or 0) // BLOCK) or 1
    block = F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block")
    by_term = rated.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p")).alias("uses"))
    unused = F.when(F.col("terms") > 0, F.expr(f"1 + {SCALE} div (total + terms)")).otherwise(1).alias("unused")
    everywhere = groups.select("lang", "source", unused, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    sums = (
        by_term.select("lang", block, "uses")
        .groupBy("lang", "block")
        .cogroup(everywhere.select("lang", F.col("block").cast("long").alias("block"), "source", "unused").groupBy("lang", "block"))
        .applyInArrow(_compared, "lang string, source string, item string, value long")
    )
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order)).alias("rank")
    pairs = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).select("*", place)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(*columns).unionByName(
        terms.withColumn("part", F.lit("term")).select(*columns)
    )


def source_divergence_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`source_divergence` of the ``documents`` table."""
    return source_divergence(spark.read.parquet(f"{tables_dir}/documents.parquet"))
