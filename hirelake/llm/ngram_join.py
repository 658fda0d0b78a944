"""Near-duplicate documents by Jaccard similarity of their word n-grams.

The work is cut so that no task holds a large group and no document's
n-grams travel more often than needed:

1. One scan sums up every document: how many n-grams, a 128-bit hash of the
   set, and some keys, each the smallest hashes of its n-grams under ``ROWS``
   orders. Documents with equal sets become one node.
2. Nodes that share a key form neighbourhoods. There are so many keys that two
   sets at the threshold share none with a probability below ``MISS``, and
   closer ones with far less, comparable to a clash of 64-bit hashes.
3. Each neighbourhood is joined exactly by a signature tree
   (:mod:`hirelake.llm.signature_tree`). A large one is dealt out in blocks
   that all hold the same pivot text; what the pivot leaves apart is then
   compared block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hirelake.llm.components import connected
from hirelake.llm.members import likely_members
from hirelake.llm.signature_tree import link
from hirelake.llm.words import find_words, mix, slices
from hirelake.sources.paths import fresh_folder
from hirelake.sources.staging import materialize

ROWS = 5
MISS = 1e-10
#: Nodes of a neighbourhood that one block holds at most, and of one task's small neighbourhoods about.
BLOCK = 1000


def _orders(threshold: int) -> np.ndarray:
    """Odd factors that put hashes in as many orders as ``threshold`` needs."""
    keys = math.ceil(math.log(MISS) / math.log(1 - (threshold / 100) ** ROWS))
    return np.random.default_rng(7).integers(1, 1 << 63, keys * ROWS, dtype=np.uint64) | np.uint64(1)


def _sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each row, ascending, and the first of each row."""
    grams, first = find_words(data, offsets).windows(size)
    each = [np.unique(grams[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
    return np.concatenate(each) if each else grams, np.concatenate([[0], np.cumsum([len(x) for x in each])]).astype(np.int64)


def _set_ids(grams: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit hashes of each set; 0 for an empty one."""
    totals = []
    for salt in (np.uint64(1), np.uint64(2)):
        total = np.zeros(len(grams) + 1, np.uint64)
        np.cumsum(mix(grams + salt), out=total[1:])
        totals.append((total[first[1:]] - total[first[:-1]]).view(np.int64))
    return totals[0], totals[1]


def _profile(size: int, threshold: int):
    orders = _orders(threshold)
    keys = len(orders) // ROWS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in slices(batch.column(1)):
                grams, first = _sets(data, offsets, size)
                a, b = _set_ids(grams, first)
                full = np.flatnonzero(np.diff(first))
                bands = np.zeros((len(full), keys), np.uint64)
                if len(full):
                    for k, order in enumerate(orders):
                        least = np.minimum.reduceat(grams * order, first[full])
                        bands[:, k // ROWS] = mix(bands[:, k // ROWS] + least + np.uint64(k))
                ends = np.zeros(end - start + 1, np.int32)
                ends[1:] = np.cumsum(np.diff(first) > 0) * keys
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(start, end - start),
                        pa.array(np.diff(first)),
                        pa.array(a),
                        pa.array(b),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.ravel().view(np.int64))),
                    ],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "bands"],
                )

    return run


def _joined(size: int, threshold: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        """Join each cell of the task's rows by itself."""
        found = []
        for _, cell in rows.groupby("cell", sort=False):
            cell = cell.drop_duplicates(["node", "text"])
            if cell["node"].nunique() < 2:
                continue
            parts = [_sets(data, offsets, size) for _, _, data, offsets in slices(pa.array(cell["text"], pa.large_string()))]
            sizes = np.concatenate([np.diff(first) for _, first in parts])
            labels = link(
                np.concatenate([grams for grams, _ in parts]),
                np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64),
                cell["component"].to_numpy(np.int64),
                threshold,
            )
            moved = labels != cell["node"].to_numpy()
            found.append(pd.DataFrame({"a": labels[moved], "b": cell["node"].to_numpy(np.int64)[moved]}))
        return pd.concat(found) if found else pd.DataFrame({"a": [], "b": []}, dtype="int64")

    return run


def _join_cells(cells: DataFrame, documents: DataFrame, size: int, threshold: int) -> DataFrame:
    """Links (a, b) inside each cell of ``cells`` (node, component, cell, task)."""
    texts = likely_members(documents.select(F.col("doc_id").alias("node"), "text"), "node", cells.select("node"))
    return (
        cells.join(texts, "node")
        .groupBy("task")
        .applyInPandas(_joined(size, threshold), "a long, b long")
    )


def _neighbourhoods(nodes: DataFrame) -> DataFrame:
    """(node, component): nodes with a common key are in one component.

    Each node hangs on the smallest hub of its keys, and so do its other hubs,
    which makes the links about as few as the nodes however many keys they share.
    """
    spark = nodes.sparkSession
    keys = nodes.select("node", F.explode("bands").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    hubs = materialize(hubs.select("key", "hub"), fresh_folder(spark, "hubs"))
    met = likely_members(keys, "key", hubs.select("key")).join(hubs, "key").groupBy("node").agg(F.collect_set("hub").alias("hubs"))
    links = met.select(F.array_min("hubs").alias("a"), F.explode(F.array_union("hubs", F.array("node"))).alias("b"))
    return connected(links)


def _blocks(around: DataFrame) -> DataFrame:
    """Deal (node, component) out to tasks; large neighbourhoods in blocks with their first node in each."""
    counts = around.groupBy("component").agg(F.count("*").alias("n")).withColumn("blocks", F.ceil(F.col("n") / BLOCK))
    dealt = around.join(counts, "component")
    tasks = F.greatest(F.lit(1), F.ceil(F.lit(around.count()) / BLOCK))
    small = dealt.where("blocks = 1").select(
        "node", F.col("component").alias("cell"), F.pmod(F.xxhash64("component"), tasks).alias("task")
    )
    large = dealt.where("blocks > 1").select(
        "node", F.struct("component", F.pmod(F.xxhash64("node"), F.col("blocks")).alias("block")).alias("at")
    )
    pivots = counts.where("blocks > 1").select(
        F.col("component").alias("node"),
        F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct("component", k.alias("block")))).alias("at"),
    )
    own = large.union(pivots).select("node", F.xxhash64("at").alias("cell"), (-1 - F.abs(F.xxhash64("at") / 2).cast("long")).alias("task"))
    return small.union(own).withColumn("component", F.col("node"))


def _block_pairs(around: DataFrame, found: DataFrame) -> DataFrame:
    """What the first join left apart in neighbourhoods of several blocks.

    Their nodes are put in order of component, so that most blocks are of one
    component; two blocks of the same single component need no comparison.
    """
    large = around.groupBy("component").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK)
    rows = (
        around.join(large, "component")
        .select("node", F.col("component").alias("place"))
        .join(found.withColumnRenamed("component", "linked"), "node", "left")
        .select("node", "place", F.coalesce("linked", "node").alias("component"))
    )
    apart = rows.groupBy("place").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
    order = Window.partitionBy("place").orderBy("component", "node")
    rows = rows.join(apart.select("place"), "place").withColumn("block", F.floor((F.row_number().over(order) - 1) / (BLOCK // 2)))
    rows = materialize(rows, fresh_folder(rows.sparkSession, "blocks"))
    blocks = rows.groupBy("place", "block").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
    other = blocks.select("place", F.col("block").alias("block_2"), F.col("lo").alias("lo_2"), F.col("hi").alias("hi_2"))
    pairs = (
        blocks.join(other, "place")
        .where("block <= block_2 and not (lo = hi and lo_2 = hi_2 and lo = lo_2)")
        .select("place", F.xxhash64("place", "block", "block_2").alias("cell"), F.explode(F.array_distinct(F.array("block", "block_2"))).alias("block"))
    )
    return rows.join(pairs, ["place", "block"]).select("node", "component", "cell", F.col("cell").alias("task"))


def near_duplicates(documents: DataFrame, size: int = 5, threshold: int = 80) -> DataFrame:
    """Put documents that reach each other by links into components.

    A document's set holds its distinct windows of ``size`` words (white space
    parts words, ASCII letters are lower-cased); a shorter text is one window.
    Two documents link when their sets' intersection is ``threshold`` percent
    of the union or more. Returns one row per input row: doc_id, n_shingles
    (the set's size) and component_id (the smallest doc_id reachable, its own
    included).

    A null or wordless text has an empty set and links with nothing. Repeated
    rows are returned as often as they occur, and rows that share a doc_id
    count as one document; a row without a doc_id gets the component of the
    rows with the same set, or null. Further columns are not read.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    profiles = materialize(
        documents.mapInArrow(_profile(size, threshold), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"),
        fresh_folder(spark, "profiles"),
    )
    full = profiles.where("n_shingles > 0")
    sets = full.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node"))
    sets = materialize(sets, fresh_folder(spark, "sets"))
    nodes = full.select(F.col("doc_id").alias("node"), "set_a", "set_b", "bands").join(sets, ["node", "set_a", "set_b"])
    around = _neighbourhoods(nodes)
    first = materialize(_join_cells(_blocks(around), documents, size, threshold), fresh_folder(spark, "links"))
    found = connected(first)
    between = materialize(_block_pairs(around, found), fresh_folder(spark, "cells"))
    if not between.isEmpty():
        second = _join_cells(between, documents, size, threshold)
        found = connected(first.union(second))
    classes = sets.join(found, "node", "left").select("set_a", "set_b", F.coalesce("component", "node").alias("component_id"))
    return profiles.join(classes, ["set_a", "set_b"], "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def without_near_duplicates(documents: DataFrame, size: int = 5, threshold: int = 80) -> DataFrame:
    """``documents`` with only the first document of each component of :func:`near_duplicates`."""
    found = near_duplicates(documents, size, threshold)
    others = found.where("component_id <> doc_id").select("doc_id").distinct()
    return documents.join(others, "doc_id", "left_anti").select(*documents.columns)


def near_duplicates_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`near_duplicates` of the whole ``documents`` table: windows of 4 words, 85 percent alike."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), size=4, threshold=85)
