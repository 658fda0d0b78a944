"""Exact search for the highest inner products, by three phases with one threshold.

A vector's score is the sum of the scores of its segments. Where the sum of
``SEGMENTS`` numbers reaches some score, one of them reaches that score's
equal share. So:

1. every block of vectors lists the best entries of each segment, and scores
   these few in full; the k-th best of all blocks is a safe cutoff for a query;
2. with the cutoff, a block collects only entries of which some segment
   reaches its equal share;
3. these entries are scored in full, and the ones below the cutoff drop out.

Queries and vectors meet block by block in a grid, so a task holds one block
of each, and only the best entries of a block leave it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.ranks import first_rows
from hirelake.sources.paths import fresh_folder
from hirelake.sources.staging import materialize

#: Segments that a vector is cut into.
SEGMENTS = 4
#: Queries and vectors of one task.
QUERIES, VECTORS = 2048, 16384
#: Queries that are scored at once, which bounds a task's working memory.
_STRIPE = 128
_STEPS = 256


def _whole_numbers(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """floor(256 x) for every component, one row per vector, filled up with zeros."""
    lists = vectors.combine_chunks()
    sizes = lists.value_lengths().to_numpy() if len(lists) else np.zeros(0, int)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = np.floor(_STEPS * lists.flatten().to_numpy().astype(np.float64))
    return out


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of all rows, exact: by floats as long as these hold every whole number."""
    largest = np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * max(left.shape[1], 1)
    if largest < 2**53:
        return (left @ right.T).astype(np.int64)
    if largest < 2**63:
        return left.astype(np.int64) @ right.astype(np.int64).T
    raise OverflowError("inner products of these vectors do not fit in 64 bits")


def _grid(queries: pa.Table, vectors: pa.Table):
    """Stripes of queries against all vectors of the block: ids, scores by segment, and cutoffs."""
    width = max((max(t["vector"].combine_chunks().value_lengths().to_pylist(), default=0) for t in (queries, vectors)))
    asked, held = _whole_numbers(queries["vector"], width), _whole_numbers(vectors["vector"], width)
    ids, own = vectors["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    cutoffs = queries["cutoff"].to_numpy() if "cutoff" in queries.column_names else None
    edges = np.linspace(0, width, SEGMENTS + 1).astype(int)
    for at in range(0, len(own), _STRIPE):
        part = slice(at, at + _STRIPE)
        scores = [_products(asked[part, a:b], held[:, a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
        others = own[part, None] != ids
        yield own[part], ids, scores, others, None if cutoffs is None else cutoffs[part]


def _best(row: np.ndarray, ids: np.ndarray, score: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` best entries of each row, equal scores by id."""
    order = np.lexsort((ids, -score, row))
    row = row[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return order[place < most]


def _listed(most: int):
    """Phase 1: full scores of the entries that lead the list of any segment."""

    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for own, ids, scores, others, _ in _grid(queries, vectors) if len(queries) and len(vectors) else ():
            leads = np.zeros(others.shape, bool)
            count = min(most + 1, len(ids))  # one more, as a query is in its own lists
            for segment in scores:
                np.put_along_axis(leads, np.argpartition(-segment, count - 1, axis=1)[:, :count], True, axis=1)
            row, at = np.nonzero(leads & others)
            total = sum(segment[row, at] for segment in scores)
            best = _best(row, ids[at], total, most)
            found.append((own[row[best]], total[best]))
        query, score = (np.concatenate(part) for part in zip(*found, strict=True))
        return pa.table({"query_id": query, "score": score})

    return run


def _resolved(most: int):
    """Phases 2 and 3: entries of which a segment reaches its share of the cutoff, scored in full."""

    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        none = np.zeros(0, np.int64)
        found = [(none, none, none)]
        for own, ids, scores, others, cutoffs in _grid(queries, vectors) if len(queries) and len(vectors) else ():
            reached = np.zeros(others.shape, bool)
            share = -(-cutoffs // len(scores))[:, None]  # whole scores reach the share rounded up
            for segment in scores:
                reached |= segment >= share
            row, at = np.nonzero(reached & others)
            total = sum(segment[row, at] for segment in scores)
            kept = total >= cutoffs[row]
            row, at, total = row[kept], at[kept], total[kept]
            best = _best(row, ids[at], total, most)
            found.append((own[row[best]], ids[at[best]], total[best]))
        query, vector, score = (np.concatenate(part) for part in zip(*found, strict=True))
        return pa.table({"query_id": query, "vec_id": vector, "score": score})

    return run


def top_scores(embeddings: DataFrame, queries: DataFrame, most: int = 5) -> DataFrame:
    """The ``most`` highest-scoring vectors for each query, exactly.

    Both tables have vec_id and embedding. Components x count as floor(256 x);
    a score is the inner product of these whole numbers. Returns query_id,
    rank (from 1), vec_id and score, equal scores by the smaller vec_id; a
    query with fewer candidates has fewer rows, one without any has none.

    A vector is no candidate for the query of its own id. Vectors that are
    null or hold null or non-finite components take no part, nor do rows
    without an id; repeated rows are candidates of their own, while a query's
    id should occur once. Shorter vectors count as filled up with zeros. Other
    columns play no part.
    """
    spark = embeddings.sparkSession

    def usable(rows: DataFrame) -> DataFrame:
        whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
        return rows.where(F.col("vec_id").isNotNull() & whole).select(
            F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector")
        )

    vectors, asked = usable(embeddings), usable(queries)
    down, across = (max(1, -(-rows.count() // size)) for rows, size in ((asked, QUERIES), (vectors, VECTORS)))

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, copies: int) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias(own)
        return rows.select("*", block, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other))

    def meet(asked: DataFrame, work, schema: str) -> DataFrame:
        left = dealt(asked, "down", down, "across", across).groupBy("down", "across")
        right = dealt(vectors, "across", across, "down", down).groupBy("down", "across")
        return left.cogroup(right).applyInArrow(work, schema)

    listed = meet(asked, _listed(most), "query_id long, score long")
    kth = first_rows(listed, ["query_id"], [F.desc("score")], most).where(F.col("rank") == most)
    cutoffs = kth.select(F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff"))
    # With fewer candidates than asked for, all of them are wanted.
    known = asked.join(cutoffs, "vec_id", "left").fillna(-(1 << 62), ["cutoff"])
    known = materialize(known, fresh_folder(spark, "cutoffs"))
    best = meet(known, _resolved(most), "query_id long, vec_id long, score long")
    ranked = first_rows(best, ["query_id"], [F.desc("score"), F.asc("vec_id")], most)
    return ranked.select("query_id", "rank", "vec_id", "score")


def top_scores_table(spark: SparkSession, tables_dir: str, every: int = 50) -> DataFrame:
    """:func:`top_scores` in the ``embeddings`` table for the vectors whose id ``every`` divides."""
    embeddings = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return top_scores(embeddings, embeddings.where(F.col("vec_id") % every == 0))
