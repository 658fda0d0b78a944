"""Exact 0-based positions of records within their file, safe under skew.

A window partitioned by file would put a whole file into one task, and one
upload may hold a large share of all lines. Instead each file is cut into
blocks of ``block_size`` line numbers: records are numbered inside their
(file, block) group, which is bounded by ``block_size`` rows, and each
block is offset by the record counts of the file's earlier blocks, a
prefix sum over one small row per block.

Most files fit into one block. Where that holds for all files, no offsets are
needed, and the records are read and shuffled only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_SIZE = 1 << 20


def needed_block_size(files: DataFrame, lines: str, block_size: int) -> int | None:
    """``block_size``, or None if no file has more lines than that.

    ``lines`` names the column of ``files`` that counts the lines of each.
    """
    return None if files.where(F.col(lines) > block_size).isEmpty() else block_size


def with_ordinal(
    records: DataFrame,
    file_col: str = "upload_id",
    order_col: str = "line_no",
    name: str = "ordinal",
    block_size: int | None = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Add ``name``: the record's 0-based rank by ``order_col`` within its file.

    Records without a file or place drop out. With ``block_size`` None, each
    file is one block (see :func:`needed_block_size`).
    Otherwise the block sizes are a grouped count, which Spark aggregates map-side:
    they cost a second read of the two key columns and a shuffle of one row
    per (task, block), while the records themselves are shuffled once.
    """
    if block_size is None:
        placed = records.where(F.col(file_col).isNotNull() & F.col(order_col).isNotNull())
        in_file = Window.partitionBy(file_col).orderBy(order_col)
        return placed.withColumn(name, (F.row_number().over(in_file) - 1).cast("bigint"))
    blocked = records.withColumn("_block", F.floor(F.col(order_col) / F.lit(block_size)))
    sizes = blocked.groupBy(file_col, "_block").agg(F.count(F.lit(1)).alias("_size"))
    earlier = (
        Window.partitionBy(file_col)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = sizes.select(
        file_col, "_block", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset")
    )
    in_block = Window.partitionBy(file_col, "_block").orderBy(order_col)
    ranked = blocked.withColumn("_rank", F.row_number().over(in_block) - 1)
    return (
        ranked.join(offsets, [file_col, "_block"])
        .withColumn(name, (F.col("_offset") + F.col("_rank")).cast("bigint"))
        .drop("_block", "_rank", "_offset")
    )
