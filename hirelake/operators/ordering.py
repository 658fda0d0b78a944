"""Sorted output with an exact 1-based position column, computed in parallel.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned by the sort (``orderBy``), each row
is tagged with its partition and its index inside it, and the position is
that index plus the sizes of all earlier partitions. The per-partition
sizes are one row per partition, so that table is bounded by the partition
count, not by the data. The tagged rows are checkpointed to the session's
checkpoint directory first, so the two passes see the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.sources.paths import ensure_checkpoint_dir


def with_position(df: DataFrame, *order: str | Column, name: str = "pos") -> DataFrame:
    """``df`` sorted by ``order`` with ``name``, the 1-based position, in front."""
    cols = df.columns
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .select(
            *cols,
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_mono"),
        )
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_size"), F.min("_mono").alias("_first")
    )
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", "_first", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset")
    )
    # One row per partition of the sorted data: a size bound independent of the rows.
    placed = tagged.join(F.broadcast(offsets), "_part")
    pos = (F.col("_offset") + F.col("_mono") - F.col("_first") + 1).cast("bigint").alias(name)
    return placed.select(pos, *cols).orderBy(name)
