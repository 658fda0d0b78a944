"""Merge uploaded hires into the stored ones, and find uploads sent again.

A load appends whatever it is given, so a corrected or repeated upload leaves
the earlier records beside the new ones. ``merge_hires`` keeps the newest
record of each uploaded id instead; ``repeated_uploads`` names the uploads
that only repeat an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.operators.ordinals import DEFAULT_BLOCK_SIZE, with_ordinal
from hirelake.plans import uploads
from hirelake.schemas import columns
from hirelake.sources.tables import read_table, replace_table

HIRES = "hired_employees"


def newest_hires(checked: DataFrame) -> DataFrame:
    """The last valid record of every uploaded employee id, typed as stored.

    Last is by ``received_at``, then ``upload_id``, then ``line_no``. ``checked``
    holds the checked records of uploads, with their arrival times. The newest
    record is an aggregate that Spark combines before the shuffle, so an id that
    is uploaded over and over is one row per task.
    """
    valid = checked.where((F.col("table_name") == HIRES) & (F.col("class") == "valid"))
    row = F.struct(*[c.alias(n) for n, c in uploads.typed_columns(HIRES).items()])
    typed = valid.select(row.alias("row"), F.struct("received_at", "upload_id", "line_no").alias("at"))
    return typed.groupBy("row.id").agg(F.max_by("row", "at").alias("row")).select("row.*")


def merged_hires(stored: DataFrame, newest: DataFrame) -> DataFrame:
    """Stored hires with every uploaded id replaced by its newest record.

    Other stored rows stay once each: rows equal in all columns become one, and
    rows that share an id but differ all stay, as nothing tells which is newer.
    The join and the deduplication both work by id, on one shuffle of the rows.
    """
    kept = stored.select(*columns(HIRES)).join(newest.select("id"), "id", "left_anti").distinct()
    return kept.unionByName(newest)


def merge_hires(spark: SparkSession, checked: DataFrame, root: str, database: str | None = None) -> None:
    """Merge checked upload records into the stored hires.

    The merged rows are written in full before the table switches to them, and
    merging the same uploads again changes nothing.
    """
    merged = merged_hires(read_table(spark, HIRES, database), newest_hires(checked))
    replace_table(spark, HIRES, merged, root, database, count=False)


def repeated_uploads(files: DataFrame, lines: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """(upload_id, table_name, first_upload_id, lines) for uploads that repeat an earlier one.

    Two uploads are the same if they load one table and have the same lines in
    the same order; the earliest by arrival, then id, is the first. Every line
    is hashed with its position, and an upload's fingerprint combines these
    hashes in any order, so a large upload is spread over many tasks. Uploads
    whose fingerprints agree are then compared line by line.
    """
    routed = uploads.route_files(files, keep=("received_at",)).where("status = 'ok'")
    placed = with_ordinal(lines.select("upload_id", "line_no", "line"), block_size=block_size)
    prints = placed.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.bit_xor(F.xxhash64("ordinal", "line")).alias("print"),
        F.bit_xor(F.xxhash64("line", "ordinal")).alias("other_print"),
    )
    # An upload sent again and again is one small row each time.
    alike = Window.partitionBy("table_name", "lines", "print", "other_print").orderBy("received_at", "upload_id")
    found = (
        routed.join(prints, "upload_id")
        .withColumn("first_upload_id", F.first("upload_id").over(alike))
        .where("upload_id <> first_upload_id")
        .select("upload_id", "table_name", "first_upload_id", "lines")
    )
    later = placed.join(found, "upload_id").select("upload_id", "table_name", "first_upload_id", "lines", "ordinal", "line")
    first = placed.join(found.select(F.col("first_upload_id").alias("upload_id")).distinct(), "upload_id", "left_semi").select(
        F.col("upload_id").alias("first_upload_id"), "ordinal", "line"
    )
    same = later.join(first, ["first_upload_id", "ordinal", "line"])
    return (
        same.groupBy("upload_id", "table_name", "first_upload_id", "lines")
        .agg(F.count(F.lit(1)).alias("_same"))
        .where("_same = lines")
        .drop("_same")
    )
