"""Repair repeated ids and spellings in the dimensions, and the hires that refer to them.

A repeated department or job id multiplies the hires that join it, and two
spellings of a name split its hires over two rows of a report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.schemas import STORED_TABLES, columns
from hirelake.sources.paths import fresh_folder
from hirelake.sources.staging import materialize
from hirelake.sources.tables import read_table, replace_table

#: The hire column that refers to each dimension.
REFERENCES = {"departments": "department_id", "jobs": "job_id"}


def plain_name(name: Column) -> Column:
    """The name in lower case without white space at its ends; null if nothing is left."""
    return F.nullif(F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+\z", "")), F.lit(""))


def group_ids(dimension: DataFrame) -> DataFrame:
    """(id, group) for each id of a dimension (id, name); the group is its smallest id.

    Rows belong together if they share an id or a plain name, or are linked by
    others. Each step takes the smallest group seen among a row's name and then
    its id, until none changes; every step is written to the shared folder.
    """
    spark = dimension.sparkSession
    named = dimension.toDF("id", "name").where("id is not null").select("id", plain_name(F.col("name")).alias("name"))
    rows = materialize(named.distinct().withColumn("group", F.col("id")), fresh_folder(spark, "groups"))
    while True:
        by_name = rows.where("name is not null").groupBy("name").agg(F.min("group").alias("near"))
        near = rows.join(by_name, "name", "left").withColumn("near", F.coalesce("near", "group"))
        by_id = near.groupBy("id").agg(F.min("near").alias("near"))
        step = near.drop("near").join(by_id, "id").select("id", "name", "near", (F.col("near") < F.col("group")).alias("moved"))
        step = materialize(step, fresh_folder(spark, "groups"))
        rows = step.select("id", "name", F.col("near").alias("group"))
        if step.where("moved").isEmpty():
            return rows.select("id", "group").distinct()


def unified_dimension(dimension: DataFrame, groups: DataFrame) -> DataFrame:
    """One row per group: its smallest id, and the first of its names that is not blank, if any."""
    key, name = dimension.columns
    # Names with something in them come first, then the smallest.
    best = F.min(F.struct(plain_name(F.col(name)).isNull().alias("blank"), F.col(name).alias("name")))
    joined = dimension.join(groups, "id").groupBy("group").agg(best.alias("best"))
    return joined.select(F.col("group").alias(key), F.col("best.name").alias(name))


def unify_dimensions(spark: SparkSession, root: str, database: str | None = None) -> None:
    """Give departments and jobs one row per group, and point the hires to it.

    Equal hires become one; hires that share an id but differ all stay, and so
    do null and unmatched references. All three tables are written in full
    before the first one is replaced, and a second repair changes nothing.
    """
    hires, repaired = read_table(spark, "hired_employees", database), {}
    for table, reference in REFERENCES.items():
        dimension = read_table(spark, table, database).select(*columns(table))
        groups = group_ids(dimension)
        repaired[table] = unified_dimension(dimension, groups)
        hires = hires.join(groups.withColumnRenamed("id", reference), reference, "left").withColumn(
            reference, F.coalesce("group", reference)
        ).drop("group")
    repaired["hired_employees"] = hires.select(*columns("hired_employees")).distinct()
    complete = {t: materialize(rows, fresh_folder(spark, "repaired")) for t, rows in repaired.items()}
    for table in STORED_TABLES:
        replace_table(spark, table, complete[table], root, database, count=False)
