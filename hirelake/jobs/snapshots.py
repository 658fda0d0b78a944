"""Backup and restore jobs over the stored tables.

Restores replace tables of a fresh database that starts out with the given
files and never writes into them; snapshots and new versions of tables go
below the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hirelake.plans import snapshots, unify
from hirelake.schemas import STORED_TABLES, TABLE_NAMES
from hirelake.sources.paths import fresh_folder, fresh_name
from hirelake.sources.tables import (
    create_or_replace_table as create_empty,
    link_tables,
    read_table,
    register_tables,
    replace_table,
)

DEFAULT_BACKUP_DAY = dt.date(2023, 8, 12)

BACKUP_STATUS = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("rows_written", T.LongType()),
    ]
)
RESTORE_STATUS = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_restored", T.LongType()),
    ]
)
ROUNDTRIP = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_before", T.LongType()),
        T.StructField("rows_after", T.LongType()),
        T.StructField("same", T.BooleanType()),
    ]
)
TABLE_COLUMNS = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)


def _linked(spark: SparkSession, tables_dir: str, label: str):
    register_tables(spark, tables_dir, TABLE_NAMES)
    work = fresh_folder(spark, label)
    database = fresh_name(label.replace("-", "_"))
    link_tables(spark, tables_dir, TABLE_NAMES, database, f"{work}/tables")
    return work, database


def backup_tables(
    spark: SparkSession, tables_dir: str, day: dt.date = DEFAULT_BACKUP_DAY
) -> DataFrame:
    """Snapshot the three tables as Avro under the day's folder."""
    register_tables(spark, tables_dir, TABLE_NAMES)
    status = snapshots.backup_tables(spark, day, fresh_folder(spark, "backup"))
    return spark.createDataFrame(status, BACKUP_STATUS)


def restore_tables(
    spark: SparkSession, tables_dir: str, day: dt.date = DEFAULT_BACKUP_DAY
) -> DataFrame:
    """Back up the tables, empty them, and restore them from the snapshot."""
    work, database = _linked(spark, tables_dir, "restore")
    snapshots.backup_tables(spark, day, f"{work}/backups", database)
    for table in TABLE_NAMES:
        empty = spark.createDataFrame([], STORED_TABLES[table])
        replace_table(spark, table, empty, f"{work}/tables", database)
    status = snapshots.restore_tables(spark, day, f"{work}/backups", f"{work}/tables", database)
    return spark.createDataFrame(status, RESTORE_STATUS)


def avro_export(
    spark: SparkSession,
    tables_dir: str,
    table: str = "hired_employees",
    day: dt.date = DEFAULT_BACKUP_DAY,
) -> DataFrame:
    """Write one stored table as Avro under the day's folder and read it back."""
    register_tables(spark, tables_dir, TABLE_NAMES)
    root = fresh_folder(spark, "avro-export")
    path = snapshots.snapshot_path(day, table)
    snapshots.write_snapshot(read_table(spark, table), root, path)
    return snapshots.read_snapshot(spark, f"{root}/{path}")


def backup_restore_roundtrip(
    spark: SparkSession, tables_dir: str, day: dt.date = DEFAULT_BACKUP_DAY
) -> DataFrame:
    """Back up the tables, empty them, restore, and compare with the backed-up rows."""
    work, database = _linked(spark, tables_dir, "roundtrip")
    before = {t: read_table(spark, t, database).count() for t in TABLE_NAMES}
    originals = {t: read_table(spark, t) for t in TABLE_NAMES}
    snapshots.backup_tables(spark, day, f"{work}/backups", database)
    for table in TABLE_NAMES:
        empty = spark.createDataFrame([], STORED_TABLES[table])
        replace_table(spark, table, empty, f"{work}/tables", database)
    snapshots.restore_tables(spark, day, f"{work}/backups", f"{work}/tables", database)
    rows = []
    for table in TABLE_NAMES:
        restored = read_table(spark, table, database)
        same = snapshots.same_rows(restored, originals[table])
        rows.append((table, before[table], restored.count(), same))
    return spark.createDataFrame(rows, ROUNDTRIP)


def create_or_replace_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the three tables empty as declared, in place of filled ones."""
    work, database = _linked(spark, tables_dir, "create-tables")
    rows = []
    for table in TABLE_NAMES:
        create_empty(spark, table, f"{work}/tables", database)
        created = read_table(spark, table, database)
        count = created.count()
        for i, f in enumerate(created.schema.fields, start=1):
            rows.append((table, i, f.name, f.dataType.simpleString().upper(), count))
    return spark.createDataFrame(rows, TABLE_COLUMNS)


def unify_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored hires after departments and jobs have one row per id and name."""
    work, database = _linked(spark, tables_dir, "unify")
    unify.unify_dimensions(spark, f"{work}/tables", database)
    return read_table(spark, "hired_employees", database)
