"""Avro snapshots of the stored tables: back up under a date, restore from it.

The snapshot of table ``t`` for day ``D`` is the folder
``<root>/<yyyyMMdd>/<t>.avro``, written whole from the table as it is when
the job runs (the date only names the folder). A run is written beside it and
renamed into place once it is complete, so the folder always holds one whole
snapshot; the one it replaces is kept below ``<root>/replaced``. Avro files
carry their own schema, so a restore takes column names and types from them,
and it replaces a table through the staged replace of
``hirelake.sources.tables``, so a failed restore keeps the old rows.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.dates import backup_folder_name
from hirelake.schemas import AVRO_FORMAT, TABLE_NAMES
from hirelake.sources.filesystem import hadoop_path, rename
from hirelake.sources.tables import read_table, replace_table

log = logging.getLogger(__name__)


def snapshot_path(day: dt.date, table: str) -> str:
    """'<yyyyMMdd>/<table>.avro', relative to the backup root."""
    return f"{backup_folder_name(day)}/{table}.avro"


def write_avro(df: DataFrame, path: str) -> None:
    """Write ``df`` as Avro into the new folder ``path``."""
    df.write.format(AVRO_FORMAT).mode("errorifexists").save(path)


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """Read Avro at ``path`` (a file or a folder of parts), schema from the files."""
    return spark.read.format(AVRO_FORMAT).load(path)


def write_snapshot(df: DataFrame, root: str, path: str) -> int:
    """Make ``df`` the snapshot ``<root>/<path>``; returns its rows.

    Rows are counted as they are written. The former snapshot moves aside
    only when the new one is complete, and comes back if the swap fails.
    """
    spark, root, run = df.sparkSession, root.rstrip("/"), uuid.uuid4().hex[:12]
    counted = Observation()
    write_avro(df.observe(counted, F.count(F.lit(1)).alias("n")), f"{root}/unfinished/{run}/{path}")
    here, fs = hadoop_path(spark, f"{root}/{path}")
    before = fs.exists(here)
    if before:
        rename(spark, f"{root}/{path}", f"{root}/replaced/{run}/{path}")
    try:
        rename(spark, f"{root}/unfinished/{run}/{path}", f"{root}/{path}")
    except Exception:
        if before:
            rename(spark, f"{root}/replaced/{run}/{path}", f"{root}/{path}")
        raise
    return counted.get["n"]


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """A snapshot folder's rows; raises if its write never finished."""
    marker, fs = hadoop_path(spark, f"{path.rstrip('/')}/_SUCCESS")
    if not fs.exists(marker):
        raise FileNotFoundError(f"{path} holds no finished snapshot")
    return read_avro(spark, path)


def backup_tables(
    spark: SparkSession,
    day: dt.date,
    backup_root: str,
    database: str | None = None,
    tables: Iterable[str] = TABLE_NAMES,
) -> list[tuple[str, str, int | None]]:
    """Snapshot each table; tables succeed or fail on their own.

    Returns (table_name, relative path, rows_written or None on failure). What
    made a table fail is logged.
    """
    out = []
    for table in tables:
        rel = snapshot_path(day, table)
        try:
            out.append((table, rel, write_snapshot(read_table(spark, table, database), backup_root, rel)))
        except Exception:
            log.exception("no snapshot of %s", table)
            out.append((table, rel, None))
    return out


def restore_tables(
    spark: SparkSession,
    day: dt.date,
    backup_root: str,
    table_root: str,
    database: str | None = None,
    tables: Iterable[str] = TABLE_NAMES,
) -> list[tuple[str, str, int | None]]:
    """Replace each table from its snapshot of ``day``; missing, unfinished or
    unreadable snapshots leave the table as it is, and are logged. Returns (table_name,
    'restored' | 'failed', rows_restored or None)."""
    out = []
    for table in tables:
        full = f"{backup_root.rstrip('/')}/{snapshot_path(day, table)}"
        try:
            rows = read_snapshot(spark, full)
            n = replace_table(spark, table, rows, table_root, database)
            out.append((table, "restored", n))
        except Exception:
            log.exception("%s was not restored", table)
            out.append((table, "failed", None))
    return out


def same_rows(left: DataFrame, right: DataFrame) -> bool:
    """True when both hold the same rows as multisets, with equal column
    names and types (nullability aside). With equal counts, one side without
    a row of its own is proof enough."""
    if left.schema.simpleString() != right.schema.simpleString() or left.count() != right.count():
        return False
    return left.exceptAll(right).isEmpty()
