"""Load uploads into the stored tables, with their logs and a status per file.

The records are parsed and checked once and written to a staging folder;
the two logs, the appends and the status rows are all read from there. The
logs are written before the appends, and the status is returned last.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.csv import split_fields
from hirelake.operators.ordinals import DEFAULT_BLOCK_SIZE
from hirelake.plans import uploads
from hirelake.schemas import TABLE_NAMES
from hirelake.sources.logs import write_insert_errors, write_reject_lines
from hirelake.sources.staging import materialize
from hirelake.sources.tables import append_rows, qualified


def require_tables(spark: SparkSession, database: str | None, tables=TABLE_NAMES) -> None:
    """Fail unless every target table exists; uploads never create tables."""
    missing = [t for t in tables if not spark.catalog.tableExists(qualified(t, database))]
    if missing:
        raise ValueError(f"target tables do not exist: {', '.join(missing)}")


def load_uploads(
    spark: SparkSession,
    files: DataFrame,
    lines: DataFrame,
    work_dir: str,
    database: str | None = None,
    on_invalid: str = "reject_file",
    block_size: int | None = DEFAULT_BLOCK_SIZE,
    split: Callable[[Column], Column] = split_fields,
) -> DataFrame:
    """Route, check and append the uploads; return one status row per upload.

    ``files`` has upload_id, file_name, received_at; ``lines`` has upload_id,
    line_no, line. Every table a routed file targets must exist. Logs go
    below ``<work_dir>/logs``. The returned status is read back from
    ``<work_dir>/status``. ``split`` parts a record into its fields.
    ``block_size`` is that of :func:`hirelake.operators.ordinals.with_ordinal`.
    """
    routed = uploads.route_files(files).filter(F.col("status") == "ok")
    # At most one row per table name.
    routed_tables = {r[0] for r in routed.select("table_name").distinct().collect()}
    targets = [t for t in TABLE_NAMES if t in routed_tables]
    require_tables(spark, database, targets)
    work = work_dir.rstrip("/")
    records = uploads.checked_records(files, lines, block_size, split)
    # One folder per target table and class: each log and append below reads only its own.
    checked = materialize(records, f"{work}/records", partition_by=("table_name", "class"))
    write_insert_errors(uploads.insert_errors(checked), f"{work}/logs")
    write_reject_lines(uploads.reject_lines(checked), f"{work}/logs")
    for table in targets:
        inserted = uploads.insertable(checked, on_invalid, table)
        append_rows(spark, uploads.typed_rows(inserted, table), table, database)
    status = uploads.upload_status(files, checked, on_invalid).orderBy("received_at", "upload_id")
    status.drop("received_at").write.parquet(f"{work}/status")
    return spark.read.parquet(f"{work}/status")


def appended_rows(spark: SparkSession, work_dir: str, table: str, on_invalid: str) -> DataFrame:
    """The rows a finished load appended to ``table``, from its staged records."""
    checked = spark.read.parquet(f"{work_dir.rstrip('/')}/records").filter(F.col("table_name") == table)
    return uploads.typed_rows(uploads.insertable(checked, on_invalid, table), table)
