"""Upload jobs over ``upload_files`` and ``upload_lines``.

The read-only steps return lazy DataFrames. ``upload_csv``, ``append_rows``
and ``upload_then_report`` load into copies of the stored tables, made in a
fresh database below the session's shared checkpoint folder, so the stored
originals are unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions import dates
from hirelake.jobs.reports import DEFAULT_YEAR
from hirelake.plans import ingest, merge, rebuild, rejects, reports, uploads
from hirelake.schemas import TABLE_NAMES
from hirelake.sources.logs import write_insert_errors, write_reject_lines
from hirelake.sources.paths import fresh_folder, fresh_name
from hirelake.sources.staging import materialize
from hirelake.sources.tables import append_rows as append
from hirelake.sources.tables import copy_tables, create_database, link_tables, read_table, register_tables

UPLOAD_INPUTS = ("upload_files", "upload_lines")


def _inputs(spark: SparkSession, tables_dir: str, stored: bool = False):
    register_tables(spark, tables_dir, UPLOAD_INPUTS + (TABLE_NAMES if stored else ()))
    return read_table(spark, "upload_files"), read_table(spark, "upload_lines")


def _checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, lines = _inputs(spark, tables_dir)
    return uploads.checked_records(files, lines)


def route_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table each uploaded file loads, or why it is refused."""
    files, _ = _inputs(spark, tables_dir)
    return uploads.route_files(files)


def split_file_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stem and last extension of every uploaded file name."""
    files, _ = _inputs(spark, tables_dir)
    return uploads.split_file_name(files)


def format_date_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing key, backup folder and log stamp of every upload's arrival time."""
    files, _ = _inputs(spark, tables_dir)
    ts = F.col("received_at")
    return files.select(
        "upload_id",
        dates.landing_key(ts).alias("landing_key"),
        dates.backup_folder(ts).alias("backup_folder"),
        dates.log_stamp(ts).alias("log_stamp"),
    )


def row_ordinal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0-based record numbers of every upload, blank lines skipped."""
    _, lines = _inputs(spark, tables_dir)
    return uploads.row_ordinals(lines)


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of every routable upload as text fields."""
    files, lines = _inputs(spark, tables_dir)
    return uploads.parse_records(files, lines).select(
        "upload_id", "line_no", "table_name", "ordinal", "n_fields", "fields"
    )


def normalize_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with missing-value markers as nulls, padded to the table's width."""
    files, lines = _inputs(spark, tables_dir)
    records = uploads.normalize_missing(uploads.parse_records(files, lines))
    return records.select("upload_id", "line_no", "values")


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with a value in every column of their table."""
    files, lines = _inputs(spark, tables_dir)
    records = uploads.normalize_missing(uploads.parse_records(files, lines))
    k = uploads.column_count(F.col("table_name"))
    complete = F.forall(F.slice(F.col("values"), F.lit(1), k), lambda v: v.isNotNull())
    return records.filter(complete).select("upload_id", "line_no", "ordinal")


def rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records missing a value in a column of their table, duplicates kept."""
    files, lines = _inputs(spark, tables_dir)
    records = uploads.normalize_missing(uploads.parse_records(files, lines))
    k = uploads.column_count(F.col("table_name"))
    complete = F.forall(F.slice(F.col("values"), F.lit(1), k), lambda v: v.isNotNull())
    return records.filter(~complete).select("upload_id", "line_no", "ordinal", "values")


def conform_to_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record classed valid, incomplete or invalid, failing columns named."""
    return _checked(spark, tables_dir).select(
        "upload_id", "line_no", "table_name", "class", "bad_columns"
    )


def format_reject_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reject-log line of every incomplete record."""
    return uploads.reject_lines(_checked(spark, tables_dir)).select("upload_id", "ordinal", "line")


def upload_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records set aside per table, problem and column, over all uploads."""
    return uploads.reject_summary(_checked(spark, tables_dir))


def _loaded_copy(spark: SparkSession, tables_dir: str, on_invalid: str):
    files, lines = _inputs(spark, tables_dir, stored=True)
    work = fresh_folder(spark, "upload")
    database = fresh_name("uploads")
    copy_tables(spark, TABLE_NAMES, database, f"{work}/tables")
    status = ingest.load_uploads(spark, files, lines, work, database, on_invalid)
    return status, database, work


def insert_error_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert error records of invalid rows, also written as JSON logs."""
    files, lines = _inputs(spark, tables_dir)
    work = fresh_folder(spark, "insert-errors")
    errors = materialize(uploads.insert_errors(uploads.checked_records(files, lines)), f"{work}/rows")
    write_insert_errors(errors, f"{work}/logs")
    return errors


def rejected_row_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reject-log lines of incomplete rows, also written as one text log per upload."""
    files, lines = _inputs(spark, tables_dir)
    work = fresh_folder(spark, "reject-log")
    rejects = materialize(uploads.reject_lines(uploads.checked_records(files, lines)), f"{work}/rows")
    write_reject_lines(rejects, f"{work}/logs")
    return rejects.select("upload_id", "file_name", "ordinal", "line")


def upload_csv(spark: SparkSession, tables_dir: str, on_invalid: str = "reject_file") -> DataFrame:
    """Load every upload into copies of the stored tables; one status row per upload."""
    status, _, _ = _loaded_copy(spark, tables_dir, on_invalid)
    return status


def append_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored hires after appending every valid uploaded hire record."""
    files, lines = _inputs(spark, tables_dir, stored=True)
    work = fresh_folder(spark, "append")
    database = fresh_name("append")
    copy_tables(spark, ["hired_employees"], database, f"{work}/tables")
    records = uploads.checked_records(files, lines)
    checked = materialize(records, f"{work}/records", partition_by="table_name")
    valid = checked.filter((F.col("table_name") == "hired_employees") & (F.col("class") == "valid"))
    append(spark, uploads.typed_rows(valid, "hired_employees"), "hired_employees", database)
    return read_table(spark, "hired_employees", database)


def upload_then_report(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Load all uploads into table copies, then the year's quarter report over them."""
    _, database, _ = _loaded_copy(spark, tables_dir, "reject_file")
    return reports.hires_by_quarter(
        read_table(spark, "hired_employees", database),
        read_table(spark, "jobs", database),
        read_table(spark, "departments", database),
        year,
    )


def merge_hires(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored hires after every uploaded hire has replaced earlier records of its id."""
    files, lines = _inputs(spark, tables_dir)
    work, database = fresh_folder(spark, "merge"), fresh_name("merge")
    link_tables(spark, tables_dir, [merge.HIRES], database, f"{work}/tables")
    routed = uploads.route_files(files, keep=("received_at",)).where(F.col("table_name") == merge.HIRES)
    merge.merge_hires(spark, uploads.checked_records(routed, lines), f"{work}/tables", database)
    return read_table(spark, merge.HIRES, database)


def repeated_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads that repeat an earlier upload line for line."""
    return merge.repeated_uploads(*_inputs(spark, tables_dir))


def follow_up_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded hires that were not inserted, why, and the later upload that delivered them."""
    files, lines = _inputs(spark, tables_dir)
    checked = uploads.checked_records(files, lines).where(F.col("table_name") == merge.HIRES)
    return rejects.follow_up_rejects(materialize(checked, fresh_folder(spark, "follow-up")))


def rebuild_tables(spark: SparkSession, tables_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """The stored hires as they stood at a moment, rebuilt with the other tables from files alone."""
    files, lines = _inputs(spark, tables_dir)
    work, database = fresh_folder(spark, "rebuild"), fresh_name("rebuild")
    create_database(spark, database, f"{work}/{database}.db")
    checked = materialize(uploads.checked_records(files, lines), f"{work}/records", partition_by="table_name")
    landing = (spark.read.parquet(f"{tables_dir}/landing_{kind}.parquet") for kind in ("lines", "schemas"))
    rebuild.rebuild_tables(spark, checked, *landing, f"{work}/tables", database, at)
    return read_table(spark, merge.HIRES, database)
