"""Continuous ingestion of uploads with Structured Streaming.

Uploads land in an inbox folder as Parquet files of upload records
(``upload_id, file_name, received_at, line_no, line``); every record of one
upload must sit in one file, so an upload is never split across
micro-batches. An upload without lines is one record without line_no and line. The file source takes each file once, whenever it arrives
(a late upload included), and the query's checkpoint remembers which files
were taken.

Each micro-batch runs exactly the checks of the batch load
(``hirelake.plans.uploads``) and writes its outputs below the target
folder, into new folders ``batch_id=<n>/attempt=<id>``:

* ``files/``: one row per upload of the batch;
* ``records/``: the checked records of the batch;
* ``appends/<table>/``: the rows the batch inserts into each table;
* ``logs/``: insert errors and reject lines, laid out as the batch load's;
* ``status/``: one row per upload;
* ``commits/``: written last, one row naming the finished attempt.

A micro-batch replayed after a failure has the same id and the same files.
Readers take, for each batch id, one committed attempt only, so every
upload's rows count exactly once, and nothing is ever overwritten or
deleted.

``fold_appends`` moves what the stream has inserted into the stored tables
themselves, exactly once. It rewrites a table, so it runs when that pays, such
as once a day; until then ``table_with_appends`` reads both.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.operators.ordinals import DEFAULT_BLOCK_SIZE, needed_block_size
from hirelake.plans import uploads
from hirelake.plans.ingest import require_tables
from hirelake.schemas import STORED_TABLES, TABLE_NAMES, UPLOAD_RECORDS
from hirelake.sources.files import number_lines, raw_line_columns, stitch_records
from hirelake.sources.filesystem import hadoop_path
from hirelake.sources.logs import write_insert_errors, write_reject_lines
from hirelake.sources.staging import materialize
from hirelake.sources.tables import read_table, replace_table, table_location

STATUS = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("rows_incomplete", T.LongType()),
        T.StructField("rows_invalid", T.LongType()),
        T.StructField("rows_inserted", T.LongType()),
    ]
)

FOLD = "number int, last_batch int, location string"


def process_batch(
    batch: DataFrame,
    batch_id: int,
    target: str,
    on_invalid: str = "reject_file",
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> str:
    """Check one micro-batch of upload records and write its outputs as a new
    attempt of the batch; returns the attempt id once it is committed."""
    spark = batch.sparkSession
    # A letter first, so partition discovery always reads the id as text.
    attempt = f"a{uuid.uuid4().hex}"
    part = f"batch_id={batch_id}/attempt={attempt}"
    # Each use of the batch reads its files anew, so it is read once for the uploads and once for their lines.
    first = [F.first(c).alias(c) for c in ("file_name", "received_at")]
    files = batch.groupBy("upload_id").agg(*first, (F.max("line_no") + 1).alias("lines"))
    files = materialize(files, f"{target}/files/{part}")
    lines = batch.select("upload_id", "line_no", "line").where("line_no is not null or line is not null")
    records = uploads.checked_records(files, lines, needed_block_size(files, "lines", block_size))
    # One folder per target table and class: each log and append below reads only its own.
    checked = materialize(records, f"{target}/records/{part}", partition_by=("table_name", "class"))
    write_insert_errors(uploads.insert_errors(checked), f"{target}/logs/{part}")
    write_reject_lines(uploads.reject_lines(checked), f"{target}/logs/{part}")
    for table in TABLE_NAMES:
        inserted = uploads.insertable(checked, on_invalid, table)
        uploads.typed_rows(inserted, table).write.parquet(f"{target}/appends/{table}/{part}")
    status = uploads.upload_status(files, checked, on_invalid).drop("received_at")
    status.write.parquet(f"{target}/status/{part}")
    marker = spark.createDataFrame([(attempt,)], "committed string")
    marker.write.parquet(f"{target}/commits/{part}")
    return attempt


def records_from_csv_lines(lines: DataFrame) -> DataFrame:
    """Upload records from a micro-batch of raw CSV file lines (one file per upload)."""
    numbered = number_lines(lines)
    files = numbered.groupBy("path").agg(
        F.first("file_name").alias("file_name"), F.first("modified").alias("received_at")
    )
    records = stitch_records(numbered.select("path", "line_no", "line"))
    return records.join(files, "path").select(
        F.xxhash64("path").alias("upload_id"),
        "file_name",
        "received_at",
        F.col("record_no").alias("line_no"),
        "line",
    )


def start(
    spark: SparkSession,
    inbox: str,
    target: str,
    checkpoint: str,
    on_invalid: str = "reject_file",
    max_files_per_trigger: int | None = None,
    block_size: int = DEFAULT_BLOCK_SIZE,
    source: str = "records",
):
    """Start the stream over everything in the inbox now; returns the query.

    ``source="records"`` reads Parquet files of upload records;
    ``source="csv"`` reads the uploaded CSV files themselves (one file per
    upload, ``*.csv`` names only), numbering and stitching their lines in
    each micro-batch as ``hirelake.sources.files`` does. ``trigger(
    availableNow=True)`` processes all files present at start, in
    micro-batches of at most ``max_files_per_trigger`` files, then stops.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if source == "records":
        stream = reader.schema(UPLOAD_RECORDS).parquet(inbox)
        to_records = None
    elif source == "csv":
        raw = reader.option("lineSep", "\n").option("pathGlobFilter", "*.csv").text(inbox)
        stream = raw.select(*raw_line_columns())
        to_records = records_from_csv_lines
    else:
        raise ValueError(f"source must be 'records' or 'csv', not {source!r}")
    target = target.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        records = to_records(batch) if to_records else batch
        process_batch(records, batch_id, target, on_invalid, block_size)

    return (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_available(
    spark: SparkSession,
    inbox: str,
    target: str,
    checkpoint: str,
    database: str | None = None,
    on_invalid: str = "reject_file",
    max_files_per_trigger: int | None = None,
    block_size: int = DEFAULT_BLOCK_SIZE,
    source: str = "records",
) -> DataFrame:
    """Ingest every upload now in the inbox, then stop; returns all status rows.

    Rerunning with the same checkpoint takes only files not yet taken.
    """
    require_tables(spark, database)
    query = start(
        spark, inbox, target, checkpoint, on_invalid, max_files_per_trigger, block_size, source
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return status_rows(spark, target)


def _committed(spark: SparkSession, target: str) -> DataFrame | None:
    """One committed attempt per batch id: (batch_id, attempt); None before the first."""
    path, fs = hadoop_path(spark, f"{target}/commits")
    if not fs.exists(path):
        return None
    commits = spark.read.parquet(f"{target}/commits")
    return commits.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))


def _batches(spark: SparkSession, target: str, kind: str, schema: T.StructType, after: int = -1, until: int | None = None) -> DataFrame:
    """Rows of one output kind from the committed attempts only, of the batches after..until."""
    target = target.rstrip("/")
    committed = _committed(spark, target)
    if committed is None:
        return spark.createDataFrame([], schema)
    wanted = (F.col("batch_id") > after) & (F.lit(True) if until is None else F.col("batch_id") <= until)
    rows = spark.read.parquet(f"{target}/{kind}").where(wanted)
    return rows.join(committed, ["batch_id", "attempt"]).drop("batch_id", "attempt")


def status_rows(spark: SparkSession, target: str) -> DataFrame:
    """Status rows of every upload the stream has taken so far."""
    return _batches(spark, target, "status", STATUS).select(*STATUS.fieldNames())


def appended_rows(spark: SparkSession, target: str, table: str, after: int = -1, until: int | None = None) -> DataFrame:
    """Rows the stream has inserted into ``table`` so far, or in the batches after..until."""
    schema = STORED_TABLES[table]
    rows = _batches(spark, target, f"appends/{table}", schema, after, until)
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def _folds(spark: SparkSession, target: str, table: str) -> list:
    """The folds begun so far, oldest first: one short row each."""
    path, fs = hadoop_path(spark, f"{target}/folds/{table}")
    if not fs.exists(path):
        return []
    folds = spark.read.schema(FOLD).option("recursiveFileLookup", "true").parquet(f"{target}/folds/{table}")
    return folds.orderBy("number").collect()


def folded_until(spark: SparkSession, target: str, table: str, database: str | None = None) -> int:
    """The last batch whose rows the stored table already holds, -1 for none.

    A fold notes where the table was before it switches the table. While the
    table is still there, that fold has not taken effect.
    """
    folds = _folds(spark, target.rstrip("/"), table)
    while folds and folds[-1].location == table_location(spark, table, database):
        folds.pop()
    return folds[-1].last_batch if folds else -1


def fold_appends(
    spark: SparkSession, target: str, root: str, database: str | None = None, tables: Iterable[str] = TABLE_NAMES
) -> None:
    """Move the stream's inserted rows into the stored tables, each exactly once.

    The stored rows and the new ones are written to a new folder below
    ``root``, the fold is noted, and one switch of the table's location then
    publishes it. A fold that stops anywhere before leaves the table as it was
    and is made anew by the next call.
    """
    target = target.rstrip("/")
    committed = _committed(spark, target)
    last = committed.agg(F.max("batch_id")).first()[0] if committed is not None else None
    for table in tables if last is not None else ():
        done = folded_until(spark, target, table, database)
        rows = appended_rows(spark, target, table, done, last)
        if done >= last or rows.isEmpty():
            continue
        number, location = len(_folds(spark, target, table)), table_location(spark, table, database)

        def note(_: str, fold=(number, int(last), location), table=table) -> None:
            noted = spark.createDataFrame([fold], FOLD)
            noted.coalesce(1).write.parquet(f"{target}/folds/{table}/{fold[0]}-{uuid.uuid4().hex[:12]}")

        stored = read_table(spark, table, database).unionByName(rows)
        replace_table(spark, table, stored, root, database, count=False, before_switch=note)


def table_with_appends(
    spark: SparkSession, target: str, table: str, database: str | None = None
) -> DataFrame:
    """The stored table together with the rows the stream has inserted but not folded into it."""
    done = folded_until(spark, target, table, database)
    return read_table(spark, table, database).unionByName(appended_rows(spark, target, table, done))
