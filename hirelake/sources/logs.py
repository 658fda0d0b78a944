"""The two upload logs, written in parallel by tasks.

* Insert errors: JSON lines of ``(file, index, errors)``, one folder per
  upload below ``failed_rows/file=<file name>/upload_id=<id>/``.
* Incomplete rows: text lines ``Row <i>: {...}`` in record order, in
  ``failed_rows/<file name>-dataframe_log-<yyyy-MM-dd_HH-mm-ss>.txt``, named
  after the upload's arrival time. Each log is a folder of text files whose names
  start with the upload's id, which keeps uploads of one name and second apart.

Nothing is written for an upload without such records. Both writers keep
the rows spread over tasks: a large upload's log is several part files in
one folder, not one task's output.

Below a mounted folder, tasks open the files themselves: Hadoop's client takes
some 30 ms for each small file there, as it starts a process to set its rights.
In other stores, Spark's file writers write the logs.
"""

from __future__ import annotations

import itertools
import os
import uuid

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.dates import log_stamp
from hirelake.sources.filesystem import list_files, mounted_folder, move_files


def write_text_files(lines: DataFrame, folder: str, ending: str) -> None:
    """Write (start, line) rows as files ``<folder>/<start>part-<task>-<id><ending>`` below a mounted folder.

    Rows of one start must follow each other. A file gets its name once it is
    complete, and a task that runs again replaces its own files.
    """
    run = uuid.uuid4().hex[:12]

    def write(rows) -> None:
        task = TaskContext.get()
        for start, own in itertools.groupby(rows, lambda row: row.start):
            place, name = f"{folder}/{start}part-{task.partitionId():05d}-{run}{ending}".rsplit("/", 1)
            os.makedirs(place, exist_ok=True)
            unfinished = f"{place}/.{name}-{task.taskAttemptId()}"
            with open(unfinished, "w", encoding="utf-8", newline="") as file:
                file.writelines(f"{row.line}\n" for row in own)
            os.replace(unfinished, f"{place}/{name}")

    lines.select("start", "line").foreachPartition(write)


def write_insert_errors(errors: DataFrame, log_root: str, mode: str = "append") -> None:
    """Write the insert error records below ``<log_root>/failed_rows``."""
    root = log_root.rstrip("/")
    mounted = mounted_folder(errors.sparkSession, root)
    if mounted and mode == "append":
        # Characters that Spark escapes in the folders of partitions.
        file = F.col("file")
        for c in "%\"#'*/:=?\\{[]^":
            file = F.replace(file, F.lit(c), F.lit(f"%{ord(c):02X}"))
        start = F.concat(F.lit("file="), file, F.lit("/upload_id="), "upload_id", F.lit("/"))
        lines = errors.select(start.alias("start"), "index", F.to_json(F.struct("index", "errors")).alias("line"))
        write_text_files(lines.sortWithinPartitions("start", "index"), f"{mounted}/failed_rows", ".json")
        return
    errors.select("file", "upload_id", "index", "errors").write.mode(mode).partitionBy("file", "upload_id").json(f"{root}/failed_rows")


def reject_log_name(file_name, received_at) -> F.Column:
    """'<file name>-dataframe_log-<yyyy-MM-dd_HH-mm-ss>.txt' for an upload."""
    return F.concat(file_name, F.lit("-dataframe_log-"), log_stamp(received_at), F.lit(".txt"))


def write_reject_lines(rejects: DataFrame, log_root: str) -> None:
    """Write each upload's incomplete-row lines, in ordinal order.

    Opening the files takes longer than writing the few lines of each, so they
    are dealt to a fixed number of tasks, however small the logs are together.
    Spark's writers name their output folders themselves, so what they write lies
    beside its place and each file moves to its log once all of them are complete.
    """
    spark, root = rejects.sparkSession, log_root.rstrip("/")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    log = reject_log_name(F.col("file_name"), F.col("received_at")).alias("log")
    dealt = rejects.select(log, "upload_id", "ordinal", "line").repartitionByRange(tasks, "upload_id", "ordinal")
    mounted = mounted_folder(spark, root)
    if mounted:
        start = F.concat("log", F.lit("/"), "upload_id", F.lit("-")).alias("start")
        ordered = dealt.sortWithinPartitions("log", "upload_id", "ordinal")
        write_text_files(ordered.select(start, "line"), f"{mounted}/failed_rows", ".txt")
        return
    move_logs(spark, dealt, root)


def move_logs(spark: SparkSession, lines: DataFrame, root: str) -> None:
    """Write (log, upload_id, ordinal, line) rows with Spark's text writer and move each file to its log."""
    written = f"{root}/unfinished/{uuid.uuid4().hex[:12]}"
    # One folder for each log and upload, as every folder takes time too.
    named = lines.select(F.concat_ws(",", "log", "upload_id").alias("log"), "ordinal", "line")
    # Spark keeps this order only if it starts with the column that names the folders.
    ordered = named.sortWithinPartitions("log", "ordinal").select("log", "line")
    ordered.write.partitionBy("log").text(written)
    moves = []
    for file in list_files(spark, f"{written}/log=*/part-*"):
        folder, part = file.path.rsplit("/", 2)[1:]
        log, upload = folder.removeprefix("log=").rsplit(",", 1)
        moves.append((file.path, f"{root}/failed_rows/{log}/{upload}-{part}"))
    move_files(spark, moves)
