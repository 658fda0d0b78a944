"""Many small logs are written by several tasks, and each file moves to its own place."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from hirelake.sources.logs import move_logs, write_reject_lines


def test_small_logs_are_dealt_to_several_tasks(spark, scratch):
    # Made-up lines of 40 uploads, far too few to fill one task by their size.
    at = dt.datetime(2023, 8, 1, 9, 5, 7)
    rows = [(upload, "jobs.csv", i, f"Row {i}: {{}}", at) for upload in range(40) for i in range(3)]
    write_reject_lines(spark.createDataFrame(rows, "upload_id long, file_name string, ordinal long, line string, received_at timestamp"), scratch)
    names = [os.path.basename(path) for path in glob.glob(f"{scratch}/failed_rows/jobs.csv-dataframe_log-*.txt/*.txt")]
    assert {name.split("-")[0] for name in names} == {str(upload) for upload in range(40)}
    assert len({name.split("-")[2] for name in names}) > 1  # the number of the task that wrote the file


def test_tasks_put_logs_in_place_as_moves_do(spark, scratch):
    # Made-up lines of three uploads.
    at = dt.datetime(2023, 8, 1, 9, 5, 7)
    log = "jobs.csv-dataframe_log-2023-08-01_09-05-07.txt"
    rows = [(upload, "jobs.csv", i, f"Row {i}: é", at) for upload in range(3) for i in reversed(range(4))]
    rejects = spark.createDataFrame(rows, "upload_id long, file_name string, ordinal long, line string, received_at timestamp")
    write_reject_lines(rejects, f"{scratch}/tasks")
    assert os.listdir(f"{scratch}/tasks") == ["failed_rows"]  # nothing is written elsewhere and moved
    named = rejects.selectExpr(f"'{log}' AS log", "upload_id", "ordinal", "line").coalesce(1)
    move_logs(spark, named, f"{scratch}/moves")
    for way in ("tasks", "moves"):
        found = {}
        for path in sorted(glob.glob(f"{scratch}/{way}/failed_rows/{log}/*.txt")):
            with open(path, encoding="utf-8") as file:
                found.setdefault(os.path.basename(path).split("-")[0], []).extend(file.read().splitlines())
        assert found == {str(upload): [f"Row {i}: é" for i in range(4)] for upload in range(3)}
