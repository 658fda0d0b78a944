"""The logs of refused and incomplete records, as they lie on disk."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

from hirelake.plans import uploads
from hirelake.schemas import UPLOAD_RECORDS
from hirelake.sources.logs import write_insert_errors, write_reject_lines

AT = dt.datetime(2023, 8, 1, 9, 5, 7)


def test_logs_on_disk(spark, scratch):
    # Made-up uploads; two of one name and second, one without anything to log.
    texts = {1: ["1,", "2,Cook", ",x"], 2: ["3,"], 3: ["4,Porter"], 4: ["x,Clerk", "5,a,b"]}
    rows = [(u, "jobs.csv", AT, i, line) for u, lines in texts.items() for i, line in enumerate(lines)]
    records = spark.createDataFrame(rows, UPLOAD_RECORDS)
    files = records.select("upload_id", "file_name", "received_at").distinct()
    checked = uploads.checked_records(files, records.select("upload_id", "line_no", "line"))
    write_reject_lines(uploads.reject_lines(checked), scratch)
    write_insert_errors(uploads.insert_errors(checked), scratch)

    logs = [name for name in os.listdir(f"{scratch}/failed_rows") if name.endswith(".txt")]
    assert logs == ["jobs.csv-dataframe_log-2023-08-01_09-05-07.txt"]
    found = {}
    for path in sorted(glob.glob(f"{scratch}/failed_rows/{logs[0]}/*.txt")):
        with open(path, encoding="utf-8") as file:
            found.setdefault(os.path.basename(path).split("-")[0], []).extend(file.read().splitlines())
    assert {upload: [line.split(":")[0] for line in lines] for upload, lines in found.items()} == {"1": ["Row 0", "Row 2"], "2": ["Row 0"]}

    errors = []
    for path in glob.glob(f"{scratch}/failed_rows/file=jobs.csv/upload_id=4/*.json"):
        with open(path, encoding="utf-8") as file:
            errors += [json.loads(line) for line in file]
    assert {(e["index"], e["errors"][0]["reason"]) for e in errors} == {(0, "invalid_integer"), (1, "too_many_fields")}
