"""Upload checks on small hand-built files, and ordinals against brute force."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from hirelake.operators.ordinals import needed_block_size, with_ordinal
from hirelake.plans import uploads
from hirelake.schemas import UPLOAD_FILES, UPLOAD_LINES

T0 = dt.datetime(2023, 8, 1, 12, 0, 0)


def make(spark, files, lines):
    f = spark.createDataFrame([(i, n, T0 + dt.timedelta(minutes=i)) for i, n in files], UPLOAD_FILES)
    ln = spark.createDataFrame([(u, i, line) for u, ls in lines.items() for i, line in enumerate(ls)], UPLOAD_LINES)
    return f, ln


def by_line(df, *cols):
    return {r.line_no: tuple(r[c] for c in cols) for r in df.collect()}


def test_classes_of_odd_records(spark):
    # Made-up upload content covering the CSV edge cases of the upload check.
    lines = [
        "1,Ann,2021-01-01T00:00:00Z,2,3",          # valid
        '2,"",2021-01-01T00:00:00Z,2,3',           # quoted empty: missing
        '3,"NA",2021-01-01T00:00:00Z,2,3',         # quoted marker: missing
        "4, ,2021-01-01T00:00:00Z,2,3",            # a space is text
        "5,na,2021-01-01T00:00:00Z,2,3",           # lower-case marker is text
        "6,Bo",                                    # short: padded, missing
        "7,Cy,2021,2,3,9",                         # overlong: invalid
        "",                                        # blank: skipped
        "   ",                                     # spaces only: skipped
        "id,name,hire_datetime,department_id,job_id",  # header is data: invalid
        "8,007,2021,2.0, 4",                       # integers by the rule: valid
        "9,Di,2021,2.5,1e2",                       # bad integers: invalid
        '10,"Ed\nEly",2021,1,1\r',                 # quoted newline, CRLF: valid
        "11,Fa,2021,9223372036854775808,1",        # beyond 64 bits: invalid
        "12,NULL,2021,x,1",                        # missing beats invalid integer
    ]
    files, ln = make(spark, [(1, "hired_employees.csv"), (2, "Hired_employees.csv")], {1: lines, 2: lines})
    checked = uploads.checked_records(files, ln)
    got = by_line(checked.filter(F.col("upload_id") == 1), "ordinal", "class", "bad_columns")
    assert got == {
        0: (0, "valid", []), 1: (1, "incomplete", []), 2: (2, "incomplete", []), 3: (3, "valid", []),
        4: (4, "valid", []), 5: (5, "incomplete", []), 6: (6, "invalid", []),
        9: (7, "invalid", ["id", "department_id", "job_id"]), 10: (8, "valid", []),
        11: (9, "invalid", ["department_id", "job_id"]), 12: (10, "valid", []),
        13: (11, "invalid", ["department_id"]), 14: (12, "incomplete", []),
    }
    assert checked.filter(F.col("upload_id") == 2).count() == 0
    typed = {tuple(r) for r in uploads.typed_rows(checked.filter(F.col("class") == "valid"), "hired_employees").collect()}
    assert (8, "007", "2021", 2, 4) in typed and (10, "Ed\nEly", "2021", 1, 1) in typed
    assert (4, " ", "2021-01-01T00:00:00Z", 2, 3) in typed and (5, "na", "2021-01-01T00:00:00Z", 2, 3) in typed
    status = {r.upload_id: tuple(r)[1:8] for r in uploads.upload_status(files, checked).collect()}
    assert status[1] == ("hired_employees.csv", "hired_employees", "ok", 13, 4, 4, 0)
    assert status[2] == ("Hired_employees.csv", None, "invalid_name", None, None, None, None)
    skip = {r.upload_id: r.rows_inserted for r in uploads.upload_status(files, checked, "skip_rows").collect()}
    assert skip[1] == 5
    assert uploads.insertable(checked, "reject_file").count() == 0
    assert uploads.insertable(checked, "skip_rows").count() == 5


def test_logs_and_summary(spark):
    import json

    # Made-up department uploads with one incomplete and one invalid record.
    files, ln = make(spark, [(1, "departments.csv")], {1: ["1,Ops", "2,", "x,Bad", "3,A,B"]})
    checked = uploads.checked_records(files, ln)
    rejects = uploads.reject_lines(checked).collect()
    assert len(rejects) == 1 and rejects[0].line.startswith("Row 1: ")
    assert json.loads(rejects[0].line[len("Row 1: "):]) == {"id": "2", "department": None}
    errors = {r["index"]: [(e.reason, e.location) for e in r.errors] for r in uploads.insert_errors(checked).collect()}
    assert errors == {2: [("invalid_integer", "id")], 3: [("too_many_fields", None)]}
    summary = {tuple(r) for r in uploads.reject_summary(checked).collect()}
    assert summary == {
        ("departments", "missing", "department", 1),
        ("departments", "not_integer", "id", 1),
        ("departments", "too_many_fields", None, 1),
    }


def test_ordinals_match_brute_force_across_blocks(spark):
    # Blank lines at made-up positions; a tiny block size forces many blocks
    # per upload, including a hot upload holding most lines.
    rows = []
    for upload, n in ((1, 5000), (2, 37), (3, 1)):
        for i in range(n):
            rows.append((upload, i, "   " if (i * 7) % 11 == 0 else f"{i},x"))
    lines = spark.createDataFrame(rows, UPLOAD_LINES)
    fast = uploads.row_ordinals(lines, block_size=64)
    kept = uploads.kept_lines(lines)
    slow = kept.select(
        "upload_id", "line_no",
        (F.row_number().over(Window.partitionBy("upload_id").orderBy("line_no")) - 1).alias("ordinal"),
    )
    assert fast.exceptAll(slow).isEmpty() and slow.exceptAll(fast).isEmpty()
    assert fast.count() == kept.count()


def test_ordinal_ignores_gaps(spark):
    df = spark.createDataFrame([(1, 10), (1, 3), (1, 400), (2, 5)], "upload_id bigint, line_no bigint")
    got = {(r.upload_id, r.line_no): r.ordinal for r in with_ordinal(df, block_size=4).collect()}
    assert got == {(1, 3): 0, (1, 10): 1, (1, 400): 2, (2, 5): 0}


def test_files_of_one_block_are_read_once(spark, scratch):
    # Gaps, a file that comes twice, and rows without a file or place.
    rows = [(1, 10), (1, 3), (1, 400), (2, 5), (3, 0), (3, 0), (None, 1), (4, None), (None, None)]
    spark.createDataFrame(rows, "upload_id bigint, line_no bigint").write.parquet(f"{scratch}/lines")
    lines = spark.read.parquet(f"{scratch}/lines")
    whole, blocked = with_ordinal(lines, block_size=None), with_ordinal(lines, block_size=4)
    assert sorted(whole.collect()) == sorted(blocked.select(whole.columns).collect())
    scans = [df._jdf.queryExecution().optimizedPlan().toString().count("Relation [") for df in (whole, blocked)]
    assert scans == [1, 2]
    counts = spark.createDataFrame([(1, 4), (2, 3)], "upload_id bigint, n bigint")
    assert [needed_block_size(counts, "n", size) for size in (3, 4)] == [3, None]


def test_load_requires_only_targeted_tables(spark, scratch):
    import pytest

    from hirelake.plans.ingest import load_uploads
    from hirelake.sources.paths import fresh_name
    from hirelake.sources.tables import create_database, read_table, replace_table

    # Made-up uploads for the jobs table only; the database has no other table.
    files, ln = make(spark, [(1, "jobs.csv"), (2, "notes.txt")], {1: ["1,Clerk", "2,"], 2: ["x"]})
    db = fresh_name("only_jobs")
    create_database(spark, db, f"{scratch}/{db}.db")
    with pytest.raises(ValueError):
        load_uploads(spark, files, ln, f"{scratch}/w0", db)
    replace_table(spark, "jobs", spark.createDataFrame([], "id bigint, job string"), f"{scratch}/t", db)
    status = {r.upload_id: (r.status, r.rows_inserted) for r in load_uploads(spark, files, ln, f"{scratch}/w1", db).collect()}
    assert status == {1: ("ok", 1), 2: ("invalid_name", None)}
    assert [tuple(r) for r in read_table(spark, "jobs", db).collect()] == [(1, "Clerk")]
