"""Avro backup and restore, including an empty table and a missing snapshot."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from hirelake.plans import snapshots
from hirelake.sources.paths import fresh_name
from hirelake.sources.tables import create_database, create_or_replace_table, read_table, replace_table

DAY = dt.date(2023, 8, 12)


def test_roundtrip_with_empty_table_and_odd_text(spark, scratch):
    db = fresh_name("snap_test")
    create_database(spark, db, f"{scratch}/{db}.db")
    # Made-up rows with repeats, nulls, padding and non-ASCII text.
    hires = spark.createDataFrame(
        [(1, " Ann ", "2021-01-01", 1, 2), (1, " Ann ", "2021-01-01", 1, 2), (2, None, None, None, None),
         (3, "研究開発, \"q\"", "2021xx", -1, 0)],
        "id bigint, name string, hire_datetime string, department_id bigint, job_id bigint",
    )
    replace_table(spark, "hired_employees", hires, f"{scratch}/t", db)
    create_or_replace_table(spark, "departments", f"{scratch}/t", db)
    create_or_replace_table(spark, "jobs", f"{scratch}/t", db)
    status = snapshots.backup_tables(spark, DAY, f"{scratch}/b", db)
    assert status == [
        ("hired_employees", "20230812/hired_employees.avro", 4),
        ("departments", "20230812/departments.avro", 0),
        ("jobs", "20230812/jobs.avro", 0),
    ]
    empty = spark.createDataFrame([], hires.schema)
    replace_table(spark, "hired_employees", empty, f"{scratch}/t", db)
    restored = snapshots.restore_tables(spark, DAY, f"{scratch}/b", f"{scratch}/t", db)
    assert restored == [("hired_employees", "restored", 4), ("departments", "restored", 0), ("jobs", "restored", 0)]
    assert snapshots.same_rows(read_table(spark, "hired_employees", db), hires)
    assert read_table(spark, "departments", db).schema.simpleString() == "struct<id:bigint,department:string>"


def test_missing_snapshot_keeps_rows(spark, scratch):
    db = fresh_name("snap_missing")
    create_database(spark, db, f"{scratch}/{db}.db")
    jobs = spark.createDataFrame([(1, "Clerk")], "id bigint, job string")
    replace_table(spark, "jobs", jobs, f"{scratch}/t", db)
    out = snapshots.restore_tables(spark, DAY, f"{scratch}/nothing", f"{scratch}/t", db, tables=["jobs"])
    assert out == [("jobs", "failed", None)]
    assert [tuple(r) for r in read_table(spark, "jobs", db).collect()] == [(1, "Clerk")]


def test_rerun_replaces_the_days_snapshot(spark, scratch):
    db = fresh_name("snap_rerun")
    create_database(spark, db, f"{scratch}/{db}.db")
    for rows in ([(1, "Clerk"), (3, "Baker")], [(1, "Clerk"), (2, "Typist")]):
        replace_table(spark, "jobs", spark.createDataFrame(rows, "id bigint, job string"), f"{scratch}/t", db)
        assert snapshots.backup_tables(spark, DAY, f"{scratch}/b", db, tables=["jobs"])[0][2] == 2
    plain = snapshots.read_avro(spark, f"{scratch}/b/20230812/jobs.avro")
    assert plain.columns == ["id", "job"]
    assert sorted(tuple(r) for r in plain.collect()) == [(1, "Clerk"), (2, "Typist")]


def test_unfinished_snapshot_is_not_restored(spark, scratch):
    db = fresh_name("snap_unfinished")
    create_database(spark, db, f"{scratch}/{db}.db")
    jobs = spark.createDataFrame([(1, "Clerk"), (2, "Typist")], "id bigint, job string")
    replace_table(spark, "jobs", jobs, f"{scratch}/t", db)
    snapshots.write_avro(jobs.limit(1), f"{scratch}/b/20230812/jobs.avro")
    (Path(scratch) / "b/20230812/jobs.avro/_SUCCESS").unlink()
    assert snapshots.restore_tables(spark, DAY, f"{scratch}/b", f"{scratch}/t", db, ["jobs"]) == [("jobs", "failed", None)]
    assert read_table(spark, "jobs", db).count() == 2
