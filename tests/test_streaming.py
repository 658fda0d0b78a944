"""The upload stream equals the batch load, survives restarts and replays."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hirelake.plans import ingest
from hirelake.schemas import STORED_TABLES, TABLE_NAMES, UPLOAD_RECORDS
from hirelake.sources import tables
from hirelake.sources.paths import fresh_name
from hirelake.sources.tables import create_database, read_table, replace_table
from hirelake.streaming import uploads as stream

T0 = dt.datetime(2023, 8, 1, 12, 0, 0)

# Made-up uploads; upload 4 arrives late (received before upload 3) and
# upload 5 repeats upload 1's content.
UPLOADS = {
    1: ("hired_employees.csv", 10, ["1,Ann,2021-01-02,1,1", "2,Bo,2021-04-02,1,1"]),
    2: ("departments.csv", 20, ["1,Ops", "2,"]),
    3: ("jobs.csv", 30, ["1,Clerk", "x,Bad"]),
    4: ("hired_employees.csv", 5, ["3,Cy,2021-07-01,1,1", "", "4,Di"]),
    5: ("hired_employees.csv", 40, ["1,Ann,2021-01-02,1,1", "2,Bo,2021-04-02,1,1"]),
    6: ("jobs.txt", 50, ["1,Clerk"]),
}


def records(spark, ids):
    rows = [
        (u, UPLOADS[u][0], T0 + dt.timedelta(minutes=UPLOADS[u][1]), i, line)
        for u in ids
        for i, line in enumerate(UPLOADS[u][2])
    ]
    return spark.createDataFrame(rows, UPLOAD_RECORDS)


def empty_tables(spark, root):
    db = fresh_name("stream_test")
    create_database(spark, db, f"{root}/{db}.db")
    for t in TABLE_NAMES:
        replace_table(spark, t, spark.createDataFrame([], STORED_TABLES[t]), f"{root}/t", db)
    return db


def test_stream_equals_batch_after_restart_and_replay(spark, scratch):
    db = empty_tables(spark, scratch)
    inbox, target, ckpt = f"{scratch}/inbox", f"{scratch}/target", f"{scratch}/ckpt"
    records(spark, [1, 2, 3]).repartition(2, "upload_id").write.parquet(f"{inbox}/a")
    stream.run_available(spark, inbox, target, ckpt, db, max_files_per_trigger=1)
    records(spark, [4, 5, 6]).repartition(2, "upload_id").write.parquet(f"{inbox}/b")
    got = stream.run_available(spark, inbox, target, ckpt, db, max_files_per_trigger=1)
    # A restart with nothing new adds nothing.
    again = stream.run_available(spark, inbox, target, ckpt, db)
    assert again.count() == got.count() == 6

    all_records = records(spark, list(UPLOADS))
    files = all_records.select("upload_id", "file_name", "received_at").distinct()
    lines = all_records.select("upload_id", "line_no", "line")
    batch_db = empty_tables(spark, f"{scratch}/batch")
    want = ingest.load_uploads(spark, files, lines, f"{scratch}/batch/work", batch_db)
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in want.collect()}
    for t in TABLE_NAMES:
        streamed = stream.table_with_appends(spark, target, t, db)
        loaded = read_table(spark, t, batch_db)
        assert streamed.exceptAll(loaded).isEmpty() and loaded.exceptAll(streamed).isEmpty()
    hires = stream.appended_rows(spark, target, "hired_employees")
    assert hires.count() == 5 and hires.filter(F.col("id") == 1).count() == 2

    # Replaying a batch (same id, same files) adds a second attempt that
    # readers ignore: nothing counts twice.
    first_batch = spark.read.parquet(f"{target}/status").filter(F.col("batch_id") == 0)
    ids = [r.upload_id for r in first_batch.select("upload_id").collect()]
    before = {t: stream.appended_rows(spark, target, t).count() for t in TABLE_NAMES}
    stream.process_batch(records(spark, ids), 0, target)
    assert {t: stream.appended_rows(spark, target, t).count() for t in TABLE_NAMES} == before
    assert stream.status_rows(spark, target).count() == 6


def test_streamed_rows_fold_into_the_tables_once(spark, scratch, monkeypatch):
    db = empty_tables(spark, scratch)
    inbox, target, ckpt = f"{scratch}/inbox", f"{scratch}/target", f"{scratch}/ckpt"
    names = lambda: sorted(r.name for r in read_table(spark, "hired_employees", db).collect())
    stream.fold_appends(spark, target, f"{scratch}/t", db)
    records(spark, [1]).write.parquet(f"{inbox}/a")
    stream.run_available(spark, inbox, target, ckpt, db)

    class Stopped(Exception):
        pass

    def stop(*args, **kwargs):
        raise Stopped

    # Stopped before anything is written, then between the note and the switch of the table.
    for noted in (False, True, True):
        with monkeypatch.context() as patch:
            if noted:
                real = tables.replace_table
                patch.setattr(
                    stream, "replace_table",
                    lambda *a, before_switch, **k: real(*a, before_switch=lambda at: (before_switch(at), stop()), **k),
                )
            else:
                patch.setattr(stream, "replace_table", stop)
            with pytest.raises(Stopped):
                stream.fold_appends(spark, target, f"{scratch}/t", db)
        assert names() == []
        assert stream.table_with_appends(spark, target, "hired_employees", db).count() == 2
    for _ in range(2):
        stream.fold_appends(spark, target, f"{scratch}/t", db)
        assert names() == ["Ann", "Bo"]
        assert stream.table_with_appends(spark, target, "hired_employees", db).count() == 2
    records(spark, [4, 5]).coalesce(1).write.parquet(f"{inbox}/b")
    stream.run_available(spark, inbox, target, ckpt, db)
    assert stream.table_with_appends(spark, target, "hired_employees", db).count() == 5
    stream.fold_appends(spark, target, f"{scratch}/t", db)
    assert names() == ["Ann", "Ann", "Bo", "Bo", "Cy"]


def test_a_batch_is_read_twice_only(spark, scratch):
    # Made-up uploads: one without lines, one with a line that comes twice.
    rows = [tuple(r) for r in records(spark, [1, 2, 3, 4]).collect()]
    rows += [rows[-1], (7, "jobs.csv", T0, None, None)]
    reads = spark.sparkContext.accumulator(0)

    def read(row):
        reads.add(1)
        return row

    found = []
    for block_size in (2, 1 << 20):
        reads.value = 0
        batch = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(read), UPLOAD_RECORDS)
        stream.process_batch(batch, 0, f"{scratch}/{block_size}", "skip_rows", block_size)
        found.append(sorted(stream.status_rows(spark, f"{scratch}/{block_size}").collect()))
    # Once for the uploads and once for their lines.
    assert reads.value == 2 * len(rows)
    assert found[0] == found[1] and len(found[0]) == 5
    assert tuple(found[0][3]) == (4, "hired_employees.csv", "hired_employees", "ok", 3, 2, 0, 1)
    assert tuple(found[0][4]) == (7, "jobs.csv", "jobs", "ok", 0, 0, 0, 0)
