"""Merging uploads replaces earlier records; the history of the landing days adds up to them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hirelake.plans import history, merge, uploads
from hirelake.schemas import HIRED_EMPLOYEES, UPLOAD_RECORDS
from hirelake.sources.paths import fresh_name
from hirelake.sources.tables import create_database, read_table, replace_table

T0 = dt.datetime(2023, 8, 1, 12)


def uploaded(spark, *files):
    """Made-up uploads: (upload_id, file name, minute of arrival, lines)."""
    rows = [(u, name, T0 + dt.timedelta(minutes=at), i, line) for u, name, at, lines in files for i, line in enumerate(lines)]
    records = spark.createDataFrame(rows, UPLOAD_RECORDS)
    return records.select("upload_id", "file_name", "received_at").distinct(), records.select("upload_id", "line_no", "line")


def test_newest_record_of_an_id_stays(spark, scratch):
    stored = [(1, "Old", "2020", 1, 1), (2, "Bo", "2020", 1, 1), (2, "Bo", "2020", 1, 1), (2, "Bob", "2020", 1, 1), (3, None, None, None, None)]
    database = fresh_name("merge_test")
    create_database(spark, database, f"{scratch}/{database}.db")
    replace_table(spark, merge.HIRES, spark.createDataFrame(stored * 2, HIRED_EMPLOYEES), scratch, database)
    files, lines = uploaded(
        spark,
        (9, "hired_employees.csv", 1, ["1,First,2021,1,1", "4,Di,2021,1,1", "4,Dia,2021,1,1"]),
        (2, "hired_employees.csv", 5, ["1,Last,2021,1,1", "1,,2021,1,1", "2,x,2021,y,1"]),
        (3, "hired_employees.csv", 3, ["1,Late,2021,1,1"]),
        (4, "jobs.csv", 9, ["1,Cook"]),
    )
    want = {(1, "Last"), (2, "Bo"), (2, "Bob"), (3, None), (4, "Dia")}
    for _ in range(2):
        merge.merge_hires(spark, uploads.checked_records(files, lines), scratch, database)
        rows = read_table(spark, merge.HIRES, database).collect()
        assert len(rows) == len(want) and {(r.id, r.name) for r in rows} == want


def test_repeats_have_the_same_lines_in_the_same_order(spark):
    hires, jobs = "hired_employees.csv", "jobs.csv"
    files, lines = uploaded(
        spark,
        (5, jobs, 1, ["1,a", "2,b", "3,c"]), (1, jobs, 2, ["1,a", "2,b", "3,c"]), (2, jobs, 3, ["2,b", "1,a", "3,c"]),
        (3, jobs, 4, ["1,a", "2,b"]), (4, hires, 5, ["1,a", "2,b", "3,c"]), (6, jobs, 6, ["1,a", "2,b", "3,c\r"]),
        (7, jobs, 1, ["1,a", "2,b", "3,c"]), (8, "jobs.txt", 0, ["1,a", "2,b", "3,c"]), (9, jobs, 7, ["x", "x"]), (10, jobs, 8, ["x", "x"]),
    )
    # Positions may have gaps.
    lines = lines.withColumn("line_no", F.when(F.col("upload_id") == 7, F.col("line_no") * 3).otherwise(F.col("line_no")))
    got = merge.repeated_uploads(files, lines, block_size=2).collect()
    assert {tuple(r) for r in got} == {(1, "jobs", 5, 3), (7, "jobs", 5, 3), (10, "jobs", 9, 2)}
