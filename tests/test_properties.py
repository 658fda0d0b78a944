"""Properties: CSV fields round-trip, every record gets one class, quarter totals."""

from __future__ import annotations

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hirelake.functions.csv import split_fields
from hirelake.plans import reports, uploads
from hirelake.schemas import UPLOAD_FILES, UPLOAD_LINES

# Made-up field texts: quotes, commas, newlines, spaces and missing markers.
FIELD = st.text(alphabet=st.sampled_from(list('ab ,"\n\r\tNA1.é')), max_size=8) | st.sampled_from(
    ["", "NA", " NA", "null", "12.0", "2.5", "-7", '""', "研究"]
)
RECORDS = st.lists(st.lists(FIELD, min_size=1, max_size=6), min_size=1, max_size=40)


def encode(fields):
    buf = io.StringIO()
    csv.writer(buf, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(fields)
    return buf.getvalue()


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(records=RECORDS)
def test_split_round_trips_csv_writer_output(spark, records):
    rows = [(i, encode(r)) for i, r in enumerate(records)]
    got = spark.createDataFrame(rows, "i int, line string").select("i", split_fields(F.col("line")).alias("f"))
    by_id = {r.i: r.f for r in got.collect()}
    for i, fields in enumerate(records):
        assert by_id[i] == fields, (records[i], rows[i][1])


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(records=RECORDS)
def test_every_record_has_exactly_one_class(spark, records):
    import datetime as dt

    lines = [(1, i, encode(r)) for i, r in enumerate(records)]
    files = spark.createDataFrame([(1, "jobs.csv", dt.datetime(2023, 8, 1))], UPLOAD_FILES)
    checked = uploads.checked_records(files, spark.createDataFrame(lines, UPLOAD_LINES))
    kept = uploads.kept_lines(spark.createDataFrame(lines, UPLOAD_LINES)).count()
    classes = checked.groupBy("class").count().collect()
    assert sum(r["count"] for r in classes) == kept == checked.count()
    assert {r["class"] for r in classes} <= {"valid", "incomplete", "invalid"}


def test_calendar_quarters_sum_to_joined_hires(spark, sf01):
    h = spark.read.parquet(f"{sf01}/hired_employees.parquet")
    j = spark.read.parquet(f"{sf01}/jobs.parquet")
    d = spark.read.parquet(f"{sf01}/departments.parquet")
    report = reports.hires_by_quarter(h, j, d, 2021, quarters="calendar")
    total = report.agg(F.sum(F.col("Q1") + F.col("Q2") + F.col("Q3") + F.col("Q4"))).first()[0]
    months = [f"{m:02d}" for m in range(1, 13)]
    joined = reports.month_counts(h, j, d, 2021).filter(F.col("month").isin(months))
    assert total == joined.agg(F.sum("hire_count")).first()[0]
