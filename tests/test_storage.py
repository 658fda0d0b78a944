"""Sorted storage leaves out the row groups of other years and changes no report."""

from __future__ import annotations

import random

from hirelake.plans import storage
from hirelake.schemas import DEPARTMENTS, HIRED_EMPLOYEES, JOBS


def test_year_lies_in_adjoining_row_groups(spark, scratch):
    # Made-up hires of ten years, with nulls and texts that are no times.
    draw = random.Random(4)
    times = [f"{draw.randint(2012, 2021)}-0{draw.randint(1, 9)}-11T{draw.randint(10, 23)}:00:00Z" for _ in range(5000)]
    times += [None] * 300 + ["unknown", "", "20", "2016"] * 10
    draw.shuffle(times)
    hires = spark.createDataFrame([(i, "n", t, 1, 1) for i, t in enumerate(times)], HIRED_EMPLOYEES)
    jobs, departments = spark.createDataFrame([(1, "Cook")], JOBS), spark.createDataFrame([(1, "Ops")], DEPARTMENTS)
    rows = storage.compare_storage(hires.repartition(3), jobs, departments, 2016, scratch, 100).collect()
    unsorted, by_time = (r.asDict() for r in rows)
    year = sum((t or "").startswith("2016") for t in times)
    for row in (unsorted, by_time):
        assert row["same_report"] and row["rows_total"] == len(times) and row["rows_year"] == year
        assert row["rows_year"] <= row["rows_read"] <= row["rows_total"] and row["row_groups"] >= len(times) / 100
    assert unsorted["row_groups_read"] == unsorted["row_groups"]
    assert by_time["rows_read"] <= year + 200
    groups = [g for g in storage.row_groups(spark, f"{scratch}/sorted", "hire_datetime") if g.may_hold(b"2016")]
    assert sum(not (g.least.startswith(b"2016") and g.greatest.startswith(b"2016")) for g in groups) <= 2


def test_row_groups_without_hire_times(spark, scratch):
    hires = spark.createDataFrame([(1, "n", None, 1, 1)] * 5, HIRED_EMPLOYEES)
    jobs, departments = spark.createDataFrame([], JOBS), spark.createDataFrame([], DEPARTMENTS)
    for label, rows, total in (("nulls", hires, 5), ("empty", hires.limit(0), 0)):
        got = storage.compare_storage(rows, jobs, departments, 2016, f"{scratch}/{label}", 100).collect()
        assert [(r.rows_total, r.row_groups_read, r.rows_read, r.same_report) for r in got] == [(total, 0, 0, True)] * 2
