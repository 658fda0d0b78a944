"""The two reports on a hand-worked sample, plus their plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hirelake.operators.aggregates import joined_month_counts
from hirelake.operators.ordering import with_position
from hirelake.plans import reports

# Hires made up for the test; the results below were worked out by hand.
DEPARTMENTS = [(31, "Bakery"), (32, "Harbour"), (33, "Observatory"), (34, "Archive")]
JOBS = [(501, "Glazier"), (502, "Tide Reader"), (503, "Lens Grinder"), (504, "Binder")]
HIRES = [
    (901, "P. Quill", "2019-01-15T08:30:00Z", 31, 501),
    (902, "R. Vane", "2019-01-29", 31, 501),
    (903, "S. Moor", "2019-02-03T23:59:59Z", 31, 501),
    (904, "T. Fen", "2019-12-24T08:30:00Z", 31, 504),
    (905, "U. Rill", "2019-04-02", 32, 502),
    (906, "V. Tarn", "2019-08-08", 32, 502),
    (910, "Z. Lough", "2019-09-09", 32, 502),
    (907, "W. Beck", "2019-10-31", 33, 503),
    (908, "X. Combe", "2020-07-07", 33, 503),
    (909, "Y. Holm", "2020-05-05", 34, 504),
]
# Department, job, then the quarters by first months and by calendar.
EXPECTED_2019 = [
    ("Bakery", "Binder", (0, 0, 0, 0), (0, 0, 0, 1)),
    ("Bakery", "Glazier", (2, 0, 0, 0), (3, 0, 0, 0)),
    ("Harbour", "Tide Reader", (0, 1, 0, 0), (0, 1, 2, 0)),
    ("Observatory", "Lens Grinder", (0, 0, 0, 1), (0, 0, 0, 1)),
]


@pytest.fixture(scope="module")
def sample(spark):
    h = spark.createDataFrame(HIRES, "id bigint, name string, hire_datetime string, department_id bigint, job_id bigint")
    d = spark.createDataFrame(DEPARTMENTS, "id bigint, department string")
    j = spark.createDataFrame(JOBS, "id bigint, job string")
    return h, j, d


@pytest.mark.parametrize("mode, column", [("first_month", 2), ("calendar", 3)])
def test_hires_by_quarter_by_hand(sample, mode, column):
    h, j, d = sample
    rows = [tuple(r) for r in reports.hires_by_quarter(h, j, d, 2019, quarters=mode).collect()]
    assert rows == [(e[0], e[1], *e[column]) for e in EXPECTED_2019]


def test_hires_of_another_year(sample):
    h, j, d = sample
    rows = [tuple(r) for r in reports.hires_by_quarter(h, j, d, 2020, quarters="calendar").collect()]
    assert rows == [("Archive", "Binder", 0, 1, 0, 0), ("Observatory", "Lens Grinder", 0, 0, 1, 0)]


def test_departments_above_mean_by_hand(sample):
    h, _, d = sample
    # 4, 3 and 1 hires: the mean is 8 / 3.
    rows = [tuple(r) for r in reports.departments_above_mean(h, d, 2019).collect()]
    assert rows == [(31, "Bakery", 4), (32, "Harbour", 3)]
    assert reports.departments_above_mean(h, d, 2020).count() == 0
    assert reports.departments_above_mean(h, d, 1999).count() == 0


def test_names_merge_and_dimension_repeats(spark):
    # Made-up rows: two job ids share a title, department 1 is stored twice,
    # a null title is its own group, and unmatched or null ids drop out.
    h = spark.createDataFrame(
        [(1, "a", "2021-01-05", 1, 10), (2, "b", "2021-01-06", 1, 11), (3, "c", "2021-04-01", 2, 12),
         (4, "d", "2021-02-01", 99, 10), (5, "e", "2021-01-01", None, 10), (6, "f", None, 1, 10),
         (3, "c", "2021-04-01", 2, 12)],
        "id bigint, name string, hire_datetime string, department_id bigint, job_id bigint",
    )
    j = spark.createDataFrame([(10, "VP"), (11, "VP"), (12, None)], "id bigint, job string")
    d = spark.createDataFrame([(1, "Ops"), (1, "Ops "), (2, "Va")], "id bigint, department string")
    rows = [tuple(r) for r in reports.hires_by_quarter(h, j, d, 2021).collect()]
    assert rows == [("Ops", "VP", 2, 0, 0, 0), ("Ops ", "VP", 2, 0, 0, 0), ("Va", None, 0, 2, 0, 0)]
    counts = {tuple(r) for r in reports.department_counts(h, d, 2021).collect()}
    assert counts == {(1, "Ops", 2), (1, "Ops ", 2), (2, "Va", 2)}
    assert reports.departments_above_mean(h, d, 2021).count() == 0


def test_copies_of_dimension_rows_multiply_counts_not_rows(spark):
    # Made-up rows: as many uploads of the same job and department leave them.
    h = spark.createDataFrame([("2021-01-05", 1, 10)] * 2, "hire_datetime string, department_id bigint, job_id bigint")
    j = spark.createDataFrame([(10, "VP")] * 50 + [(10, None)], "id bigint, job string")
    d = spark.createDataFrame([(1, "Ops")] * 40, "id bigint, department string")
    assert sorted(r.n for r in joined_month_counts(h, j, d).collect()) == [2 * 40, 2 * 40 * 50]
    rows = [tuple(r) for r in reports.hires_by_quarter(h, j, d, 2021).collect()]
    assert rows == [("Ops", None, 80, 0, 0, 0), ("Ops", "VP", 4000, 0, 0, 0)]


def test_all_years_equals_each_year(spark, sample):
    h, j, d = sample
    all_years = reports.hires_by_quarter_all_years(h, j, d)
    for year in (2019, 2020):
        one = {tuple(r) for r in reports.hires_by_quarter(h, j, d, year).collect()}
        part = {tuple(r)[1:] for r in all_years.filter(F.col("year") == str(year)).collect()}
        assert one == part
    above = reports.departments_above_mean_all_years(h, d)
    assert {tuple(r)[1:] for r in above.filter(F.col("year") == "2019").collect()} == {
        tuple(r) for r in reports.departments_above_mean(h, d, 2019).collect()
    }


def test_position_is_exact_across_partitions(spark):
    # Positions across many partitions equal a brute-force numbering.
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 13).alias("g")
    ).repartition(11)
    placed = with_position(df, "k")
    rows = placed.collect()
    assert [r.pos for r in rows] == list(range(1, 5001))
    assert [r.k for r in rows] == sorted(r.k for r in rows)


def test_year_filter_reaches_the_scan(spark, sf001):
    from hirelake.jobs import reports as jobs

    plan = jobs.hires_by_quarter(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(hire_datetime,2021)" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    # The fact table is aggregated before any join: one scan, broadcast dimensions.
    assert plan.count("hired_employees.parquet") == 1


def test_above_mean_scans_the_fact_table_once(spark, sf001):
    from hirelake.jobs import reports as jobs

    df = jobs.departments_above_mean(spark, sf001)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("hired_employees.parquet") == 1
    assert "ReusedExchange" in final
    assert "BroadcastNestedLoopJoin" in final
