"""The two hiring reports, for one year or for every year at once.

* ``hires_by_quarter``: hires per department and job name in four quarter
  columns. By default a quarter counts only its first month (January,
  April, July, October), the report's long-standing definition, so hires in
  the other eight months appear in no column while their (department, job)
  row still shows; ``quarters="calendar"`` counts all three months of each
  quarter.
* ``departments_above_mean``: departments, by id and name, whose hire count
  is strictly above the mean count of the departments that hired that year.

The year is a text prefix of the stored hire time, never a parsed date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.text import has_digit_year, in_year, year_text
from hirelake.operators.aggregates import (
    QUARTERS,
    count_by_department,
    count_by_month,
    joined_month_counts,
    mean_department_hires,
    pivot_quarters,
)
from hirelake.operators.joins import join_theta_mean

REPORT_COLUMNS = ["department", "job", *QUARTERS]


def hires_in_year(hires: DataFrame, year: int) -> DataFrame:
    """Hires whose time text starts with the year; pushed into the scan."""
    return hires.filter(in_year(F.col("hire_datetime"), year))


def hires_with_year(hires: DataFrame) -> DataFrame:
    """Hires with a four-digit ``year`` text column; others drop out."""
    return hires.filter(has_digit_year(F.col("hire_datetime"))).withColumn(
        "year", year_text(F.col("hire_datetime"))
    )


def month_counts(hires: DataFrame, jobs: DataFrame, departments: DataFrame, year: int) -> DataFrame:
    """Joined hires of the year per (job, department, month text)."""
    return count_by_month(hires_in_year(hires, year), jobs, departments)


def hires_by_quarter(
    hires: DataFrame,
    jobs: DataFrame,
    departments: DataFrame,
    year: int,
    quarters: str = "first_month",
) -> DataFrame:
    """(department, job, Q1..Q4) for a year, sorted by department then job.

    Names group exactly as stored, so ids sharing a name merge and a null
    name is its own group; strings sort by code point with nulls first.
    """
    counts = joined_month_counts(hires_in_year(hires, year), jobs, departments)
    report = pivot_quarters(counts, quarters, count_col="n")
    return report.select(*REPORT_COLUMNS).orderBy("department", "job")


def hires_by_quarter_all_years(
    hires: DataFrame, jobs: DataFrame, departments: DataFrame, quarters: str = "first_month"
) -> DataFrame:
    """The quarter report for every four-digit year present, with ``year``."""
    counts = joined_month_counts(hires_with_year(hires), jobs, departments, keys=["year"])
    report = pivot_quarters(counts, quarters, keys=["year"], count_col="n")
    return report.select("year", *REPORT_COLUMNS)


def department_counts(hires: DataFrame, departments: DataFrame, year: int) -> DataFrame:
    """Joined hires of the year per (department id, name); all months count."""
    return count_by_department(hires_in_year(hires, year), departments)


def departments_above_mean(hires: DataFrame, departments: DataFrame, year: int) -> DataFrame:
    """(id, department, hire_count) strictly above the year's mean, largest first.

    Ties are broken by id, then name, so the order is deterministic.
    """
    counts = department_counts(hires, departments, year)
    above = join_theta_mean(counts, mean_department_hires(counts))
    return above.select(
        F.col("department_id").alias("id"), "department", "hire_count"
    ).orderBy(F.desc("hire_count"), "id", "department")


def departments_above_mean_all_years(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """The above-mean report for every four-digit year present, with ``year``.

    The per-year means are one row per year; they join the counts on the
    year and the strict comparison.
    """
    counts = count_by_department(hires_with_year(hires), departments, keys=["year"])
    means = counts.groupBy("year").agg(F.avg("hire_count").alias("avg_hire_count"))
    m = means.withColumnRenamed("year", "_year")
    above = counts.join(
        m, (counts["year"] == m["_year"]) & (counts["hire_count"] > m["avg_hire_count"]), "inner"
    )
    return above.select("year", F.col("department_id").alias("id"), "department", "hire_count")
