"""Reconcile the yearly reports with the stored hires.

The reports join hires to jobs and departments and count only some months, so
their totals differ from the number of stored hires. ``report_audit`` says by
how much, and why.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.text import has_digit_year, month_text, year_text
from hirelake.schemas import columns

#: Months that the quarter report counts.
COUNTED_MONTHS = ("01", "04", "07", "10")


def report_audit(hires: DataFrame, jobs: DataFrame, departments: DataFrame) -> DataFrame:
    """One row per year of the hire times, and one with a null year for all other texts.

    ``hires`` counts the stored rows and ``repeated`` those beyond the first of
    each set of equal rows. ``no_department`` and ``no_job`` have no match and so
    are in no report; ``uncounted_month`` match but fall in a month that no
    quarter counts; ``multiplied`` match several pairs of a job and a department,
    as an id occurs twice there. ``quarter_total`` and ``department_total`` are
    the sums of the quarter report and of the department counts, 0 for the null
    year, which no report covers.

    Equal hires are counted first; all else works on one row per year, month,
    job and department, and each id's number of matches, without a join of hires.
    """
    time = F.col("hire_datetime")
    rows = hires.groupBy(*columns("hired_employees")).agg(F.count(F.lit(1)).alias("n"))
    grouped = rows.groupBy(
        F.when(has_digit_year(time), year_text(time)).alias("year"),
        F.coalesce(month_text(time).isin(*COUNTED_MONTHS), F.lit(False)).alias("counted"),
        "job_id",
        "department_id",
    ).agg(F.sum("n").alias("n"), F.sum(F.col("n") - 1).alias("more"))

    def matches(table: DataFrame, key: str, name: str) -> DataFrame:
        return table.groupBy(F.col("id").alias(key)).agg(F.count(F.lit(1)).alias(name))

    matched = (
        grouped.join(matches(jobs, "job_id", "_jobs"), "job_id", "left")
        .join(matches(departments, "department_id", "_departments"), "department_id", "left")
        .fillna(0, ["_jobs", "_departments"])
    )
    jobs_of, departments_of, year = F.col("_jobs"), F.col("_departments"), F.col("year")
    pairs = jobs_of * departments_of

    def total(value: Column | str, where: Column, name: str) -> Column:
        value = F.col(value) if isinstance(value, str) else value
        return F.sum(F.when(where, value).otherwise(0)).cast("bigint").alias(name)

    return matched.groupBy("year").agg(
        F.sum("n").alias("hires"),
        F.sum("more").alias("repeated"),
        total("n", departments_of == 0, "no_department"),
        total("n", jobs_of == 0, "no_job"),
        total("n", (pairs > 0) & ~F.col("counted"), "uncounted_month"),
        total("n", pairs > 1, "multiplied"),
        total(F.col("n") * pairs, year.isNotNull() & F.col("counted"), "quarter_total"),
        total(F.col("n") * departments_of, year.isNotNull(), "department_total"),
    )
