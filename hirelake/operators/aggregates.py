"""Counts, quarter pivots and the mean of department counts.

The counts are pre-aggregated on the fact table by id before the
dimensions are joined: a hire count per (job_id, department_id, month)
is at most ids x ids x months rows, so the joins and the name-level
aggregate run on a few thousand rows whatever the size of the fact table,
and the map-side partial aggregate absorbs hot keys before any shuffle.
A dimension row that is stored several times joins once and multiplies the
count by its copies. So the sums are exactly the number of joined hires, and the
work doesn't grow with the product of the copies of jobs and departments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.text import month_text
from hirelake.operators.joins import join_departments, join_jobs

# The months whose counts feed Q1..Q4 when a quarter is its first month only.
FIRST_MONTHS: tuple[tuple[str, ...], ...] = (("01",), ("04",), ("07",), ("10",))
# Calendar quarters.
CALENDAR_MONTHS: tuple[tuple[str, ...], ...] = (
    ("01", "02", "03"),
    ("04", "05", "06"),
    ("07", "08", "09"),
    ("10", "11", "12"),
)
QUARTER_MODES: dict[str, tuple[tuple[str, ...], ...]] = {
    "first_month": FIRST_MONTHS,
    "calendar": CALENDAR_MONTHS,
}
QUARTERS = ("Q1", "Q2", "Q3", "Q4")


def month_counts_by_id(hires: DataFrame, keys: Sequence[str | Column] = ()) -> DataFrame:
    """Hire counts per (keys..., job_id, department_id, month) on the fact table."""
    return hires.groupBy(
        *keys, "job_id", "department_id", month_text(F.col("hire_datetime")).alias("month")
    ).agg(F.count(F.lit(1)).alias("n"))


def with_copies(dimension: DataFrame, name: str, copies: str) -> DataFrame:
    """Each distinct (id, name) row of a dimension once, with its number of ``copies``."""
    return dimension.groupBy("id", name).agg(F.count(F.lit(1)).alias(copies))


def joined_month_counts(
    hires: DataFrame, jobs: DataFrame, departments: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Per-id month counts joined to the dimensions: (keys..., job, department, month, n).

    One row per matching pair of a distinct job and a distinct department row
    of each id-level count; summing ``n`` over any grouping of names counts
    joined hires.
    """
    pre = month_counts_by_id(hires, keys)
    joined = join_jobs(pre, with_copies(jobs, "job", "_jobs"), keep=["_jobs"])
    joined = join_departments(joined, with_copies(departments, "department", "_departments"), keep=["_departments"])
    return joined.withColumn("n", F.col("n") * F.col("_jobs") * F.col("_departments")).drop("_jobs", "_departments")


def count_by_month(
    hires: DataFrame, jobs: DataFrame, departments: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Joined hires per (keys..., job, department, month)."""
    return joined_month_counts(hires, jobs, departments, keys).groupBy(
        *keys, "job", "department", "month"
    ).agg(F.sum("n").alias("hire_count"))


def quarter_value(month: Column, value: Column, months: Sequence[str]) -> Column:
    """``value`` when the month is one of ``months``, else 0; never null."""
    return F.when(month.isin(*months), value).otherwise(F.lit(0).cast("bigint"))


def conditional_value(month_counts: DataFrame, mode: str = "first_month") -> DataFrame:
    """Each monthly count spread over q1..q4: its count in the quarter it feeds."""
    months = QUARTER_MODES[mode]
    return month_counts.select(
        "job",
        "department",
        "month",
        *[
            quarter_value(F.col("month"), F.col("hire_count"), ms).alias(f"q{i + 1}")
            for i, ms in enumerate(months)
        ],
    )


def pivot_quarters(
    month_counts: DataFrame,
    mode: str = "first_month",
    keys: Sequence[str] = (),
    count_col: str = "hire_count",
) -> DataFrame:
    """Per (keys..., department, job): Q1..Q4 as zero-filled sums of the counts.

    Written as conditional sums rather than ``pivot()``, which would leave
    nulls for empty cells and needs the distinct pivot values first. The
    input may hold several rows per month (such as per-id counts): the sums
    are the same.
    """
    months = QUARTER_MODES[mode]
    return month_counts.groupBy(*keys, "department", "job").agg(
        *[
            F.sum(quarter_value(F.col("month"), F.col(count_col), ms)).alias(q)
            for q, ms in zip(QUARTERS, months)
        ]
    )


def count_by_department(
    hires: DataFrame, departments: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Joined hires per (keys..., departments.id, department name)."""
    pre = hires.groupBy(*keys, "department_id").agg(F.count(F.lit(1)).alias("n"))
    d = departments.select(F.col("id").alias("_dept_id"), "department")
    joined = pre.join(d, pre["department_id"] == d["_dept_id"], "inner")
    return joined.groupBy(*keys, F.col("_dept_id").alias("department_id"), "department").agg(
        F.sum("n").alias("hire_count")
    )


def mean_department_hires(counts: DataFrame) -> DataFrame:
    """Exactly one row: the mean hire_count over the groups; null when none."""
    return counts.agg(F.avg("hire_count").cast("double").alias("avg_hire_count"))
