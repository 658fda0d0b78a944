"""Inner joins of hires to their dimensions.

The dimensions are joined by plain equi-joins and Catalyst picks the
strategy: with statistics under ``spark.sql.autoBroadcastJoinThreshold``
(or, with AQE, a materialized side under the adaptive threshold) the
dimension is broadcast and the fact table is never shuffled; past the
threshold it falls back to a sort-merge join, whose skewed keys AQE splits.
No side is forced to broadcast without a size bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_departments(hires: DataFrame, departments: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every (hire, departments row) pair with ``departments.id = department_id``.

    Null and unmatched ids drop out; a department id stored twice gives two
    rows per hire. The department's name comes out as ``department``, beside
    the columns to ``keep``.
    """
    d = departments.select(F.col("id").alias("_dept_id"), "department", *keep)
    return hires.join(d, hires["department_id"] == d["_dept_id"], "inner").drop("_dept_id")


def join_jobs(hires: DataFrame, jobs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every (hire, jobs row) pair with ``jobs.id = job_id``, with the job's name and the columns to ``keep``."""
    j = jobs.select(F.col("id").alias("_job_id"), "job", *keep)
    return hires.join(j, hires["job_id"] == j["_job_id"], "inner").drop("_job_id")


def join_star(hires: DataFrame, jobs: DataFrame, departments: DataFrame) -> DataFrame:
    """Hires joined to jobs, then to departments, inner joins only."""
    return join_departments(join_jobs(hires, jobs), departments)


def join_theta_mean(counts: DataFrame, mean: DataFrame) -> DataFrame:
    """Count rows strictly above the one-row mean, carrying the mean along.

    ``mean`` is a global aggregate and so holds exactly one row; that bound
    is what makes the broadcast safe. The join is a broadcast nested-loop
    join whose build side is that single row, i.e. a filter.
    """
    return counts.join(
        F.broadcast(mean), counts["hire_count"] > mean["avg_hire_count"], "inner"
    )
