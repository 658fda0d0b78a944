"""Report jobs over the stored tables, resolved by name in the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.records import json_record
from hirelake.functions.text import month_text, year_text
from hirelake.operators import aggregates, joins
from hirelake.operators.ordering import with_position
from hirelake.plans import audit, reports, storage
from hirelake.schemas import TABLE_NAMES
from hirelake.sources.paths import fresh_folder
from hirelake.sources.tables import read_table, register_tables

# The year the single-year reports run for unless told otherwise.
DEFAULT_YEAR = 2021


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    register_tables(spark, tables_dir, TABLE_NAMES)
    return (
        read_table(spark, "hired_employees"),
        read_table(spark, "jobs"),
        read_table(spark, "departments"),
    )


def hires_by_quarter(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Hires per department and job for a year, a quarter being its first month."""
    h, j, d = _tables(spark, tables_dir)
    return reports.hires_by_quarter(h, j, d, year)


def hires_by_quarter_calendar(
    spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Hires per department and job for a year over calendar quarters."""
    h, j, d = _tables(spark, tables_dir)
    return reports.hires_by_quarter(h, j, d, year, quarters="calendar")


def hires_by_quarter_all_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first-month quarter report for every year present."""
    h, j, d = _tables(spark, tables_dir)
    return reports.hires_by_quarter_all_years(h, j, d)


def hires_by_quarter_calendar_all_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar-quarter report for every year present."""
    h, j, d = _tables(spark, tables_dir)
    return reports.hires_by_quarter_all_years(h, j, d, quarters="calendar")


def departments_above_mean(
    spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Departments hiring strictly above the year's mean, largest first."""
    h, _, d = _tables(spark, tables_dir)
    return reports.departments_above_mean(h, d, year)


def departments_above_mean_all_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The above-mean department report for every year present."""
    h, _, d = _tables(spark, tables_dir)
    return reports.departments_above_mean_all_years(h, d)


def count_by_month(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Joined hires of a year per job, department and month text."""
    h, j, d = _tables(spark, tables_dir)
    return reports.month_counts(h, j, d, year)


def pivot_quarters(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The monthly counts of a year spread over four zero-filled quarter columns."""
    h, j, d = _tables(spark, tables_dir)
    counts = reports.month_counts(h, j, d, year)
    return aggregates.pivot_quarters(counts).select(*reports.REPORT_COLUMNS)


def conditional_value(
    spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Each monthly count of a year placed in the quarter column it feeds."""
    h, j, d = _tables(spark, tables_dir)
    return aggregates.conditional_value(reports.month_counts(h, j, d, year))


def count_by_department(
    spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Joined hires of a year per department id and name."""
    h, _, d = _tables(spark, tables_dir)
    return reports.department_counts(h, d, year)


def mean_department_hires(
    spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """The mean hire count of the departments that hired in a year."""
    h, _, d = _tables(spark, tables_dir)
    return aggregates.mean_department_hires(reports.department_counts(h, d, year))


def join_theta_mean(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Department counts of a year strictly above the mean, with the mean."""
    h, _, d = _tables(spark, tables_dir)
    counts = reports.department_counts(h, d, year)
    above = joins.join_theta_mean(counts, aggregates.mean_department_hires(counts))
    return above.select("department_id", "department", "hire_count", "avg_hire_count")


def sort_department_job(
    spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """The quarter report with each row's 1-based position in report order."""
    h, j, d = _tables(spark, tables_dir)
    report = reports.hires_by_quarter(h, j, d, year)
    return with_position(report, "department", "job")


def sort_hires_desc(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The above-mean departments with their position, largest count first."""
    h, _, d = _tables(spark, tables_dir)
    report = reports.departments_above_mean(h, d, year)
    return with_position(report, F.desc("hire_count"), "id", "department")


def json_records(
    spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR, path: str | None = None
) -> DataFrame:
    """The quarter report as one JSON record per row, in report order.

    With ``path`` (a folder that must not exist yet), the records are also
    written there as JSON lines, in report order.
    """
    h, j, d = _tables(spark, tables_dir)
    report = reports.hires_by_quarter(h, j, d, year)
    placed = with_position(report, "department", "job")
    out = placed.select("pos", json_record(*reports.REPORT_COLUMNS).alias("record"))
    if path:
        out.orderBy("pos").select("record").write.mode("errorifexists").text(path)
    return out


def department_hires_json(
    spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR, path: str | None = None
) -> DataFrame:
    """The above-mean department report as one JSON record per row, in order."""
    h, _, d = _tables(spark, tables_dir)
    report = reports.departments_above_mean(h, d, year)
    placed = with_position(report, F.desc("hire_count"), "id", "department")
    out = placed.select("pos", json_record("id", "department", "hire_count").alias("record"))
    if path:
        out.orderBy("pos").select("record").write.mode("errorifexists").text(path)
    return out


def filter_year(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Stored hires whose time text starts with the year."""
    h, _, _ = _tables(spark, tables_dir)
    return reports.hires_in_year(h, year)


def substr_year_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year and month text of every stored hire time, unparsed."""
    h, _, _ = _tables(spark, tables_dir)
    c = F.col("hire_datetime")
    return h.select(
        "id", "hire_datetime", year_text(c).alias("year_text"), month_text(c).alias("month_text")
    )


def join_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hire joined to its job and department rows by id."""
    h, j, d = _tables(spark, tables_dir)
    return joins.join_star(h, j, d).select(
        "id", "hire_datetime", "department_id", "department", "job_id", "job"
    )


def join_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hire joined to its department rows by id."""
    h, _, d = _tables(spark, tables_dir)
    return joins.join_departments(h, d).select("id", "hire_datetime", "department_id", "department")


def project_alias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored hires without the name column the reports never use."""
    h, _, _ = _tables(spark, tables_dir)
    return h.select("id", "hire_datetime", "department_id", "job_id")


def table_scan(spark: SparkSession, tables_dir: str, table: str = "hired_employees") -> DataFrame:
    """A stored table read by name, every row as stored."""
    _tables(spark, tables_dir)
    return read_table(spark, table)


def report_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, the hires that the two reports leave out or count more than once."""
    return audit.report_audit(*_tables(spark, tables_dir))


def hires_by_quarter_sorted_storage(
    spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR, row_group_rows: int = 10_000
) -> DataFrame:
    """What a year's quarter report reads of unsorted and of sorted hires."""
    folder = fresh_folder(spark, "storage")
    return storage.compare_storage(*_tables(spark, tables_dir), year, folder, row_group_rows)
