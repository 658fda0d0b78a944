"""Store the hires sorted by hire time, and see what a year's report still has to read.

A year is a prefix of the hire time, so Parquet's statistics let a scan skip
the row groups that can't hold it. In the order of arrival every row group
holds nearly every year; sorted across all files, a year lies in adjoining ones.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from hirelake.functions.text import year_literal
from hirelake.plans.reports import hires_by_quarter, hires_in_year
from hirelake.plans.snapshots import same_rows

STORAGE = (
    "storage string, rows_total long, rows_year long, row_groups long, row_groups_read long, rows_read long,"
    " same_report boolean"
)


class RowGroup(NamedTuple):
    """A Parquet row group's rows and the range of one of its columns (None if all are null)."""

    rows: int
    least: bytes | None
    greatest: bytes | None
    known: bool = True  # whether the file has statistics of the column at all

    def may_hold(self, prefix: bytes) -> bool:
        """Whether a text that starts with ``prefix`` can be in the row group."""
        if not self.known:
            return True
        size = len(prefix)
        return self.least is not None and self.least[:size] <= prefix <= self.greatest[:size]


def write_hires(hires: DataFrame, folder: str, row_group_rows: int, by_time: bool = False) -> None:
    """Write the hires as they come, or sorted by hire time across all files."""
    rows = hires.orderBy("hire_datetime") if by_time else hires
    rows.write.option("parquet.block.row.count.limit", str(row_group_rows)).parquet(folder)


def row_groups(spark: SparkSession, folder: str, column: str) -> list[RowGroup]:
    """Every row group below ``folder``, from the files' footers; no data is read."""
    jvm, conf = spark._jvm, spark._jsparkSession.sessionState().newHadoopConf()

    def of_file(name: str) -> list[RowGroup]:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(name))
        file = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(path, conf)
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(file)
        try:
            found = []
            for block in reader.getFooter().getBlocks():
                own = next(c for c in block.getColumns() if c.getPath().toDotString() == column)
                ranged = own.getStatistics()
                if ranged.hasNonNullValue():
                    found.append(RowGroup(block.getRowCount(), bytes(ranged.getMinBytes()), bytes(ranged.getMaxBytes())))
                else:
                    all_null = ranged.isNumNullsSet() and ranged.getNumNulls() == block.getRowCount()
                    found.append(RowGroup(block.getRowCount(), None, None, known=all_null))
            return found
        finally:
            reader.close()

    with ThreadPoolExecutor(16) as pool:
        return [group for groups in pool.map(of_file, spark.read.parquet(folder).inputFiles()) for group in groups]


def compare_storage(
    hires: DataFrame, jobs: DataFrame, departments: DataFrame, year: int, folder: str, row_group_rows: int
) -> DataFrame:
    """Store the hires unsorted and sorted below ``folder``; say what the year's quarter report reads of each.

    One row per storage: all rows, the year's rows, the row groups, those whose
    range of hire times allows the year, the rows in these, and whether the
    report from this storage equals the one from the stored table.
    """
    spark = hires.sparkSession
    report = hires_by_quarter(hires, jobs, departments, year)
    out = []
    for storage in ("unsorted", "sorted"):
        path = f"{folder.rstrip('/')}/{storage}"
        write_hires(hires, path, row_group_rows, by_time=storage == "sorted")
        stored = spark.read.schema(hires.schema).parquet(path)
        groups = row_groups(spark, path, "hire_datetime")
        read = [g.rows for g in groups if g.rows and g.may_hold(year_literal(year).encode())]
        same = same_rows(hires_by_quarter(stored, jobs, departments, year), report)
        out.append((storage, sum(g.rows for g in groups), hires_in_year(stored, year).count(), len(groups), len(read), sum(read), same))
    return spark.createDataFrame(out, STORAGE)
