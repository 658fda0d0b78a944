"""Materialize an intermediate result as Parquet in a shared folder.

Writing a result once and reading it back cuts its lineage: every later
output reads the same rows, and a lost executor costs a re-read of files,
not a re-run of the whole upstream plan (as it would with an in-memory
cache).
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def materialize(df: DataFrame, folder: str, partition_by: str | tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` to ``folder`` (which must not exist) and read it back.

    With ``partition_by``, rows are written in one folder per value of that
    column (or of those columns), so later reads filtering on it open only their folder.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.parquet(folder)
    # The schema is given: an empty partitioned write leaves no file to infer it from.
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)
