"""Follow up the uploaded hires that a load left out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.values import upload_integer
from hirelake.plans import uploads


def follow_up_rejects(checked: DataFrame, table: str = "hired_employees", on_invalid: str = "reject_file") -> DataFrame:
    """(upload_id, line_no, employee_id, reason, resolved_by) per record that was not inserted.

    ``reason`` is the record's class, or 'file_refused' for a valid record of a
    file that inserted nothing. ``resolved_by`` is the first later upload, by
    arrival and then id, that inserted a record of the same employee.

    An employee's uploads are ordered once and looked through in one pass, however
    many records each of them holds.
    """
    checked = checked.where(F.col("table_name") == table)
    inserted = uploads.insertable(checked, on_invalid)
    employee = upload_integer(F.get("values", F.lit(0))).alias("employee_id")
    order = F.struct("received_at", "upload_id").alias("at")
    # Every valid record that was not inserted stands in a refused file.
    refused = (
        checked.where("class = 'valid'").join(inserted.select("upload_id").distinct(), "upload_id", "left_anti")
    )
    reason = F.when(F.col("class") == "valid", "file_refused").otherwise(F.col("class")).alias("reason")
    left_out = checked.where("class <> 'valid'").unionByName(refused).select("upload_id", "line_no", employee, reason, order)

    # One row per employee and upload, in which "delivered" is the upload if it inserted the employee.
    seen = inserted.select(employee, order, F.lit(True).alias("came")).unionByName(
        left_out.where("employee_id is not null").select("employee_id", "at", F.lit(False).alias("came"))
    ).groupBy("employee_id", "at").agg(F.max("came").alias("came"))
    later = Window.partitionBy("employee_id").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, -1)
    delivery = F.last(F.when(F.col("came"), F.col("at.upload_id")), ignorenulls=True).over(later)
    resolved = seen.select("employee_id", "at", delivery.alias("resolved_by")).where("resolved_by is not null")
    return left_out.join(resolved, ["employee_id", "at"], "left").select(
        "upload_id", "line_no", "employee_id", "reason", "resolved_by"
    )
