"""Declared schemas of the stored tables and the landing/upload inputs."""

from __future__ import annotations

from pyspark.sql import types as T

# Stored tables: column name -> Spark type, in file (CSV) order.
HIRED_EMPLOYEES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("hire_datetime", T.StringType()),
        T.StructField("department_id", T.LongType()),
        T.StructField("job_id", T.LongType()),
    ]
)
DEPARTMENTS = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("department", T.StringType())]
)
JOBS = T.StructType([T.StructField("id", T.LongType()), T.StructField("job", T.StringType())])

STORED_TABLES: dict[str, T.StructType] = {
    "hired_employees": HIRED_EMPLOYEES,
    "departments": DEPARTMENTS,
    "jobs": JOBS,
}
TABLE_NAMES: tuple[str, ...] = tuple(STORED_TABLES)

# Column each stored table is sorted by inside every file it is written to,
# so Parquet row-group statistics let filters on it skip data (the reports
# filter hires by a prefix of the hire time).
SORT_WITHIN_FILES: dict[str, str] = {"hired_employees": "hire_datetime"}

# Raw inputs of the load jobs.
UPLOAD_FILES = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
UPLOAD_LINES = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
# One row per record of an upload, as the streaming inbox carries it: the
# file's identity travels with each of its lines.
UPLOAD_RECORDS = T.StructType(UPLOAD_FILES.fields + UPLOAD_LINES.fields[1:])

LANDING_LINES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_key", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
LANDING_SCHEMAS = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("body", T.StringType())]
)

# A parsed landing schema file: one element per column, in array order.
SCHEMA_FIELDS = T.ArrayType(
    T.StructType(
        [
            T.StructField("name", T.StringType()),
            T.StructField("type", T.StringType()),
            T.StructField("mode", T.StringType()),
        ]
    )
)

# Landing schema types and the Spark types they load as.
LANDING_TYPES: dict[str, T.DataType] = {"INTEGER": T.LongType(), "STRING": T.StringType()}

# The insert error record of one refused column (or a refused row shape).
INSERT_ERROR = T.ArrayType(
    T.StructType(
        [
            T.StructField("reason", T.StringType()),
            T.StructField("location", T.StringType()),
            T.StructField("message", T.StringType()),
        ]
    )
)

# Spark's built-in Avro source, named by class: the short name "avro" needs
# the separate spark-avro package, the class ships with Spark SQL.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def columns(table: str) -> list[str]:
    """Column names of a stored table, in file order."""
    return STORED_TABLES[table].fieldNames()


def integer_columns(table: str) -> list[str]:
    """Names of the 64-bit integer columns of a stored table."""
    return [f.name for f in STORED_TABLES[table].fields if isinstance(f.dataType, T.LongType)]
