"""Uploaded CSV files: route, parse, check and split their records.

An upload is a file name with its content, given as one row per record
(``upload_id, line_no, line``). The steps, each a DataFrame transform:

1. ``route_files``: the file name alone picks the target table, or refuses
   the file ('invalid_name' before 'unsupported_format').
2. ``parse_records``: blank lines drop out, the others are numbered from 0
   per file and split into CSV fields, all as text.
3. ``normalize_missing``: empty fields and pandas' missing-value markers
   become nulls; short records are padded with nulls.
4. ``classify``: each record is 'valid', 'incomplete' (a missing value) or
   'invalid' (too many fields, or an integer column failing the integer
   rule), with the failing columns named.

Records are handled one by one with built-in expressions; nothing gathers
a whole file in one place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.csv import is_blank, split_fields, strip_line_end
from hirelake.functions.names import extension, route_status, stem
from hirelake.functions.records import json_object, reject_line
from hirelake.functions.values import normalize_missing as missing_to_null
from hirelake.functions.values import upload_integer
from hirelake.operators.computed import with_column_once
from hirelake.operators.ordinals import DEFAULT_BLOCK_SIZE, with_ordinal
from hirelake.schemas import STORED_TABLES, TABLE_NAMES, columns
from hirelake.schemas import integer_columns as int_cols

def _by_table(table: Column, values: dict[str, Column]) -> Column:
    expr = None
    for name, v in values.items():
        expr = (F.when(table == name, v)) if expr is None else expr.when(table == name, v)
    return expr


def column_count(table: Column) -> Column:
    """k: the number of columns of the record's table."""
    return _by_table(table, {t: F.lit(len(columns(t))) for t in TABLE_NAMES})


def column_names(table: Column) -> Column:
    """The record's table columns, in file order."""
    return _by_table(table, {t: F.array(*[F.lit(c) for c in columns(t)]) for t in TABLE_NAMES})


def integer_flags(table: Column) -> Column:
    """Per column of the record's table, whether it holds 64-bit integers."""
    return _by_table(
        table,
        {t: F.array(*[F.lit(c in int_cols(t)) for c in columns(t)]) for t in TABLE_NAMES},
    )


def split_file_name(files: DataFrame) -> DataFrame:
    """(upload_id, file_name, stem, extension) per uploaded file."""
    n = F.col("file_name")
    return files.select("upload_id", "file_name", stem(n).alias("stem"), extension(n).alias("extension"))


def route_files(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(upload_id, file_name, table_name, status, *keep) per uploaded file."""
    n = F.col("file_name")
    status = route_status(n)
    return files.select(
        "upload_id",
        "file_name",
        F.when(status == "ok", stem(n)).alias("table_name"),
        status.alias("status"),
        *[c for c in keep if c in files.columns],
    )


def kept_lines(lines: DataFrame) -> DataFrame:
    """Lines holding a record: trailing CR dropped, empty or spaces-only skipped."""
    text = strip_line_end(F.col("line"))
    return lines.select("upload_id", "line_no", text.alias("text")).filter(~is_blank(F.col("text")))


def row_ordinals(lines: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """(upload_id, line_no, ordinal) per kept line of every upload."""
    kept = kept_lines(lines).select("upload_id", "line_no")
    return with_ordinal(kept, block_size=block_size)


def parse_records(
    files: DataFrame,
    lines: DataFrame,
    block_size: int | None = DEFAULT_BLOCK_SIZE,
    split: Callable[[Column], Column] = split_fields,
) -> DataFrame:
    """The records of every routable upload, fields as text.

    Columns: upload_id, line_no, table_name, file_name, received_at (when
    given), ordinal, fields, n_fields. Lines of refused files are dropped
    before the per-file numbering. The fields are split after the numbering
    shuffle, so the shuffle carries the raw text and the split runs in the
    shuffled (parallel) stage, once per record however often later steps
    read the fields (see ``hirelake.operators.computed``).
    """
    routed = route_files(files, keep=("received_at",)).filter(F.col("status") == "ok").drop("status")
    kept = kept_lines(lines).join(routed, "upload_id")
    numbered = with_ordinal(kept, block_size=block_size)
    parsed = with_column_once(numbered, "fields", split(F.col("text"))).drop("text")
    return parsed.withColumn("n_fields", F.size("fields"))


def normalize_missing(records: DataFrame) -> DataFrame:
    """Add ``values``: fields with missing markers as nulls, padded to the table's width."""
    n = F.col("n_fields")
    width = F.greatest(n, column_count(F.col("table_name")))
    fields = F.col("fields")
    values = F.transform(
        F.sequence(F.lit(0), width - 1), lambda i: F.when(i < n, missing_to_null(F.get(fields, i)))
    )
    return with_column_once(records, "values", values)


def classify(records: DataFrame) -> DataFrame:
    """Add ``class`` and ``bad_columns`` to normalized records.

    'invalid' when there are more fields than columns; else 'incomplete'
    when a column's value is missing; else 'invalid' when an integer column
    fails the integer rule (those columns are ``bad_columns``); else 'valid'.
    """
    table = F.col("table_name")
    k = column_count(table)
    names = column_names(table)
    flags = integer_flags(table)
    values = F.col("values")
    positions = F.sequence(F.lit(0), k - 1)
    incomplete = F.exists(positions, lambda i: F.get(values, i).isNull())
    failing = F.filter(
        F.transform(
            positions,
            lambda i: F.when(
                F.get(flags, i) & upload_integer(F.get(values, i)).isNull(), F.get(names, i)
            ),
        ),
        lambda c: c.isNotNull(),
    )
    too_long = F.col("n_fields") > k
    cls = (
        F.when(too_long, F.lit("invalid"))
        .when(incomplete, F.lit("incomplete"))
        .when(F.size(failing) > 0, F.lit("invalid"))
        .otherwise(F.lit("valid"))
    )
    empty = F.array().cast("array<string>")
    bad = F.when(~too_long & ~incomplete, failing).otherwise(empty)
    return records.withColumn("class", cls).withColumn("bad_columns", bad)


def checked_records(
    files: DataFrame,
    lines: DataFrame,
    block_size: int | None = DEFAULT_BLOCK_SIZE,
    split: Callable[[Column], Column] = split_fields,
) -> DataFrame:
    """Parsed, normalized and classified records of every routable upload."""
    return classify(normalize_missing(parse_records(files, lines, block_size, split)))


def typed_columns(table: str) -> dict[str, Column]:
    """The table's columns from a record's ``values``: strings as parsed, integers by the rule."""
    values, ints = F.col("values"), int_cols(table)
    cells = ((f, F.get(values, i)) for i, f in enumerate(STORED_TABLES[table].fields))
    return {f.name: (upload_integer(v) if f.name in ints else v).cast(f.dataType) for f, v in cells}


def typed_rows(checked: DataFrame, table: str) -> DataFrame:
    """The table's rows from its records."""
    return checked.filter(F.col("table_name") == table).select(
        *[c.alias(name) for name, c in typed_columns(table).items()]
    )


def insertable(
    checked: DataFrame, on_invalid: str = "reject_file", table: str | None = None
) -> DataFrame:
    """Valid records that go into their tables (or into ``table`` only).

    ``reject_file`` (the default, an all-or-nothing insert per file) keeps
    nothing from a file with any invalid record; ``skip_rows`` keeps every
    valid record. The per-file verdict is one row per upload, joined back
    by upload id (AQE broadcasts it when small and splits skewed uploads
    otherwise). An upload loads one table, so with ``table`` both sides read
    that table's records only.
    """
    if table:
        checked = checked.filter(F.col("table_name") == table)
    valid = checked.filter(F.col("class") == "valid")
    if on_invalid == "skip_rows":
        return valid
    if on_invalid != "reject_file":
        raise ValueError(f"on_invalid must be 'reject_file' or 'skip_rows', not {on_invalid!r}")
    refused = checked.filter(F.col("class") == "invalid").select("upload_id").distinct()
    return valid.join(refused, "upload_id", "left_anti")


def upload_status(
    files: DataFrame, checked: DataFrame, on_invalid: str = "reject_file"
) -> DataFrame:
    """One row per upload: routing status and its record counts.

    Counts are null unless the file routed; rows_read is valid + incomplete
    + invalid; rows_inserted follows ``on_invalid``.
    """
    counts = checked.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count(F.when(F.col("class") == "incomplete", 1)).alias("rows_incomplete"),
        F.count(F.when(F.col("class") == "invalid", 1)).alias("rows_invalid"),
        F.count(F.when(F.col("class") == "valid", 1)).alias("_valid"),
    )
    joined = route_files(files, keep=("received_at",)).join(counts, "upload_id", "left")
    ok = F.col("status") == "ok"

    def count_of(c: str) -> Column:
        return F.when(ok, F.coalesce(F.col(c), F.lit(0)).cast("bigint"))

    inserted = count_of("_valid")
    if on_invalid == "reject_file":
        inserted = F.when(count_of("rows_invalid") > 0, F.lit(0).cast("bigint")).otherwise(inserted)
    out = joined.select(
        "upload_id",
        "file_name",
        "table_name",
        "status",
        count_of("rows_read").alias("rows_read"),
        count_of("rows_incomplete").alias("rows_incomplete"),
        count_of("rows_invalid").alias("rows_invalid"),
        inserted.alias("rows_inserted"),
        *(["received_at"] if "received_at" in joined.columns else []),
    )
    return out


def insert_errors(checked: DataFrame) -> DataFrame:
    """(upload_id, file, index, errors) per invalid record: the insert error log."""
    table = F.col("table_name")
    k = column_count(table)
    names = column_names(table)
    values = F.col("values")
    shape = F.array(
        F.struct(
            F.lit("too_many_fields").alias("reason"),
            F.lit(None).cast("string").alias("location"),
            F.format_string(
                "record has %d fields; table %s has %d columns", F.col("n_fields"), table, k
            ).alias("message"),
        )
    )
    per_column = F.transform(
        F.col("bad_columns"),
        lambda c: F.struct(
            F.lit("invalid_integer").alias("reason"),
            c.alias("location"),
            F.concat(
                F.lit("not a 64-bit integer: "),
                F.coalesce(F.get(values, (F.array_position(names, c) - 1).cast("int")), F.lit("")),
            ).alias("message"),
        ),
    )
    errors = F.when(F.col("n_fields") > k, shape).otherwise(per_column)
    return checked.filter(F.col("class") == "invalid").select(
        "upload_id", F.col("file_name").alias("file"), F.col("ordinal").alias("index"),
        errors.alias("errors"),
    )


def record_json(table: Column, values: Column) -> Column:
    """The record as a JSON object of its table's columns, missing values as null."""
    names = column_names(table)
    return json_object(names, F.slice(values, 1, F.size(names)))


def reject_lines(checked: DataFrame) -> DataFrame:
    """(upload_id, file_name, ordinal, line) per incomplete record: the reject log."""
    line = reject_line(F.col("ordinal"), record_json(F.col("table_name"), F.col("values")))
    cols = ["upload_id", "file_name", "ordinal", line.alias("line")]
    if "received_at" in checked.columns:
        cols.append("received_at")
    return checked.filter(F.col("class") == "incomplete").select(*cols)


def reject_summary(checked: DataFrame) -> DataFrame:
    """Records set aside per (table_name, problem, column_name), over all uploads.

    Each record yields its problems as an array (one per failing column, or
    one shape problem), which is exploded and counted in a single pass.
    """
    table = F.col("table_name")
    k = column_count(table)
    names = column_names(table)
    values = F.col("values")

    def problem(kind: str, column: Column) -> Column:
        return F.struct(F.lit(kind).alias("problem"), column.cast("string").alias("column_name"))

    missing_cols = F.filter(
        F.transform(
            F.sequence(F.lit(0), k - 1), lambda i: F.when(F.get(values, i).isNull(), F.get(names, i))
        ),
        lambda c: c.isNotNull(),
    )
    problems = (
        F.when(F.col("n_fields") > k, F.array(problem("too_many_fields", F.lit(None))))
        .when(F.col("class") == "incomplete", F.transform(missing_cols, lambda c: problem("missing", c)))
        .when(
            F.col("class") == "invalid",
            F.transform("bad_columns", lambda c: problem("not_integer", c)),
        )
    )
    exploded = checked.select("table_name", F.explode(problems).alias("p"))
    return exploded.groupBy("table_name", "p.problem", "p.column_name").agg(
        F.count(F.lit(1)).alias("records")
    )
