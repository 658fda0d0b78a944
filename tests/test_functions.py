"""Column functions on small hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hirelake.functions import csv, dates, names, records, text, values


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "line, fields",
    [
        ("1,a,2", ["1", "a", "2"]),
        ('1,"",2', ["1", "", "2"]),
        ('1,"a,b",3', ["1", "a,b", "3"]),
        ('"x""y",2,', ['x"y', "2", ""]),
        ("1,a", ["1", "a"]),
        ("", [""]),
        ('"q\nr",1', ["q\nr", "1"]),
        ('1, NA,2', ["1", " NA", "2"]),
        ('ab"c,d', ['ab"c', "d"]),
        ('"""",x', ['"', "x"]),
        (",,", ["", "", ""]),
    ],
)
def test_split_fields(spark, line, fields):
    assert one(spark, csv.split_fields(F.col("v")), line) == fields


@pytest.mark.parametrize("line", ["", ",,", "1, NA,2.,|", "é,\n,", "a"])
def test_records_without_quotes_are_cut_at_commas(spark, line):
    for split in (csv.split_fields, csv.split_file_fields):
        assert one(spark, split(F.col("v")), line) == line.split(",")


def test_split_long_field_does_not_overflow(spark):
    long_name = "n" * 50_000
    got = one(spark, csv.split_fields(F.col("v")), f'1,"{long_name},{long_name}",2')
    assert got == ["1", f"{long_name},{long_name}", "2"]


@pytest.mark.parametrize(
    "line, stripped, blank",
    [("a,b\r", "a,b", False), ("   ", "   ", True), ("\r", "", True), (" x ", " x ", False), ("a\r\r", "a\r", False)],
)
def test_line_end_and_blank(spark, line, stripped, blank):
    s = one(spark, csv.strip_line_end(F.col("v")), line)
    assert s == stripped
    assert one(spark, csv.is_blank(F.lit(s)), line) is blank


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("2", 2), ("2.0", 2), (" 4", 4), ("12.", 12), ("+3", 3), ("-7", -7),
        ("9007199254740993", 9007199254740993), ("007", 7),
        ("2.5", None), ("1e2", None), ("x", None), ("0x1F", None), ("", None),
        ("9223372036854775808", None), ("1 2", None), ("١٢", None),
    ],
)
def test_upload_integer(spark, raw, expected):
    assert one(spark, values.upload_integer(F.col("v")), raw) == expected


@pytest.mark.parametrize("raw, expected", [("12", 12), ("+1", 1), (" 12", None), ("12.0", None), ("", None)])
def test_landing_integer(spark, raw, expected):
    assert one(spark, values.landing_integer(F.col("v")), raw) == expected


def test_missing_tokens(spark):
    tokens = list(values.MISSING_TOKENS)
    assert len(tokens) == 19
    for t in tokens:
        assert one(spark, values.normalize_missing(F.col("v")), t) is None
    for t in [" NA", "na", "none", "Null", "n/a "]:
        assert one(spark, values.normalize_missing(F.col("v")), t) == t


@pytest.mark.parametrize(
    "name, stem, ext, status",
    [
        ("jobs.csv", "jobs", ".csv", "ok"),
        ("departments.csv", "departments", ".csv", "ok"),
        ("hired_employees.csv", "hired_employees", ".csv", "ok"),
        ("Jobs.csv", "Jobs", ".csv", "invalid_name"),
        ("other.txt", "other", ".txt", "invalid_name"),
        ("jobs.csv.gz", "jobs.csv", ".gz", "invalid_name"),
        ("jobs.CSV", "jobs", ".CSV", "unsupported_format"),
        ("jobs.txt", "jobs", ".txt", "unsupported_format"),
        ("jobs", "jobs", "", "unsupported_format"),
        (".csv", ".csv", "", "invalid_name"),
        ("..csv", "..csv", "", "invalid_name"),
        ("hired_employees (1).csv", "hired_employees (1)", ".csv", "invalid_name"),
        ("jobs.", "jobs", ".", "unsupported_format"),
    ],
)
def test_file_names(spark, name, stem, ext, status):
    c = F.col("v")
    assert one(spark, names.stem(c), name) == stem
    assert one(spark, names.extension(c), name) == ext
    assert one(spark, names.route_status(c), name) == status


def test_date_keys_ignore_session_zone(spark):
    ts = dt.datetime(2023, 8, 5, 14, 3, 9, 987654, tzinfo=dt.timezone.utc)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([(ts,)], "t timestamp")
        r = df.select(
            dates.landing_key(F.col("t")).alias("a"),
            dates.backup_folder(F.col("t")).alias("b"),
            dates.log_stamp(F.col("t")).alias("c"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (r.a, r.b, r.c) == ("year=2023/mount=8/day=5", "20230805", "2023-08-05_14-03-09")
    assert dates.backup_folder_name(dt.date(2023, 8, 12)) == "20230812"
    assert dates.landing_folder(dt.date(2023, 8, 5)) == "year=2023/mount=8/day=5"


@pytest.mark.parametrize(
    "value, year, month, in2021",
    [
        ("2021-11-07T02:48:42Z", "2021", "11", True),
        ("2021xx", "2021", "x", True),
        (" 2021-01-01", " 202", "-0", False),
        ("07/11/2021", "07/1", "/2", False),
        ("2021", "2021", "", True),
        ("20", "20", "", False),
        ("2021-01-01T00:00:00+05:30", "2021", "01", True),
        ("研究開発", "研究開発", "", False),
    ],
)
def test_text_slices(spark, value, year, month, in2021):
    c = F.col("v")
    assert one(spark, text.year_text(c), value) == year
    assert one(spark, text.month_text(c), value) == month
    assert one(spark, text.in_year(c, 2021), value) is in2021


def test_json_record_keeps_nulls_and_escapes(spark):
    import json

    df = spark.createDataFrame([('Say "hi"\n', None, 3)], "department string, job string, Q1 bigint")
    rec = df.select(records.json_record("department", "job", "Q1").alias("r")).first()["r"]
    assert json.loads(rec) == {"department": 'Say "hi"\n', "job": None, "Q1": 3}
