"""History of the hire records from the daily landing snapshots.

Each landing day replaces the stored table, so what a record was before is
only in the older files. ``hire_history`` keeps one row per record and
unbroken run of days that hold it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.dates import MONTH_KEY
from hirelake.plans import landing
from hirelake.schemas import STORED_TABLES


def loadable_days(
    lines: DataFrame, schemas: DataFrame, table: str, month_key: str = MONTH_KEY
) -> dict[dt.date, tuple[tuple[str, str, str], ...]]:
    """The days whose file of ``table`` loads, oldest first, with the fields of their schemas."""
    own = landing.of_table(table, month_key)
    lines, schemas = lines.where(own), schemas.where(own)
    fields = landing.parse_schemas(schemas, month_key).select("day", "fields")
    # One row per landing file of the table.
    rows = landing.day_check(lines, schemas, month_key).where("loadable").join(fields, "day").select("day", "fields").collect()
    return {r["day"]: tuple(tuple(f) for f in r["fields"]) for r in sorted(rows, key=lambda r: r["day"])}


def daily_records(
    lines: DataFrame, days: dict[dt.date, tuple], table: str, month_key: str = MONTH_KEY
) -> DataFrame:
    """(day number, the table's columns) for every record of the given days.

    Days are numbered in order from 0. Days whose schemas agree are read
    together; a column that a schema lacks is null.
    """
    numbers = {day: i for i, day in enumerate(days)}
    out = lines.sparkSession.createDataFrame([], f"_day int, {', '.join(f'{f.name} {f.dataType.simpleString()}' for f in STORED_TABLES[table])}")
    for fields in dict.fromkeys(days.values()):
        paths = {landing.file_path(day, table, month_key=month_key): numbers[day] for day in days if days[day] == fields}
        number = F.element_at(F.create_map(*[F.lit(x) for pair in paths.items() for x in pair]), F.col("path"))
        typed = landing.typed_records(
            lines.where(F.col("path").isin(*paths)).withColumn("_day", number),
            [dict(zip(("name", "type", "mode"), f, strict=True)) for f in fields],
            keep=("_day",),
        )
        cells = [
            (F.col(f.name) if f.name in typed.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in STORED_TABLES[table]
        ]
        out = out.unionByName(typed.select("_day", *cells))
    return out


def hire_history(lines: DataFrame, schemas: DataFrame, table: str = "hired_employees", month_key: str = MONTH_KEY) -> DataFrame:
    """One row per record and unbroken run of loadable days that hold it.

    Adds ``first_day`` and ``last_day`` of the run to the record's columns, and
    ``is_current``, whether the run reaches the newest such day. Days that don't
    load are passed over and end no run. A record's days are gathered as a set
    of day numbers, at most one per landing day however often the record repeats.
    """
    days = loadable_days(lines, schemas, table, month_key)
    columns = STORED_TABLES[table].fieldNames()
    held = daily_records(lines, days, table, month_key).groupBy(*columns).agg(F.sort_array(F.collect_set("_day")).alias("_days"))
    starts = F.expr("filter(_days, (d, i) -> i = 0 or _days[i - 1] < d - 1)")
    ends = F.expr("filter(_days, (d, i) -> i = size(_days) - 1 or _days[i + 1] > d + 1)")
    runs = held.select(*columns, F.explode(F.arrays_zip(starts.alias("start"), ends.alias("end"))).alias("run"))
    calendar = F.array(*[F.lit(day) for day in days]).cast("array<date>")
    return runs.select(
        *columns,
        F.get(calendar, F.col("run.start")).alias("first_day"),
        F.get(calendar, F.col("run.end")).alias("last_day"),
        (F.col("run.end") == len(days) - 1).alias("is_current"),
    )
