"""Rebuild the stored tables from the landing snapshots and the uploads.

Whatever a table held at some moment, it got from two sources: the newest
landing day that had loaded by then, and the uploads inserted since. So a lost
or damaged table can be made anew without a backup.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.dates import MONTH_KEY
from hirelake.plans import history, uploads
from hirelake.schemas import TABLE_NAMES
from hirelake.sources.tables import replace_table


def _micros(at: dt.datetime) -> int:
    return (at.replace(tzinfo=dt.UTC) - dt.datetime(1970, 1, 1, tzinfo=dt.UTC)) // dt.timedelta(microseconds=1)


def rebuilt_rows(
    table: str, checked: DataFrame, lines: DataFrame, schemas: DataFrame, at: dt.datetime | None = None, month_key: str = MONTH_KEY
) -> DataFrame:
    """The rows that ``table`` held at the UTC time ``at``, by default after the last load.

    A landing day migrates when it ends, before an upload of that very moment.
    The newest one that loads takes the place of all that came before; later
    uploads add their records, none from a file with an invalid one. ``checked``
    holds the uploads' checked records with their arrival times.
    """
    days = history.loadable_days(lines, schemas, table, month_key)
    # Midnight after each day that had loaded by then.
    ends = {day: dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1) for day in days}
    loaded = [day for day in days if at is None or ends[day] <= at.replace(tzinfo=None)]
    arrived = F.unix_micros("received_at")
    if at is not None:
        checked = checked.where(arrived <= _micros(at))
    if loaded:
        checked = checked.where(arrived >= _micros(ends[loaded[-1]]))
    newest = {day: days[day] for day in loaded[-1:]}
    snapshot = history.daily_records(lines, newest, table, month_key).drop("_day")
    return snapshot.unionByName(uploads.typed_rows(uploads.insertable(checked, table=table), table))


def rebuild_tables(
    spark: SparkSession,
    checked: DataFrame,
    lines: DataFrame,
    schemas: DataFrame,
    root: str,
    database: str | None = None,
    at: dt.datetime | None = None,
) -> None:
    """Replace the three stored tables by what they held at ``at``; see :func:`rebuilt_rows`."""
    for table in TABLE_NAMES:
        replace_table(spark, table, rebuilt_rows(table, checked, lines, schemas, at), root, database, count=False)
