"""The three date keys of the jobs, computed from an instant in UTC.

The keys are built from the instant's epoch seconds, so they do not depend on
the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month key of the landing layout, spelled as the landing zone spells it.
MONTH_KEY = "mount"


def _utc_parts(ts: Column) -> tuple[Column, Column]:
    secs = F.floor(F.unix_micros(ts) / F.lit(1_000_000))
    day = F.date_from_unix_date(F.floor(secs / F.lit(86_400)).cast("int"))
    return day, F.pmod(secs, F.lit(86_400))


def landing_key(ts: Column, month_key: str = MONTH_KEY) -> Column:
    """'year=Y/mount=M/day=D' with unpadded numbers."""
    day, _ = _utc_parts(ts)
    return F.format_string(
        f"year=%d/{month_key}=%d/day=%d", F.year(day), F.month(day), F.dayofmonth(day)
    )


def backup_folder(ts: Column) -> Column:
    """yyyyMMdd, zero-padded."""
    day, _ = _utc_parts(ts)
    return F.format_string("%04d%02d%02d", F.year(day), F.month(day), F.dayofmonth(day))


def log_stamp(ts: Column) -> Column:
    """yyyy-MM-dd_HH-mm-ss, 24-hour, seconds truncated."""
    day, sod = _utc_parts(ts)
    return F.format_string(
        "%04d-%02d-%02d_%02d-%02d-%02d",
        F.year(day),
        F.month(day),
        F.dayofmonth(day),
        F.floor(sod / 3600),
        F.floor(sod / 60) % 60,
        sod % 60,
    )


def backup_folder_name(day: dt.date) -> str:
    """The backup folder of a date argument."""
    return day.strftime("%Y%m%d")


def landing_folder(day: dt.date, month_key: str = MONTH_KEY) -> str:
    """The landing folder of a date argument."""
    return f"year={day.year}/{month_key}={day.month}/day={day.day}"
