"""Date and time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_year(col: Column) -> Column:
    """The last four characters read as an integer; NULL when absent or not a number."""
    return F.right(col, F.lit(4)).try_cast("int")


def hour_of_day(epoch_seconds: Column, tz: str = "UTC") -> Column:
    """Hour 0-23 of an epoch-seconds value in zone `tz`, independent of the session zone."""
    if tz.upper() in ("UTC", "Z", "GMT"):
        return F.floor(F.pmod(epoch_seconds, F.lit(86400)) / F.lit(3600)).cast("int")
    local = F.from_utc_timestamp(F.timestamp_seconds(epoch_seconds), tz)
    return F.floor(F.pmod(F.unix_timestamp(local), F.lit(86400)) / F.lit(3600)).cast("int")


def time_of_day(hour: Column) -> Column:
    """Part of the day of an hour: morning 7-11, lunch 12-13, afternoon 14-17,
    evening 18-22, night 23 and 0-6."""
    return (F.when(hour.between(7, 11), "morning")
            .when(hour.between(12, 13), "lunch")
            .when(hour.between(14, 17), "afternoon")
            .when(hour.between(18, 22), "evening")
            .otherwise("night"))
