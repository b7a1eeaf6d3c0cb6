"""UTC days and hours of timestamps, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_S, DAY_S = 3600, 86400


def utc_day(ts: str | Column) -> Column:
    """The UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / DAY_S).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """The start of a timestamp's UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / HOUR_S) * HOUR_S)


def hour_of_day(ts: str | Column) -> Column:
    """0 to 23, in UTC."""
    return F.pmod(F.floor(F.unix_seconds(ts) / HOUR_S), F.lit(24)).cast("int")
