"""Days and weeks in UTC, whatever the time zone of the session."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86_400


def utc_day(moment: Column) -> Column:
    """Days since 1970-01-01."""
    return F.floor(F.unix_seconds(moment) / DAY_SECONDS).cast("int")


def utc_date(moment: Column) -> Column:
    return F.date_from_unix_date(utc_day(moment))


def utc_monday(moment: Column) -> Column:
    """The Monday that begins the week, in days since 1970-01-01, which was a Thursday."""
    day = utc_day(moment)
    return day - F.pmod(day + 3, F.lit(7))


def leading_date(text: Column) -> Column:
    """The date that the first ten characters spell as yyyy-mm-dd, else NULL."""
    start = F.substring(text, 1, 10)
    return F.when(start.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), start.try_cast("date"))
