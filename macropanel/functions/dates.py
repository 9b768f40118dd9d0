"""Date arithmetic and strict date parsing."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def date_parameter(value: str | dt.date) -> dt.date:
    """Validate a job's date parameter, raising ``ValueError`` unless it is exactly yyyy-MM-dd."""
    text = str(value)
    try:
        if re.fullmatch(_DATE, text):
            return dt.date.fromisoformat(text)
    except ValueError as error:
        raise ValueError(f"not a calendar date: {text!r}") from error
    raise ValueError(f"not a yyyy-MM-dd date: {text!r}")


def iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd string as a date, returning null if it is invalid."""
    return F.when(text.rlike(rf"\A{_DATE}\z"), text.try_cast("date"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd HH:mm:ss string as ``timestamp_ntz``, returning null if it is invalid."""
    return F.when(text.rlike(rf"\A{_DATE} {_TIME}\z"), text.try_cast("timestamp_ntz"))


def month_start(day: Column | str) -> Column:
    return F.trunc(day, "month")


def month_index(day: Column | str) -> Column:
    """Return an index that increases by one with each calendar month."""
    return F.year(day) * 12 + F.month(day)


def months_apart(later: Column | str, earlier: Column | str) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return month_index(later) - month_index(earlier)


def week_end(day: Column | str) -> Column:
    """Return the first Friday on or after ``day``."""
    return F.next_day(F.date_sub(day, 1), "Fri")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Return the exact seconds between two ``timestamp_ntz`` values, regardless of the session time zone."""
    return (later - earlier).cast("decimal(18,6)")


def whole_seconds_between(later: Column, earlier: Column) -> Column:
    """Return ``seconds_between`` rounded down to an integer."""
    return F.floor(seconds_between(later, earlier)).cast("bigint")


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket containing a ``timestamp_ntz`` value."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.floor(whole_seconds_between(timestamp, epoch) / bucket_seconds)
