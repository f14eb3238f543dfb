"""Calendar attributes and arithmetic on timestamps without a time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schemas import TIMESTAMP


def calendar_attributes(date: Column) -> dict[str, Column]:
    """Return the date dimension columns. Names are in English and Monday is weekday 0."""
    return {
        "day": F.dayofmonth(date),
        "month": F.month(date),
        "quarter": F.quarter(date),
        "year": F.year(date),
        "month_name": F.date_format(date, "MMMM"),
        "dayName": F.date_format(date, "EEEE"),
        "dayOfWeek": F.weekday(date),
        "dayOfMonth": F.date_format(date, "dd"),
    }


def in_date_range(date: Column, start: dt.date | None, end: dt.date | None) -> Column:
    """Check whether the date is within the inclusive range; ``None`` leaves that side unbounded."""
    in_range = F.lit(True)
    if start is not None:
        in_range &= date >= date_literal(start)
    if end is not None:
        in_range &= date <= date_literal(end)
    return in_range


def date_literal(day: dt.date) -> Column:
    """Return a date literal, avoiding the Python and JVM time zone conversions of ``lit``."""
    return F.expr(f"DATE '{day.isoformat()}'")


def month_label(date: Column) -> Column:
    """Format the date as ``yyyy-MM``."""
    return F.date_format(date, "yyyy-MM")


def month_number(date: Column) -> Column:
    """Return a sequential month index that is continuous across years."""
    return F.year(date) * 12 + F.month(date)


def start_of_day(date: Column) -> Column:
    """Convert the date to a timestamp at midnight."""
    return date.cast(TIMESTAMP)


def hour_start(instant: Column) -> Column:
    """Truncate to the hour. Unlike ``date_trunc``, this ignores the session time zone."""
    return start_of_day(instant.cast("date")) + F.make_dt_interval(
        hours=F.hour(instant)
    )


def ceil_to_date(instant: Column) -> Column:
    """Round the timestamp up to a date; a timestamp at exactly midnight keeps its date."""
    date = instant.cast("date")
    return F.when(instant == start_of_day(date), date).otherwise(F.date_add(date, 1))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact elapsed seconds, treating every day as 24 hours."""
    return (end - start).cast("decimal(19,6)")
