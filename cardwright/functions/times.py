"""Arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_between(start: Column, end: Column) -> Column:
    """Return fractional elapsed seconds. ``timestampdiff`` would apply the session time zone's DST rules."""
    return (end - start).cast("decimal(18,6)").cast("double")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(F.to_date(timestamp), "month")


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's week."""
    return F.trunc(F.to_date(timestamp), "week")


def start_of_day(day: date) -> Column:
    """Return midnight at the start of the given day as a timestamp."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def is_in_date_range(timestamp: Column, start_date: date, end_date: date) -> Column:
    """Check that a timestamp is in an inclusive date range. Avoids a date cast to allow Parquet predicate pushdown."""
    return (timestamp >= start_of_day(start_date)) & (
        timestamp < start_of_day(end_date) + F.lit(timedelta(days=1))
    )


def is_on_dates(timestamp: Column, dates: Iterable[date]) -> Column:
    """Check whether a timestamp falls on any of the given dates."""
    return reduce(
        operator.or_,
        (is_in_date_range(timestamp, day, day) for day in dates),
        F.lit(False),
    )
