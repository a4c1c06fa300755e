"""Arithmetic on wall-clock timestamps (``timestamp_ntz``).

Meters record local time without a time zone. ``date_trunc``, ``timestampdiff`` and ``unix_timestamp``
would convert it through the session time zone and shift it around daylight saving transitions.
These functions are independent of the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def midnight(day: date) -> Column:
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def interval(duration: str) -> Column:
    """Build an interval literal from a string such as '15 minutes'."""
    return F.expr(f"INTERVAL {duration}")


def time_bucket_index(time: Column, step: str) -> Column:
    """Count the whole ``step`` intervals, such as '1 second', from 0001-01-01 to ``time``."""
    return F.call_function("div", time - midnight(date.min), interval(step))


def floor_time(time: Column, step: str) -> Column:
    """Round ``time`` down to the start of its ``step``-sized bucket."""
    return midnight(date.min) + interval(step) * time_bucket_index(time, step)


def boundary_diff(unit: str, start: Column, end: Column) -> Column:
    """Count the ``unit`` boundaries crossed. For example, 10:59 to 11:00 is one 'hour'."""
    return time_bucket_index(end, f"1 {unit}") - time_bucket_index(start, f"1 {unit}")


def iso_day_of_week(day: Column | str) -> Column:
    """Return the ISO day of week, from 1 (Monday) to 7 (Sunday)."""
    return (F.weekday(day) + 1).cast("bigint")


def is_weekend(day: Column | str) -> Column:
    return iso_day_of_week(day) >= 6
