"""Arithmetic on doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column) -> Column:
    return F.nanvl(value, F.lit(None))


def is_finite(value: Column) -> Column:
    """Return false for infinite values and NaN (which Spark orders above infinity), and null for null."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    return F.when(is_finite(value), value)


def round_half_away(value: Column) -> Column:
    """Round to the nearest bigint, with ties rounded away from zero.

    Casts truncate toward zero, so the difference is exact. This avoids the decimal string
    conversion that Spark's ``round`` performs for every double.
    """
    return (value * 2).cast("bigint") - value.cast("bigint")
