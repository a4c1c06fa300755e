"""Monetary amounts are stored as decimals with cent precision, summed exactly, and divided last.

A money column carries its currency in column metadata, which stored tables and Parquet files preserve.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailstone.functions.clock import interval
from hailstone.functions.numbers import nan_to_null

AMOUNT_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(38,2)"
USD = "USD"

# Tolerance in dollars for the whole-cent check, since doubles can't represent most cent values exactly.
FLOAT_TOLERANCE = 1e-6


def get_currency(df: DataFrame, column: str) -> str | None:
    return df.schema[column].metadata.get("currency")


def alias_with_currency(df: DataFrame, column: str, expr: Column, name: str) -> Column:
    """Alias ``expr`` as ``name``, copying the currency metadata from its source ``column`` in ``df``."""
    currency = get_currency(df, column)
    return expr.alias(name, metadata={"currency": currency} if currency else {})


def to_money(dollars: Column) -> Column:
    """Convert a double to a decimal amount, multiplying by 100 and rounding half away from zero to get cents.

    NaN becomes null, and an amount that overflows the type fails the job.

    The conversion goes through an interval, whose microseconds act as a fixed-point number that
    Spark rounds and rescales with native arithmetic. A direct cast to decimal formats every double
    as a string first, takes three times as long, and turns infinity into null.
    """
    cents = interval("1 microsecond") * (nan_to_null(dollars) * 100)
    return (cents * 10_000).cast(AMOUNT_TYPE)


def total_or_zero(total: Column | str) -> Column:
    """Cast an amount to ``TOTAL_TYPE``, replacing null with 0.00."""
    return F.coalesce(total, F.lit(0)).cast(TOTAL_TYPE)


def money_sum(amount: Column | str) -> Column:
    """Aggregate to the exact sum, or 0.00 if there are no non-null values."""
    return total_or_zero(F.sum(amount))


def money_mean(amount: Column | str) -> Column:
    """Aggregate to the unrounded mean. Spark's ``avg`` would limit a decimal result to six places."""
    return F.try_divide(F.sum(amount).cast("double"), F.count(amount))


def is_fractional_cents(dollars: Column) -> Column:
    """Check whether a double is not a whole number of cents. Always true for NaN and infinity."""
    fraction = dollars - F.rint(dollars)
    return F.abs(fraction - F.rint(fraction * 100) / 100) > FLOAT_TOLERANCE
