"""Tag money columns with currency metadata and validate their amounts."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from hailstone.functions.money import USD, get_currency, is_fractional_cents
from hailstone.operators.frames import any_of, explode_variants

log = logging.getLogger(__name__)


def tag_currency(
    df: DataFrame, columns: Sequence[str], currency: str = USD
) -> DataFrame:
    """Add ``currency`` to each column's metadata. Keep any conflicting tag and log a warning."""
    tagged_columns = {}
    for name in columns:
        if (existing_currency := get_currency(df, name)) not in (None, currency):
            log.warning(
                "column %s is already tagged as %s, not as %s",
                name,
                existing_currency,
                currency,
            )
        metadata = {"currency": currency, **df.schema[name].metadata}
        tagged_columns[name] = F.col(name).alias(name, metadata=metadata)
    return df.select(*(tagged_columns.get(name, name) for name in df.columns))


def has_fractional_cents(df: DataFrame, column: str) -> Column:
    """Return whether a ``column`` value has fractional cents. The comparison is exact for decimals."""
    if isinstance(df.schema[column].dataType, DecimalType):
        return F.round(column, 2) != F.col(column)
    return is_fractional_cents(F.col(column))


def check_money(
    df: DataFrame, columns: Sequence[str], currency: str = USD
) -> DataFrame:
    """Return one row per amount with fractional cents, adding its column, value and declared currency."""
    df = tag_currency(df, columns, currency)
    fractional_conditions = {name: has_fractional_cents(df, name) for name in columns}
    violation_columns = explode_variants(
        {
            "column_name": F.lit(name),
            "raw_amount": F.when(is_fractional, F.col(name).cast("double")),
            "currency": F.lit(currency),
        }
        for name, is_fractional in fractional_conditions.items()
    )
    violations = (
        df.filter(any_of(fractional_conditions.values()))
        .select("*", violation_columns)
        .filter(F.isnotnull("raw_amount"))
    )
    return tag_currency(violations, ["raw_amount"], currency)


def money_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if get_currency(df, name)]


def currency_summary(df: DataFrame) -> DataFrame:
    """Return the ``currency``, ``value_count`` and ``max_amount`` of each tagged column in a single scan."""
    metrics = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(get_currency(df, name)).alias("currency"),
            F.count(name).alias("value_count"),
            F.max(name).cast("double").alias("max_amount"),
        )
        for name in money_columns(df)
    ]
    return df.agg(F.array(*metrics).alias("figures")).select(F.inline("figures"))
