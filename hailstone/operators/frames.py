"""Helpers for combining and reshaping DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and widening differing types."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_variants(variants: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator that explodes each row into one row per variant, with that variant's columns.

    This lets several groupings share a single scan and shuffle.
    """
    structs = [
        F.struct(*(value.alias(name) for name, value in variant.items()))
        for variant in variants
    ]
    return F.inline(F.array(*structs))


def group_by_each(
    df: DataFrame, groupings: Mapping[str, str], *aggs: Column
) -> DataFrame:
    """Aggregate by each of several columns separately, using grouping sets for one scan and one shuffle.

    ``groupings`` maps names to columns. Each result row has the name as ``grouping``, the column's
    ``value`` as a string, and the aggregates in ``aggs``.
    """
    keys = {name: f"_by_{name}" for name in groupings}
    grouping = F.coalesce(
        *(F.when(F.grouping(key) == 0, name) for name, key in keys.items())
    )
    value = F.coalesce(*(F.col(key).cast("string") for key in keys.values()))
    return (
        df.withColumns(
            {keys[name]: F.col(column) for name, column in groupings.items()}
        )
        .groupingSets([[key] for key in keys.values()], *keys.values())
        .agg(grouping.alias("grouping"), value.alias("value"), *aggs)
        .drop(*keys.values())
    )


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the given order."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def sum_or_zero(column: Column | str, where: Column | None = None) -> Column:
    """Sum ``column``, optionally only over rows matching ``where``. Return 0 if there are no rows."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(
        F.sum(column if where is None else F.when(where, column)), F.lit(0)
    )
