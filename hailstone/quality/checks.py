"""DataFrame quality checks. Each ``check_`` function returns violations; an empty result is a pass."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailstone.functions.money import TOTAL_TYPE, money_sum, total_or_zero
from hailstone.functions.numbers import nan_to_null
from hailstone.models.validation import TIME_FIRST_KEY, TRIP_KEY
from hailstone.operators.days import DayShares
from hailstone.operators.duplicates import has_conflicting_values, find_duplicate_groups
from hailstone.operators.frames import (
    any_of,
    explode_variants,
    group_by_each,
    matching_condition_names,
    sum_or_zero,
    union_by_name,
)

# Duplicate records of a trip should match on these. A null counts as a conflict only in passenger_count.
CONFLICT_ATTRIBUTES = (
    "passenger_count",
    "trip_distance_miles",
    "fare_amount",
    "tip_amount",
)
_NULL_CONFLICT_ATTRIBUTES = ("passenger_count",)


class DataError(RuntimeError):
    """Raised when a table fails its job's validation and is not published."""


@dataclass(frozen=True)
class Bounds:
    """Numeric bounds: inclusive minimum ``ge``, exclusive minimum ``gt``, inclusive maximum ``le``."""

    ge: float | None = None
    gt: float | None = None
    le: float | None = None

    def exclude(self, value: Column) -> Column:
        """Return whether ``value`` is out of bounds. NaN is always out of bounds; null never is."""
        out_of_bounds = F.isnan(value)
        if self.ge is not None:
            out_of_bounds |= value < self.ge
        if self.gt is not None:
            out_of_bounds |= value <= self.gt
        if self.le is not None:
            out_of_bounds |= value > self.le
        return out_of_bounds


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per null value in ``columns``, with the null column in ``column_name``."""
    null_conditions = {name: F.isnull(name) for name in columns}
    null_column_name = F.explode(matching_condition_names(null_conditions)).alias(
        "column_name"
    )
    return df.filter(any_of(null_conditions.values())).select(null_column_name, "*")


def check_unique_combination(
    df: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return duplicate keys with their ``row_count`` and any extra aggregates. Nulls compare equal."""
    key_counts = df.groupBy(*columns).agg(F.count("*").alias("row_count"), *extra_aggs)
    return key_counts.filter(F.col("row_count") > 1)


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate values with their ``row_count``, ignoring nulls."""
    return check_unique_combination(df.filter(F.isnotnull(column)), [column])


def check_primary_key(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain a null, with ``row_count`` and ``has_null``."""
    return _key_counts(df, columns).filter(F.col("has_null") | (F.col("row_count") > 1))


def check_grain(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate combinations of ``columns``. Unlike a primary key, a grain allows nulls."""
    return check_unique_combination(df, columns)


def check_accepted_values(
    df: DataFrame, accepted_values: Mapping[str, Collection], *extra_aggs: Column
) -> DataFrame:
    """Return non-null values not in ``accepted_values``, with ``row_count`` and any extra aggregates."""
    invalid_conditions = {
        name: ~F.col(name).isin(*values) for name, values in accepted_values.items()
    }
    violation_columns = explode_variants(
        {
            "column_name": F.lit(name),
            "value_text": F.when(is_invalid, F.col(name).cast("string")),
        }
        for name, is_invalid in invalid_conditions.items()
    )
    return (
        df.filter(any_of(invalid_conditions.values()))
        .select(violation_columns, "*")
        .filter(F.isnotnull("value_text"))
        .groupBy("column_name", "value_text")
        .agg(F.count("*").alias("row_count"), *extra_aggs)
    )


def check_relationships(
    child_df: DataFrame, column: str, parent_df: DataFrame, parent_column: str
) -> DataFrame:
    """Return non-null ``column`` values missing from ``parent_column``, with their ``orphan_rows`` count."""
    key_counts = (
        child_df.filter(F.isnotnull(column))
        .groupBy(column)
        .agg(F.count("*").alias("orphan_rows"))
    )
    return key_counts.join(
        parent_df.select(F.col(parent_column).alias(column)), column, "left_anti"
    )


def check_foreign_keys(
    child_df: DataFrame, parents: Mapping[str, tuple[DataFrame, str]]
) -> DataFrame:
    """Like ``check_relationships``, but check several columns in one scan and return keys as strings.

    ``parents`` maps each foreign key column to its parent DataFrame and referenced column.
    """
    key_counts = group_by_each(
        child_df, {column: column for column in parents}, F.count("*")
    )
    parent_keys = union_by_name(
        parent_df.select(
            F.lit(column).alias("column_name"),
            F.col(parent_column).cast("string").alias("value_text"),
        )
        for column, (parent_df, parent_column) in parents.items()
    )
    child_keys = key_counts.toDF("column_name", "value_text", "orphan_rows").filter(
        F.isnotnull("value_text")
    )
    return child_keys.join(parent_keys, ["column_name", "value_text"], "left_anti")


def check_non_negative(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with a negative value in any of ``columns``."""
    return df.filter(any_negative(columns))


def any_negative(columns: Sequence[str]) -> Column:
    return any_of(F.col(name) < 0 for name in columns)


def check_range(df: DataFrame, column: str, bounds: Bounds) -> DataFrame:
    """Return rows where ``column`` is out of bounds."""
    return df.filter(bounds.exclude(F.col(column)))


def check_functional_dependency(
    df: DataFrame, determinant: str, dependent: str
) -> DataFrame:
    """Return ``determinant`` values that map to multiple ``dependent`` values, counting null as a value."""
    combinations = df.groupBy(determinant, dependent).count()
    return (
        combinations.groupBy(determinant)
        .agg(*_variant_and_row_count_aggs())
        .filter(F.col("variants") > 1)
    )


def find_duplicate_trip_groups(staged_df: DataFrame) -> DataFrame:
    """Return duplicate trip keys in staging, with the distinct value count of each attribute."""
    groups = find_duplicate_groups(
        staged_df, TIME_FIRST_KEY, CONFLICT_ATTRIBUTES, _NULL_CONFLICT_ATTRIBUTES
    )
    groups = groups.select(*TRIP_KEY, *groups.columns[len(TRIP_KEY) :])
    return groups.withColumnRenamed(
        "trip_distance_miles_variants", "trip_distance_variants"
    )


def check_duplicate_conflicts(staged_df: DataFrame) -> DataFrame:
    """Return the groups from ``find_duplicate_trip_groups`` that have conflicting values.

    All aggregations reuse one shuffle by trip key, unless heavy duplication requires pre-aggregation.
    """
    day_shares = DayShares.of(staged_df, "pickup_at")
    if not day_shares.is_flooded:
        staged_df = staged_df.repartition(day_shares.tasks, *TIME_FIRST_KEY)
    groups = find_duplicate_trip_groups(staged_df)
    return groups.filter(
        any_of(F.col(name) > 1 for name in groups.columns if name.endswith("_variants"))
    )


def has_conflicting_records() -> Column:
    """Return an aggregate expression that is true when a trip's staged records conflict."""
    return has_conflicting_values(CONFLICT_ATTRIBUTES, _NULL_CONFLICT_ATTRIBUTES)


def check_reconciles(fact_df: DataFrame, marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``reconciliation`` rows for marts whose trip count differs from the fact table's."""
    counts = reconciliation(fact_df, marts).select(
        "mart_name", "fact_trips", "mart_trips"
    )
    return counts.filter(F.col("fact_trips") != F.col("mart_trips"))


def reconciliation(fact_df: DataFrame, marts: Mapping[str, DataFrame]) -> DataFrame:
    """Compare each mart's trip count and revenue with the fact table. An empty mart sums to zero, not null."""
    fact_totals = F.struct(
        F.count("*").alias("trips"), F.sum("total_amount").alias("revenue")
    )
    totals = union_by_name(
        mart_df.agg(
            F.lit(name).alias("mart_name"),
            sum_or_zero("trip_count").alias("mart_trips"),
            _mart_revenue(mart_df).alias("mart_revenue"),
        )
        for name, mart_df in marts.items()
    ).withColumn("fact", fact_df.select(fact_totals).scalar())
    missing_trips = F.col("fact.trips") - F.col("mart_trips")
    fact_revenue = total_or_zero("fact.revenue")
    revenue_matches = F.isnull("mart_revenue") | (F.col("mart_revenue") == fact_revenue)
    return totals.select(
        "mart_name",
        F.col("fact.trips").alias("fact_trips"),
        "mart_trips",
        missing_trips.alias("missing_trips"),
        fact_revenue.alias("fact_revenue"),
        "mart_revenue",
        ((missing_trips == 0) & revenue_matches).alias("reconciles"),
    )


def total_trips(df: DataFrame) -> int:
    """Return the sum of the ``trip_count`` column."""
    return df.agg(sum_or_zero("trip_count")).first()[0]


def require_reconciled(mart_df: DataFrame, fact_trips: int) -> None:
    """Raise ``DataError`` unless the mart's total trip count equals ``fact_trips``."""
    if (mart_trips := total_trips(mart_df)) != fact_trips:
        raise DataError(
            f"the totals cover {mart_trips} trips, but the fact has {fact_trips}"
        )


def key_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with null and duplicate key counts, and whether ``columns`` form a grain or primary key."""
    null_key_rows = sum_or_zero("row_count", where=F.col("has_null"))
    duplicate_key_count = F.count_if(F.col("row_count") > 1)
    return _key_counts(df, columns).agg(
        sum_or_zero("row_count").alias("row_count"),
        null_key_rows.alias("null_key_rows"),
        duplicate_key_count.alias("repeated_keys"),
        sum_or_zero(F.col("row_count") - 1).alias("surplus_rows"),
        (duplicate_key_count == 0).alias("is_grain"),
        (duplicate_key_count + null_key_rows == 0).alias("is_primary_key"),
    )


def range_summary(df: DataFrame, bounds_by_column: Mapping[str, Bounds]) -> DataFrame:
    """Return the violation count, minimum and maximum of each bounded column in a single scan."""
    metrics = []
    for name, bounds in bounds_by_column.items():
        numeric_value = nan_to_null(F.col(name).cast("double"))
        metrics.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count(name).alias("values_checked"),
                F.count_if(bounds.exclude(F.col(name))).alias("violations"),
                F.min(numeric_value).alias("min_value"),
                F.max(numeric_value).alias("max_value"),
            )
        )
    return df.agg(F.array(*metrics).alias("figures")).select(F.inline("figures"))


def dependency_summary(
    df: DataFrame, dependencies: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return violation counts for each (determinant, dependent) pair in a single scan.

    Values are compared as strings, which is lossless for IDs, flags and labels.
    """
    dependency_columns = sorted({name for columns in dependencies for name in columns})
    pairs = explode_variants(
        {
            "pair": F.lit(pair_index),
            "value": F.col(left).cast("string"),
            "seen": F.col(right).cast("string"),
        }
        for pair_index, (left, right) in enumerate(dependencies)
    )
    determinant_counts = (
        df.groupBy(*dependency_columns)
        .count()
        .select(pairs, "count")
        .groupBy("pair", "value", "seen")
        .agg(F.sum("count").alias("count"))
        .groupBy("pair", "value")
        .agg(*_variant_and_row_count_aggs())
    )
    metrics = []
    for pair_index, (determinant, dependent) in enumerate(dependencies):
        is_current_pair = F.col("pair") == pair_index
        is_violation = is_current_pair & (F.col("variants") > 1)
        metrics.append(
            F.struct(
                F.lit(determinant).alias("determinant"),
                F.lit(dependent).alias("dependent"),
                F.count_if(is_current_pair).alias("determinant_values"),
                F.count_if(is_violation).alias("violating_values"),
                sum_or_zero("row_count", where=is_violation).alias("violating_rows"),
            )
        )
    return determinant_counts.agg(F.array(*metrics).alias("figures")).select(
        F.inline("figures")
    )


def _key_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    counts = df.groupBy(*columns).agg(F.count("*").alias("row_count"))
    return counts.withColumn("has_null", any_of(F.isnull(name) for name in columns))


def _variant_and_row_count_aggs() -> list[Column]:
    return [F.count("*").alias("variants"), F.sum("count").alias("row_count")]


def _mart_revenue(mart_df: DataFrame) -> Column:
    return (
        money_sum("total_revenue")
        if "total_revenue" in mart_df.columns
        else F.lit(None).cast(TOTAL_TYPE)
    )
