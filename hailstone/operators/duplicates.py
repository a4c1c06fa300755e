"""Duplicate detection and deduplication by key. All key comparisons are null-safe."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailstone.operators.days import SALT_COLUMN, DayShares
from hailstone.operators.frames import any_of


def deduplicate(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Keep the first row per key according to ``order_by``, or an arbitrary row if it is empty.

    Spark drops duplicates map-side before the shuffle, so even a heavily duplicated record reaches
    its reducer only once per map task. Sorting is fastest when the first key column has high
    cardinality.
    """
    if not order_by:
        return df.dropDuplicates(list(keys))
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def deduplicate_by_day(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Like ``deduplicate``, but partition the result by the day of the first key column.

    Eagerly counts the rows so that the number of partitions scales with the data.
    """
    partitioner = DayShares.of(df, keys[0])
    if partitioner.is_flooded:
        return partitioner.deal(deduplicate(df, keys, order_by), keys).drop(SALT_COLUMN)
    return deduplicate(partitioner.deal(df, keys), [*keys, SALT_COLUMN], order_by).drop(
        SALT_COLUMN
    )


def count_duplicate_variants(
    df: DataFrame, keys: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """For each duplicated key, count the rows per combination of ``attributes`` as ``copies``.

    Partial aggregation counts duplicates before the first shuffle, so even a heavily duplicated
    record is a single row by the time the window over its key runs.
    """
    variants = df.groupBy(*keys, *attributes).agg(F.count("*").alias("copies"))
    rows_per_key = F.sum("copies").over(Window.partitionBy(*keys))
    return (
        variants.withColumn("_rows", rows_per_key)
        .filter(F.col("_rows") > 1)
        .drop("_rows")
    )


def find_duplicate_groups(
    df: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[str],
    null_is_variant: Collection[str] = (),
) -> DataFrame:
    """Return duplicated keys with their ``row_count`` and exact distinct counts (``<attribute>_variants``).

    Null counts as a distinct value only for the attributes in ``null_is_variant``.
    """
    variant_counts = []
    for name in attributes:
        distinct_count = F.count_distinct(name)
        if name in null_is_variant:
            distinct_count += F.max(F.isnull(name).cast("bigint"))
        variant_counts.append(distinct_count.alias(f"{name}_variants"))
    grouped = count_duplicate_variants(df, keys, attributes).groupBy(*keys)
    return grouped.agg(F.sum("copies").alias("row_count"), *variant_counts)


def has_conflicting_values(
    attributes: Sequence[str], null_is_variant: Collection[str] = ()
) -> Column:
    """Return an aggregate that is true if any attribute varies within a group, avoiding a distinct count."""
    conflicts = [F.min(name) != F.max(name) for name in attributes]
    conflicts += [
        F.count(name).between(1, F.count("*") - 1) for name in null_is_variant
    ]
    return F.coalesce(any_of(conflicts), F.lit(False))
