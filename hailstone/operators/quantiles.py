"""Exact order statistics per group, without shuffling a whole group to one task.

Spark's ``percentile`` and ``median`` hold all distinct values of a group in one task's memory.
This module computes value counts first. A histogram of those counts identifies the narrow bucket
containing each requested rank, and only the distinct values in that bucket are sorted.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailstone.operators.frames import all_of, any_of
from hailstone.runtime import checkpoint

# Maps a group's size to a 1-based position among its values in ascending order.
Rank = Callable[[Column], Column]

# Buckets per log unit: each is 0.1% wide, and 1.5 million of them cover all doubles.
_NUM_BUCKETS = 1024


def nearest_rank(percent: int) -> Rank:
    """Return a rank function for position ceil(n * percent / 100). 50 gives the lower median."""
    return lambda size: F.call_function("div", size * percent + 99, F.lit(100))


def upper_median(size: Column) -> Column:
    return F.call_function("div", size, F.lit(2)) + 1


def values_at_ranks(
    df: DataFrame,
    groups: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Rank],
    size: str = "size",
    few_values: bool = False,
) -> DataFrame:
    """Return one row per group with its non-null count and the value at each rank.

    Set ``few_values`` for low-cardinality columns, such as the seconds of a day. The value counts
    then already form a histogram, so bucketing is skipped.
    """
    counts = df.filter(F.isnotnull(value_col)).groupBy(*groups, value_col).count()
    if few_values:
        return ranks_from_histogram(counts, groups, value_col, ranks, size)
    return ranks_from_counts(checkpoint(counts), groups, value_col, ranks, size)


def ranks_from_histogram(
    counts: DataFrame,
    groups: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Rank],
    size: str = "size",
) -> DataFrame:
    """Like ``values_at_ranks``, given the ``count`` per group and value of a low-cardinality column."""
    return _select_rank_values(
        _with_positions(counts, groups, value_col, size), groups, value_col, ranks, size
    )


def ranks_from_counts(
    counts: DataFrame,
    groups: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Rank],
    size: str = "size",
) -> DataFrame:
    """Like ``values_at_ranks``, given the ``count`` per group and value. Reads ``counts`` twice."""
    value = F.col(value_col).cast("double")
    bucketed = counts.withColumn(
        "_band", F.signum(value) * F.rint(F.log1p(F.abs(value)) * _NUM_BUCKETS)
    )
    bucket_keys = [*groups, "_band"]
    histogram = bucketed.groupBy(*bucket_keys).agg(F.sum("count").alias("count"))
    targets = (
        _with_positions(histogram, groups, "_band", size)
        .filter(any_of(_contains_rank(rank, size) for rank in ranks.values()))
        .select(
            F.struct(*bucket_keys).alias("_wanted"),
            size,
            (F.col("_last") - F.col("count")).alias("_below"),
        )
    )
    matched = bucketed.join(
        targets,
        all_of(F.col(name).eqNullSafe(F.col("_wanted")[name]) for name in bucket_keys),
    )
    cum_count = F.sum("count").over(Window.partitionBy(*bucket_keys).orderBy(value_col))
    return _select_rank_values(
        matched.withColumn("_last", F.col("_below") + cum_count),
        groups,
        value_col,
        ranks,
        size,
    )


def _with_positions(
    counts: DataFrame, groups: Sequence[str], value_col: str, size: str
) -> DataFrame:
    """Add the group size and each value's cumulative count, which is its last position in the group."""
    window = Window.partitionBy(*groups).orderBy(value_col)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {"_last": F.sum("count").over(window), size: F.sum("count").over(full_window)}
    )


def _contains_rank(rank: Rank, size: str) -> Column:
    return rank(F.col(size)).between(
        F.col("_last") - F.col("count") + 1, F.col("_last")
    )


def _select_rank_values(
    positions: DataFrame,
    groups: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Rank],
    size: str,
) -> DataFrame:
    aggs = [
        F.max(F.when(_contains_rank(rank, size), F.col(value_col))).alias(name)
        for name, rank in ranks.items()
    ]
    return positions.groupBy(*groups).agg(F.max(size).alias(size), *aggs)
