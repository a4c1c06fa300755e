"""Join and prefix scan operators that handle heavily skewed keys."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailstone.runtime import materialize

MAX_HOT_KEYS = 1024
MIN_HOT_KEY_ROWS = 64


def skew_join(
    df: DataFrame, lookup: DataFrame, join_key: str, weight_col: str
) -> DataFrame:
    """Inner join with a materialized ``lookup`` that has one row per key, weighted by ``weight_col``.

    A key is hot if its weight exceeds both ``MIN_HOT_KEY_ROWS`` and ``1 / MAX_HOT_KEYS`` of the
    total, so there are fewer than ``MAX_HOT_KEYS`` of them. Hot keys use a broadcast join to avoid
    skewed partitions. The remaining keys use a shuffle join.
    """
    total_weight = lookup.agg(F.sum(weight_col)).first()[0] or 0
    is_hot = F.col(weight_col) > max(MIN_HOT_KEY_ROWS, total_weight / MAX_HOT_KEYS)
    hot_keys = lookup.filter(is_hot)
    cold_rows = df.join(
        F.broadcast(hot_keys.select(join_key)), join_key, "left_anti"
    ).join(lookup.filter(~is_hot), join_key)
    return df.join(F.broadcast(hot_keys), join_key).unionByName(cold_rows)


def prefix_scan(
    df: DataFrame,
    order_by: Sequence[str],
    scans: Mapping[str, tuple[Callable[[str], Column], str]],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add a running aggregate over the group's preceding rows for each of ``scans``, defaulting to 0.

    Each scan pairs an associative function with a column, as in ``{"start": (F.sum, "length")}``.
    Rows are range-partitioned, and only the partition totals are scanned across a whole group.
    Each partition is then seeded with a carry row holding the aggregate of the preceding ones.
    """
    partitioned = materialize(
        df.repartitionByRange(*groups, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    ).withColumns({name: F.col(column) for name, (_, column) in scans.items()})

    def apply_scans(input_df: DataFrame, window: Window) -> DataFrame:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return input_df.withColumns(
            {name: agg_fn(name).over(preceding) for name, (agg_fn, _) in scans.items()}
        )

    totals = partitioned.groupBy("_range", *groups).agg(
        *(agg_fn(name).alias(name) for name, (agg_fn, _) in scans.items())
    )
    carry_rows = apply_scans(
        totals, Window.partitionBy(*groups).orderBy("_range")
    ).withColumn("_carry", F.lit(True))
    scanned = apply_scans(
        partitioned.unionByName(carry_rows, allowMissingColumns=True),
        Window.partitionBy("_range", *groups).orderBy(
            F.asc_nulls_last("_carry"), *order_by
        ),
    )
    return (
        scanned.filter(F.col("_carry").isNull())
        .drop("_range", "_carry")
        .fillna(0, list(scans))
    )
