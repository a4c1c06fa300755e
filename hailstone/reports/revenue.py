"""Revenue by charge type, with subtotals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailstone.functions.money import money_sum
from hailstone.models.staging import AMOUNT_COLUMNS
from hailstone.models.star import with_zone
from hailstone.operators.frames import union_by_name
from hailstone.runtime import create_small_df

# Level names, indexed by the number of rolled-up columns.
_ROLLUP_LEVELS = ["zone", "borough", "month", "all"]


def revenue_rollup(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up each charge type by month, borough and zone, with subtotals and a grand total.

    Trips are pre-aggregated by month and zone, so they are summed once instead of once per rollup level.
    """
    month = F.trunc("pickup_date", "month").alias("pickup_month")
    totals = fact.groupBy(month, "pickup_location_id").agg(
        F.count("*").alias("trip_count"),
        *(F.sum(name).alias(name) for name in AMOUNT_COLUMNS),
    )
    # A rollup of empty input returns no rows, so add a zero-count row to guarantee a grand total.
    placeholder = create_small_df(fact.sparkSession, [(0,)], "trip_count bigint")
    hierarchy = ["pickup_month", "pickup_borough", "pickup_location_id"]
    return (
        union_by_name([with_zone(totals, zones, "pickup"), placeholder])
        .rollup(*hierarchy)
        .agg(
            F.lit(_ROLLUP_LEVELS)[F.bit_count(F.grouping_id())].alias("rollup_level"),
            F.sum("trip_count").alias("trip_count"),
            *(money_sum(name).alias(name) for name in AMOUNT_COLUMNS),
        )
        .filter((F.col("trip_count") > 0) | (F.col("rollup_level") == "all"))
        .select("rollup_level", *hierarchy, "trip_count", *AMOUNT_COLUMNS)
    )
