"""Audit how weather data is revised between fetches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailstone.functions.measures import weather_condition
from hailstone.sources.weather import DAY_KEY, MEASURE_ARRAYS, REVISION_ORDER


def compute_weather_revisions(observations_df: DataFrame) -> DataFrame:
    """Summarize the differences between each day's first and latest fetch, by site and month.

    ``observations_df`` has one row per response and day. A day is reclassified if its weather
    condition changed, which moves its trips to a different row in every report grouped by weather.
    """
    fetch = F.struct(
        *REVISION_ORDER, F.struct(*MEASURE_ARRAYS.values()).alias("measures")
    )
    first, latest = F.col("first"), F.col("latest")
    old_condition, new_condition = (
        weather_condition(day["snowfall_cm"], day["precipitation_mm"])
        for day in (first, latest)
    )
    precipitation_change = F.abs(latest["precipitation_mm"] - first["precipitation_mm"])
    return (
        observations_df.groupBy(*DAY_KEY)
        .agg(
            F.count("*").alias("fetches"),
            F.min(fetch)["measures"].alias("first"),
            F.max(fetch)["measures"].alias("latest"),
        )
        .groupBy(
            "site", F.trunc("observation_date", "month").alias("observation_month")
        )
        .agg(
            F.count("*").alias("day_count"),
            F.count_if(F.col("fetches") > 1).alias("refetched_days"),
            F.count_if(first != latest).alias("revised_days"),
            F.count_if(old_condition != new_condition).alias("reclassified_days"),
            F.max(precipitation_change).alias("largest_precipitation_change_mm"),
        )
    )
