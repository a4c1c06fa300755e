"""The three aggregate marts.

Each aggregates the fact table before joining its dimensions, so partial aggregation reduces a
skewed zone or day to one row per task and the joins only process aggregated rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailstone.functions.measures import weather_condition
from hailstone.functions.money import alias_with_currency, money_mean, money_sum

# The fact columns that each mart reads.
DAILY_TOTAL_INPUTS = (
    "pickup_date",
    "total_amount",
    "trip_distance_miles",
    "tip_percentage",
)
ZONE_MART_INPUTS = (
    *DAILY_TOTAL_INPUTS,
    "pickup_location_id",
    "fare_amount",
    "trip_duration_minutes",
)
HOURLY_MART_INPUTS = (
    "pickup_date",
    "pickup_hour",
    "total_amount",
    "trip_distance_miles",
    "trip_duration_minutes",
)

DAILY_METRICS = (
    "trip_count",
    "total_revenue",
    "avg_trip_distance_miles",
    "avg_tip_percentage",
)
_SUMMARY_WEATHER_COLUMNS = (
    "temperature_max_c",
    "temperature_min_c",
    "precipitation_mm",
    "snowfall_cm",
)
_HOURLY_AVG_COLUMNS = ("total_amount", "trip_distance_miles", "trip_duration_minutes")


def trip_and_revenue_aggs(fact_df: DataFrame) -> list[Column]:
    """Return aggregates for ``trip_count`` and the exact ``total_revenue``, in the currency of ``fact_df``."""
    revenue = alias_with_currency(
        fact_df, "total_amount", money_sum("total_amount"), "total_revenue"
    )
    return [F.count("*").alias("trip_count"), revenue]


def avg_aggs(*columns: str) -> list[Column]:
    """Return an ``avg_<column>`` aggregate for each column, ignoring nulls."""
    return [F.avg(name).alias(f"avg_{name}") for name in columns]


def join_pickup_zone(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``zone_name`` and ``borough``, keeping rows with a null or unmatched zone."""
    lookup_df = zones.select(
        F.col("location_id").alias("pickup_location_id"), "zone_name", "borough"
    )
    return df.join(lookup_df, "pickup_location_id", "left")


def join_weather(df: DataFrame, weather: DataFrame) -> DataFrame:
    """Add the pickup date's weather observation and ``weather_condition``, keeping unmatched days."""
    join_condition = F.col("pickup_date") == F.col("observation_date")
    weather_label = weather_condition(F.col("snowfall_cm"), F.col("precipitation_mm"))
    observations = weather.select("observation_date", *_SUMMARY_WEATHER_COLUMNS)
    return df.join(observations, join_condition, "left").withColumn(
        "weather_condition", weather_label
    )


def join_calendar(df: DataFrame, dates: DataFrame, how: str = "inner") -> DataFrame:
    """Join the date dimension on pickup date. By default, rows outside the calendar are dropped."""
    return df.join(dates, F.col("pickup_date") == F.col("date_day"), how)


def daily_zone_performance(fact_df: DataFrame, zones: DataFrame) -> DataFrame:
    """Return trip count, revenue and averages per pickup date and zone id. Unmatched ids keep separate rows."""
    grain = ["pickup_date", "pickup_location_id"]
    totals = fact_df.groupBy(*grain).agg(
        *trip_and_revenue_aggs(fact_df),
        alias_with_currency(
            fact_df, "fare_amount", money_mean("fare_amount"), "avg_fare_amount"
        ),
        *avg_aggs("trip_distance_miles", "trip_duration_minutes", "tip_percentage"),
    )
    metric_columns = totals.columns[len(grain) :]
    return join_pickup_zone(totals, zones).select(
        *grain, "zone_name", "borough", *metric_columns
    )


def daily_trip_totals(fact_df: DataFrame) -> DataFrame:
    """Return trip count, revenue, average distance and average tip percentage per pickup date."""
    return fact_df.groupBy("pickup_date").agg(
        *trip_and_revenue_aggs(fact_df),
        *avg_aggs("trip_distance_miles", "tip_percentage"),
    )


def enrich_daily_totals(
    daily_totals: DataFrame, weather: DataFrame, dates: DataFrame
) -> DataFrame:
    """Build the weather mart by joining ``daily_trip_totals`` output to the calendar and weather."""
    metric_columns = [name for name in daily_totals.columns if name != "pickup_date"]
    return join_weather(join_calendar(daily_totals, dates), weather).select(
        "date_day",
        "day_name",
        "is_weekend",
        *_SUMMARY_WEATHER_COLUMNS,
        "weather_condition",
        *metric_columns,
    )


def daily_weather_trip_summary(
    fact_df: DataFrame, weather: DataFrame, dates: DataFrame
) -> DataFrame:
    """Return trip totals and weather for each calendar day that has trips."""
    return enrich_daily_totals(daily_trip_totals(fact_df), weather, dates)


def hourly_trip_totals(fact_df: DataFrame) -> DataFrame:
    """Return trip count and sums of total amount, distance and duration per pickup date and hour."""
    sums = [
        alias_with_currency(fact_df, name, F.sum(name), name)
        for name in _HOURLY_AVG_COLUMNS
    ]
    return fact_df.groupBy("pickup_date", "pickup_hour").agg(
        F.count("*").alias("trip_count"), *sums
    )


def aggregate_by_weekday_hour(hourly_totals: DataFrame, dates: DataFrame) -> DataFrame:
    """Build the hourly mart by rolling up ``hourly_trip_totals`` output to weekday and hour."""
    trip_count = F.sum("trip_count")
    averages = [
        alias_with_currency(
            hourly_totals, name, F.sum(name).cast("double") / trip_count, f"avg_{name}"
        )
        for name in _HOURLY_AVG_COLUMNS
    ]
    return (
        join_calendar(hourly_totals, dates)
        .groupBy("iso_day_of_week", "day_name", "is_weekend", "pickup_hour")
        .agg(trip_count.alias("trip_count"), *averages)
    )


def hourly_demand_patterns(fact_df: DataFrame, dates: DataFrame) -> DataFrame:
    """Return trip count and averages per weekday and hour across the full calendar range."""
    return aggregate_by_weekday_hour(hourly_trip_totals(fact_df), dates)
