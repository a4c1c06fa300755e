"""Report jobs that read a folder of source tables. Each derives only the fact columns it needs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstone.models import marts
from hailstone.models.catalog import Relations
from hailstone.models.staging import AMOUNT_COLUMNS
from hailstone.models.validation import ROUTE_KEY
from hailstone.operators.intervals import daily_peak_overlap
from hailstone.reports import dashboard, revenue, routes, sketches, zones
from hailstone.settings import Settings
from hailstone.sources.store import Table, TableStore

FILE_SKETCHES = Table("results/file_sketches")


def demand_heatmap(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Pivot trip counts by day of the week and pickup hour, for dates within the calendar range."""
    relations = Relations.over(spark, source, settings)
    grain = ["pickup_date", "pickup_hour"]
    counts = (
        relations.fact(*grain).groupBy(*grain).agg(F.count("*").alias("trip_count"))
    )
    return dashboard.demand_heatmap(marts.join_calendar(counts, relations["dim_dates"]))


def weather_effects(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Compare daily trips and revenue across weather conditions."""
    relations = Relations.over(spark, source, settings)
    fact = relations.fact("pickup_date", "total_amount")
    daily = fact.groupBy("pickup_date").agg(*marts.trip_and_revenue_aggs(fact))
    return dashboard.weather_effects(
        marts.enrich_daily_totals(
            daily, relations["stage_weather"], relations["dim_dates"]
        )
    )


def zone_rankings(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Return the top ten pickup zones by trip count and the top ten by revenue."""
    relations = Relations.over(spark, source, settings)
    fact = relations.fact("pickup_location_id", "total_amount")
    totals = fact.groupBy("pickup_location_id").agg(*marts.trip_and_revenue_aggs(fact))
    return dashboard.zone_rankings(totals, relations["dim_zones"])


def speed_patterns(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Compute traffic speed by pickup hour, for weekdays and weekends."""
    relations = Relations.over(spark, source, settings)
    return dashboard.speed_patterns(relations.fact(*dashboard.SPEED_INPUTS))


def tipping_patterns(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Aggregate card tips by borough, zone, hour and rate code."""
    relations = Relations.over(spark, source, settings)
    return dashboard.tipping_patterns(relations.fact(*dashboard.TIPPING_INPUTS))


def daily_zone_tipping(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Compare the card-only tip percentage with the zone mart's blended average, per zone and day."""
    relations = Relations.over(spark, source, settings)
    fact = relations.fact(
        "pickup_date", "pickup_location_id", "payment_type_id", "tip_percentage"
    )
    return zones.daily_zone_tipping(fact)


def airport_traffic(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Aggregate daily trips, revenue and fees to and from each airport zone."""
    relations = Relations.over(spark, source, settings)
    fact = relations.fact(
        *ROUTE_KEY,
        "pickup_date",
        "total_amount",
        "airport_fee_amount",
        "trip_duration_minutes"
    )
    return zones.airport_traffic(fact, relations["dim_zones"])


def zone_hourly_balance(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Compute net taxi inflow (dropoffs minus pickups) by zone and hour of day."""
    relations = Relations.over(spark, source, settings)
    return zones.zone_hourly_balance(
        relations.fact(*ROUTE_KEY, "pickup_at", "dropoff_at"), relations["dim_zones"]
    )


def weather_lift_by_zone(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Compare each zone's demand and speed across weather conditions."""
    relations = Relations.over(spark, source, settings)
    fact = relations.fact("pickup_date", "pickup_location_id", "average_speed_mph")
    return zones.weather_lift_by_zone(
        fact, relations["dim_zones"], relations["stage_weather"], relations["dim_dates"]
    )


def zone_demand_trend(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Compute daily demand per zone with its moving average, week-over-week change, revenue and spikes."""
    relations = Relations.over(spark, source, settings)
    fact = relations.fact("pickup_date", "pickup_location_id", "total_amount")
    return zones.zone_demand_trend(fact, relations["dim_zones"], relations["dim_dates"])


def route_flows(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Build the origin-destination table."""
    relations = Relations.over(spark, source, settings)
    return routes.route_flows(
        relations.fact(*ROUTE_KEY, "total_amount", "trip_duration_minutes"),
        relations["dim_zones"],
    )


def route_duration_percentiles(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Compute exact trip duration percentiles for each route."""
    relations = Relations.over(spark, source, settings)
    return routes.route_duration_percentiles(
        relations.fact(*ROUTE_KEY, "pickup_date", "trip_duration_minutes")
    )


def approx_frequent_routes(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Return the (route, hour) combinations that account for at least 1 in 2,000 trips."""
    return routes.frequent_routes(
        Relations.over(spark, source, settings).fact(*ROUTE_KEY, "pickup_hour")
    )


def revenue_rollup(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Roll up each charge type by month, borough and zone, with subtotals."""
    relations = Relations.over(spark, source, settings)
    return revenue.revenue_rollup(
        relations.fact("pickup_date", "pickup_location_id", *AMOUNT_COLUMNS),
        relations["dim_zones"],
    )


def peak_trips_in_progress(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Compute peak concurrent trips per pickup borough and day, as a measure of required fleet size."""
    fact = Relations.over(spark, source, settings).fact(
        "pickup_borough", "pickup_at", "dropoff_at"
    )
    peaks = daily_peak_overlap(fact, ["pickup_borough"], "pickup_at", "dropoff_at")
    return peaks.withColumnsRenamed(
        {"day": "service_date", "active": "active_trips", "peak": "peak_trips"}
    )


def approx_trip_quantiles(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Estimate p50, p90 and p99 of four trip measures by borough and hour."""
    relations = Relations.over(spark, source, settings)
    return sketches.trip_quantiles(
        relations.fact("pickup_borough", "pickup_hour", *sketches.QUANTILE_MEASURES)
    )


def approx_distinct_trips(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Store per-file sketches and use them to estimate duplication without deduplicating the trips."""
    sketches_df = sketches.file_sketches(Relations.over(spark, source)["stage_trips"])
    return sketches.cumulative_distinct_counts(
        TableStore(spark, target).publish(FILE_SKETCHES, sketches_df)
    )
