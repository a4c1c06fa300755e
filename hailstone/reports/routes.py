"""Route-level reports. A route is an ordered pair of pickup and dropoff zones."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hailstone.functions.clock import is_weekend
from hailstone.models.marts import avg_aggs, trip_and_revenue_aggs
from hailstone.models.star import with_zone
from hailstone.models.validation import ROUTE_KEY
from hailstone.operators.quantiles import nearest_rank, values_at_ranks
from hailstone.runtime import checkpoint


def route_flows(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute volume, revenue and return trips per route. Null and unmatched zone ids are retained."""
    routes = fact.groupBy(*ROUTE_KEY).agg(
        *trip_and_revenue_aggs(fact), *avg_aggs("trip_duration_minutes")
    )
    origin, destination = (F.col(name) for name in ROUTE_KEY)
    trips = F.col("trip_count")
    origin_window = Window.partitionBy(origin)
    two_way_trips = F.sum(trips).over(
        Window.partitionBy(F.sort_array(F.array(*ROUTE_KEY)))
    )
    return with_zone(with_zone(routes, zones, "pickup"), zones, "dropoff").select(
        *ROUTE_KEY,
        "pickup_borough",
        "dropoff_borough",
        trips,
        "total_revenue",
        "avg_trip_duration_minutes",
        (trips / F.sum(trips).over(origin_window)).alias("origin_share"),
        F.rank().over(origin_window.orderBy(trips.desc())).alias("destination_rank"),
        F.when(origin.eqNullSafe(destination), trips)
        .otherwise(two_way_trips - trips)
        .alias("return_trips"),
    )


def filter_timed_trips(fact: DataFrame) -> DataFrame:
    """Keep trips with non-null pickup and dropoff zone ids and a positive duration."""
    return fact.dropna(subset=ROUTE_KEY).filter(F.col("trip_duration_minutes") > 0)


def route_duration_percentiles(fact: DataFrame) -> DataFrame:
    """Compute exact p50, p90 and p95 trip durations per route, for weekdays and weekends."""
    trips = filter_timed_trips(fact).withColumn("is_weekend", is_weekend("pickup_date"))
    ranks = {
        f"p{percentile}_minutes": nearest_rank(percentile)
        for percentile in (50, 90, 95)
    }
    # Cardinality is bounded: valid durations are a whole number of seconds and shorter than a day.
    percentiles = values_at_ranks(
        trips,
        [*ROUTE_KEY, "is_weekend"],
        "trip_duration_minutes",
        ranks,
        "trip_count",
        few_values=True,
    )
    return percentiles.withColumn(
        "delay_ratio", F.col("p95_minutes") / F.col("p50_minutes")
    )


def frequent_routes(fact: DataFrame, support_denominator: int = 2000) -> DataFrame:
    """Return the (route, hour) combinations that account for at least 1 in ``support_denominator`` trips.

    Cardinality is bounded by the number of zones, not trips, so partial aggregates are as small as a
    frequent-items sketch would be. No sketch is needed, and the counts are exact.
    """
    grouped = fact.dropna(subset=ROUTE_KEY).groupBy(*ROUTE_KEY, "pickup_hour")
    counts = checkpoint(grouped.agg(F.count("*").alias("estimated_trips")))
    with_total = counts.withColumn(
        "total_trips", counts.select(F.sum("estimated_trips")).scalar()
    )
    return with_total.filter(
        F.col("estimated_trips") * support_denominator >= F.col("total_trips")
    )
