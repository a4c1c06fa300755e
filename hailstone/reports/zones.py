"""Zone-level reports. Each aggregates the fact table before filling gaps or applying window functions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hailstone.functions.codes import CARD_PAYMENT_TYPE, UNKNOWN
from hailstone.functions.measures import DRY
from hailstone.functions.money import money_sum, total_or_zero
from hailstone.models.marts import (
    join_calendar,
    join_weather,
    avg_aggs,
    trip_and_revenue_aggs,
)
from hailstone.operators.frames import explode_variants
from hailstone.runtime import checkpoint

# A spike day has at least SPIKE_MIN_TRIPS trips and exceeds SPIKE_FACTOR times the trailing daily mean.
SPIKE_MIN_TRIPS = 5
SPIKE_FACTOR = 3
SPIKE_BASELINE_DAYS = 28


def airport_traffic(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate daily trips, revenue and fees to and from each airport, with its share of daily trips.

    Pickups and dropoffs are aggregated for all zones, so the daily totals come from the same pass.
    """
    endpoints = explode_variants(
        {"location_id": F.col(column), "direction": F.lit(direction)}
        for direction, column in {
            "from": "pickup_location_id",
            "to": "dropoff_location_id",
        }.items()
    )
    grain = ["location_id", "direction", "pickup_date"]
    traffic = (
        fact.select(endpoints, "*")
        .groupBy(*grain)
        .agg(
            *trip_and_revenue_aggs(fact),
            money_sum("airport_fee_amount").alias("airport_fees"),
            *avg_aggs("trip_duration_minutes"),
        )
    )
    departures = F.when(F.col("direction") == "from", F.col("trip_count"))
    daily_total = F.sum(departures).over(Window.partitionBy("pickup_date"))
    traffic = traffic.withColumn("share_of_day", F.col("trip_count") / daily_total)
    airports = zones.filter("is_airport").select("location_id", "zone_name")
    return traffic.join(airports, "location_id").select(
        *grain, "zone_name", *traffic.columns[len(grain) :]
    )


def daily_zone_tipping(fact: DataFrame) -> DataFrame:
    """Compare the zone mart's average tip percentage with the card-only average, at the mart's grain.

    Only card tips are recorded, so the mart's average drops as a zone's share of cash trips rises.
    ``understated_by`` is the difference in percentage points.
    """
    is_card = F.col("payment_type_id") == CARD_PAYMENT_TYPE
    blended_avg = F.avg("tip_percentage")
    card_avg = F.avg(F.when(is_card, F.col("tip_percentage")))
    return fact.groupBy("pickup_date", "pickup_location_id").agg(
        F.count("*").alias("trip_count"),
        (F.count_if(is_card) / F.count("*")).alias("card_share"),
        blended_avg.alias("avg_tip_percentage"),
        card_avg.alias("avg_card_tip_percentage"),
        (card_avg - blended_avg).alias("understated_by"),
    )


def zone_hourly_balance(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute hourly net inflow (dropoffs minus pickups) and its running total for each zone in ``zones``."""
    grain = ["location_id", "hour_of_day"]
    endpoints = explode_variants(
        {
            "location_id": F.col(f"{role}_location_id"),
            "hour_of_day": F.hour(f"{role}_at"),
            "is_pickup": F.lit(role == "pickup"),
        }
        for role in ("pickup", "dropoff")
    )
    counts = (
        fact.select(endpoints)
        .groupBy(*grain)
        .agg(
            F.count_if("is_pickup").alias("pickups"),
            F.count_if(~F.col("is_pickup")).alias("dropoffs"),
        )
    )
    spine = zones.select(
        "location_id", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day")
    )
    cumulative_window = Window.partitionBy("location_id").orderBy("hour_of_day")
    return (
        spine.join(counts, grain, "left")
        .fillna(0, ["pickups", "dropoffs"])
        .withColumn("net_inflow", F.col("dropoffs") - F.col("pickups"))
        .withColumn("running_net", F.sum("net_inflow").over(cumulative_window))
    )


def weather_lift_by_zone(
    fact: DataFrame, zones: DataFrame, weather: DataFrame, dates: DataFrame
) -> DataFrame:
    """Compute demand, lift over dry days and speed for each zone in ``zones`` and known weather condition."""
    daily = fact.groupBy(
        "pickup_date", F.col("pickup_location_id").alias("location_id")
    ).agg(
        F.count("*").alias("trips"),
        F.sum("average_speed_mph").alias("speed_sum"),
        F.count("average_speed_mph").alias("speeds"),
    )
    daily = checkpoint(
        join_weather(join_calendar(daily, dates, "left_semi"), weather)
        .filter(F.col("weather_condition") != UNKNOWN)
        .select(*daily.columns, "weather_condition")
    )
    day_counts = daily.groupBy("weather_condition").agg(
        F.count_distinct("pickup_date").alias("day_count")
    )
    # Safe to collect into an array: there are at most four known conditions.
    conditions = day_counts.select(
        F.collect_list(F.struct(*day_counts.columns))
    ).scalar()
    spine = zones.withColumn("conditions", conditions).select(
        "location_id", F.inline("conditions")
    )

    grain = ["location_id", "weather_condition"]
    metrics = daily.groupBy(*grain).agg(
        F.sum("trips").alias("trip_count"),
        F.try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("avg_speed_mph"),
    )
    trips_per_day = F.col("trip_count") / F.col("day_count")
    is_dry = F.col("weather_condition") == DRY
    dry_baseline = F.max(F.when(is_dry, trips_per_day)).over(
        Window.partitionBy("location_id")
    )
    return (
        spine.join(metrics, grain, "left")
        .fillna(0, ["trip_count"])
        .select(
            *grain,
            "day_count",
            "trip_count",
            trips_per_day.alias("trips_per_day"),
            F.try_divide(trips_per_day, dry_baseline).alias("lift"),
            "avg_speed_mph",
        )
    )


def zone_demand_trend(fact: DataFrame, zones: DataFrame, dates: DataFrame) -> DataFrame:
    """Build a gap-filled daily time series for each zone in ``zones``, with trends and spike flags.

    Each zone's window partition has at most one row per calendar day.
    """
    daily = fact.groupBy(
        F.col("pickup_location_id").alias("location_id"), "pickup_date"
    )
    daily = checkpoint(
        join_calendar(daily.agg(*trip_and_revenue_aggs(fact)), dates, "left_semi")
    )
    date_range = daily.select(
        F.sequence(F.min("pickup_date"), F.max("pickup_date"))
    ).scalar()
    spine = zones.withColumn("span", date_range).select(
        "location_id", F.explode("span").alias("pickup_date")
    )
    series = spine.join(daily, ["location_id", "pickup_date"], "left").fillna(
        0, ["trip_count"]
    )

    trips = F.col("trip_count")
    zone_window = Window.partitionBy("location_id").orderBy("pickup_date")
    month_window = Window.partitionBy(
        "location_id", F.trunc("pickup_date", "month")
    ).orderBy("pickup_date")
    day_number = F.row_number().over(zone_window)
    baseline_total = F.sum(trips).over(
        zone_window.rowsBetween(-SPIKE_BASELINE_DAYS, -1)
    )
    is_spike = (trips >= SPIKE_MIN_TRIPS) & (
        trips * SPIKE_BASELINE_DAYS > baseline_total * SPIKE_FACTOR
    )
    return series.select(
        "location_id",
        F.col("pickup_date").alias("date_day"),
        trips,
        F.when(
            day_number >= 7, F.avg(trips).over(zone_window.rowsBetween(-6, 0))
        ).alias("avg_7d"),
        (trips - F.lag(trips, 7).over(zone_window)).alias("week_change"),
        total_or_zero(F.sum("total_revenue").over(month_window)).alias(
            "month_to_date_revenue"
        ),
        F.when(day_number > SPIKE_BASELINE_DAYS, is_spike).alias("is_spike"),
    )
