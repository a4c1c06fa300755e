"""The dashboard's five datasets and its headline metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hailstone.functions.clock import is_weekend
from hailstone.functions.codes import CARD_PAYMENT_TYPE
from hailstone.functions.measures import DRY, HEAVY_RAIN, SNOW
from hailstone.functions.money import money_sum
from hailstone.models.marts import join_pickup_zone, trip_and_revenue_aggs
from hailstone.operators.frames import explode_variants, group_by_each, sum_or_zero
from hailstone.operators.quantiles import nearest_rank, ranks_from_counts, upper_median
from hailstone.runtime import checkpoint

# Fact table columns required by the reports.
SPEED_INPUTS = (
    "pickup_date",
    "pickup_hour",
    "average_speed_mph",
    "trip_distance_miles",
    "trip_duration_minutes",
)
_TIP_SEGMENTS = {
    "borough": "pickup_borough",
    "zone": "pickup_location_id",
    "hour": "pickup_hour",
    "rate": "rate_code_description",
}
TIPPING_INPUTS = (
    *_TIP_SEGMENTS.values(),
    "payment_type_id",
    "fare_amount",
    "tip_amount",
    "tip_percentage",
)


def demand_heatmap(hourly: DataFrame) -> DataFrame:
    """Pivot trip counts to one row per day of the week and one column per pickup hour.

    ``hourly`` is the hourly mart, or any finer-grained ``trip_count`` with day-of-week and hour columns.
    """
    hour_aggs = [
        sum_or_zero("trip_count", where=F.col("pickup_hour") == hour).alias(
            f"h{hour:02d}"
        )
        for hour in range(24)
    ]
    total = F.sum("trip_count").alias("day_total")
    return hourly.groupBy("iso_day_of_week", "day_name").agg(*hour_aggs, total)


def weather_effects(summary: DataFrame) -> DataFrame:
    """Compute average daily trips and revenue by weather condition, and the trip ratio to dry days."""
    condition_stats = checkpoint(
        summary.groupBy("weather_condition").agg(
            F.count("*").alias("day_count"),
            F.sum("trip_count").alias("trip_count"),
            money_sum("total_revenue").alias("total_revenue"),
            F.avg("trip_count").alias("trips_per_day"),
            (F.sum("total_revenue").cast("double") / F.count("*")).alias(
                "revenue_per_day"
            ),
        )
    )
    dry_baseline = (
        condition_stats.filter(F.col("weather_condition") == DRY)
        .select("trips_per_day")
        .scalar()
    )
    return condition_stats.withColumn(
        "ratio_to_dry", F.col("trips_per_day") / dry_baseline
    )


def zone_rankings(daily_zone: DataFrame, zones: DataFrame, top: int = 10) -> DataFrame:
    """Return the top pickup zones by trip count and by revenue, breaking ties by lowest id.

    ``daily_zone`` is the daily zone mart, or any other aggregate of trips and revenue by pickup zone.
    """
    totals = checkpoint(
        daily_zone.groupBy("pickup_location_id").agg(
            F.sum("trip_count").alias("trip_count"),
            money_sum("total_revenue").alias("total_revenue"),
        )
    )
    ranking_metrics = explode_variants(
        {"ranked_by": F.lit(name), "figure": F.col(column).cast("decimal(38,2)")}
        for name, column in {"trips": "trip_count", "revenue": "total_revenue"}.items()
    )
    rank_window = Window.partitionBy("ranked_by").orderBy(
        F.desc("figure"), "pickup_location_id"
    )
    top_zones = (
        totals.filter(F.isnotnull("pickup_location_id"))
        .select("*", ranking_metrics)
        .withColumn("zone_rank", F.row_number().over(rank_window))
        .filter(F.col("zone_rank") <= top)
    )
    total_trips = totals.select(F.sum("trip_count")).scalar()
    return join_pickup_zone(top_zones, zones).select(
        "ranked_by",
        "zone_rank",
        "pickup_location_id",
        "zone_name",
        "borough",
        "trip_count",
        "total_revenue",
        (F.col("trip_count") / total_trips).alias("trip_share"),
    )


def speed_patterns(fact: DataFrame) -> DataFrame:
    """Compute mean, exact median and overall speed by pickup hour, for weekdays and weekends."""
    grain = ["is_weekend", "pickup_hour"]
    speed_counts = checkpoint(
        fact.filter(F.isnotnull("average_speed_mph"))
        .groupBy(
            is_weekend("pickup_date").alias("is_weekend"),
            "pickup_hour",
            "average_speed_mph",
        )
        .agg(
            F.count("*").alias("count"),
            F.sum("trip_distance_miles").alias("miles"),
            F.sum("trip_duration_minutes").alias("minutes"),
        )
    )
    totals = speed_counts.groupBy(*grain).agg(
        F.sum("count").alias("trip_count"),
        (F.sum(F.col("average_speed_mph") * F.col("count")) / F.sum("count")).alias(
            "avg_speed_mph"
        ),
        (F.sum("miles") / (F.sum("minutes") / 60)).alias("overall_speed_mph"),
    )
    median_ranks = {"lower": nearest_rank(50), "upper": upper_median}
    median = ((F.col("lower") + F.col("upper")) / 2).alias("median_speed_mph")
    return totals.join(
        ranks_from_counts(speed_counts, grain, "average_speed_mph", median_ranks), grain
    ).select(*grain, "trip_count", "avg_speed_mph", median, "overall_speed_mph")


def tipping_patterns(fact: DataFrame) -> DataFrame:
    """Aggregate card tips by borough, zone, hour and rate code. Cash tips are not recorded."""
    pooled_tip_pct = (
        100 * F.sum("tip_amount").cast("double") / F.sum("fare_amount").cast("double")
    )
    segments = group_by_each(
        fact.filter(
            (F.col("payment_type_id") == CARD_PAYMENT_TYPE) & (F.col("fare_amount") > 0)
        ),
        _TIP_SEGMENTS,
        F.count("*").alias("trip_count"),
        (F.count_if(F.col("tip_amount") > 0) / F.count("*")).alias("tipped_share"),
        F.avg("tip_percentage").alias("avg_tip_percentage"),
        money_sum("tip_amount").alias("total_tips"),
        pooled_tip_pct.alias("pooled_tip_percentage"),
    )
    return segments.withColumnsRenamed(
        {"grouping": "segment_type", "value": "segment_value"}
    )


def headline_metrics(
    fact: DataFrame, hourly: DataFrame, rankings: DataFrame, weather_stats: DataFrame
) -> DataFrame:
    """Return the dashboard's headline metrics as a single row. Metrics with no input data are null."""
    top_zone = rankings.filter(
        (F.col("ranked_by") == "trips") & (F.col("zone_rank") == 1)
    )
    peak = hourly.select(
        F.min(F.struct(-F.col("trip_count"), "iso_day_of_week", "pickup_hour"))
    ).scalar()
    ratio_map = F.map_from_entries(
        F.collect_list(F.struct("weather_condition", "ratio_to_dry"))
    )
    ratios = weather_stats.select(ratio_map).scalar()
    avg_card_tip = F.avg(
        F.when(F.col("payment_type_id") == CARD_PAYMENT_TYPE, F.col("tip_percentage"))
    )
    return fact.agg(
        *trip_and_revenue_aggs(fact), avg_card_tip.alias("avg_card_tip_percentage")
    ).select(
        "trip_count",
        "total_revenue",
        top_zone.select("pickup_location_id").scalar().alias("top_zone_id"),
        peak["iso_day_of_week"].alias("peak_iso_day"),
        peak["pickup_hour"].alias("peak_hour"),
        "avg_card_tip_percentage",
        ratios[HEAVY_RAIN].alias("heavy_rain_ratio"),
        ratios[SNOW].alias("snow_ratio"),
    )
