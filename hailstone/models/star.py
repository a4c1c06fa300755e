"""The star schema: the trip fact table with its zone and date dimensions.

Joins to the zone lookup have no broadcast hint. Spark broadcasts it when its measured size is
below the session's threshold, and otherwise uses a shuffle join and splits skewed partitions.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstone.functions import measures
from hailstone.functions.clock import is_weekend, iso_day_of_week
from hailstone.functions.reuse import built_once
from hailstone.models.staging import AMOUNT_COLUMNS
from hailstone.models.validation import ROUTE_KEY, FULL_DEDUP_ORDER, validated_trips
from hailstone.settings import Settings

ZONE_ROLES = ("pickup", "dropoff")

FACT_COLUMNS = (
    "trip_id",
    "vendor_id",
    "vendor_name",
    "pickup_at",
    "dropoff_at",
    "pickup_date",
    "pickup_hour",
    *(
        f"{role}_{name}"
        for role in ZONE_ROLES
        for name in ("location_id", "borough", "zone_name")
    ),
    "passenger_count",
    "trip_distance_miles",
    "trip_duration_minutes",
    "average_speed_mph",
    "rate_code_description",
    "payment_type_id",
    "payment_type_description",
    *AMOUNT_COLUMNS,
    "tip_percentage",
)

# Source file of the record kept by deduplication. Stored with the fact table as a hidden column.
SOURCE_FILE_COLUMN = "source_file"

# The trip columns that ``enrich_with_zones`` reads.
ENRICHMENT_INPUTS = (
    *ROUTE_KEY,
    "pickup_at",
    "dropoff_at",
    "trip_distance_miles",
    "fare_amount",
    "tip_amount",
)

# Maps each derived fact column to its last dependency in the deduplication sort order.
_MEASURE_SOURCE_COLUMNS = {
    "average_speed_mph": "trip_distance_miles",
    "tip_percentage": "tip_amount",
}


def with_zone(trips: DataFrame, zones: DataFrame, role: str) -> DataFrame:
    """Add the borough and name of the 'pickup' or 'dropoff' zone; unmatched trips get nulls."""
    zone_columns = [
        F.col(name).alias(f"{role}_{name}") for name in ("borough", "zone_name")
    ]
    lookup_df = zones.select(F.col("location_id").alias("_zone"), *zone_columns)
    return trips.join(
        lookup_df, F.col(f"{role}_location_id") == F.col("_zone"), "left"
    ).drop("_zone")


@built_once
def _trip_measures() -> tuple[Column, ...]:
    timestamps = F.col("pickup_at"), F.col("dropoff_at")
    return (
        measures.trip_duration_minutes(*timestamps).alias("trip_duration_minutes"),
        measures.average_speed_mph(F.col("trip_distance_miles"), *timestamps).alias(
            "average_speed_mph"
        ),
        measures.tip_percentage(F.col("tip_amount"), F.col("fare_amount")).alias(
            "tip_percentage"
        ),
    )


def enrich_with_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add zone names, boroughs and derived measures to validated trips."""
    for role in ZONE_ROLES:
        trips = with_zone(trips, zones, role)
    return trips.select("*", *_trip_measures())


def fct_trips(
    enriched_df: DataFrame, columns: Sequence[str] = FACT_COLUMNS
) -> DataFrame:
    """Build the trip fact table by adding pickup date and hour to enriched trips."""
    pickup = F.col("pickup_at")
    time_columns = {
        "pickup_date": pickup.cast("date"),
        "pickup_hour": F.hour(pickup).cast("bigint"),
    }
    return enriched_df.withColumns(time_columns).select(*columns)


def build_fact_by_day(
    staged_df: DataFrame, zones: DataFrame, settings: Settings
) -> DataFrame:
    """Build the fact table for writing, clustered by pickup date and including ``SOURCE_FILE_COLUMN``.

    Only the staged records are shuffled. Ids, names and measures are added in the write task.
    """
    trips = validated_trips(staged_df, settings, by_day=True)
    return fct_trips(
        enrich_with_zones(trips, zones), [*FACT_COLUMNS, SOURCE_FILE_COLUMN]
    )


def build_fact_projection(
    staged_df: DataFrame,
    zones: Callable[[], DataFrame],
    settings: Settings,
    columns: Sequence[str],
) -> DataFrame:
    """Build only the requested fact columns, which is cheaper than building the full table.

    A column's deduplicated value depends only on the sort order up to that column, so later sort
    columns don't need to be read, sorted or shuffled. Columns derived from the trip key need no
    ordering, in which case deduplication uses a hash aggregate. ``zones`` is called only if a zone
    name or borough is requested, and its ids must be unique.
    """
    required_columns = {_MEASURE_SOURCE_COLUMNS.get(name, name) for name in columns}
    prefix_len = max(
        (i for i, name in enumerate(FULL_DEDUP_ORDER, 1) if name in required_columns),
        default=0,
    )
    trips = validated_trips(staged_df, settings, FULL_DEDUP_ORDER[:prefix_len])
    for role in ZONE_ROLES:
        if required_columns & {f"{role}_borough", f"{role}_zone_name"}:
            trips = with_zone(trips, zones(), role)
    return fct_trips(trips.select("*", *_trip_measures()), columns)


def dim_zones(zones: DataFrame) -> DataFrame:
    """Build the zone dimension. ``is_airport`` is null when a missing attribute leaves it undetermined."""
    is_airport = F.lower("zone_name").contains("airport") | (
        F.col("service_zone") == "Airports"
    )
    return zones.select(
        "location_id",
        "zone_name",
        "borough",
        "service_zone",
        is_airport.alias("is_airport"),
    )


def date_spine(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Generate one ``date_day`` row per day from ``start`` (inclusive) to ``end`` (exclusive)."""
    offsets = spark.range(0, (end - start).days, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day")
    )


def dim_dates(spine_df: DataFrame) -> DataFrame:
    """Build the date dimension, with English month and day names."""
    day = F.col("date_day")
    return spine_df.select(
        day,
        F.year(day).cast("bigint").alias("year"),
        F.month(day).cast("bigint").alias("month_of_year"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.dayofmonth(day).cast("bigint").alias("day_of_month"),
        F.date_format(day, "EEEE").alias("day_name"),
        iso_day_of_week(day).alias("iso_day_of_week"),
        is_weekend(day).alias("is_weekend"),
    )
