"""Validate staged records, deduplicate them to one row per trip, and assign a stable id."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailstone.functions import codes
from hailstone.functions.clock import boundary_diff, midnight
from hailstone.functions.keys import surrogate_key
from hailstone.functions.reuse import built_once
from hailstone.models.staging import CHARGE_COLUMNS
from hailstone.operators.duplicates import deduplicate, deduplicate_by_day
from hailstone.operators.frames import all_of
from hailstone.settings import Settings

# A ride is one physical cab journey. Records with the same ride key and total amount are the same trip.
ROUTE_KEY = ("pickup_location_id", "dropoff_location_id")
RIDE_KEY = ("vendor_id", "pickup_at", "dropoff_at", *ROUTE_KEY)
TRIP_KEY = (*RIDE_KEY, "total_amount")

# This key column order sorts fastest and keeps stored trips in chronological order.
TIME_FIRST_KEY = ("pickup_at", *(name for name in TRIP_KEY if name != "pickup_at"))

# Deduplication keeps each trip's first record in this order (ascending, nulls last). It covers every
# recorded attribute, so the result is deterministic regardless of read order.
DEDUP_ORDER = (
    "source_file",
    "passenger_count",
    "trip_distance_miles",
    "rate_code_id",
    "payment_type_id",
    "is_store_and_forward",
    *CHARGE_COLUMNS,
)

# Final tie-breakers: fractional raw codes can produce records that differ only by label.
LABEL_COLUMNS = ("rate_code_description", "payment_type_description", "vendor_name")
FULL_DEDUP_ORDER = (*DEDUP_ORDER, *LABEL_COLUMNS)

_CODE_LOOKUPS = {
    "rate_code_description": ("rate_code_id", codes.RATE_CODES),
    "payment_type_description": ("payment_type_id", codes.PAYMENT_TYPES),
    "vendor_name": ("vendor_id", codes.VENDORS),
}


@built_once
def trip_id() -> Column:
    return surrogate_key(*TRIP_KEY).alias("trip_id")


@built_once
def trip_rules(settings: Settings) -> Mapping[str, Column]:
    """Return the validation rules for staged records, keyed by name. A null result counts as a failure."""
    limits = settings.limits
    pickup = F.col("pickup_at")
    dropoff = F.col("dropoff_at")
    miles = F.col("trip_distance_miles")
    passengers = F.col("passenger_count")
    return {
        "order": pickup < dropoff,
        "floor": pickup >= midnight(limits.earliest_pickup),
        "cutoff": pickup < midnight(settings.run_date + timedelta(days=1)),
        "duration": boundary_diff("hour", pickup, dropoff) < limits.hours_below,
        "distance": (miles > 0) & (miles < limits.miles_below),
        "amounts": all_of(
            F.col(name) >= 0 for name in ("fare_amount", "tip_amount", "total_amount")
        ),
        "passengers": passengers.isNull()
        | passengers.between(1, limits.max_passengers),
    }


def rule_failures(settings: Settings) -> dict[str, Column]:
    """Return a non-null failure flag for each rule, evaluated independently."""
    return {name: ~rule.eqNullSafe(True) for name, rule in trip_rules(settings).items()}


def is_valid(settings: Settings) -> Column:
    """Return a non-null flag that is true when a staged record passes every rule."""
    return all_of(trip_rules(settings).values()).eqNullSafe(True)


def validate_trips(staged_df: DataFrame, settings: Settings) -> DataFrame:
    """Return the staged records that pass every rule, without deduplicating."""
    return staged_df.filter(all_of(trip_rules(settings).values()))


def rejected_trips(staged_df: DataFrame, settings: Settings) -> DataFrame:
    """Return the staged records that fail validation, listing every violated rule in ``failed_rules``."""
    reasons = [F.when(failed, name) for name, failed in rule_failures(settings).items()]
    return staged_df.filter(~is_valid(settings)).withColumn(
        "failed_rules", F.concat_ws(",", *reasons)
    )


def validated_trips(
    staged_df: DataFrame,
    settings: Settings,
    order: Sequence[str] = FULL_DEDUP_ORDER,
    by_day: bool = False,
) -> DataFrame:
    """Return one row per valid trip, with its ``trip_id``.

    Validation runs before deduplication, so an invalid record never displaces a valid one. With
    ``by_day``, the result is clustered by pickup date, ready for a partitioned write.
    """
    sort_order = [F.asc_nulls_last(name) for name in order]
    dedup_fn = deduplicate_by_day if by_day else deduplicate
    valid_df = validate_trips(staged_df, settings).withColumns(labels_as_ranks())
    return (
        dedup_fn(valid_df, TIME_FIRST_KEY, sort_order)
        .withColumns(ranks_as_labels())
        .select(trip_id(), "*")
    )


@built_once
def labels_as_ranks() -> dict[str, Column]:
    """Encode labels as integer ranks for cheaper shuffling and sorting.

    A staged label is either its id's label or 'Unknown'. Among records with the same id, comparing
    a label with 'Unknown' therefore both identifies it and preserves its sort order.
    """
    return {
        name: F.when(F.col(name) < codes.UNKNOWN, -1)
        .when(F.col(name) > codes.UNKNOWN, 1)
        .otherwise(0)
        for name in _CODE_LOOKUPS
    }


@built_once
def ranks_as_labels() -> dict[str, Column]:
    """Decode the ranks from ``labels_as_ranks`` back into labels."""
    return {
        name: codes.decode(F.when(F.col(name) != 0, F.col(id_column)), labels)
        for name, (id_column, labels) in _CODE_LOOKUPS.items()
    }
