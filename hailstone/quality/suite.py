"""Data tests run by every build. An error blocks everything downstream of the failing relation."""

from hailstone.functions.codes import PAYMENT_TYPES
from hailstone.functions.measures import WEATHER_CONDITIONS
from hailstone.quality.rules import (
    WARN,
    AcceptedValues,
    NoDuplicateConflicts,
    NonNegative,
    NotNull,
    Reconciles,
    Relationship,
    Rule,
    Unique,
    UniqueCombination,
)

REQUIRED_TRIP_COLUMNS = (
    "pickup_at",
    "dropoff_at",
    "pickup_location_id",
    "dropoff_location_id",
    "total_amount",
)
NON_NEGATIVE_AMOUNTS = ("fare_amount", "tip_amount", "total_amount")


def _not_null_and_unique_rules(relation: str, column: str) -> tuple[Rule, Rule]:
    return NotNull(relation, column), Unique(relation, column)


DATA_TESTS: tuple[Rule, ...] = (
    *_not_null_and_unique_rules("zone_lookup", "locationid"),
    *_not_null_and_unique_rules("stage_zones", "location_id"),
    NotNull("stage_zones", "borough"),
    *_not_null_and_unique_rules("stage_weather", "observation_date"),
    *(NotNull("stage_trips", column) for column in REQUIRED_TRIP_COLUMNS),
    AcceptedValues(
        "stage_trips", "payment_type_description", tuple(PAYMENT_TYPES.values())
    ),
    # The deduplication order resolves these conflicts, but they should still be reported.
    NoDuplicateConflicts("stage_trips", severity=WARN),
    *_not_null_and_unique_rules("validated_trips", "trip_id"),
    *_not_null_and_unique_rules("dim_zones", "location_id"),
    *_not_null_and_unique_rules("dim_dates", "date_day"),
    *_not_null_and_unique_rules("fct_trips", "trip_id"),
    NotNull("fct_trips", "pickup_location_id"),
    NotNull("fct_trips", "dropoff_location_id"),
    Relationship("fct_trips", "pickup_location_id", "dim_zones", "location_id"),
    Relationship("fct_trips", "dropoff_location_id", "dim_zones", "location_id"),
    # Without this check, two marts would silently omit trips past the end of the date dimension.
    Relationship("fct_trips", "pickup_date", "dim_dates", "date_day"),
    NonNegative("fct_trips", NON_NEGATIVE_AMOUNTS),
    UniqueCombination("daily_zone_performance", ("pickup_date", "pickup_location_id")),
    Reconciles("daily_zone_performance"),
    *_not_null_and_unique_rules("daily_weather_trip_summary", "date_day"),
    AcceptedValues(
        "daily_weather_trip_summary", "weather_condition", WEATHER_CONDITIONS
    ),
    UniqueCombination("hourly_demand_patterns", ("iso_day_of_week", "pickup_hour")),
)
