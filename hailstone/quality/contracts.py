"""Data contracts for eight models: keys, grain, ranges, functional dependencies and money columns."""

from hailstone.quality.checks import Bounds
from hailstone.quality.rules import (
    Dependency,
    ForeignKey,
    Grain,
    Money,
    PrimaryKey,
    Range,
    Rule,
)

_NON_NEGATIVE_BOUNDS = Bounds(ge=0)
_POSITIVE_BOUNDS = Bounds(gt=0)
_WEEKDAY_BOUNDS = Bounds(ge=1, le=7)
_HOUR_BOUNDS = Bounds(ge=0, le=23)

MODEL_CONTRACTS: tuple[Rule, ...] = (
    Dependency("stage_trips", ("vendor_id", "vendor_name")),
    Dependency("stage_trips", ("rate_code_id", "rate_code_description")),
    Dependency("stage_trips", ("payment_type_id", "payment_type_description")),
    *(
        Money("stage_trips", f"{charge}_amount")
        for charge in ("fare", "tip", "tolls", "total")
    ),
    PrimaryKey("stage_weather", "observation_date"),
    Range("stage_weather", "precipitation_mm", _NON_NEGATIVE_BOUNDS),
    Range("stage_weather", "snowfall_cm", _NON_NEGATIVE_BOUNDS),
    Range("stage_weather", "wind_speed_max_kmh", _NON_NEGATIVE_BOUNDS),
    PrimaryKey("dim_zones", "location_id"),
    Dependency("dim_zones", ("location_id", "borough")),
    Dependency("dim_zones", ("location_id", "zone_name")),
    PrimaryKey("dim_dates", "date_day"),
    Range("dim_dates", "iso_day_of_week", _WEEKDAY_BOUNDS),
    Dependency("dim_dates", ("iso_day_of_week", "is_weekend")),
    PrimaryKey("fct_trips", "trip_id"),
    ForeignKey("fct_trips", "pickup_location_id", "dim_zones", "location_id"),
    ForeignKey("fct_trips", "dropoff_location_id", "dim_zones", "location_id"),
    ForeignKey("fct_trips", "pickup_date", "dim_dates", "date_day"),
    Range("fct_trips", "pickup_hour", _HOUR_BOUNDS),
    Dependency("fct_trips", ("pickup_location_id", "pickup_borough")),
    Dependency("fct_trips", ("dropoff_location_id", "dropoff_borough")),
    *(Money("fct_trips", f"{charge}_amount") for charge in ("fare", "tip", "total")),
    Grain("daily_zone_performance", ("pickup_date", "pickup_location_id")),
    ForeignKey(
        "daily_zone_performance", "pickup_location_id", "dim_zones", "location_id"
    ),
    Range("daily_zone_performance", "trip_count", _POSITIVE_BOUNDS),
    Money("daily_zone_performance", "total_revenue"),
    PrimaryKey("daily_weather_trip_summary", "date_day"),
    Range("daily_weather_trip_summary", "trip_count", _POSITIVE_BOUNDS),
    Money("daily_weather_trip_summary", "total_revenue"),
    Grain("hourly_demand_patterns", ("iso_day_of_week", "pickup_hour")),
    Range("hourly_demand_patterns", "iso_day_of_week", _WEEKDAY_BOUNDS),
    Range("hourly_demand_patterns", "pickup_hour", _HOUR_BOUNDS),
    Range("hourly_demand_patterns", "trip_count", _POSITIVE_BOUNDS),
    Dependency("hourly_demand_patterns", ("iso_day_of_week", "day_name")),
    Dependency("hourly_demand_patterns", ("iso_day_of_week", "is_weekend")),
)


def get_declared_rules(*rule_types: type[Rule]) -> list[Rule]:
    """Return the contract rules of the given types."""
    return [rule for rule in MODEL_CONTRACTS if isinstance(rule, rule_types)]
