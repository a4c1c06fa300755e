"""Measures derived from a single trip or daily weather observation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hailstone.functions.clock import boundary_diff
from hailstone.functions.codes import UNKNOWN
from hailstone.functions.numbers import round_half_away

SNOW = "Snow"
HEAVY_RAIN = "Heavy rain"
LIGHT_RAIN = "Light rain"
DRY = "Dry"
WEATHER_CONDITIONS = (SNOW, HEAVY_RAIN, LIGHT_RAIN, DRY, UNKNOWN)
HEAVY_RAIN_MM = 5


def trip_duration_minutes(start: Column, end: Column) -> Column:
    """Return the wall-clock duration in minutes, with both timestamps truncated to the second."""
    return boundary_diff("second", start, end) / 60


def average_speed_mph(miles: Column, start: Column, end: Column) -> Column:
    """Return the average speed in mph, or null if the trip starts and ends in the same second."""
    return F.try_divide(miles, boundary_diff("second", start, end) / 3600)


def tip_percentage(tip: Column, fare: Column) -> Column:
    """Return the tip as a percentage of the fare, rounded to two decimals, or null for a zero fare."""
    percent = F.try_divide(tip.cast("double"), fare.cast("double")) * 100
    return round_half_away(percent * 100) / 100


def weather_condition(snowfall_cm: Column, precipitation_mm: Column) -> Column:
    """Classify a day's weather. Without snow, missing precipitation gives 'Unknown' rather than 'Dry'."""
    return (
        F.when(snowfall_cm > 0, SNOW)
        .when(precipitation_mm >= HEAVY_RAIN_MM, HEAVY_RAIN)
        .when(precipitation_mm > 0, LIGHT_RAIN)
        .when(precipitation_mm.isNotNull(), DRY)
        .otherwise(UNKNOWN)
    )
