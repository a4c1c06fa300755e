"""Taxi trip, zone and weather analytics on Spark: from landed files to tested marts."""

from hailstone.settings import Settings, TripLimits

__all__ = ["Settings", "TripLimits"]
