"""Audit of trips that span a daylight saving time (DST) transition.

Meters record local time, and the warehouse computes durations from wall-clock timestamps. A trip
spanning the spring transition therefore looks an hour too long. One spanning the autumn transition
looks an hour too short, or appears to end before it starts and is rejected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailstone.functions.clock import interval
from hailstone.functions.measures import trip_duration_minutes
from hailstone.models.validation import TRIP_KEY, trip_id, trip_rules
from hailstone.operators.frames import all_of
from hailstone.settings import Settings


def find_dst_affected_trips(staged: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per trip whose recorded and elapsed minutes differ, flagging those in the fact table.

    An ambiguous timestamp in the repeated hour resolves to the occurrence that gives the shortest trip.
    """
    rules = dict(trip_rules(settings))
    is_ordered = rules.pop("order")
    pickup = F.col("pickup_at")
    dropoff = F.col("dropoff_at")
    hour = interval("1 hour")

    def to_earliest_utc(local_ts: Column) -> Column:
        return F.convert_timezone(F.lit(settings.time_zone), F.lit("UTC"), local_ts)

    def to_latest_utc(local_ts: Column) -> Column:
        return F.greatest(
            to_earliest_utc(local_ts), to_earliest_utc(local_ts + hour) - hour
        )

    end_utc = F.when(is_ordered, to_earliest_utc(dropoff)).otherwise(
        to_latest_utc(dropoff)
    )
    start_utc = F.when(
        to_latest_utc(pickup) < end_utc, to_latest_utc(pickup)
    ).otherwise(to_earliest_utc(pickup))
    # Time zone conversions are expensive. Prefilter with just two to skip trips far from a transition.
    span_start = F.least(pickup, dropoff)
    span_end = F.greatest(pickup, dropoff) + hour
    is_near_transition = (
        to_earliest_utc(span_end) - to_earliest_utc(span_start) != span_end - span_start
    )
    recorded = F.col("recorded_minutes")
    elapsed = F.col("elapsed_minutes")
    return (
        staged.filter(all_of(rules.values()) & is_near_transition)
        .select(
            *TRIP_KEY,
            trip_duration_minutes(pickup, dropoff).alias("recorded_minutes"),
            trip_duration_minutes(start_utc, end_utc).alias("elapsed_minutes"),
        )
        .filter((elapsed != recorded) & (elapsed > 0))
        .distinct()
        .select(
            trip_id(),
            pickup,
            dropoff,
            recorded,
            elapsed,
            "total_amount",
            is_ordered.alias("is_in_fact"),
        )
    )
