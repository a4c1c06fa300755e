"""Streaming demand aggregations: sliding windows and gap-based pickup sessions.

Both use only trip key columns, which are identical across duplicates. It is therefore enough to
count each key when it is first seen and merge the new trips into the stored aggregates.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hailstone.functions.clock import floor_time, interval, time_bucket_index
from hailstone.functions.money import money_sum
from hailstone.incremental.merging import (
    collect_distinct_dates,
    possible_matches,
    read_dates,
    replace_dates,
)
from hailstone.models.marts import trip_and_revenue_aggs
from hailstone.models.staging import stage_trips
from hailstone.models.validation import TIME_FIRST_KEY, TRIP_KEY, validate_trips
from hailstone.operators.days import SALT_COLUMN, DayShares
from hailstone.operators.intervals import merge_intervals
from hailstone.runtime import materialize
from hailstone.settings import Settings
from hailstone.sources.store import (
    Table,
    TableStore,
    day_partition_expr,
    day_partitions,
)
from hailstone.streaming.feeds import Feed, start_job

DEMAND_WINDOWS = Table(
    "streaming/demand_windows",
    {"day": day_partition_expr("window_start")},
    compact=True,
)

# Sessions can span days. Partition by start and end day to find the sessions a new trip could affect.
_SESSION_DAY_RANGE_EXPR = f"concat_ws('to', string({day_partition_expr('spell_start')}), string({day_partition_expr('spell_end')}))"
BUSY_SESSIONS = Table(
    "streaming/busy_spells", {"days": _SESSION_DAY_RANGE_EXPR}, compact=True
)

_SEEN_BY_WINDOWS, _SEEN_BY_SPELLS = (
    Table(
        f"streaming/trips_seen_by_{job}",
        {"day": day_partition_expr("trip.pickup_at")},
        compact=True,
    )
    for job in ("sliding_demand", "busy_spells")
)

WINDOW_SLIDE = "15 minutes"
SLIDES_PER_WINDOW = 4
SESSION_GAP = "15 minutes"


def sliding_demand(trips: DataFrame) -> DataFrame:
    """Aggregate trip count and revenue per pickup zone over sliding windows in local time.

    Trips are pre-aggregated per slide interval, so only those totals are exploded into windows.
    """
    slide = interval(WINDOW_SLIDE)
    window_start = F.col("step") - slide * F.col("steps_back")
    return (
        trips.groupBy(
            floor_time(F.col("pickup_at"), WINDOW_SLIDE).alias("step"),
            "pickup_location_id",
        )
        .agg(*trip_and_revenue_aggs(trips))
        .withColumn("steps_back", F.explode(F.lit(list(range(SLIDES_PER_WINDOW)))))
        .withColumns(
            {
                "window_start": window_start,
                "window_end": window_start + slide * SLIDES_PER_WINDOW,
            }
        )
        .transform(_sum_window_totals)
    )


def sessionize_pickups(
    trips: DataFrame, existing_sessions: DataFrame | None = None
) -> DataFrame:
    """Group each zone's pickups into gap-based sessions, merging with any ``existing_sessions``.

    Pickups in the same ``SESSION_GAP``-sized time bucket always share a session. They are
    pre-aggregated, so even the busiest zone sorts at most one row per bucket.
    """
    pickup_at = F.col("pickup_at")
    intervals = (
        trips.filter(F.isnotnull("pickup_location_id"))
        .groupBy(
            "pickup_location_id",
            time_bucket_index(pickup_at, SESSION_GAP).alias("slot"),
        )
        .agg(
            F.min(pickup_at).alias("spell_start"),
            F.max(pickup_at).alias("spell_end"),
            *trip_and_revenue_aggs(trips),
        )
        .drop("slot")
    )
    intervals = (
        intervals
        if existing_sessions is None
        else intervals.unionByName(existing_sessions)
    )
    return merge_intervals(
        intervals,
        ["pickup_location_id"],
        "spell_start",
        "spell_end",
        SESSION_GAP,
        *_demand_aggs(),
    )


def start_sliding_demand(
    store: TableStore, feed: Feed, settings: Settings
) -> StreamingQuery:
    """Start a job that incrementally updates the ``sliding_demand`` table."""

    def process_batch(trip_keys: DataFrame) -> None:
        windows = sliding_demand(_record_new_trips(store, _SEEN_BY_WINDOWS, trip_keys))
        if DEMAND_WINDOWS not in store:
            store.replace(DEMAND_WINDOWS, windows)
            return
        windows = materialize(windows)
        dates = collect_distinct_dates(windows, "window_start")
        combined_windows = read_dates(
            store, DEMAND_WINDOWS, "window_start", dates
        ).unionByName(windows)
        replace_dates(
            store,
            DEMAND_WINDOWS,
            "window_start",
            dates,
            _sum_window_totals(combined_windows),
        )

    key_stream = _read_valid_trip_keys(store, feed, settings)
    return start_job(
        store, "sliding_demand", feed, key_stream, process_batch, [_SEEN_BY_WINDOWS]
    )


def start_busy_spells(
    store: TableStore, feed: Feed, settings: Settings
) -> StreamingQuery:
    """Start a job that updates the ``sessionize_pickups`` table. Late trips may extend or merge sessions."""

    def process_batch(trip_keys: DataFrame) -> None:
        trips = _record_new_trips(store, _SEEN_BY_SPELLS, trip_keys)
        if BUSY_SESSIONS not in store:
            store.replace(BUSY_SESSIONS, sessionize_pickups(trips))
        elif dates := collect_distinct_dates(
            trips.select(_explode_gap_bounds(F.col("pickup_at")).alias("reach")),
            "reach",
        ):
            affected = _partitions_covering_dates(
                store.partition_values(BUSY_SESSIONS, "days"), dates
            )
            store.replace(
                BUSY_SESSIONS,
                sessionize_pickups(trips, store.read(BUSY_SESSIONS, days=affected)),
                days=affected,
            )

    key_stream = _read_valid_trip_keys(store, feed, settings)
    return start_job(
        store, "busy_spells", feed, key_stream, process_batch, [_SEEN_BY_SPELLS]
    )


def _explode_gap_bounds(timestamp: Column) -> Column:
    return F.explode(
        F.array(timestamp - interval(SESSION_GAP), timestamp + interval(SESSION_GAP))
    )


def _partitions_covering_dates(
    partition_values: set[str], dates: list[date]
) -> set[str]:
    days = [int(day) for day in day_partitions(dates)]
    bounds = {
        value: [int(day) for day in value.split("to")] for value in partition_values
    }
    return {
        value
        for value, (start, end) in bounds.items()
        if any(start <= day <= end for day in days)
    }


def _read_valid_trip_keys(
    store: TableStore, feed: Feed, settings: Settings
) -> DataFrame:
    valid_trips = validate_trips(stage_trips(feed.read(store.spark)), settings)
    return valid_trips.select(F.struct(*TRIP_KEY).alias("trip"))


def _record_new_trips(
    store: TableStore, seen_table: Table, trip_keys: DataFrame
) -> DataFrame:
    """Append previously unseen trip keys to ``seen_table`` and return them.

    A single shuffle by day deduplicates the batch, drops known trips and clusters the rest for writing.
    """
    incoming = trip_keys.select("trip.*", F.lit(False).alias("is_known"))
    day_shares = DayShares.of(incoming, "pickup_at")
    trips = incoming.distinct() if day_shares.is_flooded else incoming
    if seen_table in store:
        trips = trips.union(
            possible_matches(store, seen_table, trip_keys, ["trip"]).select(
                "trip.*", F.lit(True)
            )
        )
    by_trip = day_shares.deal(trips, TIME_FIRST_KEY).groupBy(
        *TIME_FIRST_KEY, SALT_COLUMN
    )
    new_trips = by_trip.agg(F.bool_or("is_known").alias("is_known")).filter(
        ~F.col("is_known")
    )
    return store.append(
        seen_table.as_grouped, new_trips.select(F.struct(*TRIP_KEY).alias("trip"))
    ).select("trip.*")


def _sum_window_totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy("window_start", "window_end", "pickup_location_id").agg(
        *_demand_aggs()
    )


def _demand_aggs() -> list[Column]:
    return [
        F.sum("trip_count").alias("trip_count"),
        money_sum("total_revenue").alias("total_revenue"),
    ]
