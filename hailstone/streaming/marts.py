"""Streaming jobs that keep the fact table and daily marts identical to a batch build.

All three merge into the same fact table, so each needs its own store. Only the dates of trips
changed by a micro-batch are recomputed. This also corrects a mart when a higher-ranked
duplicate replaces a trip that was already counted.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hailstone.incremental.merging import (
    collect_distinct_dates,
    read_dates,
    replace_dates,
)
from hailstone.incremental.trips import MERGED_FACT, merge_into_fact
from hailstone.incremental.weather import WEATHER_DAYS, upsert_responses
from hailstone.models import marts
from hailstone.models.star import date_spine, dim_dates, fct_trips
from hailstone.operators.frames import union_by_name
from hailstone.runtime import run_concurrently, materialize
from hailstone.settings import Settings
from hailstone.sources.store import Table, TableStore, month_partition_expr
from hailstone.sources.tables import WEATHER_RESPONSE_SCHEMA
from hailstone.sources.weather import UNUSABLE_RESPONSES
from hailstone.streaming.feeds import Feed, start_job

# Each monthly partition has at most one row per zone and day, regardless of trip volume.
ZONE_MART = Table(
    "streaming/daily_zone_performance",
    {"month": month_partition_expr("pickup_date")},
    compact=True,
)

# These two tables have one row per day, so they don't need partitioning.
DAILY_TOTALS = Table("streaming/daily_trip_totals")
WEATHER_MART = Table("streaming/daily_weather_trip_summary")


def start_fact(
    store: TableStore, feed: Feed, zones: DataFrame, settings: Settings
) -> StreamingQuery:
    """Start a job that upserts trips into the fact table, deduplicating by rank rather than arrival order."""
    merge_batch = partial(merge_into_fact, store, zones=zones, settings=settings)
    return start_job(
        store, "fact", feed, feed.read(store.spark), merge_batch, [MERGED_FACT]
    )


def start_zone_mart(
    store: TableStore, feed: Feed, zones: DataFrame, settings: Settings
) -> StreamingQuery:
    """Start a job that incrementally updates the fact table and the daily zone mart."""

    def process_batch(batch: DataFrame) -> None:
        dates = collect_distinct_dates(
            merge_into_fact(store, batch, zones, settings).changes, "pickup_at"
        )
        mart_rows = marts.daily_zone_performance(
            _read_trips_for_dates(store, dates), zones
        )
        replace_dates(store, ZONE_MART, "pickup_date", dates, mart_rows)

    return start_job(
        store, "zone_mart", feed, feed.read(store.spark), process_batch, [MERGED_FACT]
    )


def start_weather_mart(
    store: TableStore,
    trip_feed: Feed,
    weather_feed: Feed,
    zones: DataFrame,
    settings: Settings,
) -> StreamingQuery:
    """Start a job that updates the daily weather mart, whether a day's trips or weather arrive first.

    Both streams are unioned into one query, using the trigger of ``trip_feed``, so the mart has a
    single writer. A micro-batch may contain new files from either stream or both.
    """
    spark = store.spark
    date_dim = dim_dates(
        date_spine(spark, settings.calendar_start, settings.calendar_end)
    )
    at_site = F.col("site") == settings.weather_site

    def process_trips(batch: DataFrame) -> list[date]:
        merge_result = merge_into_fact(store, _unwrap(batch, "trip"), zones, settings)
        dates = collect_distinct_dates(merge_result.changes, "pickup_at")
        totals = marts.daily_trip_totals(_read_trips_for_dates(store, dates))
        replace_dates(store, DAILY_TOTALS, "pickup_date", dates, totals)
        return dates

    def process_weather(batch: DataFrame) -> list[date]:
        merge_result = upsert_responses(store, materialize(_unwrap(batch, "response")))
        in_calendar = F.col("observation_date").between(
            settings.calendar_start, settings.calendar_end
        )
        return collect_distinct_dates(
            merge_result.changes.filter(at_site & in_calendar), "observation_date"
        )

    def process_batch(batch: DataFrame) -> None:
        changed_dates = run_concurrently(
            spark, [partial(process_trips, batch), partial(process_weather, batch)]
        )
        dates = sorted(set().union(*changed_dates))
        totals = read_dates(store, DAILY_TOTALS, "pickup_date", dates)
        mart_rows = marts.enrich_daily_totals(
            totals, store.read(WEATHER_DAYS).filter(at_site), date_dim
        )
        replace_dates(store, WEATHER_MART, "date_day", dates, mart_rows)

    combined_stream = union_by_name(
        [
            trip_feed.read(spark).select(F.struct("*").alias("trip")),
            weather_feed.read(spark, WEATHER_RESPONSE_SCHEMA).select(
                F.struct("*").alias("response")
            ),
        ]
    )
    tables_to_compact = [MERGED_FACT, WEATHER_DAYS, UNUSABLE_RESPONSES]
    return start_job(
        store,
        "weather_mart",
        trip_feed,
        combined_stream,
        process_batch,
        tables_to_compact,
    )


def _read_trips_for_dates(store: TableStore, dates: list[date]) -> DataFrame:
    return fct_trips(read_dates(store, MERGED_FACT, "pickup_at", dates))


def _unwrap(batch: DataFrame, struct_col: str) -> DataFrame:
    return batch.filter(F.isnotnull(struct_col)).select(f"{struct_col}.*")
