"""Ingest landed files into a store's raw and seed tables.

A landing directory contains ``trips/trips_YYYY-MM.parquet``, ``weather/`` with the responses as
JSON Lines, and ``zones.csv``. Every load fully overwrites its tables, so reruns are idempotent.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstone.models.catalog import RAW_CHANGES, RAW_TRIPS, RAW_WEATHER, ZONE_SEED
from hailstone.quality.checks import key_summary
from hailstone.runtime import run_concurrently
from hailstone.settings import TRIP_FILE_TEMPLATE, WEATHER_SITE
from hailstone.sources import weather
from hailstone.sources.filesystem import FileSystem
from hailstone.sources.seed import read_seed
from hailstone.sources.store import Table, TableStore, replace_table
from hailstone.sources.tables import ZONE_SCHEMA, read_table
from hailstone.sources.trip_files import (
    MonthRange,
    month_paths,
    read_months,
    with_load_time,
)

log = logging.getLogger(__name__)

FETCHED_WEATHER = Table("raw/fetched_weather_days")
REJECTED_ZONE_LINES = Table("quarantine/zone_lines")

# Trips are staged under this name until the weather is loaded. Renaming the table moves no files.
_PENDING_TRIP_LOADS = Table("raw/yellow_trips/loads")


def load_raw_sources(
    store: TableStore,
    landing_dir: str,
    start_month: str,
    end_month: str,
    file_template: str = TRIP_FILE_TEMPLATE,
    weather_site: str = WEATHER_SITE,
) -> None:
    """Overwrite the raw trip and weather tables with the data for a range of months.

    Both tables are committed atomically, so no build sees new trips with stale weather. Trips take
    longest to load, so they are written to a pending table first. An interrupted run reuses that
    table on retry, unless the month range or a landed file has changed.
    """
    spark = store.spark
    months = MonthRange(start_month, end_month)
    trip_file_args = spark, f"{landing_dir}/trips", months, file_template
    fingerprints = {
        path: FileSystem(spark, path).fingerprint(path)
        for path in month_paths(*trip_file_args)
    }
    if store.notes.get("pending_trip_files") != fingerprints:
        with store.transaction():
            store.replace(
                _PENDING_TRIP_LOADS, with_load_time(read_months(*trip_file_args))
            )
            store.notes["pending_trip_files"] = fingerprints

    responses = weather.read_responses(spark, f"{landing_dir}/weather")
    daily_weather = weather.daily_weather(responses, weather_site, months)
    with store.transaction():
        replace_table(store, RAW_WEATHER, with_load_time(daily_weather))
        store.rename(_PENDING_TRIP_LOADS, RAW_TRIPS)
        del store.notes["pending_trip_files"]
        store.notes.pop(RAW_CHANGES, None)
    log.info("%s: %d rows", RAW_TRIPS.name, store.read(RAW_TRIPS).count())


def raw_table_summary(store: TableStore, site: str = WEATHER_SITE) -> DataFrame:
    """Return the row count and date range per trip file and weather site in the raw tables."""
    trips = store.read(RAW_TRIPS).select(
        F.lit("yellow_trips").alias("raw_table"),
        F.col("filename").alias("source_name"),
        F.col("tpep_pickup_datetime").cast("date").alias("day"),
    )
    daily_weather = store.read(RAW_WEATHER).select(
        F.lit("weather_daily"), F.lit(site), "observation_date"
    )
    return (
        trips.union(daily_weather)
        .groupBy("raw_table", "source_name")
        .agg(
            F.count("*").alias("row_count"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )


def load_trips(
    store: TableStore,
    landing_dir: str,
    start_month: str,
    end_month: str,
    file_template: str = TRIP_FILE_TEMPLATE,
) -> DataFrame:
    """Overwrite only the raw trips, and return the stored table."""
    months = MonthRange(start_month, end_month)
    trips = read_months(store.spark, f"{landing_dir}/trips", months, file_template)
    with store.transaction():
        replace_table(store, RAW_TRIPS, with_load_time(trips))
        store.notes.pop(RAW_CHANGES, None)
    return store.read(RAW_TRIPS)


def load_zones(store: TableStore, landing_dir: str) -> DataFrame:
    """Overwrite the zone seed, quarantine malformed lines, and log null and duplicate ID counts."""
    seed = read_seed(store.spark, f"{landing_dir}/zones.csv", ZONE_SCHEMA)
    zones, _ = store.publish_together(
        {ZONE_SEED: seed.rows, REJECTED_ZONE_LINES: seed.rejected}
    )
    key_stats = key_summary(zones, ["locationid"]).first()
    log.log(
        logging.INFO if key_stats.is_primary_key else logging.WARNING,
        "%s: %d rows, %d without an id, %d repeated ids",
        ZONE_SEED.name,
        key_stats.row_count,
        key_stats.null_key_rows,
        key_stats.repeated_keys,
    )
    return zones


def load_weather_responses(store: TableStore, responses: DataFrame) -> DataFrame:
    """Overwrite the fetched daily weather table, and quarantine unusable responses."""
    daily_weather, rejected = store.publish_together(
        {
            FETCHED_WEATHER: with_load_time(weather.flatten_responses(responses)),
            weather.UNUSABLE_RESPONSES: weather.get_unusable_responses(responses),
        }
    )
    counts = run_concurrently(store.spark, [daily_weather.count, rejected.count])
    log.info("%s: %d rows loaded, %d responses rejected", FETCHED_WEATHER.name, *counts)
    return daily_weather


def ingest_weather_responses(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Flatten the source table of weather responses into one typed row per response and day."""
    responses = read_table(spark, source, "weather_responses")
    return load_weather_responses(TableStore(spark, target), responses).drop(
        "_loaded_at"
    )
