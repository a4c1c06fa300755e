"""Jobs that each build one warehouse relation from a folder of source tables.

Views are returned as lazy plans. Tables are fully overwritten in the store at ``target`` and then
read back. To build all relations together, see ``hailstone.plans``.
"""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hailstone.models import marts
from hailstone.models.catalog import MODELS, Relations, mark_untested
from hailstone.quality.checks import require_reconciled, total_trips
from hailstone.runtime import checkpoint
from hailstone.settings import Settings
from hailstone.sources.store import TableStore

log = logging.getLogger(__name__)


def stage_trips(spark: SparkSession, source: str) -> DataFrame:
    """Return all raw trip records with standardized names and types, and labels for their codes."""
    return Relations.over(spark, source)["stage_trips"]


def validated_trips(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Return valid, deduplicated trips, each with a stable id."""
    return Relations.over(spark, source, settings)["validated_trips"]


def enriched_trips(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Return validated trips with zone names and derived measures, keeping the source file for lineage."""
    return Relations.over(spark, source, settings)["enriched_trips"]


def daily_trip_totals(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Return trip count, revenue and averages per pickup date, including dates outside the calendar."""
    run = Relations.over(spark, source, settings)
    return marts.daily_trip_totals(run.fact(*marts.DAILY_TOTAL_INPUTS))


def fct_trips(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Overwrite the trip fact table, partitioned by pickup date, and log its row count."""
    run = Relations.over(spark, source, settings)
    store = TableStore(spark, target)
    with store.transaction():
        run.record(store)
        stored_df = store.replace(*run.for_storing("fct_trips"))
    log.info("fct_trips: %d rows", stored_df.count())
    return stored_df


def dim_zones(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Overwrite the zone dimension, which includes an airport flag."""
    zones = Relations.over(spark, source)["dim_zones"]
    return _publish(TableStore(spark, target), "dim_zones", zones)


def daily_zone_performance(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Overwrite the daily zone mart, provided its trip count reconciles with the fact table."""
    run = Relations.over(spark, source, settings)
    store = TableStore(spark, target)
    fact_df = run.fact(*marts.ZONE_MART_INPUTS)
    observation = Observation()
    observed_df = fact_df.observe(observation, F.count("*").alias("trips"))
    with store.transaction():
        mart_df = marts.daily_zone_performance(observed_df, run["dim_zones"])
        stored_df = _publish(store, "daily_zone_performance", mart_df)
        # The observed count needs no extra pass, but task retries inflate it and empty input yields
        # no metric. On a mismatch, recompute the fact table's count before failing the job.
        mart_trip_count = total_trips(stored_df)
        if not mart_trip_count or mart_trip_count != observation.get["trips"]:
            require_reconciled(stored_df, fact_df.count())
    return stored_df


def daily_weather_trip_summary(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Overwrite the daily trips and weather mart, and warn about trips outside the calendar."""
    run = Relations.over(spark, source, settings)
    totals = checkpoint(marts.daily_trip_totals(run.fact(*marts.DAILY_TOTAL_INPUTS)))
    _warn_outside_calendar(totals, run["dim_dates"])
    mart_df = marts.enrich_daily_totals(totals, run["stage_weather"], run["dim_dates"])
    return _publish(TableStore(spark, target), "daily_weather_trip_summary", mart_df)


def hourly_demand_patterns(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Overwrite the mart of demand by weekday and hour, and warn about trips outside the calendar."""
    run = Relations.over(spark, source, settings)
    totals = checkpoint(marts.hourly_trip_totals(run.fact(*marts.HOURLY_MART_INPUTS)))
    _warn_outside_calendar(totals, run["dim_dates"])
    mart_df = marts.aggregate_by_weekday_hour(totals, run["dim_dates"])
    return _publish(TableStore(spark, target), "hourly_demand_patterns", mart_df)


def _publish(store: TableStore, name: str, df: DataFrame) -> DataFrame:
    with store.transaction():
        mark_untested(store)
        return store.replace(MODELS[name].table, df)


def _warn_outside_calendar(totals: DataFrame, dates: DataFrame) -> None:
    if unmatched_count := total_trips(marts.join_calendar(totals, dates, "left_anti")):
        log.warning(
            "%d trips are dated outside the calendar and missing from the mart",
            unmatched_count,
        )
