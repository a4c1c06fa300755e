"""Jobs that apply pending deliveries and revisions from a source folder to the tables at ``target``.

Each job first builds the tables it requires, unless they exist from an earlier run. All other
marts in the target are updated in the same commit as the fact table.
"""

import logging
from collections.abc import Collection
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstone.incremental import trips, warehouse, zones
from hailstone.incremental.merging import compact, is_in_dates, with_merge_action
from hailstone.incremental.trips import MERGED_TRIPS
from hailstone.incremental.warehouse import FACT, HOURLY_MART, WEATHER_MART, ZONE_MART
from hailstone.models.catalog import MODELS, Relations
from hailstone.models.marts import DAILY_METRICS
from hailstone.operators.frames import union_by_name
from hailstone.plans.build import publish_layers
from hailstone.settings import Settings
from hailstone.sources.store import Table, TableStore

log = logging.getLogger(__name__)

CHANGE_LOG = Table("results/fact_changes")
MAINTENANCE_STEPS = ("build", "backfill", "delivery", "weather", "run_date")

_FACT_REQUIRED_TABLES = ("zone_lookup", "fct_trips")
_ZONE_MART_REQUIRED_TABLES = (
    *_FACT_REQUIRED_TABLES,
    "dim_zones",
    "daily_zone_performance",
)
_MART_GRAINS = ("pickup_date", "pickup_location_id", "iso_day_of_week", "pickup_hour")


def merge_incoming_trips(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Upsert the incoming delivery into the validated trips and return each trip with its merge action."""
    relations = Relations.over(spark, source, settings)
    store = TableStore(spark, target)
    if MERGED_TRIPS not in store:
        trips.merge_trips(store, relations.source("yellow_trips"), relations.settings)
    compact(store, MERGED_TRIPS)
    result = trips.merge_trips(
        store, relations.source("trips_incoming"), relations.settings
    )

    merged_df = store.read(MERGED_TRIPS)
    unchanged_count = merged_df.count() - result.inserted - result.updated
    log.info(
        "%d trips inserted, %d updated, %d kept",
        result.inserted,
        result.updated,
        unchanged_count,
    )
    return with_merge_action(merged_df, store.version).drop("_loaded_at")


def replace_republished_files(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Replace files loaded into the fact table with incoming files of the same name; return the change log."""
    relations, store = _open_warehouse(
        spark, source, target, settings, _FACT_REQUIRED_TABLES
    )
    with store.transaction():
        result = warehouse.apply_delivery(store, relations.source("trips_incoming"))
        store.append(CHANGE_LOG, warehouse.fact_changes(result.before, result.after))
        compact(store, CHANGE_LOG)
    return store.read(CHANGE_LOG)


def refresh_zone_mart(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Apply the incoming files and recompute only the affected dates of the zone mart."""
    relations, store = _open_warehouse(
        spark, source, target, settings, _ZONE_MART_REQUIRED_TABLES
    )
    result = warehouse.apply_delivery(store, relations.source("trips_incoming"))
    return store.read(ZONE_MART).withColumn(
        "is_refreshed", is_in_dates("pickup_date", result.dates)
    )


def backfill_archive(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Backfill all archive files, or the next ``max_files``; return the fact table with each trip's source file."""
    relations, store = _open_warehouse(
        spark, source, target, settings, _FACT_REQUIRED_TABLES
    )
    warehouse.backfill(store, relations.source("trips_archive"), max_files)
    return warehouse.read_fact_with_source_file(store)


def apply_zone_draft(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
    draft: DataFrame | None = None,
    effective_date: date | None = None,
) -> DataFrame:
    """Publish a zone lookup (default: the source's draft, effective the day after the run); return the history."""
    relations, store = _open_warehouse(
        spark, source, target, settings, _ZONE_MART_REQUIRED_TABLES
    )
    draft = relations.source("zone_draft") if draft is None else draft
    zones.apply_draft(
        store, draft, effective_date or relations.settings.run_date + timedelta(days=1)
    )
    return zones.read_history_with_usage(store)


def maintain_warehouse(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
    days_to_next_run: int = 31,
) -> DataFrame:
    """Run monthly maintenance: build, backfill, apply the delivery, revise the weather and advance the run date.

    Returns snapshots of the three marts after each ``step_name``, to show what that step changed.
    """
    settings = settings or Settings.from_environment()
    next_settings = replace(
        settings, run_date=settings.run_date + timedelta(days_to_next_run)
    )
    target = target or TableStore(spark).root
    snapshots = []
    for step in MAINTENANCE_STEPS:
        store = run_maintenance_step(
            spark,
            source,
            target,
            step,
            next_settings if step == "run_date" else settings,
        )
        snapshots += [
            _read_mart_snapshot(store, step, mart)
            for mart in (ZONE_MART, WEATHER_MART, HOURLY_MART)
        ]
    output_columns = [
        "step_name",
        "mart_name",
        *_MART_GRAINS,
        *DAILY_METRICS,
        "weather_condition",
    ]
    return union_by_name(snapshots).select(*output_columns)


def run_maintenance_step(
    spark: SparkSession, source: str, target: str, step: str, settings: Settings
) -> TableStore:
    """Run one of the ``MAINTENANCE_STEPS`` for the run date in ``settings``. Each step is idempotent."""
    if step not in MAINTENANCE_STEPS:
        raise ValueError(f"{step!r} is not one of {MAINTENANCE_STEPS}")
    if step == "build":
        store = TableStore(spark, target)
        with store.transaction():
            publish_layers(Relations.over(spark, source, settings), store)
            warehouse.reconcile_trip_counts(store)
        return store
    relations, store = _open_warehouse(spark, source, target, settings, MODELS)
    if step == "backfill":
        warehouse.backfill(store, relations.source("trips_archive"))
    elif step == "delivery":
        warehouse.apply_delivery(store, relations.source("trips_incoming"))
    elif step == "weather":
        warehouse.revise_weather(store, relations.source("weather_responses"))
    return store


def _read_mart_snapshot(store: TableStore, step: str, mart: Table) -> DataFrame:
    labels = {
        "step_name": F.lit(step),
        "mart_name": F.lit(mart.name.removeprefix("marts/")),
    }
    return (
        store.read(mart)
        .withColumnRenamed("date_day", "pickup_date")
        .withColumns(labels)
    )


def _open_warehouse(
    spark: SparkSession,
    source: str,
    target: str | None,
    settings: Settings | None,
    required_tables: Collection[str],
) -> tuple[Relations, TableStore]:
    """Return the source relations and target store, building missing tables and advancing the run date as needed."""
    relations = Relations.over(spark, source, settings)
    store = TableStore(spark, target)
    if FACT not in store:
        stale_tables = [name for name, model in MODELS.items() if model.table in store]
        publish_layers(relations, store, [*required_tables, *stale_tables])
        return relations, store
    stored_relations = Relations.as_stored(store)
    if missing_tables := stored_relations.unpublished().intersection(required_tables):
        publish_layers(stored_relations, store, missing_tables)
    if relations.settings.run_date > stored_relations.settings.run_date:
        warehouse.move_run_date(store, relations.settings.run_date)
    return relations, store
