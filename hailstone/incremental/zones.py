"""Publish a new zone lookup to an existing warehouse and maintain SCD Type 2 zone history."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailstone.incremental.merging import read_dates, replace_dates
from hailstone.incremental.warehouse import FACT, ZONE_MART, reconcile_trip_counts
from hailstone.models.catalog import MODELS, ZONE_SEED, Relations, mark_untested
from hailstone.models.marts import join_pickup_zone
from hailstone.models.staging import stage_zones
from hailstone.models.star import ZONE_ROLES, dim_zones, with_zone
from hailstone.operators.frames import any_of, explode_variants
from hailstone.runtime import run_concurrently
from hailstone.sources.store import Table, TableStore, day_partitions

log = logging.getLogger(__name__)

ZONE_HISTORY = Table("marts/zone_history")
REJECTED_DRAFT_ROWS = Table("quarantine/zone_draft")

_ATTRIBUTES = ("zone_name", "borough", "service_zone", "is_airport")


def apply_draft(store: TableStore, draft: DataFrame, effective_date: date) -> None:
    """Publish ``draft`` as the zone lookup and restate names in the fact table and zone mart atomically.

    Draft rows with a null ID, null borough or duplicate ID are quarantined, leaving those zones
    unchanged. Zones absent from the draft are removed. New names apply to trips on all dates, but only
    day partitions with affected trips are rewritten. The operation is idempotent.
    """
    relations = Relations.as_stored(store)
    seed = relations["zone_lookup"]
    previous_zones = relations["dim_zones"]
    rejection_reason = (
        F.when(F.isnull("locationid"), "no id")
        .when(F.count("*").over(Window.partitionBy("locationid")) > 1, "repeated id")
        .when(F.isnull("borough"), "no borough")
    )
    flagged_df = draft.select(*seed.columns, rejection_reason.alias("reason"))
    with store.transaction():
        rejected_df = store.replace(
            REJECTED_DRAFT_ROWS, flagged_df.filter(F.isnotnull("reason"))
        )
        valid_df = flagged_df.filter(F.isnull("reason")).drop("reason")
        retained_df = seed.join(rejected_df, "locationid", "left_semi")
        updated_seed = store.replace(ZONE_SEED, valid_df.unionByName(retained_df))
        zones = store.replace(
            MODELS["dim_zones"].table, dim_zones(stage_zones(updated_seed))
        )
        history = (
            store.read(ZONE_HISTORY)
            if ZONE_HISTORY in store
            else _as_versions(previous_zones, F.lit(1), None)
        )
        tasks = [
            partial(
                store.replace,
                ZONE_HISTORY,
                _apply_scd2_changes(history, zones, effective_date),
            ),
            partial(_restate_fact, store, zones),
            partial(_restate_mart, store, zones),
        ]
        run_concurrently(store.spark, tasks)
        mark_untested(store)
        reconcile_trip_counts(store)


def read_history_with_usage(store: TableStore) -> DataFrame:
    """Return each zone version with counts of the pickups, dropoffs and mart rows matching its ID and names."""
    usage_columns = ("pickup_trips", "dropoff_trips", "mart_rows")
    trip_zones = explode_variants(
        {"zone": _trip_zone_struct(role), "use": F.lit(f"{role}_trips")}
        for role in ZONE_ROLES
    )
    mart_zones = store.read(ZONE_MART).select(
        _zone_struct("pickup_location_id").alias("zone"), F.lit("mart_rows")
    )
    counts = (
        store.read(FACT)
        .select(trip_zones)
        .union(mart_zones)
        .groupBy("zone")
        .pivot("use", list(usage_columns))
        .count()
    )
    history = store.read(ZONE_HISTORY).withColumn("zone", _zone_struct("location_id"))
    return history.join(counts, "zone", "left").drop("zone").fillna(0, usage_columns)


def _zone_struct(id_column: str, prefix: str = "") -> Column:
    """Build a struct of a zone's ID and names for null-safe comparison."""
    name_columns = (
        F.col(prefix + name).alias(name) for name in ("borough", "zone_name")
    )
    return F.struct(F.col(id_column).alias("location_id"), *name_columns)


def _trip_zone_struct(role: str, prefix: str = "") -> Column:
    return _zone_struct(f"{role}_location_id", f"{prefix}{role}_")


def _as_versions(
    zones: DataFrame, version: Column, valid_from: date | None
) -> DataFrame:
    validity_columns = {
        "valid_from": F.lit(valid_from).cast("date"),
        "valid_to": F.lit(None).cast("date"),
    }
    return zones.select(
        "location_id", version.alias("version"), *_ATTRIBUTES
    ).withColumns(validity_columns)


def _apply_scd2_changes(
    history: DataFrame, zones: DataFrame, effective_date: date
) -> DataFrame:
    """Expire current versions with no match in ``zones`` and insert a version for each new or changed zone."""
    state = F.struct("location_id", *_ATTRIBUTES)
    history = history.withColumn("state", state)
    zones = zones.withColumn("state", state)
    joined_df = history.join(
        zones.select("state", F.lit(True).alias("stays")), "state", "left"
    )
    updated_history = joined_df.withColumn(
        "valid_to", F.coalesce("valid_to", F.when(F.isnull("stays"), effective_date))
    )
    latest_versions = history.groupBy("location_id").agg(
        F.max("version").alias("latest")
    )
    changed_zones = zones.join(
        history.filter(F.isnull("valid_to")), "state", "left_anti"
    )
    new_versions = _as_versions(
        changed_zones.join(latest_versions, "location_id", "left"),
        F.zeroifnull("latest") + 1,
        effective_date,
    )
    return updated_history.drop("state", "stays").unionByName(new_versions)


def _restate_fact(store: TableStore, zones: DataFrame) -> None:
    def update_zone_names(trips: DataFrame) -> DataFrame:
        for role in ZONE_ROLES:
            renames = {
                f"{role}_{name}": f"old_{role}_{name}"
                for name in ("borough", "zone_name")
            }
            trips = with_zone(trips.withColumnsRenamed(renames), zones, role)
        return trips

    is_changed = any_of(
        _trip_zone_struct(role) != _trip_zone_struct(role, "old_")
        for role in ZONE_ROLES
    )
    is_orphaned = any_of(
        F.isnull(f"{role}_borough") & F.isnotnull(f"old_{role}_borough")
        for role in ZONE_ROLES
    )
    fact = store.read(FACT)
    changes_by_date = update_zone_names(fact).filter(is_changed).groupBy("pickup_date")
    daily_counts = changes_by_date.agg(
        F.count("*").alias("trips"), F.count_if(is_orphaned).alias("delisted")
    ).collect()
    if dates := [row.pickup_date for row in daily_counts]:
        # Trips stay in the same day partition, so each task writes back its rows without repartitioning.
        trips = store.read_with_unlisted(FACT, day=day_partitions(dates))
        replace_dates(
            store,
            FACT.as_grouped,
            "pickup_date",
            dates,
            update_zone_names(trips).select(*trips.columns),
        )
    log.info("%s: %d rows restated", FACT.name, sum(row.trips for row in daily_counts))
    if orphan_count := sum(row.delisted for row in daily_counts):
        log.warning(
            "%d trips start or end in a zone that is no longer listed", orphan_count
        )


def _restate_mart(store: TableStore, zones: DataFrame) -> None:
    def update_zone_names(df: DataFrame) -> DataFrame:
        renames = {name: f"old_{name}" for name in ("borough", "zone_name")}
        return join_pickup_zone(df.withColumnsRenamed(renames), zones)

    if ZONE_MART not in store:
        return
    mart_df = store.read(ZONE_MART)
    changed_df = update_zone_names(mart_df).filter(
        _zone_struct("pickup_location_id") != _zone_struct("pickup_location_id", "old_")
    )
    if counts_by_date := dict(changed_df.groupBy("pickup_date").count().collect()):
        restated_df = update_zone_names(
            read_dates(store, ZONE_MART, "pickup_date", counts_by_date)
        )
        replace_dates(
            store,
            ZONE_MART,
            "pickup_date",
            counts_by_date,
            restated_df.select(*mart_df.columns),
        )
    log.info("%s: %d rows restated", ZONE_MART.name, sum(counts_by_date.values()))
