"""Merge new trip records into stored trips without reprocessing earlier raw records.

Stored trips retain all deduplication sort columns, so ranking new records against the stored row is
equivalent to ranking all records. Any sequence of merges therefore produces the same rows as a
full rebuild, and merging a delivery is idempotent.
"""

from pyspark.sql import DataFrame

from hailstone.incremental.merging import (
    MergeResult,
    define_upsert_table,
    upsert,
    select_rows_to_upsert,
)
from hailstone.models.staging import stage_trips
from hailstone.models.star import enrich_with_zones
from hailstone.models.validation import (
    TIME_FIRST_KEY,
    FULL_DEDUP_ORDER,
    labels_as_ranks,
    ranks_as_labels,
    trip_id,
    validate_trips,
)
from hailstone.settings import Settings
from hailstone.sources.store import Table, TableStore, day_partition_expr

MERGED_TRIPS = define_upsert_table(
    "incremental/validated_trips", day=day_partition_expr("pickup_at")
)

# Enriched trips written by a streaming job. ``star.fct_trips`` derives the fact table from them.
MERGED_FACT = define_upsert_table(
    "streaming/fct_trips", day=day_partition_expr("pickup_at")
)


def merge_trips(
    store: TableStore, raw_df: DataFrame, settings: Settings
) -> MergeResult:
    """Stage and validate raw records, and upsert them into the validated trips table."""
    return upsert(
        store,
        MERGED_TRIPS,
        _select_trips_to_upsert(store, MERGED_TRIPS, raw_df, settings),
        ["trip_id"],
    )


def merge_into_fact(
    store: TableStore, raw_df: DataFrame, zones: DataFrame, settings: Settings
) -> MergeResult:
    """Stage, validate and enrich raw records, and upsert them into the fact table."""
    enriched_df = enrich_with_zones(
        _select_trips_to_upsert(store, MERGED_FACT, raw_df, settings), zones
    )
    return upsert(store, MERGED_FACT, enriched_df, ["trip_id"])


def _select_trips_to_upsert(
    store: TableStore, table: Table, raw_df: DataFrame, settings: Settings
) -> DataFrame:
    valid_df = validate_trips(stage_trips(raw_df), settings)
    upserts_df = select_rows_to_upsert(
        store,
        table,
        valid_df,
        TIME_FIRST_KEY,
        FULL_DEDUP_ORDER,
        stand_ins=labels_as_ranks(),
    )
    return upserts_df.withColumns(ranks_as_labels()).select(trip_id(), "*")
