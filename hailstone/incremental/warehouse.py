"""Incremental warehouse updates that keep the fact table and all marts identical to a full rebuild.

When a record is removed, a duplicate in another file may take its place, so raw records are retained
alongside the fact table. They are partitioned by pickup month and by file, which lets a delivery
overwrite one file without touching the others. All records of a trip share a pickup date, so every
update reduces to a set of dates for ``restate_dates`` to recompute, published in a single commit.
"""

import logging
from collections.abc import Collection
from dataclasses import replace
from datetime import date, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailstone.functions.keys import fingerprint
from hailstone.functions.money import USD, get_currency
from hailstone.incremental.merging import (
    can_broadcast,
    compact,
    collect_distinct_dates,
    is_in_dates,
    split_into_broadcast_batches,
    read_dates,
    replace_dates,
)
from hailstone.incremental.weather import WEATHER_DAYS, upsert_responses
from hailstone.models import marts, star
from hailstone.models.catalog import (
    HOURLY_TOTALS,
    MODELS,
    RAW_CHANGES,
    RAW_TRIPS,
    RAW_WEATHER,
    Relations,
    mark_untested,
)
from hailstone.models.staging import (
    MONEY_COLUMNS,
    WEATHER_MEASURES,
    normalize_schema,
    stage_trips,
)
from hailstone.models.validation import validate_trips, validated_trips
from hailstone.operators.frames import union_by_name
from hailstone.quality.checks import require_reconciled
from hailstone.runtime import run_concurrently, materialize
from hailstone.sources.store import (
    Table,
    TableStore,
    day_partitions,
    month_partition_expr,
    prune_partitions,
)
from hailstone.sources.trip_files import with_load_time
from hailstone.sources.weather import UNUSABLE_RESPONSES

log = logging.getLogger(__name__)

RAW_FILES = Table(
    RAW_TRIPS.name,
    {"file": "md5(filename)", "month": month_partition_expr("tpep_pickup_datetime")},
)
FACT = MODELS["fct_trips"].table
ZONE_MART = MODELS["daily_zone_performance"].table
WEATHER_MART = MODELS["daily_weather_trip_summary"].table
HOURLY_MART = MODELS["hourly_demand_patterns"].table

# Some source schemas allow fractional values in these columns, which must be preserved for staging.
_CODE_COLUMNS = ("vendorid", "passenger_count", "ratecodeid", "payment_type")

_CHANGE_LOG_COLUMNS = ("pickup_date", "pickup_location_id", "total_amount")


class DeliveryResult(NamedTuple):
    """The pickup ``dates`` affected by a delivery, and their fact rows before and after this call."""

    dates: list[date]
    before: DataFrame
    after: DataFrame


def apply_delivery(store: TableStore, delivery: DataFrame) -> DeliveryResult:
    """Add each delivered file to the raw trips, overwriting any stored file with the same name.

    The affected dates are those of the valid records added or removed, regardless of the month in
    the filename. They are committed with a checksum of the delivery, so reapplying it is a no-op
    that returns the same dates. Columns missing from the stored schema are ignored.
    """
    incoming_df = _conform_to_stored_schema(store, delivery)
    row_hash = fingerprint(
        *(name for name in incoming_df.columns if name != "_loaded_at")
    )
    by_file = incoming_df.groupBy(F.expr(RAW_FILES.partitions["file"]))
    checksums = dict(
        by_file.agg(F.sum(row_hash.cast("decimal(38,0)")).cast("string")).collect()
    )
    last_delivery = store.notes[RAW_CHANGES].get("delivery")
    if last_delivery and last_delivery["checksums"] == checksums:
        empty_df = store.read(FACT, day=[])
        return DeliveryResult(
            [date.fromisoformat(day) for day in last_delivery["dates"]],
            empty_df,
            empty_df,
        )

    with store.transaction():
        existing_df = store.read(RAW_FILES, file=checksums)
        dates = _collect_valid_pickup_dates(
            store,
            existing_df.unionByName(
                store.replace(RAW_FILES, incoming_df, file=checksums)
            ),
        )
        store.notes[RAW_CHANGES]["delivery"] = {
            "checksums": checksums,
            "dates": [str(day) for day in dates],
        }
        return DeliveryResult(
            dates,
            store.read(FACT, day=day_partitions(dates)),
            restate_dates(store, dates),
        )


def backfill(
    store: TableStore, archive: DataFrame, max_files: int | None = None
) -> int:
    """Load the files in ``archive``, of any source schema, one at a time; return how many remain.

    The archive is read once and partitioned by file on write. Each file is marked complete in the
    same commit that adds its trips, so a later call skips completed files and reprocesses an
    interrupted file from the start.
    """
    records = _conform_to_stored_schema(store, archive)
    file_partitions = dict(
        records.select("filename", F.expr(RAW_FILES.partitions["file"]))
        .distinct()
        .collect()
    )
    pending_files = sorted(
        file_partitions.keys() - store.notes[RAW_CHANGES]["backfilled"]
    )
    if batch_files := pending_files[:max_files]:
        staged_write = store.write(
            RAW_FILES, records.filter(F.col("filename").isin(batch_files))
        )
    for filename in batch_files:
        with store.transaction():
            folders = prune_partitions(
                staged_write.folders, {"file": [file_partitions[filename]]}
            )
            store.attach(staged_write._replace(folders=folders))
            restate_dates(
                store,
                _collect_valid_pickup_dates(
                    store, store.read_folders(RAW_FILES, folders)
                ),
            )
            store.notes[RAW_CHANGES]["backfilled"].append(filename)
            if file_partitions[filename] in store.notes[RAW_CHANGES].get(
                "delivery", {}
            ).get("checksums", ()):
                del store.notes[RAW_CHANGES]["delivery"]
        log.info("%s is backfilled", filename)
    return len(pending_files) - len(batch_files)


def revise_weather(store: TableStore, responses: DataFrame) -> list[date]:
    """Upsert the latest daily weather for the warehouse's site and return the dates that changed."""
    relations = Relations.as_stored(store)
    observation_columns = ["observation_date", *WEATHER_MEASURES]
    with store.transaction():
        upsert_responses(store, responses)
        for table in (WEATHER_DAYS, UNUSABLE_RESPONSES):
            compact(store, table)
        site_weather = store.read(WEATHER_DAYS).filter(
            F.col("site") == relations.settings.weather_site
        )
        updates = site_weather.select(*observation_columns).subtract(
            relations["stage_weather"].select(*observation_columns)
        )
        if dates := collect_distinct_dates(updates, "observation_date"):
            unchanged_df = relations["stage_weather"].filter(
                ~is_in_dates("observation_date", dates)
            )
            weather = store.replace(
                RAW_WEATHER, unchanged_df.unionByName(with_load_time(updates))
            )
            store.notes["loaded"] = sorted({*store.notes["loaded"], "weather_daily"})
            mark_untested(store)
            if WEATHER_MART in store:
                mart_df = read_dates(store, WEATHER_MART, "date_day", dates)
                totals = mart_df.select(
                    F.col("date_day").alias("pickup_date"), *marts.DAILY_METRICS
                )
                enriched_df = marts.enrich_daily_totals(
                    totals, weather, relations["dim_dates"]
                )
                replace_dates(store, WEATHER_MART, "date_day", dates, enriched_df)
        reconcile_trip_counts(store)
    return dates


def move_run_date(store: TableStore, run_date: date) -> None:
    """Update the run date, adding trips up to a later date or removing trips after an earlier one."""
    settings = Relations.as_stored(store).settings
    start_date, end_date = sorted([settings.run_date, run_date])
    with store.transaction():
        store.notes["settings"] = replace(settings, run_date=run_date).to_json()
        restate_dates(
            store,
            [
                end_date - timedelta(offset)
                for offset in range((end_date - start_date).days)
            ],
        )


def restate_dates(store: TableStore, dates: Collection[date]) -> DataFrame:
    """Recompute ``dates`` in the fact table and every stored mart, and return the new fact rows."""
    if not dates:
        return store.read(FACT, day=[])
    _partition_raw_trips(store)
    relations = Relations.as_stored(store)
    staged_df = stage_trips(read_dates(store, RAW_FILES, "tpep_pickup_datetime", dates))
    restated_df = star.build_fact_by_day(
        staged_df, relations["stage_zones"], relations.settings
    )

    def refresh_zone_mart(trips: DataFrame) -> None:
        mart_df = marts.daily_zone_performance(trips, relations["dim_zones"])
        replace_dates(store, ZONE_MART, "pickup_date", dates, mart_df)

    def refresh_weather_mart(trips: DataFrame) -> None:
        mart_df = marts.daily_weather_trip_summary(
            trips, relations["stage_weather"], relations["dim_dates"]
        )
        replace_dates(store, WEATHER_MART, "date_day", dates, mart_df)

    def refresh_hourly_mart(trips: DataFrame) -> None:
        # This mart spans all dates, so roll it up from per-date totals, which the first update creates.
        totals = marts.hourly_trip_totals(
            trips if HOURLY_TOTALS in store else store.read(FACT)
        )
        replace_dates(store, HOURLY_TOTALS, "pickup_date", dates, totals)
        store.replace(
            HOURLY_MART,
            marts.aggregate_by_weekday_hour(
                store.read(HOURLY_TOTALS), relations["dim_dates"]
            ),
        )

    refresh_funcs = {
        ZONE_MART: refresh_zone_mart,
        WEATHER_MART: refresh_weather_mart,
        HOURLY_MART: refresh_hourly_mart,
    }
    with store.transaction():
        trips = store.replace(FACT.as_grouped, restated_df, day=day_partitions(dates))
        run_concurrently(
            store.spark,
            [
                partial(refresh_funcs[mart], trips)
                for mart in refresh_funcs
                if mart in store
            ],
        )
        mark_untested(store)
        reconcile_trip_counts(store)
    return trips


def reconcile_trip_counts(store: TableStore) -> None:
    """Raise if any stored mart's trip count differs from the fact table's.

    The weather and hourly marts are compared only with trips in the calendar range.
    """
    settings = Relations.as_stored(store).settings
    pickup_date = F.col("pickup_date")
    in_calendar = (pickup_date >= settings.calendar_start) & (
        pickup_date < settings.calendar_end
    )
    total_count, in_calendar_count = (
        store.read(FACT).agg(F.count("*"), F.count_if(in_calendar)).first()
    )
    expected_counts = {
        ZONE_MART: total_count,
        WEATHER_MART: in_calendar_count,
        HOURLY_MART: in_calendar_count,
    }
    checks = [
        (store.read(mart), count)
        for mart, count in expected_counts.items()
        if mart in store
    ]
    run_concurrently(
        store.spark, [partial(require_reconciled, *args) for args in checks]
    )


def read_fact_with_source_file(store: TableStore) -> DataFrame:
    """Read the fact table with ``source_file``, filling missing values from the raw trips."""
    fact = store.read_with_unlisted(FACT)
    missing_source_df = fact.filter(F.isnull(star.SOURCE_FILE_COLUMN)).drop(
        star.SOURCE_FILE_COLUMN
    )
    if not missing_source_df.count():
        return fact
    relations = Relations.as_stored(store)
    lineage_df = validated_trips(
        relations["stage_trips"], relations.settings, [star.SOURCE_FILE_COLUMN]
    ).select("trip_id", star.SOURCE_FILE_COLUMN)
    return fact.filter(F.isnotnull(star.SOURCE_FILE_COLUMN)).unionByName(
        missing_source_df.join(lineage_df, "trip_id", "left")
    )


def fact_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row per added, removed or changed trip, listing the columns that changed.

    Trips are first matched by ID and compared by row checksum. Full rows are read and compared
    only for trips present on both sides whose checksums differ.
    """
    columns = sorted(before.columns)
    checksum_dfs = (
        fact.select(
            "trip_id", *_CHANGE_LOG_COLUMNS, fingerprint(*columns).alias("checksum")
        )
        for fact in (before, after)
    )
    diff_df = materialize(_diff_trips(*checksum_dfs))
    is_changed = F.col("change_type") == "changed"
    changes = [diff_df.filter(~is_changed)]
    for batch in split_into_broadcast_batches(
        sorted(diff_df.filter(is_changed).groupBy("pickup_date").count().collect())
    ):
        date_filter = is_in_dates("pickup_date", [row.pickup_date for row in batch])
        changed_ids = diff_df.filter(is_changed & date_filter).select("trip_id")
        changed_ids = F.broadcast(changed_ids) if can_broadcast(batch) else changed_ids
        full_row_dfs = (
            fact.filter(date_filter).join(changed_ids, "trip_id", "left_semi")
            for fact in (before, after)
        )
        changes.append(materialize(_diff_trips(*full_row_dfs)))
    return union_by_name(changes)


def _diff_trips(before: DataFrame, after: DataFrame) -> DataFrame:
    columns = sorted(name for name in before.columns if name != "trip_id")
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed_columns = [
        F.when(~old[name].eqNullSafe(new[name]), name) for name in columns
    ]
    latest = F.coalesce(new, old)
    return (
        before.select("trip_id", F.struct(*columns).alias("old"))
        .join(
            after.select("trip_id", F.struct(*columns).alias("new")), "trip_id", "full"
        )
        .filter(~old.eqNullSafe(new))
        .select(
            "trip_id",
            change_type.alias("change_type"),
            F.when(change_type == "changed", F.concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
            *(latest[name].alias(name) for name in _CHANGE_LOG_COLUMNS),
        )
    )


def _partition_raw_trips(store: TableStore) -> None:
    """Partition the raw trips by file and month on the warehouse's first incremental update."""
    if RAW_CHANGES not in store.notes:
        raw_df = normalize_schema(Relations.as_stored(store).source("yellow_trips"))
        with store.transaction():
            store.replace(
                RAW_FILES,
                raw_df.withColumns(
                    {name: F.col(name).cast("double") for name in _CODE_COLUMNS}
                ),
            )
            store.notes["loaded"] = sorted({*store.notes["loaded"], "yellow_trips"})
            store.notes[RAW_CHANGES] = {"backfilled": []}


def _conform_to_stored_schema(store: TableStore, incoming_df: DataFrame) -> DataFrame:
    _partition_raw_trips(store)
    stored_df = store.read(RAW_FILES, file=[])
    incoming_df = with_load_time(normalize_schema(incoming_df))
    for name in MONEY_COLUMNS.values():
        if get_currency(incoming_df, name) not in (
            None,
            get_currency(stored_df, name) or USD,
        ):
            raise ValueError(
                f"{name} arrives in {get_currency(incoming_df, name)}, unlike the stored trips"
            )
    return incoming_df.to(stored_df.schema)


def _collect_valid_pickup_dates(store: TableStore, raw_df: DataFrame) -> list[date]:
    return collect_distinct_dates(
        validate_trips(stage_trips(raw_df), Relations.as_stored(store).settings),
        "pickup_at",
    )
