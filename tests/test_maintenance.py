"""Tests that the fact table and marts match a full rebuild after incremental warehouse updates."""

from dataclasses import replace
from datetime import date

import pytest

from hailstone.incremental import jobs, warehouse, zones
from hailstone.models.catalog import MODELS, Relations
from hailstone.plans.build import publish_layers
from hailstone.quality.currency import money_columns, tag_currency
from hailstone.sources.store import TableStore
from tests.builders import (
    RUN_SETTINGS,
    ZONES,
    make_payload,
    make_raw_trips_df,
    make_response,
    make_response_table,
    rows,
    trip,
    make_trip_table,
    make_weather_table,
    write_source,
    make_zone_table,
)
from tests.comparing import assert_same_rows

UNCHANGED_TRIPS = [
    trip("2025-02-05 07:00", filename="a", pulocationid=3, dolocationid=3)
]
TOO_NEW_TRIPS = [trip("2025-05-31 23:00", filename="a")]
RETRACTED_TRIPS = [trip(filename="b"), trip("2025-02-02 11:00", filename="b")]
ARCHIVE_TRIPS = [
    trip(filename="0", trip_distance=9.0),
    trip("2023-06-01", filename="1", pulocationid=None),
]
INCOMING_TRIPS = [
    trip("2025-02-03 12:00", filename="b"),
    trip("2025-05-01 08:00", filename="c"),
]
WEATHER_RESPONSES = [
    make_response(1, make_payload(["2025-02-01", "2025-02-03"], [9, 1])),
    make_response(2, "<html>", status=500),
]


@pytest.fixture
def source(tmp_path) -> str:
    return write_source(
        tmp_path / "source",
        UNCHANGED_TRIPS + TOO_NEW_TRIPS + RETRACTED_TRIPS,
        trips_archive=make_trip_table(ARCHIVE_TRIPS).drop_columns("_loaded_at"),
        trips_incoming=make_trip_table(INCOMING_TRIPS).drop_columns("_loaded_at"),
        weather_responses=make_response_table(WEATHER_RESPONSES),
    )


def assert_equals_rebuild(store: TableStore, rebuilt: Relations) -> None:
    stored = Relations.as_stored(TableStore(store.spark, store.root))
    for name in (
        "dim_zones",
        "fct_trips",
        *(name for name in MODELS if "fct_trips" in MODELS[name].inputs),
    ):
        assert_same_rows(stored[name], rebuilt[name])
        assert money_columns(stored[name]) == money_columns(rebuilt[name])
    assert stored["stage_trips"].count() == rebuilt["stage_trips"].count()


def test_updates_propagate_to_all_marts_and_are_idempotent(
    spark, store, source, tmp_path
):
    relations = Relations.over(spark, source)
    new_settings = replace(RUN_SETTINGS, run_date=date(2025, 5, 31))
    publish_layers(relations, store)
    unaffected_folders = store.folders(warehouse.FACT, day=["20250205"])
    for apply_update, argument in (
        (warehouse.backfill, relations.source("trips_archive")),
        (warehouse.apply_delivery, relations.source("trips_incoming")),
        (warehouse.revise_weather, relations.source("weather_responses")),
        (warehouse.move_run_date, new_settings.run_date),
    ):
        store.notes["verdict"] = "pass"
        apply_update(store, argument)
        folders = [store.folders(model.table) for model in MODELS.values()]
        apply_update(store, argument)
        assert [store.folders(model.table) for model in MODELS.values()] == folders
        assert store.notes["verdict"] == "untested"

    weather = make_weather_table({"2025-02-01": (9, 0), "2025-02-03": (1, 0)})
    full_source = write_source(
        tmp_path / "whole",
        UNCHANGED_TRIPS + TOO_NEW_TRIPS + ARCHIVE_TRIPS + INCOMING_TRIPS,
        weather_daily=weather,
    )
    assert_equals_rebuild(store, Relations.over(spark, full_source, new_settings))
    assert (
        unaffected_folders
        and store.folders(warehouse.FACT, day=["20250205"]) == unaffected_folders
    )
    with pytest.raises(ValueError, match="EUR"):
        warehouse.apply_delivery(
            store,
            tag_currency(make_raw_trips_df(spark, INCOMING_TRIPS), ["extra"], "EUR"),
        )


def test_maintenance_job_returns_mart_snapshot_after_each_step(spark, source):
    snapshots_df = jobs.maintain_warehouse(spark, source).filter(
        "mart_name = 'daily_weather_trip_summary'"
    )
    by_step = {}
    columns = ["avg_trip_distance_miles", "weather_condition"]
    for step, day, *values in rows(snapshots_df, "step_name", "pickup_date", *columns):
        by_step.setdefault(step, {})[f"{day:%m-%d}"] = tuple(values)
    defaults = (2.5, "Unknown")
    revised = {
        "02-01": (9, "Heavy rain"),
        "02-03": (2.5, "Light rain"),
        "02-05": defaults,
    }
    assert by_step == {
        "build": {"02-01": (2.5, "Dry"), "02-02": defaults, "02-05": defaults},
        "backfill": {"02-01": (9, "Dry"), "02-02": defaults, "02-05": defaults},
        "delivery": {"02-01": (9, "Dry"), "02-03": defaults, "02-05": defaults},
        "weather": revised,
        "run_date": revised | {"05-01": defaults, "05-31": defaults},
    }


def test_zone_draft_rewrites_only_affected_partitions(spark, store, source, tmp_path):
    renamed_zone = (1, "North", None, "Core Zone")
    new_zone = (4, "East", "Dunes", None)
    draft = [
        renamed_zone,
        new_zone,
        (3, "West", "x", "y"),
        (3, "West", "x", "y"),
        (None, "a", "b", "c"),
        (5, None),
    ]
    publish_layers(Relations.over(spark, source), store)
    unaffected_folders = store.folders(warehouse.FACT, day=["20250205"])
    may = date(2025, 5, 1)
    june = date(2025, 6, 1)
    for _ in range(2):
        zones.apply_draft(store, spark.createDataFrame(make_zone_table(draft)), may)
        assert rows(
            zones.read_history_with_usage(store).drop(
                "borough", "service_zone", "is_airport"
            )
        ) == [
            (1, 1, "Harbour", None, may, 0, 0, 0),
            (1, 2, None, may, None, 2, 0, 2),
            (2, 1, "Market", None, may, 0, 0, 0),
            (3, 1, "South Airport", None, None, 1, 1, 1),
            (4, 1, "Dunes", may, None, 0, 0, 0),
        ]
    expected_reasons = ["no borough", "no id", "repeated id", "repeated id"]
    assert rows(store.read(zones.REJECTED_DRAFT_ROWS), "reason") == expected_reasons
    current_zones = make_zone_table([renamed_zone, new_zone, tuple(ZONES[2].values())])
    full_source = write_source(
        tmp_path / "whole",
        UNCHANGED_TRIPS + TOO_NEW_TRIPS + RETRACTED_TRIPS,
        zone_lookup=current_zones,
    )
    assert_equals_rebuild(store, Relations.over(spark, full_source))
    assert store.folders(warehouse.FACT, day=["20250205"]) == unaffected_folders

    zones.apply_draft(store, spark.read.parquet(f"{source}/zone_lookup.parquet"), june)
    restored_zone_df = zones.read_history_with_usage(store).filter("location_id = 2")
    assert rows(
        restored_zone_df, "version", "valid_from", "valid_to", "dropoff_trips"
    ) == [
        (1, None, may, 2),
        (2, june, None, 2),
    ]
