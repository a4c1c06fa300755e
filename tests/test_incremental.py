"""Tests that incremental loads match a full rebuild, limit rewrites to affected data, and are idempotent."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hailstone.incremental import jobs, merging, trips, warehouse, weather
from hailstone.models import jobs as models
from hailstone.models.catalog import Relations
from hailstone.models.staging import stage_trips
from hailstone.models.validation import TIME_FIRST_KEY
from hailstone.plans.build import publish_layers
from hailstone.sources.store import TableStore
from hailstone.sources.weather import UNUSABLE_RESPONSES
from tests.builders import (
    RUN_SETTINGS,
    make_payload,
    make_raw_trips_df,
    make_response,
    make_response_table,
    rows,
    trip,
    make_trip_table,
    write_source,
)


@pytest.mark.parametrize("small_delivery", [0, merging.SMALL_DELIVERY_ROWS])
def test_merge_rewrites_only_files_with_updated_rows(
    spark, store, monkeypatch, small_delivery
):
    def merge(*records: dict) -> tuple[int, int]:
        return trips.merge_trips(
            store, make_raw_trips_df(spark, records), RUN_SETTINGS
        )[1:]

    monkeypatch.setattr(merging, "SMALL_DELIVERY_ROWS", small_delivery)
    merge(trip("2025-01-05"), trip("2025-02-06"))
    initial_files = set(store.read(trips.MERGED_TRIPS).inputFiles())
    merge(trip("2025-02-05", vendorid=None, passenger_count=None), trip("2025-02-07"))

    exact_duplicate = trip("2025-01-05")
    new_trip = trip("2025-01-06")
    higher_priority = trip("2025-02-05", vendorid=None, passenger_count=4)
    lower_priority = trip("2025-02-06", passenger_count=2)
    assert [
        merge(exact_duplicate, new_trip, higher_priority, lower_priority)
        for _ in range(2)
    ] == [(1, 1), (0, 0)]
    assert rows(store.read(trips.MERGED_TRIPS), "passenger_count") == [1, 1, 1, 1, 4]
    assert initial_files < set(store.read(trips.MERGED_TRIPS).inputFiles())


def test_merge_prunes_partitions_and_rewrites_only_folders_with_updated_rows(
    spark, store
):
    for hour in (8, 9):
        batch = [
            trip(f"2025-02-0{day} 0{hour}:00", passenger_count=2) for day in (1, 2, 3)
        ]
        trips.merge_trips(store, make_raw_trips_df(spark, batch), RUN_SETTINGS)
    updates_df = make_raw_trips_df(
        spark, [trip("2025-02-01 08:00"), trip("2025-02-02 09:00")]
    )
    candidates_df = merging.possible_matches(
        store, trips.MERGED_TRIPS, stage_trips(updates_df), TIME_FIRST_KEY
    )
    assert len(candidates_df.inputFiles()) == 4 and "day=20250203" not in "".join(
        candidates_df.inputFiles()
    )

    initial_folders = set(store.folders(trips.MERGED_TRIPS))
    assert trips.merge_trips(store, updates_df, RUN_SETTINGS).updated == 2
    rewritten = sorted(
        folder.split("/", 3)[3]
        for folder in initial_folders - set(store.folders(trips.MERGED_TRIPS))
    )
    assert rewritten == ["day=20250201/version=1", "day=20250202/version=2"]


def test_compaction_preserves_rows_and_allows_later_merges(spark, store, monkeypatch):
    for hour in (1, 2, 3):
        batch_df = make_raw_trips_df(
            spark, [trip(f"2025-02-01 0{hour}:00", passenger_count=hour)]
        )
        trips.merge_trips(store, batch_df, RUN_SETTINGS)
    monkeypatch.setattr(merging, "MOST_FOLDERS_PER_PERIOD", 2)
    merging.compact(store, trips.MERGED_TRIPS)
    assert len(store.folders(trips.MERGED_TRIPS)) == 1
    assert (
        trips.merge_trips(
            store, make_raw_trips_df(spark, [trip("2025-02-01 03:00")]), RUN_SETTINGS
        ).updated
        == 1
    )
    assert rows(store.read(trips.MERGED_TRIPS), "passenger_count") == [1, 1, 2]


def test_backfill_skips_completed_files_and_retries_failed_file(spark, store, tmp_path):
    publish_layers(
        Relations.over(spark, write_source(tmp_path, [])), store, ["fct_trips"]
    )
    trip_a = trip(filename="a")
    trip_b = trip("2025-02-02", filename="b")
    with pytest.raises(PySparkException):
        warehouse.backfill(
            store, make_raw_trips_df(spark, [trip_a, trip_b | {"extra": 1e12}])
        )

    reopened_store = TableStore(spark, store.root)
    assert rows(reopened_store.read(warehouse.FACT), "pickup_date") == [
        date(2025, 2, 1)
    ]
    corrected_df = make_raw_trips_df(
        spark, [trip_a, trip("2025-02-03", filename="a"), trip_b]
    )
    assert warehouse.backfill(reopened_store, corrected_df) == 0
    assert rows(reopened_store.read(warehouse.FACT), "pickup_date") == [
        date(2025, 2, 1),
        date(2025, 2, 2),
    ]


@pytest.fixture
def republished(tmp_path) -> str:
    existing_trips = [
        trip("2025-01-10", filename="a"),
        trip("2025-02-10", filename="a"),
        trip("2025-02-10", filename="b", passenger_count=3),
        trip("2025-02-11", filename="a"),
        trip("2025-02-12", filename="b"),
    ]
    incoming_trips = [
        trip("2025-02-11", filename="a", total_amount=21.0),
        trip("2024-12-24", filename="c"),
    ]
    return write_source(
        tmp_path,
        existing_trips,
        trips_incoming=make_trip_table(incoming_trips).drop_columns("_loaded_at"),
    )


def test_retracted_record_is_replaced_by_duplicate_from_another_file(
    spark, store, republished
):
    for _ in range(2):
        change_log_df = jobs.replace_republished_files(spark, republished, store.root)
        assert rows(change_log_df, "pickup_date", "change_type", "changed_columns") == [
            (date(2024, 12, 24), "added", None),
            (date(2025, 1, 10), "removed", None),
            (date(2025, 2, 10), "changed", "passenger_count"),
            (date(2025, 2, 11), "added", None),
            (date(2025, 2, 11), "removed", None),
        ]
        assert rows(
            TableStore(spark, store.root).read(warehouse.FACT), "passenger_count"
        ) == [1, 1, 1, 3]


def test_stored_zone_mart_stays_in_sync_with_fact_table(spark, store, republished):
    models.daily_zone_performance(spark, republished, store.root)
    jobs.replace_republished_files(spark, republished, store.root)
    reopened_store = TableStore(spark, store.root)
    mart_df = reopened_store.read(warehouse.ZONE_MART)
    fact_df = reopened_store.read(warehouse.FACT)
    assert rows(mart_df, "pickup_date", "total_revenue") == rows(
        fact_df, "pickup_date", "total_amount"
    )


def test_refresh_drops_empty_dates_and_recovers_from_interruption(
    spark, store, republished, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse, "require_reconciled", interrupt)
        jobs.refresh_zone_mart(spark, republished, store.root)
    mart_df = jobs.refresh_zone_mart(spark, republished, store.root)
    assert rows(mart_df, "pickup_date", "total_revenue", "is_refreshed") == [
        (date(2024, 12, 24), 20, True),
        (date(2025, 2, 10), 20, True),
        (date(2025, 2, 11), 21, True),
        (date(2025, 2, 12), 20, False),
    ]


def test_date_with_only_deletes_is_marked_refreshed_on_first_run_and_rerun(
    spark, store, tmp_path
):
    existing_trips = [trip(filename="a"), trip("2025-02-01 11:00", filename="b")]
    source = write_source(
        tmp_path,
        existing_trips,
        trips_incoming=make_trip_table([trip("2025-02-02", filename="a")]),
    )
    for _ in range(2):
        mart_df = jobs.refresh_zone_mart(spark, source, store.root)
        assert rows(mart_df, "trip_count", "is_refreshed") == [(1, True), (1, True)]


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1)])
def test_weather_upsert_keeps_latest_fetch_regardless_of_arrival_order(
    spark, store, order
):
    batches = [
        [
            make_response(
                9,
                make_payload(["2024-12-31", "2025-01-01", "2025-01-02"], [1, 1, 1]),
                hour=1,
            )
        ],
        [
            make_response(
                1, make_payload(["2025-01-01", "2025-01-02"], [None, 2]), hour=2
            ),
            make_response(
                2, make_payload(["2025-01-02", "2025-01-02"], [3, 4]), hour=2
            ),
            make_response(3, make_payload(["2024-12-31"], [5]), hour=3, status=500),
        ],
    ]
    for batch_index in order:
        weather.upsert_responses(
            store, spark.createDataFrame(make_response_table(batches[batch_index]))
        )
    weather_df = weather.read_verified_weather_days(store).withColumn(
        "day", F.dayofmonth("observation_date")
    )
    assert rows(weather_df, "day", "precipitation_mm", "response_id") == [
        (1, None, 1),
        (2, 4.0, 2),
        (31, 1.0, 9),
    ]
    assert rows(store.read(UNUSABLE_RESPONSES), "response_id") == [3]
