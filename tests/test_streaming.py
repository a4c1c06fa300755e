"""Test that streaming jobs produce the same tables as a batch build, even with late-arriving trips."""

from datetime import datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from hailstone.incremental import merging
from hailstone.incremental.trips import MERGED_FACT
from hailstone.models.catalog import Relations
from hailstone.models.star import fct_trips
from hailstone.runtime import materialize, get_shared_folder
from hailstone.sources.filesystem import FileSystem
from hailstone.sources.store import Table, TableStore
from hailstone.streaming import demand, intake, marts
from hailstone.streaming.feeds import Feed, start_job
from tests.builders import (
    RUN_SETTINGS,
    make_payload,
    make_response,
    make_response_table,
    rows,
    trip,
    make_trip_table,
    write_parquet,
    write_source,
    make_zones_df,
)
from tests.comparing import assert_same_rows

BATCHES = [
    [
        trip("2070-01-01"),
        trip("2025-04-30 12:00", pulocationid=None),
        trip("2025-01-31 23:50", vendorid=None),
        trip("2025-02-01 00:20"),
        trip("2025-02-01 00:35:00.000001"),
    ],
    [
        trip(
            "2025-01-31 23:50",
            vendorid=None,
            filename="trips_2025-01.parquet",
            fare_amount=6.0,
        ),
        trip("2025-02-01 00:20", filename="trips_2025-01.parquet", trip_distance=0.0),
        *[trip("2025-02-01 00:05")] * 2,
        trip("2020-03-08 02:30"),
    ],
    [trip(tpep_pickup_datetime=None)],
]


@pytest.fixture
def rebuilt(spark, tmp_path) -> Relations:
    return Relations.over(spark, write_source(tmp_path / "whole", sum(BATCHES, [])))


@pytest.fixture
def stream(spark, store, tmp_path):
    """Provide a runner that restarts a job after each batch is written and returns the final store."""

    def run(start) -> TableStore:
        feed = Feed(f"{tmp_path}/inbox")
        for index, batch in enumerate(BATCHES):
            write_parquet(
                make_trip_table(batch), tmp_path / "inbox" / f"{index}.parquet"
            )
            start(
                TableStore(spark, store.root), feed, settings=RUN_SETTINGS
            ).awaitTermination()
        return TableStore(spark, store.root)

    return run


def test_each_record_is_staged_exactly_once_as_valid_or_invalid(stream, rebuilt):
    staged_df = intake.read_staged_records(stream(intake.start_staging))
    assert_same_rows(
        staged_df.drop("is_valid"), rebuilt["stage_trips"].drop("_loaded_at")
    )
    assert rows(staged_df, "is_valid") == [False] * 3 + [True] * 8


@pytest.mark.parametrize(
    ("start", "table", "column", "expected"),
    [
        (intake.start_staging, intake.VALID_RECORDS, "vendor_id", [1]),
        (intake.start_quality_monitor, intake.QUALITY_COUNTS, "rows_seen", [1] * 7),
    ],
)
def test_replaying_committed_batch_is_idempotent(
    spark, store, tmp_path, monkeypatch, start, table, column, expected
):
    write_parquet(make_trip_table([trip()]), tmp_path / "inbox" / "0.parquet")
    feed = Feed(f"{tmp_path}/inbox")
    create_text = FileSystem.create_text

    def commit_and_fail(*args):
        create_text(*args)
        raise OSError("stopped before Spark saved its progress")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(FileSystem, "create_text", commit_and_fail)
        start(store, feed, RUN_SETTINGS).awaitTermination()
    reopened_store = TableStore(spark, store.root)
    start(reopened_store, feed, RUN_SETTINGS).awaitTermination()
    assert rows(reopened_store.read(table), column) == expected


def test_failure_rates_are_cumulative_across_restarts(stream, rebuilt):
    counts_df = stream(intake.start_quality_monitor).read(intake.QUALITY_COUNTS)
    assert_same_rows(
        counts_df, intake.failure_rates(rebuilt["stage_trips"], RUN_SETTINGS)
    )
    assert ("cutoff", 8, 2, True) in rows(
        counts_df, "rule_name", "rows_seen", "rows_failed", "is_alert"
    )


def test_higher_priority_duplicate_replaces_stored_trip(spark, stream, rebuilt):
    final_store = stream(partial(marts.start_fact, zones=make_zones_df(spark)))
    assert_same_rows(fct_trips(final_store.read(MERGED_FACT)), rebuilt["fct_trips"])


def test_zone_mart_is_corrected_for_late_and_duplicate_records(spark, stream, rebuilt):
    final_store = stream(partial(marts.start_zone_mart, zones=make_zones_df(spark)))
    assert_same_rows(
        final_store.read(marts.ZONE_MART), rebuilt["daily_zone_performance"]
    )


def test_each_trip_counts_in_four_local_time_sliding_windows(stream, rebuilt):
    windows_df = stream(demand.start_sliding_demand).read(demand.DEMAND_WINDOWS)
    assert_same_rows(windows_df, demand.sliding_demand(rebuilt["validated_trips"]))
    assert sum(rows(windows_df, "trip_count")) == 4 * 6
    earliest_starts = [
        f"{start:%H:%M}" for start in rows(windows_df, "window_start")[:4]
    ]
    assert earliest_starts == ["01:45", "02:00", "02:15", "02:30"]


def test_late_trip_merges_sessions_across_month_boundary(stream):
    sessions_df = stream(demand.start_busy_spells).read(demand.BUSY_SESSIONS)
    assert rows(sessions_df, "spell_start", "spell_end", "trip_count") == [
        (datetime(2020, 3, 8, 2, 30), datetime(2020, 3, 8, 2, 30), 1),
        (datetime(2025, 1, 31, 23, 50), datetime(2025, 2, 1, 0, 20), 3),
        (datetime(2025, 2, 1, 0, 35, 0, 1), datetime(2025, 2, 1, 0, 35, 0, 1), 1),
    ]


def test_weather_can_arrive_before_or_after_trips(spark, store, tmp_path):
    initial_response = make_response(
        1, make_payload(["2025-02-01", "2025-02-03"]), hour=1
    )
    revised_response = make_response(
        2, make_payload(["2025-02-01", "2025-02-02"], [9, 1]), hour=2
    )
    arrivals = [
        ("weather", make_response_table([initial_response]), []),
        (
            "trips",
            make_trip_table([trip(), trip(), trip("2025-02-02")]),
            [("Dry", 1), ("Unknown", 1)],
        ),
        (
            "weather",
            make_response_table([revised_response]),
            [("Heavy rain", 1), ("Light rain", 1)],
        ),
    ]
    for feed_name in ("trips", "weather"):
        (tmp_path / feed_name).mkdir()
    feeds = Feed(f"{tmp_path}/trips"), Feed(f"{tmp_path}/weather")
    for index, (feed_name, table, expected) in enumerate(arrivals):
        write_parquet(table, tmp_path / feed_name / f"{index}.parquet")
        marts.start_weather_mart(
            store, *feeds, make_zones_df(spark), RUN_SETTINGS
        ).awaitTermination()
        assert (
            rows(store.read(marts.WEATHER_MART), "weather_condition", "trip_count")
            == expected
        )


@pytest.mark.parametrize(
    ("start", "table"),
    [
        (demand.start_busy_spells, demand.BUSY_SESSIONS),
        (demand.start_sliding_demand, demand.DEMAND_WINDOWS),
    ],
)
def test_late_trips_do_not_rewrite_other_day_partitions(store, tmp_path, start, table):
    files = []
    for index, batch in enumerate(
        [[trip("2025-02-02 10:00")], [trip("2020-03-08 10:00"), trip()]]
    ):
        write_parquet(make_trip_table(batch), tmp_path / "inbox" / f"{index}.parquet")
        start(store, Feed(f"{tmp_path}/inbox"), RUN_SETTINGS).awaitTermination()
        files.append(set(store.read(table).inputFiles()))
    assert files[0] and files[0] < files[1]


def test_late_trip_merges_into_session_spanning_entire_day(store, tmp_path):
    session_trips = [
        trip(f"2025-02-0{1 + n // 96} {n // 4 % 24:02d}:{n % 4 * 15:02d}")
        for n in range(90, 200)
    ]
    for index, batch in enumerate([session_trips, [trip("2025-02-02 12:01")]]):
        write_parquet(make_trip_table(batch), tmp_path / "inbox" / f"{index}.parquet")
        demand.start_busy_spells(
            store, Feed(f"{tmp_path}/inbox"), RUN_SETTINGS
        ).awaitTermination()
    assert rows(store.read(demand.BUSY_SESSIONS), "trip_count") == [111]


def test_job_with_missing_checkpoint_fails_instead_of_skipping_files(store, tmp_path):
    feed = Feed(f"{tmp_path}/inbox")
    checkpoint = Path(store.root, "_streams", "staging")
    write_parquet(make_trip_table([trip()]), tmp_path / "inbox" / "0.parquet")
    intake.start_staging(store, feed, RUN_SETTINGS).awaitTermination()
    checkpoint.rename(checkpoint.with_name("mislaid"))
    write_parquet(
        make_trip_table([trip("2025-02-02")]), tmp_path / "inbox" / "1.parquet"
    )
    with pytest.raises(StreamingQueryException, match="lost or reset"):
        intake.start_staging(store, feed, RUN_SETTINGS).awaitTermination()


def test_stream_compacts_folders_and_deletes_scratch_tables(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(merging, "MOST_FOLDERS_PER_PERIOD", 3)
    for index in range(9):
        write_parquet(
            make_trip_table([trip(pulocationid=index)]),
            tmp_path / "inbox" / f"{index}.parquet",
        )
    feed = Feed(f"{tmp_path}/inbox", files_per_batch=1)
    table = Table("layer/records")
    shared_folder = Path(get_shared_folder(spark).removeprefix("file:"))
    scratch_before = set(shared_folder.glob("scratch-*"))

    def append_batch(batch_df):
        store.append(table, materialize(batch_df))

    start_job(
        store, "appends", feed, feed.read(spark), append_batch, [table]
    ).awaitTermination()
    assert (
        rows(store.read(table), "pulocationid") == list(range(9))
        and len(store.folders(table)) <= 3
    )
    assert set(shared_folder.glob("scratch-*")) == scratch_before
