"""End-to-end pipeline tests covering published tables, preservation of existing data, and failure recovery."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hailstone.__main__ import main
from hailstone.audits import jobs as audits
from hailstone.models.catalog import MODELS, Relations
from hailstone.plans import build, ingest
from hailstone.plans.dashboard import HEADLINES, publish_dashboard
from hailstone.quality import stored
from hailstone.quality.checks import DataError
from hailstone.sources.store import Table, TableStore
from tests.builders import (
    make_payload,
    make_response,
    rows,
    trip,
    make_trip_table,
    write_parquet,
    write_source,
)


def land_trips(landing: Path, month: str, trips: list[dict]) -> None:
    table = make_trip_table(trips).drop_columns(["filename", "_loaded_at"])
    write_parquet(table, landing / "trips" / f"trips_{month}.parquet")


def land_weather(landing: Path) -> None:
    days = ["2025-01-31", "2025-02-01"]
    responses = [
        make_response(1, make_payload(days, [0, 9])),
        make_response(2, make_payload(days), site="elsewhere"),
    ]
    (landing / "weather").mkdir()
    (landing / "weather/calls.json").write_text(
        "\n".join(json.dumps(response, default=str) for response in responses)
    )


@pytest.fixture
def landing(tmp_path) -> Path:
    landing_dir = tmp_path / "landing"
    land_trips(landing_dir, "2025-01", [trip("2025-01-31")])
    land_trips(landing_dir, "2025-02", [trip(), trip(), trip("2025-03-05")])
    (landing_dir / "zones.csv").write_text(
        "id,borough,name,service\n1,North,Harbour,Core\n2,North,Market,Core\n"
    )
    return landing_dir


def test_reload_with_narrower_date_range_overwrites_previous_load(store, landing):
    land_weather(landing)
    for start_month in ("2025-01", "2025-02"):
        ingest.load_raw_sources(store, str(landing), start_month, "2025-02")
    assert rows(ingest.raw_table_summary(store)) == [
        ("weather_daily", "city", 1, date(2025, 2, 1), date(2025, 2, 1)),
        (
            "yellow_trips",
            "trips_2025-02.parquet",
            3,
            date(2025, 2, 1),
            date(2025, 3, 5),
        ),
    ]


@pytest.mark.parametrize(
    ("lands_again", "trips", "copies"), [(False, 4, 1), (True, 2, 2)]
)
def test_failed_load_publishes_nothing_and_resumes_on_retry(
    spark, store, landing, lands_again, trips, copies
):
    with pytest.raises(FileNotFoundError, match="weather"):
        ingest.load_raw_sources(store, str(landing), "2025-01", "2025-02")
    reopened_store = TableStore(spark, store.root)
    assert ingest.RAW_TRIPS not in reopened_store

    land_weather(landing)
    if lands_again:
        land_trips(landing, "2025-02", [trip()])
    ingest.load_raw_sources(reopened_store, str(landing), "2025-01", "2025-02")
    assert reopened_store.read(ingest.RAW_TRIPS).count() == trips
    assert len(list(Path(store.root).glob("raw/yellow_trips/loads/*"))) == copies


def test_cli_runs_pipeline_from_landing_to_dashboard(spark, store, landing):
    land_weather(landing)
    refresh_args = [
        "--landing",
        str(landing),
        "--months",
        "2025-01",
        "2025-02",
        "--run-date",
        "2025-02-28",
    ]
    for command in (["refresh", *refresh_args], ["test"], ["dashboard"]):
        assert main([*command, "--target", store.root]) == 0

    reopened_store = TableStore(spark, store.root)
    assert rows(reopened_store.read(build.RUN_RESULTS), "status") == ["pass"] * 12
    assert (
        rows(
            reopened_store.read(build.TEST_RESULTS).filter("relation_rows > 0"),
            "status",
        )
        == ["pass"] * 34
    )
    assert reopened_store.read(stored.TEST_VIOLATIONS).isEmpty()
    assert rows(
        reopened_store.read(HEADLINES), "trip_count", "heavy_rain_ratio", "snow_ratio"
    ) == [(2, 1.0, None)]

    new_session = spark.newSession()
    new_session_store = TableStore(new_session, store.root)
    build.open_warehouse(new_session_store)
    assert new_session.sql("SELECT * FROM intermediate__validated_trips").count() == 2
    summary_df = new_session.table("marts__daily_weather_trip_summary")
    assert rows(summary_df, "weather_condition") == ["Dry", "Heavy rain"]


def test_cli_updates_existing_warehouse(spark, store, landing):
    land_weather(landing)
    land_trips(landing, "2025-03", [trip("2025-03-06")])
    (landing / "draft.csv").write_text(
        "id,borough,name,service\n1,North,Quay,Core\n2,North,Market,Core\n"
    )

    def make_month_args(month: str) -> list[str]:
        return ["--landing", str(landing), "--months", month, month]

    for command in (
        ["ingest", *make_month_args("2025-02")],
        ["build", "--untested", "--run-date", "2025-02-28"],
        ["deliver", *make_month_args("2025-03"), "--run-date", "2025-03-31"],
        ["backfill", *make_month_args("2025-01")],
        ["rezone", "--draft", str(landing / "draft.csv"), "--effective", "2025-04-01"],
    ):
        assert main([*command, "--target", store.root]) == 0
    mart_df = Relations.over(spark, store.root)["daily_zone_performance"]
    days = [date(2025, 1, 31), date(2025, 2, 1), date(2025, 3, 5), date(2025, 3, 6)]
    assert rows(mart_df, "pickup_date", "zone_name", "trip_count") == [
        (day, "Quay", 1) for day in days
    ]


def test_cli_accepts_custom_file_pattern_and_calendar_end(spark, store, landing):
    land_weather(landing)
    write_parquet(
        make_trip_table([trip("2027-01-05")]),
        landing / "trips" / "cabs-2027-01.parquet",
    )
    ingest_args = ["--landing", str(landing), "--months", "2027-01", "2027-01"]
    for command in (
        ["ingest", *ingest_args, "--trip-file-names", "cabs-{month}.parquet"],
        [
            "build",
            "--untested",
            "--run-date",
            "2027-01-31",
            "--calendar-end",
            "2028-01-01",
        ],
    ):
        assert main([*command, "--target", store.root]) == 0
    reopened_store = TableStore(spark, store.root)
    assert rows(reopened_store.read(ingest.RAW_TRIPS), "filename") == [
        "cabs-2027-01.parquet"
    ]
    assert rows(
        reopened_store.read(MODELS["daily_weather_trip_summary"].table), "date_day"
    ) == [date(2027, 1, 5)]


def test_failed_data_test_keeps_previous_version_of_downstream_tables(
    spark, store, tmp_path
):
    build.publish_layers(
        Relations.over(spark, write_source(tmp_path / "good", [trip()])), store
    )
    assert store.notes["verdict"] == "untested"
    invalid_source = write_source(
        tmp_path / "bad", [trip(), trip(passenger_count=2), trip(pulocationid=99)]
    )
    build_result = build.publish_tested_layers(
        Relations.over(spark, invalid_source), store
    )

    assert build_result.verdict == store.notes["verdict"] == "error"
    assert {
        name: status
        for name, status in build_result.statuses.items()
        if status != "pass"
    } == {
        "stage_trips": "warn",
        "fct_trips": "error",
        "daily_zone_performance": "skipped",
        "daily_weather_trip_summary": "skipped",
        "hourly_demand_patterns": "skipped",
    }
    assert build_result.rows("daily_zone_performance").isEmpty()
    assert rows(store.read(MODELS["daily_zone_performance"].table), "trip_count") == [1]


def test_cli_exits_nonzero_on_data_error(store, tmp_path):
    source = write_source(tmp_path / "source", [trip(total_amount=None)])
    assert (
        main(
            [
                "build",
                "--source",
                source,
                "--target",
                store.root,
                "--run-date",
                "2025-04-30",
            ]
        )
        == 1
    )


@pytest.mark.parametrize(
    ("command", "message"),
    [
        (["dashboard"], "no warehouse has been built"),
        (
            ["ingest", "--landing", "anywhere", "--months", "2025-03", "2025-01"],
            "after it ends",
        ),
    ],
)
def test_cli_reports_usage_errors(store, capsys, command, message):
    with pytest.raises(SystemExit, match="2"):
        main([*command, "--target", store.root])
    assert message in capsys.readouterr().err


def test_dashboard_is_not_published_when_reconciliation_fails(spark, store, tmp_path):
    relations = Relations.over(
        spark, write_source(tmp_path, [trip(), trip("2025-02-02 11:00")])
    )
    relations["hourly_demand_patterns"] = relations["hourly_demand_patterns"].filter(
        F.col("pickup_hour") == 10
    )
    with pytest.raises(DataError):
        publish_dashboard(relations, store)
    assert Table("dashboard/speed_patterns") not in TableStore(spark, store.root)


def test_files_with_errors_are_quarantined_in_full(spark, store, tmp_path):
    trips = [trip(filename=name) for name in "abc"]
    trips += [trip(filename="b", tip_amount=0.0), trip("2023-05-01", filename="c")]
    audit_df = audits.validate_and_publish_files(
        spark, write_source(tmp_path, trips), store.root
    )
    reopened_store = TableStore(spark, store.root)
    assert rows(audit_df, "source_file", "verdict") == [
        ("a", "pass"),
        ("b", "warn"),
        ("c", "error"),
    ]
    assert rows(reopened_store.read(audits.ACCEPTED_FILES), "filename") == [
        "a",
        "b",
        "b",
    ]
    assert rows(reopened_store.read(audits.HELD_FILES), "filename") == ["c", "c"]
