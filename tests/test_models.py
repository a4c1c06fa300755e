"""Tests for staging, validation and the star schema, using handwritten records."""

import random
from dataclasses import replace
from datetime import date
from decimal import Decimal
from math import nan

import pytest
from pyspark.sql import functions as F

from hailstone.models import jobs, marts, star
from hailstone.models.catalog import Relations
from hailstone.models.staging import stage_trips
from hailstone.models.validation import rejected_trips, validate_trips, validated_trips
from hailstone.runtime import create_small_df
from hailstone.settings import RUN_DATE_ENV_VAR, TripLimits
from tests.builders import RUN_SETTINGS, make_raw_trips_df, rows, trip, write_source
from tests.comparing import assert_same_rows

RULE_CASES = [
    (trip(seconds=0), "order"),
    (trip(seconds=-7200), "order"),
    (trip("2019-12-31 23:59:59"), "floor"),
    (trip("2020-01-01"), None),
    (trip("2025-04-30 23:59:59"), None),
    (trip("2025-05-01"), "cutoff"),
    (trip("2025-02-01 10:00", 24 * 3600 - 60), None),
    (trip("2025-02-01 10:59", 23 * 3600 + 60), "duration"),
    (trip(tpep_pickup_datetime=None), "order,floor,cutoff,duration"),
    *((trip(trip_distance=miles), "distance") for miles in (0.0, 200.0, nan, None)),
    *((trip(trip_distance=miles), None) for miles in (0.01, 199.99)),
    *(
        (trip(**{name: -0.01}), "amounts")
        for name in ("fare_amount", "tip_amount", "total_amount")
    ),
    (trip(tip_amount=nan), "amounts"),
    (trip(fare_amount=-0.004, tolls_amount=-5.0), None),
    *((trip(passenger_count=count), None) for count in (None, 1, 8)),
    (trip(passenger_count=0), "passengers"),
    (trip(passenger_count=9, total_amount=None), "amounts,passengers"),
]


def test_records_pass_validation_or_are_rejected_with_all_failed_rules(spark):
    records = [record | {"vendorid": n} for n, (record, _) in enumerate(RULE_CASES)]
    staged_df = stage_trips(make_raw_trips_df(spark, records))
    expected = list(enumerate(reason for _, reason in RULE_CASES))
    rejected = rows(
        rejected_trips(staged_df, RUN_SETTINGS), "vendor_id", "failed_rules"
    )
    assert rejected == [(n, reason) for n, reason in expected if reason]
    assert rows(validate_trips(staged_df, RUN_SETTINGS), "vendor_id") == [
        n for n, reason in expected if not reason
    ]


def test_run_date_and_limits_are_configurable(spark):
    staged_df = stage_trips(
        make_raw_trips_df(
            spark, [trip("2025-02-01"), trip("2025-02-02", trip_distance=50.0)]
        )
    )
    assert validate_trips(staged_df, RUN_SETTINGS).count() == 2
    assert (
        validate_trips(
            staged_df, replace(RUN_SETTINGS, run_date=date(2025, 2, 1))
        ).count()
        == 1
    )
    assert (
        validate_trips(
            staged_df, replace(RUN_SETTINGS, limits=TripLimits(miles_below=50))
        ).count()
        == 1
    )


def test_staging_handles_uppercase_names_extra_columns_and_older_schemas(spark):
    raw_df = make_raw_trips_df(spark, [trip()]).drop("airport_fee", "_loaded_at")
    raw_df = raw_df.withColumns(
        {"passenger_count": F.lit(2.5), "ratecodeid": F.lit(1.5), "other": F.lit(1)}
    )
    staged_df = stage_trips(raw_df.toDF(*map(str.upper, raw_df.columns)))
    assert staged_df.dtypes == stage_trips(make_raw_trips_df(spark, [])).dtypes
    columns = (
        "passenger_count",
        "rate_code_id",
        "rate_code_description",
        "airport_fee_amount",
    )
    assert rows(staged_df, *columns) == [(2, 2, "Unknown", None)]


@pytest.mark.parametrize("seed", [1, 2])
def test_deduplication_keeps_highest_priority_record_regardless_of_input_order(
    spark, seed
):
    kept_and_dropped_overrides = [
        ({"filename": "trips_2025-01.parquet", "passenger_count": 5}, {}),
        ({"passenger_count": 2}, {"passenger_count": None}),
        ({"airport_fee": 1.75}, {"airport_fee": None}),
        ({"fare_amount": 13.0}, {"store_and_fwd_flag": "Y"}),
        ({}, {"filename": "trips_2025-01.parquet", "trip_distance": 0.0}),
        ({"vendorid": None, "tip_amount": 1.0}, {"vendorid": None}),
    ]
    pairs = [
        [trip(pulocationid=n, **overrides) for overrides in pair]
        for n, pair in enumerate(kept_and_dropped_overrides)
    ]
    records = [record for pair in pairs for record in pair * 2]
    random.Random(seed).shuffle(records)
    deduped_df = validated_trips(
        stage_trips(make_raw_trips_df(spark, records)), RUN_SETTINGS
    )
    assert_same_rows(
        deduped_df.drop("trip_id"),
        stage_trips(make_raw_trips_df(spark, (pair[0] for pair in pairs))),
    )


@pytest.mark.parametrize(
    "columns",
    [
        (
            "trip_id",
            "pickup_hour",
            "dropoff_zone_name",
            "trip_duration_minutes",
            "total_amount",
        ),
        ("trip_id", "passenger_count"),
        ("trip_id", "average_speed_mph"),
        ("trip_id", "tip_percentage", "pickup_borough"),
        star.FACT_COLUMNS,
    ],
)
def test_projection_matches_select_on_full_fact_table(spark, odd, columns):
    relations = Relations.over(spark, odd)
    assert_same_rows(relations.fact(*columns), relations["fct_trips"].select(*columns))


def test_airports_are_flagged_by_name_or_service_zone(spark):
    attributes = [
        ("Old AIRPORTS Road", None),
        (None, "Airports"),
        ("Park", "airports"),
        ("Park", None),
    ]
    zones_df = create_small_df(
        spark,
        [(n, "North", *pair) for n, pair in enumerate(attributes)],
        "location_id bigint, borough string, zone_name string, service_zone string",
    )
    flags = rows(star.dim_zones(zones_df), "location_id", "is_airport")
    assert flags == list(enumerate([True, True, False, None]))


def test_date_dimension_excludes_end_date(spark):
    days = rows(
        star.dim_dates(
            star.date_spine(
                spark, RUN_SETTINGS.calendar_start, RUN_SETTINGS.calendar_end
            )
        )
    )
    assert len(days) == 1096
    assert days[6] == (date(2024, 1, 7), 2024, 1, "January", 7, "Sunday", 7, True)
    assert days[-1] == (
        date(2026, 12, 31),
        2026,
        12,
        "December",
        31,
        "Thursday",
        4,
        False,
    )


def test_marts_keep_unmatched_zones_and_days_without_weather(spark, tmp_path):
    trips = [
        trip(),
        trip(pulocationid=98),
        trip(pulocationid=99),
        trip("2025-02-02"),
        trip("2023-12-31"),
    ]
    relations = Relations.over(spark, write_source(tmp_path, trips))
    assert rows(
        relations["daily_zone_performance"],
        "pickup_location_id",
        "borough",
        "trip_count",
    ) == [
        *[(1, "North", 1)] * 3,
        (98, None, 1),
        (99, None, 1),
    ]
    assert rows(
        relations["daily_weather_trip_summary"],
        "date_day",
        "weather_condition",
        "total_revenue",
    ) == [
        (date(2025, 2, 1), "Dry", Decimal(60)),
        (date(2025, 2, 2), "Unknown", Decimal(20)),
    ]
    assert rows(
        relations["hourly_demand_patterns"], "day_name", "pickup_hour", "trip_count"
    ) == [
        ("Saturday", 10, 3),
        ("Sunday", 0, 1),
    ]


def test_marts_use_fact_table_replaced_after_planning(spark, tmp_path):
    relations = Relations.over(
        spark, write_source(tmp_path, [trip(), trip("2025-02-02")])
    )
    assert relations["daily_zone_performance"].count() == 2
    relations["fct_trips"] = relations["fct_trips"].filter(
        F.col("pickup_date") == date(2025, 2, 1)
    )
    assert relations["daily_zone_performance"].count() == 1
    assert (
        marts.daily_trip_totals(relations.fact(*marts.DAILY_TOTAL_INPUTS)).count() == 1
    )


def test_validation_requires_run_date_from_settings_or_env(
    spark, tmp_path, monkeypatch
):
    source = write_source(tmp_path, [trip(), trip("2025-06-01")])
    monkeypatch.delenv(RUN_DATE_ENV_VAR)
    assert jobs.stage_trips(spark, source).count() == 2
    with pytest.raises(ValueError, match="run date"):
        jobs.validated_trips(spark, source)
    assert jobs.validated_trips(spark, source, RUN_SETTINGS).count() == 1
    monkeypatch.setenv(RUN_DATE_ENV_VAR, "2025-06-01")
    assert jobs.validated_trips(spark, source).count() == 2
