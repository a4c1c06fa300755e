"""Test each audit on a few records against hand-computed results.

The default trip is a card-paid trip by vendor 1 from zone 1 to zone 2 on 2025-02-01. It covers
2.5 miles in 15 minutes, and its total of 20.00 includes a fare of 12.00 and a tip of 3.00.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from math import inf, nan, sqrt

import pytest
from pytest import approx

from hailstone.audits import jobs
from tests.builders import (
    make_payload,
    make_response,
    make_response_table,
    rows,
    make_spaced_trips,
    trip,
    make_trip_table,
    make_weather_table,
    write_source,
    make_zone_table,
)

FEBRUARY = "trips_2025-02.parquet"
VENDOR = "Creative Mobile Technologies"
DAY = date(2025, 2, 1)


@pytest.fixture
def audit(spark, tmp_path):
    return lambda job, trips, **tables: job(
        spark, write_source(tmp_path, trips, **tables)
    )


def test_join_fanout_reports_duplicate_keys_and_ignores_null_keys(audit):
    draft = make_zone_table(
        [
            (1, "a"),
            (1, "a"),
            (1, "b"),
            (2, "a"),
            (7, "a"),
            (7, "a"),
            (None, "a"),
            (None, "a"),
        ]
    )
    trips = make_spaced_trips(
        {}, {"total_amount": 5.5, "dolocationid": 1}, {"pulocationid": None}
    )
    assert rows(audit(jobs.audit_join_fanout, trips, zone_draft=draft)) == [
        ("dropoff", 1, 1, 3, 2, 11),
        ("dropoff", 7, 0, 2, 0, 0),
        ("pickup", 1, 2, 3, 4, 51),
        ("pickup", 7, 0, 2, 0, 0),
    ]


def test_inner_joins_drop_trips_with_null_or_unmatched_keys(audit):
    trips = [
        trip(pulocationid=None),
        trip("2024-01-01", dolocationid=9),
        trip("2023-12-31", dolocationid=9),
    ]
    draft = make_zone_table([(1, "a"), (2, "a"), (2, "a"), (None, "a")])
    weather = make_weather_table({"2025-02-01": (0, 0), "2023-12-31": (None, None)})
    assert rows(
        audit(jobs.audit_join_row_loss, trips, zone_draft=draft, weather_daily=weather)
    ) == [
        ("calendar", "2023-12-31", 1, 20),
        ("dropoff_zone", "9", 2, 40),
        ("pickup_zone", None, 1, 20),
        ("weather", "2024-01-01", 1, 20),
    ]


def test_null_borough_group_combines_unmatched_and_unlabelled_zones(audit):
    draft = make_zone_table(
        [(1, ""), (2, None), (2, None), (2, "North"), (None, "North")]
    )
    trips = make_spaced_trips(*({"pulocationid": zone} for zone in (1, 2, 2, 9, None)))
    trips += [
        trip("2025-02-02", pulocationid=9),
        trip("2025-02-02 01:00", pulocationid=9),
    ]
    assert rows(audit(jobs.audit_null_groups, trips, zone_draft=draft)) == [
        (DAY, 3, 4, 2, 2, 9)
    ]


def test_filter_after_outer_join_drops_days_without_weather(audit):
    weather = make_weather_table(
        {f"2025-02-0{day}": (mm, 0) for day, mm in enumerate([4.9, 5, nan, None], 1)}
    )
    trips = [trip(f"2025-02-0{day}") for day in (1, 2, 3, 4)] + [trip("2023-05-31")]
    assert rows(audit(jobs.audit_outer_filter, trips, weather_daily=weather)) == [
        (date(2023, 5, 1), 1, 0, 0, 0, 1, True),
        (DAY, 4, 1, 2, 1, 0, False),
    ]


def test_coalesced_key_collides_only_when_file_has_nulls_and_defaults(audit):
    trips = [
        trip(),
        *[trip(passenger_count=None, ratecodeid=None)] * 2,
        trip(filename="z", ratecodeid=99),
    ]
    result_df = audit(jobs.audit_coalesced_key, trips)
    assert result_df.count() == 12
    assert rows(result_df.filter("null_rows + default_rows > 0")) == [
        (FEBRUARY, "passenger_count", 1, 2, 1, True),
        (FEBRUARY, "rate_code_id", 99, 2, 0, False),
        ("z", "passenger_count", 1, 0, 1, False),
        ("z", "rate_code_id", 99, 0, 1, False),
    ]


def test_window_ties_affect_deduplication_only_in_first_file_with_valid_record(audit):
    trips = [
        trip(filename="a", trip_distance=0.0),
        *[trip(filename="b")] * 2,
        *[trip(filename="d")] * 2,
    ]
    trips += [
        trip(filename="b", airport_fee=None),
        trip(filename="c"),
        trip(filename="c", extra=0.0),
    ]
    trips += [
        trip(vendorid=None, filename=name, extra=extra)
        for name, extra in zip("aee", (1.0, 2.0, 3.0))
    ]
    assert rows(audit(jobs.audit_window_ties, trips).drop("trip_id")) == [
        ("b", 3, 2, True),
        ("c", 2, 2, False),
        ("e", 2, 2, False),
    ]


def test_null_collapse_reports_labels_shared_by_null_and_non_null_values(audit):
    trips = [
        trip(vendorid=None, store_and_fwd_flag=None),
        *[trip(vendorid=9, store_and_fwd_flag="")] * 2,
    ]
    trips += [trip("2025-02-02", payment_type=None)]
    weather = make_weather_table(
        {"2025-02-01": (0, 0), "2025-02-02": (0, None), "2025-02-03": (0, None)}
    )
    assert rows(audit(jobs.audit_null_collapse, trips, weather_daily=weather)) == [
        ("is_store_and_forward", "store_and_fwd_flag", "false", 1, 3, 0.25),
        ("vendor_name", "vendor_id", "Unknown", 1, 2, 1 / 3),
        ("weather_condition", "snowfall_cm", "Dry", 1, 1, 0.5),
    ]


def test_blended_tips_correlate_with_card_share_despite_equal_card_tips(audit):
    # Card shares of 1, 1/2 and 0 correspond to blended tip percentages of 25, 25 and 0.
    trips = make_spaced_trips(
        {},
        {"pulocationid": 2},
        {"pulocationid": 2, "payment_type": None},
        {"pulocationid": 9, "payment_type": 2, "tip_amount": 0.0},
        {"pulocationid": 3, "fare_amount": 0.0},
        {"pulocationid": None},
    )
    assert rows(audit(jobs.audit_tip_payment_mix, trips)) == [
        (3, approx(sqrt(3) / 2), 2, None)
    ]


def test_draft_change_is_classified_by_most_severe_difference(audit):
    lookup = make_zone_table([(zone, "North", "Quay", None) for zone in range(1, 7)])
    draft = [
        *[(1, "North", "Quay")] * 2,
        (3, "north", "Pier"),
        (4, "North", "Quay ", "Core"),
    ]
    draft += [
        (5, "North", "Quay", "Core"),
        (6, "North", "Quay"),
        (7, "East"),
        (None, "East"),
    ]
    result_df = audit(
        jobs.audit_zone_draft_impact,
        [trip()],
        zone_lookup=lookup,
        zone_draft=make_zone_table(draft),
    )
    assert rows(result_df) == [
        (1, "repeated", 1, 0, 20),
        (2, "removed", 0, 1, 0),
        (3, "moved", 0, 0, 0),
        (4, "renamed", 0, 0, 0),
        (5, "reclassified", 0, 0, 0),
        (7, "added", 0, 0, 0),
    ]


def test_load_funnel_accounts_for_every_record(audit):
    trips = [
        trip(filename="a", trip_distance=None),
        *[trip(filename="b")] * 3,
        *[trip(filename="c")] * 2,
    ]
    assert rows(
        audit(jobs.load_funnel, [*trips, trip(filename="c", vendorid=None)])
    ) == [
        ("a", VENDOR, 1, 1, 0, 0, 0, 0),
        ("b", VENDOR, 3, 0, 2, 0, 1, 20),
        ("c", VENDOR, 2, 0, 0, 2, 0, 0),
        ("c", "Unknown", 1, 0, 0, 0, 1, 20),
    ]


def test_profile_treats_null_and_non_finite_values_as_missing(audit):
    trips = [
        trip(trip_distance=miles, extra=None)
        for miles in (None, nan, inf, 0.0, -0.0, -1.5, 3.0, 3.0)
    ]
    result_df = audit(jobs.profile_source_files, trips)
    assert result_df.count() == 16
    assert rows(result_df.filter("missing_count > 0")) == [
        (FEBRUARY, "extra_amount", 8, 8, 0, 0, 0, None, None),
        (FEBRUARY, "trip_distance_miles", 8, 3, 2, 1, 3, -1.5, 3.0),
    ]


def test_pickup_offset_is_measured_in_calendar_months_from_filename(audit):
    december_end = datetime(2024, 12, 31, 23, 59)
    february_start = datetime(2025, 2, 1)
    february_end = datetime(2025, 2, 28, 23, 59)
    trips = [
        trip(str(december_end)),
        trip(str(february_start)),
        trip(str(february_end), trip_distance=0.0),
    ]
    trips += [
        trip(tpep_pickup_datetime=None),
        trip(str(february_start), filename="trips_2025-13.parquet"),
    ]
    assert rows(audit(jobs.stray_dates_by_file, trips)) == [
        (FEBRUARY, -2, 1, 1, december_end, december_end),
        (FEBRUARY, 0, 2, 1, february_start, february_end),
        (FEBRUARY, None, 1, 0, None, None),
        ("trips_2025-13.parquet", None, 1, 1, february_start, february_start),
    ]


def test_drift_compares_consecutive_files_in_code_point_order(audit):
    vendors_by_file = {"B": [1, 1, 1, None], "a": [1, 2], "b": [6]}
    trips = [
        trip(filename=name, vendorid=vendor)
        for name, vendors in vendors_by_file.items()
        for vendor in vendors
    ]
    result_df = audit(jobs.monthly_drift, trips)
    assert result_df.count() == 10
    assert rows(result_df.filter("drift > 0")) == [
        ("a", "vendor_id", "B", 0.5, 1, 1),
        ("b", "vendor_id", "a", 1, 1, 2),
    ]


def test_charge_mismatches_are_signed_and_treat_null_charges_as_zero(audit):
    trips = make_spaced_trips(
        {},
        {"congestion_surcharge": None},
        {"total_amount": 22.5},
        {"total_amount": 19.99},
    )
    assert rows(audit(jobs.charge_mismatches, trips)) == [
        (VENDOR, "Credit card", Decimal("-0.01"), 1, 0, Decimal("-0.01"), 0.25),
        (VENDOR, "Credit card", 2.5, 2, 1, 5, 0.5),
    ]


def test_only_full_refunds_count_as_reversals(audit):
    totals_by_file = {"a": 20, "c": -20, "b": -20}
    trips = [
        trip(pulocationid=None, total_amount=total, filename=name)
        for name, total in totals_by_file.items()
    ]
    trips += [trip(total_amount=total) for total in (20, -19.99, 0, -0.0)]
    trips += [trip(vendorid=2, total_amount=-20)]
    assert rows(audit(jobs.reversed_charges, trips).drop("trip_id")) == [
        (DAY, None, 20, 2, "b")
    ]


def test_fare_exactly_at_threshold_is_not_an_outlier(audit):
    fares = [8.99, 9, *[12] * 6, 15, 15.01]
    fares_by_zone = {2: fares, 3: fares[1:], None: fares}
    trips = make_spaced_trips(
        *(
            {"dolocationid": zone, "fare_amount": fare}
            for zone in fares_by_zone
            for fare in fares_by_zone[zone]
        )
    )
    assert rows(audit(jobs.fare_outliers, trips).drop("trip_id")) == [
        (1, 2, Decimal("8.99"), 10, 12, 12, "low"),
        (1, 2, Decimal("15.01"), 10, 12, 12, "high"),
    ]


def test_refunded_and_resent_trip_is_deducted_once(audit):
    trips = [
        trip(f"2025-02-01 10:00:{second:02d}", vendorid=None)
        for second in (0, 5, 10, 16)
    ]
    trips += [
        trip("2025-02-01 10:00:05", vendorid=None, total_amount=-20.0),
        trip("2025-02-02"),
    ]
    assert rows(audit(jobs.restate_daily_revenue, trips)) == [
        (DAY, 4, 80, 1, 20, 1, 20, 40),
        (date(2025, 2, 2), 1, 20, 0, 0, 0, 0, 20),
    ]


def test_dst_transition_inflates_duration_or_invalidates_trip(audit):
    trips = [trip("2025-03-09 01:50", 70 * 60), trip("2024-11-03 01:50", -40 * 60)]
    trips += [
        trip("2025-03-09 03:00"),
        trip("2024-11-03 01:10"),
        trip(tpep_dropoff_datetime=None),
    ]
    actual = rows(
        audit(jobs.audit_clock_changes, trips),
        "recorded_minutes",
        "elapsed_minutes",
        "is_in_fact",
    )
    assert actual == [(-40, 20, False), (70, 10, True)]


def test_weather_revision_reclassifies_day_only_when_crossing_threshold(audit):
    days = [f"2025-02-0{day}" for day in range(1, 6)]
    responses = [make_response(2, make_payload(days, [4.5, 1, None, 0, 0]))]
    responses += [make_response(1, make_payload(days[:4], [5, 3, 0, 0]), hour=1)]
    result_df = audit(
        jobs.audit_weather_revisions,
        [],
        weather_responses=make_response_table(responses),
    )
    assert rows(result_df) == [("city", DAY, 5, 4, 3, 2, 2.0)]


def test_outage_requires_ten_expected_rows_and_half_of_usual_volume_from_other_vendors(
    audit,
):
    # Each hour of the week occurs four times in February, so one empty hour lowers its mean to 3/4.
    start = datetime(2025, 2, 1)
    gaps_by_vendor = {
        1: {*range(20, 34), *range(50, 63), *range(80, 100)},
        2: {*range(80, 93)},
        None: {*range(100)},
    }
    trips = [
        trip(str(start + timedelta(hours=hour)), vendorid=vendor, trip_distance=0.0)
        for vendor, gaps in gaps_by_vendor.items()
        for hour in {*range(-5, 28 * 24)} - gaps
    ]
    result_df = audit(
        jobs.feed_outages, trips[::2], trips_patchy=make_trip_table(trips[1::2])
    )
    assert rows(result_df) == [(1, datetime(2025, 2, 1, 20), 14, 10.5, 14, 14.0)]
