"""Test each report on a few trips against hand-calculated results.

The default trip is paid by card and goes from zone 1 to zone 2 at 10:00 on Saturday, 2025-02-01.
It covers 2.5 miles in 15 minutes, and its total of 20.00 includes a fare of 12.00 and a tip of 3.00.
"""

from datetime import date

import pytest
from pytest import approx

from hailstone.reports import jobs
from tests.builders import (
    rows,
    make_spaced_trips,
    trip,
    make_weather_table,
    write_source,
    make_zone_table,
)

DAY = date(2025, 2, 1)


@pytest.fixture
def report(spark, tmp_path):
    return lambda job, trips, **tables: job(
        spark, write_source(tmp_path, trips, **tables)
    )


def test_heatmap_zero_fills_empty_hours_and_excludes_dates_outside_calendar(report):
    times = [
        "2025-02-01 00:00",
        "2025-02-08 00:59:59",
        "2025-02-01 23:59",
        "2024-01-01 01:00",
        "2023-12-31",
    ]
    assert rows(report(jobs.demand_heatmap, map(trip, times))) == [
        (1, "Monday", 0, 1, *[0] * 22, 1),
        (6, "Saturday", 2, *[0] * 22, 1, 3),
    ]


@pytest.mark.parametrize(
    ("rain", "label", "ratios"),
    [(0, "Dry", (1, 2 / 3)), (0.1, "Light rain", (None, None))],
)
def test_weather_effects_count_only_days_with_trips(report, rain, label, ratios):
    rainfall = {1: rain, 2: rain, 3: 5, 5: 0}
    weather = make_weather_table(
        {f"2025-02-0{day}": (mm, 0) for day, mm in rainfall.items()}
    )
    trips = [trip(), *(trip(f"2025-02-0{day}") for day in (1, 2, 3, 4))]
    actual = {
        row[0]: row[1:]
        for row in rows(report(jobs.weather_effects, trips, weather_daily=weather))
    }
    assert actual == {
        label: (2, 3, 60, 1.5, 30, ratios[0]),
        "Heavy rain": (1, 1, 20, 1, 20, ratios[1]),
        "Unknown": (1, 1, 20, 1, 20, ratios[1]),
    }


def test_rankings_break_ties_by_id_and_count_null_zones_only_in_share_denominator(
    report,
):
    trips = make_spaced_trips(
        *({"pulocationid": zone} for zone in [*range(1, 12), 11, None, None, None])
    )
    result_df = report(
        jobs.zone_rankings, [*trips, trip(pulocationid=12, total_amount=99.0)]
    )
    rankings = rows(result_df)
    assert [row[2] for row in rankings] == [12, 11, *range(1, 9), 11, *range(1, 10)]
    assert rankings[0] == ("revenue", 1, 12, None, None, 1, 99, 1 / 16)
    assert rankings[11] == ("trips", 2, 1, "Harbour", "North", 1, 20, 1 / 16)


def test_median_speed_is_interpolated_for_even_count(report):
    # 10, 10, 20 and 60 mph, plus a trip too short to compute a speed for.
    trips = make_spaced_trips(
        {},
        {},
        {"trip_distance": 5.0},
        {"trip_distance": 45.0, "seconds": 2700},
        {"seconds": 0.5},
    )
    assert rows(report(jobs.speed_patterns, [*trips, trip("2023-06-02 23:59")])) == [
        (False, 23, 1, 10, 10, 10),
        (True, 10, 4, 25, 15, approx(55 / 1.5)),
    ]


def test_tipping_counts_card_trips_with_fare_once_per_segment(report):
    untipped = {"pulocationid": None, "fare_amount": 18.0, "tip_amount": 0.0}
    trips = make_spaced_trips(
        {}, untipped, {"payment_type": 2}, {"payment_type": None}, {"fare_amount": 0.0}
    )
    assert rows(report(jobs.tipping_patterns, trips)) == [
        ("borough", "North", 1, 1, 25, 3, 25),
        ("borough", None, 1, 0, 0, 0, 0),
        ("hour", "10", 2, 0.5, 12.5, 3, 10),
        ("rate", "Standard rate", 2, 0.5, 12.5, 3, 10),
        ("zone", "1", 1, 1, 25, 3, 25),
        ("zone", None, 1, 0, 0, 0, 0),
    ]


def test_cash_trips_lower_blended_tip_percentage(report):
    trips = make_spaced_trips(
        {},
        {"payment_type": 2, "tip_amount": 0.0},
        {"pulocationid": None, "payment_type": None},
    )
    assert rows(report(jobs.daily_zone_tipping, trips)) == [
        (DAY, 1, 2, 0.5, 12.5, 25, 12.5),
        (DAY, None, 1, 0, 25, None, None),
    ]


def test_trip_within_airport_counts_in_both_directions(report):
    zones = make_zone_table(
        [(1, "North", "Harbour", None), (3, "South", "Field", "Airports")]
    )
    trips = make_spaced_trips(
        {},
        {"dolocationid": None},
        {"pulocationid": 3, "dolocationid": 3, "airport_fee": None},
    )
    trips += [trip("2025-02-01 23:50", 1500, dolocationid=3, airport_fee=1.75)]
    assert rows(report(jobs.airport_traffic, trips, zone_lookup=zones)) == [
        (3, "from", DAY, "Field", 1, 20, 0, 15, 0.25),
        (3, "to", DAY, "Field", 2, 40, 1.75, 20, 0.5),
    ]


def test_tied_routes_share_rank_and_null_is_a_distinct_zone(report):
    routes = [(1, 1), (1, 1), (1, None), (1, None), (1, 9), (None, 1)]
    trips = make_spaced_trips(
        *(
            {"pulocationid": pickup, "dolocationid": dropoff}
            for pickup, dropoff in routes
        )
    )
    assert rows(report(jobs.route_flows, trips)) == [
        (1, 1, "North", "North", 2, 40, 15, 0.4, 1, 2),
        (1, 9, "North", None, 1, 20, 15, 0.2, 3, 0),
        (1, None, "North", None, 2, 40, 15, 0.4, 1, 1),
        (None, 1, None, "North", 1, 20, 15, 1, 1, 2),
    ]


def test_pickup_and_dropoff_count_in_their_respective_hours(report):
    trips = [trip("2025-02-01 23:45"), trip(pulocationid=2, dolocationid=None)]
    result_df = report(jobs.zone_hourly_balance, trips)
    assert result_df.count() == 3 * 24
    assert rows(result_df.filter("pickups > 0 OR running_net != 0")) == [
        (1, 23, 1, 0, -1, -1),
        (2, 0, 0, 1, 1, 1),
        *((2, hour, 0, 0, 0, 1) for hour in range(1, 10)),
        (2, 10, 1, 0, -1, 0),
    ]


def test_rollup_level_distinguishes_null_borough_from_subtotal(report):
    january = date(2025, 1, 1)
    trips = [
        trip("2025-01-31 23:59"),
        trip(pulocationid=None, extra=None),
        trip(pulocationid=9),
    ]
    result_df = report(jobs.revenue_rollup, trips)
    assert rows(result_df, *result_df.columns[:5], "extra_amount", "total_amount") == [
        ("all", None, None, None, 3, 2, 60),
        ("borough", january, "North", None, 1, 1, 20),
        ("borough", DAY, None, None, 2, 1, 40),
        ("month", january, None, None, 1, 1, 20),
        ("month", DAY, None, None, 2, 1, 40),
        ("zone", january, "North", 1, 1, 1, 20),
        ("zone", DAY, None, 9, 1, 1, 20),
        ("zone", DAY, None, None, 1, 0, 20),
    ]


def test_weather_lift_is_null_for_zone_without_dry_day_trips(report):
    weather = make_weather_table(
        {"2025-02-01": (0, 0), "2025-02-02": (0, 0), "2025-02-03": (None, 0.1)}
    )
    trips = [
        trip(),
        trip("2025-02-02", pulocationid=None),
        trip("2025-02-03", 1800),
        trip("2025-02-04"),
    ]
    trips += [trip("2025-02-03", 0.5, pulocationid=2)]
    assert rows(report(jobs.weather_lift_by_zone, trips, weather_daily=weather)) == [
        (1, "Dry", 2, 1, 0.5, 1, 10),
        (1, "Snow", 1, 1, 1, 2, 5),
        (2, "Dry", 2, 0, 0, None, None),
        (2, "Snow", 1, 1, 1, None, None),
        (3, "Dry", 2, 0, 0, None, None),
        (3, "Snow", 1, 0, 0, None, None),
    ]


def test_spike_is_flagged_above_three_times_four_week_mean(report):
    pickups = {
        ("01-04", 1): 56,
        ("02-01", 1): 6,
        ("01-04", 2): 54,
        ("01-25", 2): 1,
        ("02-01", 2): 6,
    }
    pickups |= {("01-26", 3): 3, ("02-01", 3): 4, ("02-01", None): 9}
    trips = [
        trip(f"2025-{day} 10:{minute:02d}", pulocationid=zone)
        for (day, zone), count in pickups.items()
        for minute in range(count)
    ]
    actual = rows(report(jobs.zone_demand_trend, [*trips, trip("2023-12-31")]))
    assert len(actual) == 3 * 29
    assert actual[5:8] == [
        (1, date(2025, 1, 9), 0, None, None, 1120, None),
        (1, date(2025, 1, 10), 0, 8, None, 1120, None),
        (1, date(2025, 1, 11), 0, 0, -56, 1120, None),
    ]
    assert [row for row in actual if row[-1] is not None] == [
        (1, DAY, 6, 6 / 7, 6, 120, False),
        (2, DAY, 6, 6 / 7, 5, 120, True),
        (3, DAY, 4, 1, 4, 80, False),
    ]


def test_route_with_exactly_one_in_2000_trips_is_frequent(report):
    trips = [
        trip(seconds=60 + n, dolocationid=zone)
        for n, zone in enumerate([2] * 3997 + [1, 1, 9, None])
    ]
    assert rows(report(jobs.approx_frequent_routes, trips)) == [
        (1, 1, 10, 2, 4000),
        (1, 2, 10, 3997, 4000),
    ]
