"""Test column expressions on edge cases where a naive Spark call would give a different result."""

import hashlib
import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from functools import partial
from math import inf, nan

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hailstone.functions import clock, codes, measures, money
from hailstone.functions.keys import NULL_KEY_PLACEHOLDER, fingerprint, surrogate_key
from hailstone.functions.numbers import round_half_away
from hailstone.runtime import create_small_df


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(function, dtypes: str, inputs: list) -> list:
        columns = [f"c{i}" for i, _ in enumerate(dtypes.split())]
        schema = ", ".join(
            f"{name} {dtype}" for name, dtype in zip(columns, dtypes.split())
        )
        df = create_small_df(
            spark, [value if len(columns) > 1 else [value] for value in inputs], schema
        )
        return [row[0] for row in df.select(function(*map(F.col, columns))).collect()]

    return evaluate_expression


def test_to_money_rounds_floating_point_cents_half_away_from_zero(evaluate):
    rng = random.Random(1)
    dollars = [1.005, 2.675, 0.125, -0.125, -0.004, 0.004999999999999999, 99_999_999.99]
    dollars += [rng.randrange(-(10**7), 10**7) / 200 for _ in range(2000)]
    expected = [
        Decimal(amount * 100).quantize(1, ROUND_HALF_UP) / 100 for amount in dollars
    ]
    assert evaluate(money.to_money, "double", dollars) == expected
    assert expected[:4] == [Decimal(text) for text in ("1.00", "2.68", "0.13", "-0.13")]


def test_to_money_returns_null_for_nan(evaluate):
    assert evaluate(money.to_money, "double", [nan, None]) == [None, None]


@pytest.mark.parametrize("dollars", [100_000_000.0, -1e300, inf])
def test_to_money_raises_on_overflow(evaluate, dollars):
    with pytest.raises(PySparkException):
        evaluate(money.to_money, "double", [dollars])


def test_is_fractional_cents_tolerates_floating_point_error(evaluate):
    dollars = [0.1 + 0.2, 1.0000005, -1.000002, 1.005, nan, -inf, 1e308, None]
    expected = [False, False, True, True, True, True, False, None]
    assert evaluate(money.is_fractional_cents, "double", dollars) == expected


def test_rounds_half_away_from_zero(evaluate):
    values = [0.5, -0.5, 2.5, 0.49999999999999994, -2.4, None]
    assert evaluate(round_half_away, "double", values) == [1, -1, 3, 0, -2, None]


@pytest.mark.parametrize(
    ("unit", "start", "end", "expected"),
    [
        ("hour", "2025-02-01 10:59:59.9", "2025-02-01 11:00:00.1", 1),
        ("hour", "2025-02-01 10:00", "2025-02-02 09:59:59", 23),
        ("second", "2025-02-01 10:00:00.1", "2025-02-01 10:00:00.9", 0),
        ("second", "2025-03-09 01:30", "2025-03-09 02:30", 3600),
        ("second", "2024-11-03 00:30", "2024-11-03 02:30", 7200),
        ("second", "1969-12-31 23:59:59.5", "1970-01-01 00:00:00.2", 1),
    ],
)
def test_boundary_diff_uses_wall_clock_time(evaluate, unit, start, end, expected):
    times = [tuple(map(datetime.fromisoformat, (start, end)))]
    assert evaluate(
        partial(clock.boundary_diff, unit), "timestamp_ntz timestamp_ntz", times
    ) == [expected]


def test_floor_time_handles_timestamp_in_dst_gap(evaluate):
    floor_to_quarter_hour = partial(clock.floor_time, step="15 minutes")
    assert evaluate(
        floor_to_quarter_hour, "timestamp_ntz", [datetime(2025, 3, 9, 2, 44)]
    ) == [datetime(2025, 3, 9, 2, 30)]


def test_unmapped_null_and_fractional_codes_decode_to_unknown(evaluate):
    assert evaluate(codes.decode_rate_code, "double", [2.0, 1.4, 99.0, None]) == [
        "JFK",
        *["Unknown"] * 3,
    ]


def test_flag_is_true_only_for_uppercase_y(evaluate):
    assert evaluate(codes.flag_to_boolean, "string", ["Y", "y", " Y", "", None]) == [
        True,
        *[False] * 4,
    ]


def test_tip_percentage(evaluate):
    pairs = [("1.00", "3.00"), ("0.01", "8.00"), ("1.00", "0.00"), ("0.00", "5.00")]
    amounts = [tuple(map(Decimal, pair)) for pair in pairs]
    actual = evaluate(measures.tip_percentage, "decimal(10,2) decimal(10,2)", amounts)
    assert actual == [33.33, 0.13, None, 0]


def test_weather_condition_returns_first_match(evaluate):
    observations = [
        (1.0, None),
        (0.0, 5.0),
        (0.0, 4.9),
        (None, 0.0),
        (0.0, -1.0),
        (0.0, None),
        (None, nan),
    ]
    expected = [
        "Snow",
        "Heavy rain",
        "Light rain",
        "Dry",
        "Dry",
        "Unknown",
        "Heavy rain",
    ]
    assert (
        evaluate(measures.weather_condition, "double double", observations) == expected
    )


def test_surrogate_key_hashes_columns_as_strings(spark):
    row = (None, datetime(2025, 3, 9, 2, 30, 0, 120_000), Decimal("18.00"))
    df = create_small_df(spark, [row], "a int, b timestamp_ntz, c decimal(10,2)")
    text = f"{NULL_KEY_PLACEHOLDER}-2025-03-09 02:30:00.12-18.00"
    assert (
        df.select(surrogate_key("a", "b", "c")).first()[0]
        == hashlib.md5(text.encode()).hexdigest()
    )


def test_fingerprint_distinguishes_null_positions(spark):
    df = create_small_df(spark, [(None, 5), (5, None)], "a int, b int")
    assert df.select(fingerprint("a", "b")).distinct().count() == 2
