"""Test the source file readers. The malformed JSON documents and CSV lines are synthetic."""

import json
from datetime import date
from math import nan

import pyarrow as pa
import pytest

from hailstone.sources import weather
from hailstone.sources.seed import read_seed
from hailstone.sources.tables import ZONE_SCHEMA
from hailstone.sources.trip_files import MonthRange, read_months
from tests.builders import (
    make_payload,
    make_response,
    make_response_table,
    rows,
    write_parquet,
)

DAY = ["2025-02-01"]


def test_month_range_is_inclusive():
    month_range = MonthRange("2023-11", "2024-02")
    assert month_range.months() == ["2023-11", "2023-12", "2024-01", "2024-02"]
    assert (month_range.first_day, month_range.last_day) == (
        date(2023, 11, 1),
        date(2024, 2, 29),
    )


@pytest.mark.parametrize(
    "start", ["2025-13", "2025-1", "25-01", "2025-01-01", "2025-01\n", "2025-04"]
)
def test_malformed_and_reversed_ranges_are_rejected(start):
    with pytest.raises(ValueError):
        MonthRange(start, "2025-03")


def test_read_months_merges_schemas_by_name_and_widens_types(spark, tmp_path):
    folder = tmp_path / "trips_1999-01.parquet"
    files = {
        "trips_2025-01.parquet": {"Vendor": pa.array([1], pa.int32()), "seats": [2]},
        "trips_2025-02.parquet/part-0": {
            "fee": [0.5],
            "seats": [1.5],
            "vendor": [2**40],
        },
        "trips_2025-03.parquet": {"vendor": [3]},
    }
    for name, columns in files.items():
        write_parquet(pa.table(columns), folder / name)
    trips_df = read_months(spark, str(folder), MonthRange("2025-01", "2025-02"))
    assert (
        trips_df.schema.simpleString()
        == "struct<vendor:bigint,seats:double,fee:double,filename:string>"
    )
    assert rows(trips_df) == [
        (1, 2.0, None, "trips_2025-01.parquet"),
        (2**40, 1.5, 0.5, "trips_2025-02.parquet"),
    ]
    with pytest.raises(FileNotFoundError, match="2025-04"):
        read_months(spark, str(folder), MonthRange("2025-01", "2025-04"))


def test_unusable_responses_are_rejected_with_reason(spark):
    valid_json = make_payload(DAY)
    invalid_json = [
        "",
        "<html>",
        valid_json[:-1],
        valid_json + "}",
        valid_json + " x",
        valid_json.replace('"', "'"),
    ]
    invalid_json += [
        valid_json + ',"x":1',
        valid_json + ',"closed":true} <html>',
        '{"error":true},"document":' + valid_json,
    ]
    invalid_json += [valid_json + "]", f"{valid_json},{valid_json}"]
    wrong_types = [
        make_payload(DAY, [entry]) for entry in ("1.5", "NaN", nan, True, [1])
    ]
    payloads = {
        "no payload": [None],
        "malformed document": [
            *invalid_json,
            *wrong_types,
            f"[{valid_json}]",
            make_payload(DAY, snowfall_sum=3),
        ],
        "missing array": [
            "{}",
            "null",
            valid_json.replace("daily", "Daily"),
            make_payload(DAY, snowfall_sum=None),
        ],
        "impossible date": [
            make_payload([*DAY, day], [0])
            for day in ("2025-02-30", "2025-2-1", None, 2025)
        ],
    }
    cases = [(text, reason) for reason, texts in payloads.items() for text in texts]
    responses = [make_response(n, text) for n, (text, _) in enumerate(cases)] + [
        make_response(99, valid_json, status=500)
    ]
    responses_df = spark.createDataFrame(make_response_table(responses))
    expected = [*enumerate(reason for _, reason in cases), (99, "failed call")]
    assert (
        rows(weather.get_unusable_responses(responses_df), "response_id", "reason")
        == expected
    )
    assert weather.flatten_responses(responses_df).isEmpty()


def test_arrays_are_truncated_to_shortest_length(spark):
    days = ["2025-02-01", "2025-02-02", "2025-02-03"]
    document = {"other": [{"daily": 1}]} | json.loads(make_payload(days, [1, None]))
    responses = [
        make_response(1, json.dumps(document, indent=2, sort_keys=True)),
        make_response(2, make_payload(days, [])),
    ]
    responses_df = spark.createDataFrame(make_response_table(responses))
    actual = rows(
        weather.flatten_responses(responses_df),
        "day_index",
        "observation_date",
        "precipitation_mm",
    )
    assert actual == [(0, date(2025, 2, 1), 1.0), (1, date(2025, 2, 2), None)]
    assert weather.get_unusable_responses(responses_df).isEmpty()


def test_seed_csv_is_parsed_strictly(spark, tmp_path):
    long_name = "x" * 20_000
    accepted = {
        '1,"a, b","say ""hi""",N/A': (1, "a, b", 'say "hi"', "N/A"),
        '2, é ,"",': (2, " é ", None, None),
        '"3",back\\slash,The "Loop",#\x1f': (3, "back\\slash", 'The "Loop"', "#\x1f"),
        f'{2**63 - 1},"""","{long_name}",z': (2**63 - 1, '"', long_name, "z"),
        ",,,": (None, None, None, None),
    }
    rejected = {
        '5,a,b,"c': "unclosed quote",
        **dict.fromkeys(
            ["6,a,b", "7,a,b,c,d", "to do", "  ", '8,"a"b,c,d'],
            "not a record of 4 fields",
        ),
        **dict.fromkeys(
            [" 9,a,b,c", "1.0,a,b,c", f"{2**63},a,b,c", "id,b,z,s"],
            "field of the wrong type",
        ),
    }
    path = tmp_path / "zones.csv"
    path.write_text(
        "\n".join(["id,b,z,s", *accepted, "", *rejected]) + "\n", encoding="utf-8"
    )
    seed = read_seed(spark, str(path), ZONE_SCHEMA)
    assert rows(seed.rows) == list(accepted.values())
    assert dict(rows(seed.rejected)) == rejected


def test_only_first_line_of_each_seed_file_is_skipped_as_header(spark, tmp_path):
    (tmp_path / "blank_header.csv").write_text("\n1,a,b,c\n2,a,b,c\n")
    (tmp_path / "long.csv").write_text(
        "".join(f"{number},a,b,c\r\n" for number in range(2, 40))
    )
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", 64)
    assert rows(
        read_seed(small_split_session, str(tmp_path), ZONE_SCHEMA).rows, "locationid"
    ) == list(range(1, 40))
