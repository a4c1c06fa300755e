"""Source tables with edge-case rows appended. The rows are synthetic and deliberately corrupt."""

import shutil
from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import (
    DEFAULT_TRIP,
    DEFAULT_WEATHER_DAY,
    make_payload,
    make_response,
    trip,
)

HUGE_ID = 2**62 + 1


def write_edge_case_tables(source_dir: str, output_dir: Path) -> None:
    extra_records = {
        "yellow_trips": _build_edge_case_trips(),
        "trips_incoming": [
            trip(filename="trips_2024-01.parquet", tip_amount=1.0),
            trip(
                "2025-02-03 10:00",
                filename="TRIPS_2025-02.parquet",
                passenger_count=None,
            ),
            trip(
                "2023-06-01 10:00",
                filename="a/b=c %.parquet",
                vendorid=None,
                pulocationid=None,
            ),
        ],
        "trips_archive": [
            trip(filename="trips_2024-08.parquet", passenger_count=2.5, ratecodeid=1.5),
            trip(
                "2025-02-03 10:00",
                filename="trips_2024-09.parquet",
                passenger_count=0.5,
            ),
        ],
        "zone_lookup": [
            {
                "locationid": -7,
                "borough": "",
                "zone_name": "Airportside",
                "service_zone": None,
            }
        ],
        "zone_draft": [
            {"locationid": -7, "borough": None},
            {"locationid": -7, "borough": ""},
            {},
        ],
        "weather_daily": [
            DEFAULT_WEATHER_DAY
            | {"observation_date": date(2025, 4, 29), "precipitation_mm": nan},
            DEFAULT_WEATHER_DAY
            | {"observation_date": date(2025, 4, 30), "snowfall_cm": inf},
        ],
        "weather_responses": [
            make_response(
                -1, make_payload(["2025-02-01", "2025-02-01"], [1, None]), hour=23
            ),
            make_response(-2, make_payload(["2025-02-01"], ["1.5"])),
            make_response(-3, make_payload(["2025-02-01"]) + " and more"),
            make_response(-5, make_payload(["2025-02-01"]) + ',"x":1'),
            make_response(-4, make_payload(["2025-02-01"]), site="City"),
        ],
    }
    for name, records in extra_records.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        extended_table = pa.concat_tables(
            [table, pa.Table.from_pylist(records, table.schema)]
        )
        pq.write_table(
            extended_table, output_dir / f"{name}.parquet", row_group_size=1000
        )
    shutil.copy(f"{source_dir}/zone_csv_lines.parquet", output_dir)
    shutil.copy(f"{source_dir}/trips_patchy.parquet", output_dir)


def _build_edge_case_trips() -> list[dict]:
    nullable_columns = [
        name for name in DEFAULT_TRIP if name not in ("filename", "_loaded_at")
    ]
    before_midnight = datetime(2025, 3, 20, 23, 59, 40)
    return [
        *(trip(**{name: None}) for name in nullable_columns for _ in range(2)),
        trip(**dict.fromkeys(nullable_columns)),
        *[trip("2025-01-15 08:00")] * 1500,
        *(
            trip("2025-02-02 10:00", trip_distance=miles)
            for miles in (nan, nan, inf, -0.0, 0.0, 200.0, 1e-9)
        ),
        *(
            trip("2025-02-03 10:00", fare_amount=fare)
            for fare in (nan, -0.004, -0.005, 1.005, 0.125, 2.675)
        ),
        trip(
            "2025-02-04 10:00",
            fare_amount=99_999_999.99,
            total_amount=99_999_999.99,
            tolls_amount=nan,
        ),
        trip("2025-03-04 10:00", fare_amount=0.01, tip_amount=5000.0, total_amount=0.0),
        *(trip(total_amount=-20.0, vendorid=vendor) for vendor in (1, 1, None)),
        *(
            trip("2025-02-03 10:00", filename=name)
            for name in (
                "",
                "TRIPS_2025-02.parquet",
                "trips_2025-13.parquet",
                "～",
                "\U0001f695",
                "x" * 300,
            )
        ),
        *(
            trip(pulocationid=zone, dolocationid=zone)
            for zone in (None, -7, HUGE_ID, HUGE_ID + 1)
        ),
        *(
            trip("2025-03-09 01:59:59.999999", seconds)
            for seconds in (1e-6, 1800, 3600.5)
        ),
        trip("2025-03-09 02:30:00.120", 0.5),
        *(trip("2024-11-03 01:30", seconds) for seconds in (3600, -1200, -2400)),
        *(trip("2025-02-05 10:59", seconds) for seconds in (23 * 3600, 23 * 3600 + 60)),
        trip("2025-02-06 23:45", 900),
        *(
            trip(time)
            for time in (
                "2019-12-31 23:59:59",
                "2020-01-01",
                "2025-04-30 23:59:59",
                "2025-05-01",
            )
        ),
        trip("2025-04-29 12:00"),
        trip("1900-01-01 00:00:00.5"),
        *(
            trip(str(before_midnight + timedelta(seconds=5 * step)), vendorid=None)
            for step in range(12)
        ),
        trip(
            str(before_midnight - timedelta(seconds=5, microseconds=1)), vendorid=None
        ),
    ]
