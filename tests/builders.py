"""Builders for small test inputs. All trip, zone and weather data in the tests is synthetic."""

import json
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hailstone.settings import Settings
from hailstone.sources.tables import RAW_TRIP_SCHEMA

RUN_SETTINGS = Settings(run_date=date(2025, 4, 30))
LOADED_AT = datetime(2025, 4, 30, 6)

DEFAULT_TRIP = {
    "vendorid": 1,
    "tpep_pickup_datetime": datetime(2025, 2, 1, 10),
    "tpep_dropoff_datetime": datetime(2025, 2, 1, 10, 15),
    "passenger_count": 1,
    "trip_distance": 2.5,
    "ratecodeid": 1,
    "store_and_fwd_flag": "N",
    "pulocationid": 1,
    "dolocationid": 2,
    "payment_type": 1,
    "fare_amount": 12.0,
    "extra": 1.0,
    "mta_tax": 0.5,
    "tip_amount": 3.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 1.0,
    "total_amount": 20.0,
    "congestion_surcharge": 2.5,
    "airport_fee": 0.0,
    "filename": "trips_2025-02.parquet",
    "_loaded_at": LOADED_AT,
}
TRIP_SCHEMA = pa.Table.from_pylist([DEFAULT_TRIP]).schema.set(
    0, pa.field("vendorid", pa.int32())
)

ZONES = [
    {
        "locationid": 1,
        "borough": "North",
        "zone_name": "Harbour",
        "service_zone": "Core Zone",
    },
    {
        "locationid": 2,
        "borough": "North",
        "zone_name": "Market",
        "service_zone": "Core Zone",
    },
    {
        "locationid": 3,
        "borough": "South",
        "zone_name": "South Airport",
        "service_zone": "Airports",
    },
]

DEFAULT_WEATHER_DAY = {
    "observation_date": date(2025, 2, 1),
    "temperature_max_c": 5.0,
    "temperature_min_c": -1.0,
    "precipitation_mm": 0.0,
    "snowfall_cm": 0.0,
    "wind_speed_max_kmh": 10.0,
    "_loaded_at": LOADED_AT,
}


def trip(pickup: str = "2025-02-01 10:00", seconds: float = 900, **overrides) -> dict:
    """Build a valid raw trip record, then apply ``overrides``."""
    start = datetime.fromisoformat(pickup)
    timestamps = {
        "tpep_pickup_datetime": start,
        "tpep_dropoff_datetime": start + timedelta(seconds=seconds),
    }
    return DEFAULT_TRIP | timestamps | overrides


def make_spaced_trips(*trip_overrides: dict) -> list[dict]:
    """Build one trip per dict of overrides, with pickups a minute apart within the same hour."""
    return [
        trip(f"2025-02-01 10:{minute:02d}", **overrides)
        for minute, overrides in enumerate(trip_overrides)
    ]


def make_trip_table(trips: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(trips), TRIP_SCHEMA)


def make_raw_trips_df(spark: SparkSession, trips: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_trip_table(trips), RAW_TRIP_SCHEMA)


def make_zones_df(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(ZONES)).withColumnRenamed(
        "locationid", "location_id"
    )


def make_zone_table(zones: Iterable[tuple]) -> pa.Table:
    """Build a zone lookup table from (id, borough, name, service zone) tuples."""
    schema = pa.Table.from_pylist(ZONES).schema
    return pa.Table.from_pylist(
        [dict(zip(schema.names, zone)) for zone in zones], schema
    )


def make_weather_table(weather_by_day: dict[str, tuple]) -> pa.Table:
    """Build a daily weather table from a mapping of ISO date to (precipitation mm, snowfall cm)."""
    records = [
        DEFAULT_WEATHER_DAY
        | {
            "observation_date": date.fromisoformat(day),
            "precipitation_mm": mm,
            "snowfall_cm": cm,
        }
        for day, (mm, cm) in weather_by_day.items()
    ]
    return pa.Table.from_pylist(
        records, pa.Table.from_pylist([DEFAULT_WEATHER_DAY]).schema
    )


def make_payload(days: list, precipitation: list | None = None, **overrides) -> str:
    """Build the JSON payload of a weather API response for ``days``."""
    daily = {
        "time": days,
        "temperature_2m_max": [5.0] * len(days),
        "temperature_2m_min": [-1.0] * len(days),
        "precipitation_sum": (
            [0.0] * len(days) if precipitation is None else precipitation
        ),
        "snowfall_sum": [0.0] * len(days),
        "wind_speed_10m_max": [10.0] * len(days),
    }
    return json.dumps({"daily": daily | overrides})


def make_response(
    response_id: int,
    payload: str | None,
    hour: int = 0,
    site: str = "city",
    status: int = 200,
) -> dict:
    return {
        "response_id": response_id,
        "site": site,
        "fetched_at": datetime(2025, 4, 1, hour),
        "http_status": status,
        "payload": payload,
    }


def make_response_table(responses: Iterable[dict]) -> pa.Table:
    schema = pa.Table.from_pylist([make_response(1, "")]).schema.set(
        3, pa.field("http_status", pa.int32())
    )
    return pa.Table.from_pylist(list(responses), schema)


def write_source(folder: Path, trips: Iterable[dict], **tables: pa.Table) -> str:
    """Write ``trips`` and default zone and weather tables to ``folder``; ``tables`` adds or overrides tables."""
    defaults = {
        "yellow_trips": make_trip_table(trips),
        "zone_lookup": pa.Table.from_pylist(ZONES),
        "zone_draft": pa.Table.from_pylist(ZONES),
        "weather_daily": pa.Table.from_pylist([DEFAULT_WEATHER_DAY]),
    }
    for name, table in (defaults | tables).items():
        write_parquet(table, folder / f"{name}.parquet")
    return str(folder)


def write_parquet(table: pa.Table, path: Path) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path)


def rows(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` (default: all) as sorted tuples, nulls last; return scalars if one column is given."""
    records = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    records.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in records] if len(columns) == 1 else records
