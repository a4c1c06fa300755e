"""Staging models that standardize each source's column names and types, without filters or joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from hailstone.functions import codes
from hailstone.functions.money import USD, get_currency, to_money
from hailstone.functions.numbers import nan_to_null
from hailstone.functions.reuse import built_once
from hailstone.sources.tables import lower_case_columns

# Maps each money column's staged name to its raw name. The total must come last.
MONEY_COLUMNS = {
    "fare_amount": "fare_amount",
    "extra_amount": "extra",
    "mta_tax_amount": "mta_tax",
    "tip_amount": "tip_amount",
    "tolls_amount": "tolls_amount",
    "improvement_surcharge_amount": "improvement_surcharge",
    "congestion_surcharge_amount": "congestion_surcharge",
    "airport_fee_amount": "airport_fee",
    "total_amount": "total_amount",
}
AMOUNT_COLUMNS = tuple(MONEY_COLUMNS)
CHARGE_COLUMNS = AMOUNT_COLUMNS[:-1]

# Raw columns missing from older schema versions or from files that haven't been loaded yet.
OPTIONAL_COLUMNS = {
    "congestion_surcharge": "double",
    "airport_fee": "double",
    "_loaded_at": "timestamp_ntz",
}

WEATHER_MEASURES = (
    "temperature_max_c",
    "temperature_min_c",
    "precipitation_mm",
    "snowfall_cm",
    "wind_speed_max_kmh",
)


def normalize_schema(raw_df: DataFrame) -> DataFrame:
    """Lowercase the raw trip column names and add any missing optional columns as nulls."""
    raw_df = lower_case_columns(raw_df)
    missing_columns = {
        name: dtype
        for name, dtype in OPTIONAL_COLUMNS.items()
        if name not in raw_df.columns
    }
    return raw_df.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in missing_columns.items()}
    )


def stage_trips(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Standardize each raw trip record, rounding amounts to cents and adding a label for each code.

    Labels are decoded from the raw code, so a rate code of 1.4 gets id 1 but the label 'Unknown'.
    Unrecognized raw columns are dropped unless listed in ``keep``. Each amount keeps the currency
    tag of its raw column; untagged amounts default to US dollars.
    """
    raw_df = normalize_schema(raw_df)
    fractional_columns = {
        field.name
        for field in raw_df.schema
        if isinstance(field.dataType, FractionalType)
    }
    currencies = tuple(
        get_currency(raw_df, name) or USD for name in MONEY_COLUMNS.values()
    )
    return raw_df.select(
        *_staged_columns(frozenset(fractional_columns), currencies), *keep
    )


@built_once
def _staged_columns(
    fractional_columns: frozenset[str], currencies: tuple[str, ...]
) -> tuple[Column, ...]:
    def to_integer(name: str, dtype: str = "int") -> Column:
        return (
            F.rint(nan_to_null(F.col(name)))
            if name in fractional_columns
            else F.col(name)
        ).cast(dtype)

    return (
        to_integer("vendorid").alias("vendor_id"),
        codes.decode_vendor(F.col("vendorid")).alias("vendor_name"),
        F.col("tpep_pickup_datetime").cast("timestamp_ntz").alias("pickup_at"),
        F.col("tpep_dropoff_datetime").cast("timestamp_ntz").alias("dropoff_at"),
        to_integer("passenger_count").alias("passenger_count"),
        F.col("trip_distance").cast("double").alias("trip_distance_miles"),
        to_integer("ratecodeid").alias("rate_code_id"),
        codes.decode_rate_code(F.col("ratecodeid")).alias("rate_code_description"),
        codes.flag_to_boolean(F.col("store_and_fwd_flag")).alias(
            "is_store_and_forward"
        ),
        to_integer("pulocationid", "bigint").alias("pickup_location_id"),
        to_integer("dolocationid", "bigint").alias("dropoff_location_id"),
        to_integer("payment_type").alias("payment_type_id"),
        codes.decode_payment_type(F.col("payment_type")).alias(
            "payment_type_description"
        ),
        *(
            to_money(F.col(raw_name)).alias(name, metadata={"currency": currency})
            for (name, raw_name), currency in zip(MONEY_COLUMNS.items(), currencies)
        ),
        F.col("filename").alias("source_file"),
        F.col("_loaded_at"),
    )


def stage_zones(seed_df: DataFrame) -> DataFrame:
    """Return the zone lookup with the warehouse's column names."""
    location_id = F.col("locationid").cast("bigint").alias("location_id")
    return seed_df.select(location_id, "borough", "zone_name", "service_zone")


def stage_weather(raw_df: DataFrame) -> DataFrame:
    """Cast the daily weather observations to their warehouse types."""
    measures = [F.col(name).cast("double") for name in WEATHER_MEASURES]
    return raw_df.select(
        F.col("observation_date").cast("date"), *measures, "_loaded_at"
    )
