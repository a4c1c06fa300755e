"""Source tables, each stored in the source folder as a Parquet file or folder named ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from hailstone.runtime import limit_task_input, tune_parallelism
from hailstone.sources.filesystem import FileSystem

TRIP_TABLES = ("yellow_trips", "trips_archive", "trips_incoming", "trips_patchy")

RAW_TRIP_SCHEMA = """
    vendorid int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz,
    passenger_count bigint, trip_distance double, ratecodeid bigint, store_and_fwd_flag string,
    pulocationid bigint, dolocationid bigint, payment_type bigint, fare_amount double, extra double,
    mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double,
    total_amount double, congestion_surcharge double, airport_fee double, filename string,
    _loaded_at timestamp_ntz
"""

WEATHER_RESPONSE_SCHEMA = "response_id bigint, site string, fetched_at timestamp_ntz, http_status int, payload string"

ZONE_SCHEMA = "locationid bigint, borough string, zone_name string, service_zone string"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read table ``name`` from the ``source`` folder. For trip tables, also tune the session's task sizing."""
    path = f"{source}/{name}.parquet"
    df = spark.read.parquet(path)
    if name in TRIP_TABLES:
        limit_task_input(spark)
        if (fs := FileSystem(spark, path)).exists(path):
            tune_parallelism(spark, fs.size(path))
    return df


def lower_case_columns(df: DataFrame) -> DataFrame:
    """Lowercase all column names, since publishers change their casing from month to month."""
    return df.toDF(*(name.lower() for name in df.columns))
