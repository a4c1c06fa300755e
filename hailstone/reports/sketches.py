"""Approximate metrics over large historical datasets, using fixed-size mergeable sketches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hailstone.functions.keys import fingerprint
from hailstone.models.validation import ROUTE_KEY, TRIP_KEY

QUANTILE_MEASURES = (
    "trip_duration_minutes",
    "trip_distance_miles",
    "average_speed_mph",
    "total_amount",
)
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

# 2^15 registers: 32 kB per sketch, and a standard error below 0.6%.
_SKETCH_LOG_SIZE = 15
_DISTINCT_COUNT_KEYS = {"trips": TRIP_KEY, "routes": ROUTE_KEY}


def trip_quantiles(fact: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of duration, distance, speed and total amount by pickup borough and hour."""
    grain = ["pickup_borough", "pickup_hour"]
    quantiles = list(_QUANTILES.values())
    summaries = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("value_count"),
            F.percentile_approx(
                F.col(name).cast("double"), quantiles, _QUANTILE_ACCURACY
            ).alias("found"),
        )
        for name in QUANTILE_MEASURES
    ]
    estimates = [
        F.col("found")[index].alias(name) for index, name in enumerate(_QUANTILES)
    ]
    return (
        fact.groupBy(*grain)
        .agg(F.array(*summaries).alias("summaries"))
        .select(*grain, F.inline("summaries"))
        .filter(F.col("value_count") > 0)
        .select(*grain, "measure", "value_count", *estimates)
    )


def file_sketches(staged_trips: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of the trip and route keys for each source file."""
    sketch_aggs = [
        F.hll_sketch_agg(fingerprint(*columns), _SKETCH_LOG_SIZE).alias(name)
        for name, columns in _DISTINCT_COUNT_KEYS.items()
    ]
    return staged_trips.groupBy("source_file").agg(
        F.count("*").alias("row_count"), *sketch_aggs
    )


def cumulative_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate per-file and cumulative distinct trip and route counts from ``file_sketches`` output."""
    file_columns = ["source_file", "row_count"]
    cumulative_window = Window.partitionBy("counted").orderBy("source_file")
    estimates = sketches.unpivot(
        file_columns, list(_DISTINCT_COUNT_KEYS), "counted", "sketch"
    ).withColumns(
        {
            "own": F.hll_sketch_estimate("sketch"),
            "running": F.hll_sketch_estimate(
                F.hll_union_agg("sketch").over(cumulative_window)
            ),
        }
    )
    pivot_aggs = [
        F.max(F.when(F.col("counted") == name, F.col(column))).alias(
            alias_template.format(name)
        )
        for column, alias_template in {
            "own": "distinct_{}",
            "running": "{}_so_far",
        }.items()
        for name in _DISTINCT_COUNT_KEYS
    ]
    return estimates.groupBy(*file_columns).agg(*pivot_aggs)
