"""Detect vendor feed outages: hours with no records from a vendor despite normal demand.

Records are first aggregated by vendor and hour. All later steps operate on those counts, so they
scale with the date range rather than the number of trips.
"""

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailstone.functions.clock import interval
from hailstone.runtime import checkpoint
from hailstone.sources.trip_files import file_name_pattern

_HOURS_PER_WEEK = 7 * 24


def detect_vendor_outages(
    staged_df: DataFrame, trip_file_names: str, min_expected_rows: int = 10
) -> DataFrame:
    """Return each vendor's gaps in hourly data during which the others sent at least half their expected volume.

    All hours of the months in the source file names are monitored, and both valid and invalid records
    are counted. The expected count is the mean over monitored hours with the same weekday and hour. A
    gap is reported if the vendor's own expected counts over it total at least ``min_expected_rows``.
    """
    hour = F.col("hour")
    hour_of_week = F.pmod("hour", F.lit(_HOURS_PER_WEEK))
    pickup_hour = F.unix_date(F.col("pickup_at").cast("date")).cast(
        "bigint"
    ) * 24 + F.hour("pickup_at")
    counts_df = checkpoint(
        staged_df.groupBy("source_file", "vendor_id", pickup_hour.alias("hour")).count()
    )
    days_df = _get_monitored_days(counts_df, trip_file_names)
    vendor_counts_df = counts_df.groupBy("vendor_id", "hour").agg(
        F.sum("count").alias("rows")
    )
    hour_spine_df = (
        counts_df.select("vendor_id")
        .dropna()
        .distinct()
        .withColumn("days", days_df.select(F.collect_list("day")).scalar())
        .select("vendor_id", F.explode("days").alias("day"))
        .withColumn(
            "hour", F.explode(F.sequence(F.col("day") * 24, F.col("day") * 24 + 23))
        )
    )

    # Means are multiplied by a common denominator, ``scale``, to keep sums and comparisons exact.
    scale, weight = _weekday_weights(days_df)
    vendor_window = Window.partitionBy("vendor_id").orderBy(hour)
    gaps_df = (
        hour_spine_df.join(vendor_counts_df, ["vendor_id", "hour"], "left")
        .fillna(0, ["rows"])
        .withColumn(
            "usual",
            F.sum("rows").over(Window.partitionBy("vendor_id", hour_of_week)) * weight,
        )
        .withColumn("others", F.sum("rows").over(Window.partitionBy(hour)))
        .withColumn(
            "others_usual",
            F.sum("usual").over(Window.partitionBy(hour)) - F.col("usual"),
        )
        .filter(F.col("rows") == 0)
        .withColumn("silence", hour - F.row_number().over(vendor_window))
        .groupBy("vendor_id", "silence")
        .agg(
            F.min(hour).alias("hour"),
            F.count("*").alias("silent_hours"),
            *(F.sum(name).alias(name) for name in ("usual", "others", "others_usual")),
        )
    )
    expected = F.col("usual")
    others = F.col("others")
    others_expected = F.col("others_usual")
    is_outage = (
        (expected >= scale * min_expected_rows)
        & (others > 0)
        & (scale * others * 2 >= others_expected)
    )
    return gaps_df.filter(is_outage).select(
        "vendor_id",
        (F.lit("1970-01-01").cast("timestamp_ntz") + interval("1 hour") * hour).alias(
            "outage_start"
        ),
        "silent_hours",
        (expected.cast("double") / scale.cast("double")).alias("expected_rows"),
        others.alias("other_rows"),
        (others_expected.cast("double") / scale.cast("double")).alias(
            "other_expected_rows"
        ),
    )


def _get_monitored_days(counts_df: DataFrame, trip_file_names: str) -> DataFrame:
    """Return every day of the months in the source file names, as days since the Unix epoch."""
    pattern = rf"\A{file_name_pattern(trip_file_names)}\z"
    year, month = (
        F.regexp_extract("source_file", pattern, group).try_cast("int")
        for group in (1, 2)
    )
    months_df = counts_df.select(
        F.make_date(year, month, F.lit(1)).alias("first")
    ).distinct()
    days = F.explode(
        F.sequence(
            F.unix_date("first").cast("bigint"), F.unix_date(F.last_day("first"))
        )
    )
    return months_df.select(days.alias("day"))


def _weekday_weights(days_df: DataFrame) -> tuple[Column, Column]:
    """Return the LCM of the per-weekday day counts, and each ``day``'s weight in a mean scaled by that LCM."""
    weekday_counts = dict(days_df.groupBy(F.pmod("day", F.lit(7))).count().collect())
    scale = math.lcm(*weekday_counts.values())
    weights = F.array(
        *(
            F.lit(Decimal(scale // weekday_counts.get(weekday, 1)))
            for weekday in range(7)
        )
    )
    return F.lit(Decimal(scale)), weights[F.pmod("day", F.lit(7))]
