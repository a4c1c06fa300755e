"""Operators on wall-clock time intervals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailstone.functions.clock import interval, time_bucket_index
from hailstone.operators.frames import explode_variants


def daily_peak_overlap(
    intervals: DataFrame, groups: Sequence[str], start: str, end: str
) -> DataFrame:
    """Return the ``active`` interval count, ``peak`` concurrency and ``peak_at`` per group and ``day``.

    Intervals are half-open, [``start``, ``end``), and must end after they start. The running count
    is computed in two stages, within each minute and then across the minutes of the day, so even
    a heavily skewed group is spread over all tasks.
    """
    start = F.col(start)
    end = F.col(end)
    day = F.col("day")
    last_day = (end - interval("1 microsecond")).cast("date")
    offsets = F.sequence(F.lit(0), F.datediff(last_day, start))
    events = (
        intervals.withColumn("offset", F.explode(offsets))
        .withColumn("day", F.date_add(start, F.col("offset")))
        .select(
            *groups,
            day,
            explode_variants(
                [
                    {
                        "at": F.greatest(start, day.cast("timestamp_ntz")),
                        "step": F.lit(1),
                    },
                    {"at": end, "step": F.lit(-1)},
                ]
            ),
        )
        .filter(F.col("at").cast("date") == day)
    )
    deltas = events.groupBy(*groups, "at").agg(
        F.sum("step").alias("step"), F.count_if(F.col("step") > 0).alias("active")
    )

    minute_keys = ["minute", *groups]
    minute_stats = (
        deltas.withColumn("minute", time_bucket_index(F.col("at"), "1 minute"))
        .withColumn(
            "peak", F.sum("step").over(Window.partitionBy(*minute_keys).orderBy("at"))
        )
        .groupBy(*minute_keys)
        .agg(
            F.sum("step").alias("step"),
            F.sum("active").alias("active"),
            *_first_peak_aggs("at"),
        )
        .withColumn("day", F.col("peak_at").cast("date"))
    )
    opening_count = F.sum("step").over(
        Window.partitionBy(*groups, day).orderBy("minute")
    ) - F.col("step")
    return (
        minute_stats.withColumn("peak", F.col("peak") + opening_count)
        .groupBy(*groups, day)
        .agg(F.sum("active").alias("active"), *_first_peak_aggs("peak_at"))
    )


def merge_intervals(
    intervals: DataFrame,
    groups: Sequence[str],
    start: str,
    end: str,
    max_gap: str,
    *aggs: Column
) -> DataFrame:
    """Merge and aggregate the intervals in each group that overlap or are at most ``max_gap`` apart.

    Each group is sorted in a single task, so pre-aggregate events to one interval per ``max_gap``.
    """
    window = Window.partitionBy(*groups).orderBy(start)
    previous_max_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "_breaks", F.col(start) > previous_max_end + interval(max_gap)
        )
        .withColumn("_span", F.count_if("_breaks").over(window))
        .groupBy(*groups, "_span")
        .agg(F.min(start).alias(start), F.max(end).alias(end), *aggs)
        .drop("_span")
    )


def _first_peak_aggs(time_col: str) -> list[Column]:
    sort_key = F.struct(-F.col("peak"), F.col(time_col))
    return [F.max("peak").alias("peak"), F.min_by(time_col, sort_key).alias("peak_at")]
