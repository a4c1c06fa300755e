"""Salted partitioning by day, so one shuffle serves both per-key operations and date-partitioned writes."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailstone.runtime import create_small_df

ROWS_PER_TASK = 200_000

SALT_COLUMN = "_share"

# Day number assigned to rows with a null timestamp.
_NULL_DAY_SENTINEL = -(2**31)


class DayShares(NamedTuple):
    """A plan for distributing rows over ``tasks`` partitions of at most about ``ROWS_PER_TASK`` rows.

    ``days`` holds (day number, first partition, partition count) tuples. Large days are split over
    dedicated partitions and small days are packed together. Hash partitioning would overload some
    partitions through collisions.

    ``is_flooded`` means that a single minute exceeds ``ROWS_PER_TASK``. Its rows may all have the
    same key, so duplicates must then be reduced map-side before repartitioning.
    """

    tasks: int
    days: list[tuple[int, int, int]]
    is_flooded: bool

    @classmethod
    def of(cls, rows: DataFrame, time: str) -> "DayShares":
        """Build a plan by counting ``rows`` by ``time``. Collects only two counts per day to the driver."""
        minute_counts = rows.groupBy(
            _day_number(time).alias("day"), F.hour(time), F.minute(time)
        ).count()
        day_counts = sorted(
            minute_counts.groupBy("day").agg(F.sum("count"), F.max("count")).collect()
        )
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        target_rows = sum(count for _, count, _ in day_counts) / parallelism
        days = []
        num_partitions = 0
        partition_rows = math.inf
        for day, count, _ in day_counts:
            day_partitions = math.ceil(count / ROWS_PER_TASK)
            if partition_rows >= target_rows or partition_rows + count > ROWS_PER_TASK:
                num_partitions = num_partitions + day_partitions
                partition_rows = 0
            days.append((day, num_partitions - day_partitions, day_partitions))
            partition_rows += count
        return cls(
            max(num_partitions, parallelism),
            days,
            any(peak > ROWS_PER_TASK for *_, peak in day_counts),
        )

    def deal(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Repartition ``rows`` by a new ``SALT_COLUMN`` derived from ``key``.

        The first key column must be the timestamp. A window or aggregation over the key and the
        salt needs no further shuffle. Days missing from the plan are spread over all partitions.
        """
        days = create_small_df(
            rows.sparkSession, self.days, "_day int, _first int, _width int"
        )
        # This coalesce moves no data. It adds a codegen boundary between staging and partitioning,
        # whose combined generated code can be too large for the JVM to compile.
        rows = rows.coalesce(2**31 - 1)
        joined = rows.join(
            F.broadcast(days), _day_number(key[0]) == F.col("_day"), "left"
        )
        first_partition = F.coalesce("_first", F.lit(0))
        day_partitions = F.coalesce("_width", F.lit(self.tasks))
        salt = (first_partition + F.pmod(F.xxhash64(*key), day_partitions)).cast("int")
        return (
            joined.withColumn(SALT_COLUMN, salt)
            .drop(*days.columns)
            .repartitionById(self.tasks, SALT_COLUMN)
        )


def _day_number(time: str) -> Column:
    return F.coalesce(F.unix_date(F.col(time).cast("date")), F.lit(_NULL_DAY_SENTINEL))
