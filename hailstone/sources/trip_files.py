"""Monthly trip files: one Parquet file or folder per month, whose schema may drift over time."""

import calendar
import re
from collections import defaultdict
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hailstone.operators.frames import union_by_name
from hailstone.runtime import run_concurrently
from hailstone.settings import TRIP_FILE_TEMPLATE
from hailstone.sources.filesystem import FileSystem
from hailstone.sources.tables import lower_case_columns

_MONTH_PATTERN = r"([0-9]{4})-(0[1-9]|1[0-2])"


@dataclass(frozen=True)
class MonthRange:
    """An inclusive range of months from ``start`` to ``end``, both formatted as ``YYYY-MM``."""

    start: str
    end: str

    def __post_init__(self):
        for month in (self.start, self.end):
            if not re.fullmatch(_MONTH_PATTERN, month):
                raise ValueError(f"{month!r} is not a month written YYYY-MM")
        if self.start > self.end:
            raise ValueError(
                f"the range starts in {self.start}, after it ends in {self.end}"
            )

    @property
    def first_day(self) -> date:
        return date.fromisoformat(f"{self.start}-01")

    @property
    def last_day(self) -> date:
        year, month = map(int, self.end.split("-"))
        return date(year, month, calendar.monthrange(year, month)[1])

    def months(self) -> list[str]:
        years = range(self.first_day.year, self.last_day.year + 1)
        all_months = (
            f"{year:04d}-{month:02d}" for year in years for month in range(1, 13)
        )
        return [month for month in all_months if self.start <= month <= self.end]


def month_paths(
    spark: SparkSession,
    folder: str,
    months: MonthRange,
    template: str = TRIP_FILE_TEMPLATE,
) -> list[str]:
    """Return the path of each month's file. A missing file is an error, not an empty month."""
    paths = [f"{folder}/{template.format(month=month)}" for month in months.months()]
    fs = FileSystem(spark, folder)
    if missing := [path for path in paths if not fs.exists(path)]:
        raise FileNotFoundError(f"trip files have not landed: {', '.join(missing)}")
    return paths


def read_months(
    spark: SparkSession,
    folder: str,
    months: MonthRange,
    template: str = TRIP_FILE_TEMPLATE,
) -> DataFrame:
    """Read the files for ``months``, adding each source file's base name as ``filename``.

    The range selects files, not rows, so out-of-range dates are kept. Each file is read with its own
    schema: columns are matched case-insensitively by name, missing columns are null, and differing
    types are widened. Files with the same schema share one scan.
    """
    paths = month_paths(spark, folder, months, template)
    paths_by_schema = defaultdict(list)
    for path, schema in zip(
        paths, run_concurrently(spark, (partial(_read_schema, spark, p) for p in paths))
    ):
        paths_by_schema[schema].append(path)

    # The last matching path segment is either the monthly file or the folder containing its part files.
    filename = F.regexp_extract(
        "_metadata.file_path", rf".*/({file_name_pattern(template)})(/|\z)", 1
    )
    trips = union_by_name(
        lower_case_columns(
            spark.read.schema(schema)
            .parquet(*schema_paths)
            .withColumn("filename", filename)
        )
        for schema, schema_paths in paths_by_schema.items()
    )
    return trips.select(
        *(f"`{column}`" for column in trips.columns if column != "filename"), "filename"
    )


def with_load_time(df: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Add a constant UTC ``_loaded_at`` timestamp, defaulting to the current time."""
    loaded_at = loaded_at or datetime.now(UTC).replace(tzinfo=None)
    return df.withColumn(
        "_loaded_at", F.lit(loaded_at.isoformat()).cast("timestamp_ntz")
    )


def file_name_pattern(template: str) -> str:
    """Return a regex that matches monthly file names and captures the year and month."""
    return _MONTH_PATTERN.join(re.escape(part) for part in template.split("{month}"))


def months_after_file(timestamp: Column, filename: Column, template: str) -> Column:
    """Count calendar months from the month in ``filename`` to ``timestamp``; null if the name doesn't match."""
    pattern = rf"\A{file_name_pattern(template)}\z"
    year, month = (
        F.regexp_extract(filename, pattern, group).try_cast("int") for group in (1, 2)
    )
    return (F.year(timestamp) - year) * 12 + F.month(timestamp) - month


def _read_schema(spark: SparkSession, path: str) -> StructType:
    return spark.read.parquet(path).schema
