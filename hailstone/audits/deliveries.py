"""Audits of the monthly source files: row reconciliation, quality checks, profiling and drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hailstone.functions.money import money_sum
from hailstone.functions.numbers import finite_or_null
from hailstone.models.validation import TRIP_KEY, is_valid
from hailstone.operators.frames import any_of, explode_variants, sum_or_zero
from hailstone.quality.checks import has_conflicting_records
from hailstone.quality.rules import ERROR, PASS, WARN
from hailstone.quality.suite import REQUIRED_TRIP_COLUMNS
from hailstone.runtime import checkpoint
from hailstone.settings import Settings
from hailstone.sources.trip_files import months_after_file


def compute_load_funnel(staged: DataFrame, settings: Settings) -> DataFrame:
    """Count every staged record as rejected, duplicate or kept, by file and vendor.

    Deduplication orders by file first, so a trip's surviving record is in its lowest-sorting file.
    Records are pre-aggregated per trip and file, and only those counts are ranked.
    """
    group_cols = ["source_file", "vendor_name"]
    record_counts = staged.groupBy(*TRIP_KEY, *group_cols).agg(
        F.count("*").alias("records"), F.count_if(is_valid(settings)).alias("valid")
    )
    valid_count = F.col("valid")
    trip_window = Window.partitionBy("pickup_at", *TRIP_KEY).orderBy(
        valid_count == 0, *group_cols
    )
    has_survivor = F.col("survives")
    return (
        record_counts.withColumn(
            "survives", (valid_count > 0) & (F.row_number().over(trip_window) == 1)
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("records").alias("raw_rows"),
            F.sum(F.col("records") - valid_count).alias("rejected_rows"),
            sum_or_zero(valid_count - 1, where=has_survivor).alias(
                "same_file_duplicates"
            ),
            sum_or_zero(valid_count, where=~has_survivor).alias(
                "cross_file_duplicates"
            ),
            F.count_if(has_survivor).alias("kept_rows"),
            money_sum(F.when(has_survivor, F.col("total_amount"))).alias(
                "kept_revenue"
            ),
        )
    )


def evaluate_file_quality(
    staged: DataFrame, zones: DataFrame, dates: DataFrame, settings: Settings
) -> DataFrame:
    """Return the data test verdict each file would get if it were the only input.

    All files are evaluated in one pass by adding the file to the trip key.
    """
    trips = staged.groupBy("source_file", *TRIP_KEY).agg(
        F.count("*").alias("records"),
        F.bool_or(is_valid(settings)).alias("in_fact"),
        has_conflicting_records().alias("conflicts"),
    )
    foreign_keys = {
        "pickup_location_id": zones.select("location_id"),
        "dropoff_location_id": zones.select("location_id"),
        "pickup_date": dates.select("date_day"),
    }
    trips = trips.withColumn("pickup_date", F.col("pickup_at").cast("date"))
    for name, dim_keys in foreign_keys.items():
        trips = trips.join(
            dim_keys.toDF(f"listed_{name}"),
            F.col(name) == F.col(f"listed_{name}"),
            "left",
        )
    is_orphan = any_of(
        F.isnotnull(name) & F.isnull(f"listed_{name}") for name in foreign_keys
    )
    has_null = any_of(F.isnull(name) for name in REQUIRED_TRIP_COLUMNS)
    file_stats = trips.groupBy("source_file").agg(
        F.sum("records").alias("raw_rows"),
        sum_or_zero("records", where=has_null).alias("null_rows"),
        F.count_if("in_fact").alias("fact_rows"),
        F.count_if(F.col("in_fact") & is_orphan).alias("orphan_trips"),
        F.count_if("conflicts").alias("conflict_groups"),
    )
    verdict = (
        F.when(F.col("null_rows") + F.col("orphan_trips") > 0, ERROR)
        .when(F.col("conflict_groups") > 0, WARN)
        .otherwise(PASS)
    )
    return file_stats.withColumn("verdict", verdict)


def profile_files(staged: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute missing, zero, negative and distinct counts and min/max, per file and numeric column."""
    dtypes = dict(staged.dtypes)
    unpivoted = explode_variants(
        {
            "place": F.lit(index),
            "value": finite_or_null(F.col(name).cast("double")),
            # Doubles lack the precision to distinguish large ids.
            "exact": (
                F.col(name) if dtypes[name] == "bigint" else F.lit(0).cast("bigint")
            ),
        }
        for index, name in enumerate(columns)
    )
    value = F.col("value")
    return (
        staged.select("source_file", unpivoted)
        .groupBy("source_file", "place", "value", "exact")
        .count()
        .groupBy(
            "source_file", F.lit(list(columns))[F.col("place")].alias("column_name")
        )
        .agg(
            F.sum("count").alias("row_count"),
            sum_or_zero("count", where=value.isNull()).alias("missing_count"),
            sum_or_zero("count", where=value == 0).alias("zero_count"),
            sum_or_zero("count", where=value < 0).alias("negative_count"),
            F.count(value).alias("distinct_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )


def count_by_month_offset(staged: DataFrame, settings: Settings) -> DataFrame:
    """Count records per file and ``month_offset``, the months from the file's month to the pickup."""
    monthly_counts = staged.groupBy(
        "source_file", F.trunc("pickup_at", "month").alias("month")
    ).agg(
        F.count("*").alias("rows"),
        F.count_if(is_valid(settings)).alias("valid"),
        F.min("pickup_at").alias("first"),
        F.max("pickup_at").alias("last"),
    )
    offset = months_after_file(
        F.col("month"), F.col("source_file"), settings.trip_file_names
    )
    return monthly_counts.groupBy("source_file", offset.alias("month_offset")).agg(
        F.sum("rows").alias("row_count"),
        F.sum("valid").alias("valid_rows"),
        F.min("first").alias("first_pickup_at"),
        F.max("last").alias("last_pickup_at"),
    )


def compute_file_drift(staged: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Measure the distribution drift of each integer column between consecutive files.

    ``drift`` is the total variation distance: 0 for identical distributions, 1 for disjoint ones.
    """
    group_cols = ["source_file", "column_name"]
    unpivoted = staged.unpivot("source_file", list(columns), "column_name", "value")
    value_counts = checkpoint(unpivoted.groupBy(*group_cols, "value").count())
    file_window = Window.partitionBy("column_name").orderBy("source_file")
    file_totals = (
        value_counts.groupBy(*group_cols)
        .agg(F.sum("count").alias("file_rows"))
        .withColumn("previous", F.lag("source_file").over(file_window))
        .withColumn("next", F.lead("source_file").over(file_window))
    )
    # Emit each share twice: to compare with the previous file and, negated, with the next file.
    current_file = F.col("source_file")
    share = F.col("count") / F.col("file_rows")
    signed_shares = explode_variants(
        [
            {
                "source_file": current_file,
                "previous_file": F.col("previous"),
                "share": share,
            },
            {
                "source_file": F.col("next"),
                "previous_file": current_file,
                "share": -share,
            },
        ]
    )
    return (
        value_counts.join(file_totals, group_cols)
        .select(signed_shares, "column_name", "value")
        .dropna(subset=["source_file", "previous_file"])
        .groupBy(*group_cols, "previous_file", "value")
        .agg(F.sum("share").alias("change"), (F.count("*") == 1).alias("one_sided"))
        .groupBy(*group_cols, "previous_file")
        .agg(
            (F.sum(F.abs("change")) / 2).alias("drift"),
            F.count_if(F.col("one_sided") & (F.col("change") > 0)).alias("new_values"),
            F.count_if(F.col("one_sided") & (F.col("change") < 0)).alias("lost_values"),
        )
    )
