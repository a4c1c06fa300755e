"""Record-level streaming jobs: validating and routing incoming records, and monitoring data quality."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hailstone.models.staging import stage_trips
from hailstone.models.validation import rejected_trips, rule_failures, validate_trips
from hailstone.runtime import run_concurrently
from hailstone.settings import Settings
from hailstone.sources.store import Table, TableStore
from hailstone.streaming.feeds import Feed, start_job

VALID_RECORDS = Table("streaming/passing_records")
QUARANTINED_RECORDS = Table("streaming/quarantined_records")
QUALITY_COUNTS = Table("streaming/quality_counts")

# A rule triggers an alert when its failure rate exceeds this percentage.
ALERT_THRESHOLD_PERCENT = 1


def start_staging(store: TableStore, feed: Feed, settings: Settings) -> StreamingQuery:
    """Start a job that stages incoming records and appends each to the valid or quarantine table."""

    def route_records(staged: DataFrame) -> None:
        append_tasks = [
            partial(store.append, VALID_RECORDS, validate_trips(staged, settings)),
            partial(
                store.append, QUARANTINED_RECORDS, rejected_trips(staged, settings)
            ),
        ]
        run_concurrently(store.spark, append_tasks)

    records = stage_trips(feed.read(store.spark))
    return start_job(
        store,
        "staging",
        feed,
        records,
        route_records,
        [VALID_RECORDS, QUARANTINED_RECORDS],
    )


def read_staged_records(store: TableStore) -> DataFrame:
    """Union the valid and quarantined records from ``start_staging``, with an ``is_valid`` flag."""
    valid = store.read(VALID_RECORDS).withColumn("is_valid", F.lit(True))
    quarantined = store.read(QUARANTINED_RECORDS).withColumn("is_valid", F.lit(False))
    return valid.unionByName(quarantined.drop("failed_rules")).drop("_loaded_at")


def failure_rates(staged: DataFrame, settings: Settings) -> DataFrame:
    """Compute each rule's failure count and rate per file and vendor, for batch or streaming input."""
    rule_counts = [
        F.struct(
            F.lit(name).alias("rule_name"), F.count_if(is_failure).alias("rows_failed")
        )
        for name, is_failure in rule_failures(settings).items()
    ]
    group_cols = ["source_file", "vendor_name"]
    seen = F.col("rows_seen")
    failed = F.col("rows_failed")
    return (
        staged.groupBy(*group_cols)
        .agg(F.count("*").alias("rows_seen"), F.array(*rule_counts).alias("rules"))
        .select(*group_cols, seen, F.inline("rules"))
        .select(*group_cols, "rule_name", seen, failed)
        .withColumns(
            {
                "failure_rate": failed / seen,
                "is_alert": failed * 100 > seen * ALERT_THRESHOLD_PERCENT,
            }
        )
    )


def start_quality_monitor(
    store: TableStore, feed: Feed, settings: Settings
) -> StreamingQuery:
    """Start a job that keeps the ``failure_rates`` table up to date.

    The state is only one row per file and vendor, so a few shuffle partitions are enough. Spark
    fixes the number of state partitions on the job's first run.
    """
    rates = failure_rates(stage_trips(feed.read(store.spark)), settings)
    publish = partial(store.replace, QUALITY_COUNTS)
    return start_job(store, "quality", feed, rates, publish, output_mode="complete")
