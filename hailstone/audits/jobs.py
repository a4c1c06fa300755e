"""Audit jobs that run on a directory of source tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstone.audits import billing, deliveries, hazards, zones
from hailstone.audits.clock_changes import find_dst_affected_trips
from hailstone.audits.outages import detect_vendor_outages
from hailstone.audits.weather import compute_weather_revisions
from hailstone.functions.measures import HEAVY_RAIN_MM
from hailstone.models import marts, validation
from hailstone.models.catalog import Relations
from hailstone.models.staging import AMOUNT_COLUMNS, stage_trips, stage_zones
from hailstone.models.validation import ROUTE_KEY, DEDUP_ORDER, TIME_FIRST_KEY, TRIP_KEY
from hailstone.operators.frames import union_by_name
from hailstone.quality.rules import ERROR
from hailstone.runtime import run_concurrently, materialize
from hailstone.settings import TRIP_FILE_TEMPLATE, Settings
from hailstone.sources.store import Table, TableStore
from hailstone.sources.weather import flatten_responses

PASSING_TRIPS = Table("staging/passing_trips")
REJECTED_TRIPS = Table("quarantine/rejected_trips")
FILE_VERDICTS = Table("results/file_verdicts")
ACCEPTED_FILES = Table("raw/accepted_files")
HELD_FILES = Table("quarantine/held_files")

_CODE_COLUMNS = (
    "vendor_id",
    "rate_code_id",
    "payment_type_id",
    "passenger_count",
    "pickup_location_id",
)
_NUMERIC_COLUMNS = (
    *_CODE_COLUMNS,
    "dropoff_location_id",
    "trip_distance_miles",
    *AMOUNT_COLUMNS,
)

# Defaults that analysts are likely to use when filling nulls.
_CANDIDATE_FILL_DEFAULTS = {
    "vendor_id": 0,
    "passenger_count": 1,
    "rate_code_id": 99,
    "payment_type_id": 0,
    "pickup_location_id": 0,
    "dropoff_location_id": 0,
}


def audit_join_fanout(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Report the extra trips and revenue that duplicate ids in the draft zone list would add to a join."""
    relations = Relations.over(spark, source, settings)
    join_keys = {"pickup": "pickup_location_id", "dropoff": "dropoff_location_id"}
    fact = relations.fact(*ROUTE_KEY, "total_amount")
    draft = relations.source("zone_draft")
    findings = hazards.audit_join_fanout(
        fact, join_keys, draft, "locationid", "total_amount"
    )
    return findings.withColumnsRenamed(
        {
            "join_name": "zone_role",
            "key": "location_id",
            "extra_amount": "extra_revenue",
        }
    )


def audit_join_row_loss(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Report the trips and revenue that inner joins to draft zones, calendar or weather would drop."""
    relations = Relations.over(spark, source, settings)
    joins = {
        "pickup_zone": (
            "pickup_location_id",
            relations.source("zone_draft"),
            "locationid",
        ),
        "dropoff_zone": (
            "dropoff_location_id",
            relations.source("zone_draft"),
            "locationid",
        ),
        "calendar": ("pickup_date", relations["dim_dates"], "date_day"),
        "weather": ("pickup_date", relations["stage_weather"], "observation_date"),
    }
    fact = relations.fact(*ROUTE_KEY, "pickup_date", "total_amount")
    findings = hazards.audit_join_row_loss(fact, joins, "total_amount")
    return findings.withColumnsRenamed(
        {"lost_rows": "lost_trips", "lost_amount": "lost_revenue"}
    )


def audit_null_groups(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Find days on which a borough rollup over the draft zones would merge unrelated zones."""
    relations = Relations.over(spark, source, settings)
    fact = relations.fact("pickup_date", "pickup_location_id")
    draft = relations.source("zone_draft")
    findings = hazards.audit_null_groups(
        fact,
        "pickup_location_id",
        draft,
        "locationid",
        label="borough",
        per=["pickup_date"],
    )
    return findings.withColumnsRenamed(
        {
            "merged_keys": "merged_ids",
            "row_count": "trip_count",
            "unmatched_rows": "unmatched_trips",
            "min_key": "min_location_id",
            "max_key": "max_location_id",
        }
    )


def audit_outer_filter(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Count, by month, trips that a filter excluding heavy rain drops only because weather data is missing."""
    relations = Relations.over(spark, source, settings)
    findings = hazards.audit_outer_filter(
        relations.fact("pickup_date"),
        "pickup_date",
        relations["stage_weather"],
        "observation_date",
        keep=F.col("precipitation_mm") < HEAVY_RAIN_MM,
        per=F.trunc("pickup_date", "month").alias("pickup_month"),
    )
    return findings.withColumnsRenamed(
        {
            "row_count": "trip_count",
            "kept_rows": "kept_trips",
            "filtered_rows": "filtered_trips",
            "undecided_rows": "null_measure_trips",
            "unmatched_rows": "unmatched_trips",
        }
    )


def audit_coalesced_key(spark: SparkSession, source: str) -> DataFrame:
    """Flag, by file, code columns where a likely null fill value would collide with existing values."""
    staged = Relations.over(spark, source)["stage_trips"]
    return hazards.audit_coalesced_key(
        staged, _CANDIDATE_FILL_DEFAULTS, per=["source_file"]
    )


def audit_window_ties(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Find trips whose deduplication would be nondeterministic if ordered by file alone."""
    valid = validation.validate_trips(*_load_staged_trips(spark, source, settings))
    ties = hazards.audit_window_ties(
        valid, TIME_FIRST_KEY, DEDUP_ORDER[:1], DEDUP_ORDER[1:]
    )
    return ties.select(validation.trip_id(), "*").drop(*TRIP_KEY)


def audit_null_collapse(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Find weather conditions and decoded labels assigned to both null and non-null values."""
    relations = Relations.over(spark, source, settings)
    trip_days = marts.join_calendar(
        relations.fact("pickup_date").distinct(), relations["dim_dates"]
    )
    weather_findings = hazards.audit_null_collapse(
        marts.join_weather(trip_days, relations["stage_weather"]),
        [
            ("weather_condition", "precipitation_mm"),
            ("weather_condition", "snowfall_cm"),
        ],
    )
    trip_findings = hazards.audit_null_collapse(
        stage_trips(relations.source("yellow_trips"), keep=["store_and_fwd_flag"]),
        [
            ("vendor_name", "vendor_id"),
            ("rate_code_description", "rate_code_id"),
            ("payment_type_description", "payment_type_id"),
            ("is_store_and_forward", "store_and_fwd_flag"),
        ],
    )
    return weather_findings.unionByName(trip_findings)


def audit_tip_payment_mix(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Measure how much of the zones' average tips is explained by their share of card payments."""
    relations = Relations.over(spark, source, settings)
    fact = relations.fact("pickup_location_id", "payment_type_id", "tip_percentage")
    return zones.audit_tip_payment_mix(fact)


def audit_zone_draft_impact(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Report each change in the draft zone list, with the trips and revenue it affects."""
    relations = Relations.over(spark, source, settings)
    fact = relations.fact(*ROUTE_KEY, "total_amount")
    draft = stage_zones(relations.source("zone_draft"))
    return zones.audit_zone_draft_impact(fact, relations["stage_zones"], draft)


def quarantine_rejected_trips(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Split the staged records into a passing and a quarantine table, and return the latter."""
    staged, settings = _load_staged_trips(spark, source, settings)
    rejected, _ = TableStore(spark, target).publish_together(
        {
            REJECTED_TRIPS: validation.rejected_trips(staged, settings),
            PASSING_TRIPS: validation.validate_trips(staged, settings),
        }
    )
    return rejected.drop("_loaded_at")


def load_funnel(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Count the raw records rejected, dropped as duplicates and kept, by file and vendor."""
    return deliveries.compute_load_funnel(*_load_staged_trips(spark, source, settings))


def validate_and_publish_files(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Validate each file independently, publish those without errors, and quarantine the rest in full."""
    relations = Relations.over(spark, source, settings)
    store = TableStore(spark, target)
    results = deliveries.evaluate_file_quality(
        relations["stage_trips"],
        relations["stage_zones"],
        relations["dim_dates"],
        relations.settings,
    )
    raw = relations.source("yellow_trips")
    with store.transaction():
        verdicts = store.replace(FILE_VERDICTS, results)
        failed_files = verdicts.filter(F.col("verdict") == ERROR).select(
            F.col("source_file").alias("filename")
        )
        store.publish_together(
            {
                ACCEPTED_FILES: raw.join(failed_files, "filename", "left_anti").select(
                    *raw.columns
                ),
                HELD_FILES: raw.join(failed_files, "filename", "left_semi").select(
                    *raw.columns
                ),
            }
        )
    return verdicts


def profile_source_files(spark: SparkSession, source: str) -> DataFrame:
    """Profile every numeric column in every file to show how the files differ."""
    return deliveries.profile_files(
        Relations.over(spark, source)["stage_trips"], _NUMERIC_COLUMNS
    )


def stray_dates_by_file(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Count each file's pickups by offset from the file's month, showing which months it affects."""
    return deliveries.count_by_month_offset(
        *_load_staged_trips(spark, source, settings)
    )


def monthly_drift(spark: SparkSession, source: str) -> DataFrame:
    """Measure drift between files in vendor, rate code, payment type, passenger count and pickup zone."""
    return deliveries.compute_file_drift(
        Relations.over(spark, source)["stage_trips"], _CODE_COLUMNS
    )


def charge_mismatches(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Report systematic gaps between a trip's total and the sum of its charges."""
    relations = Relations.over(spark, source, settings)
    return billing.find_charge_mismatches(
        relations.fact("vendor_name", "payment_type_description", *AMOUNT_COLUMNS)
    )


def reversed_charges(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Find refunded trips that still count toward revenue because validation drops the refund record."""
    staged, settings = _load_staged_trips(spark, source, settings)
    return billing.reversed_charges(staged, validation.validate_trips(staged, settings))


def fare_outliers(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Find valid trips whose fare is an outlier for their route."""
    return billing.find_fare_outliers(
        Relations.over(spark, source, settings).fact(*TRIP_KEY, "fare_amount")
    )


def find_near_duplicate_clusters(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Find trips that deduplication missed because they were resent with slightly different timestamps."""
    relations = Relations.over(spark, source, settings)
    return billing.near_duplicate_clusters(
        relations.fact(*TRIP_KEY, "trip_distance_miles")
    )


def restate_daily_revenue(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Compute daily revenue net of refunded and resent trips."""
    relations = Relations.over(spark, source, settings)
    fact = materialize(relations.fact(*TRIP_KEY, "pickup_date", "trip_distance_miles"))
    audit_tasks = [
        partial(billing.reversed_charges, relations["stage_trips"], fact),
        partial(billing.near_duplicate_clusters, fact),
    ]
    return billing.compute_restated_revenue(fact, *run_concurrently(spark, audit_tasks))


def audit_clock_changes(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Find trips that are rejected or whose duration is off by an hour because of a DST transition."""
    return find_dst_affected_trips(*_load_staged_trips(spark, source, settings))


def audit_weather_revisions(spark: SparkSession, source: str) -> DataFrame:
    """Report, by site and month, days revised by later fetches, including weather condition changes."""
    return compute_weather_revisions(
        flatten_responses(Relations.over(spark, source).source("weather_responses"))
    )


def feed_outages(
    spark: SparkSession,
    source: str,
    tables: Sequence[str] = ("yellow_trips", "trips_patchy"),
    trip_file_names: str = TRIP_FILE_TEMPLATE,
) -> DataFrame:
    """Find hour ranges in which one vendor sent no records while the others kept reporting."""
    relations = Relations.over(spark, source)
    staged = union_by_name(stage_trips(relations.source(name)) for name in tables)
    return detect_vendor_outages(staged, trip_file_names)


def _load_staged_trips(
    spark: SparkSession, source: str, settings: Settings | None
) -> tuple[DataFrame, Settings]:
    relations = Relations.over(spark, source, settings)
    return relations["stage_trips"], relations.settings
