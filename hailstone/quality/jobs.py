"""Data quality jobs for the warehouse built from a directory of source tables.

The first two jobs run all declared data tests and contracts. The others each report on one rule type
in detail, and some also apply it to relations without a contract, such as the draft zone lookup.

A job with a ``target`` validates the existing warehouse there without modifying its relations.
The warehouse is built from ``source`` first only if the target is empty.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstone.functions.codes import PAYMENT_TYPES, RATE_CODES, VENDORS
from hailstone.models.catalog import MODELS, Relations, is_warehouse
from hailstone.models.staging import MONEY_COLUMNS
from hailstone.models.validation import RIDE_KEY, TRIP_KEY, trip_id
from hailstone.operators.frames import union_by_name
from hailstone.plans.build import publish_layers
from hailstone.quality import checks, currency, rules, runs, stored
from hailstone.quality.contracts import MODEL_CONTRACTS, get_declared_rules
from hailstone.quality.suite import (
    DATA_TESTS,
    NON_NEGATIVE_AMOUNTS,
    REQUIRED_TRIP_COLUMNS,
)
from hailstone.runtime import materialize
from hailstone.settings import Settings
from hailstone.sources.store import TableStore

log = logging.getLogger(__name__)

_ACCEPTED_RAW_VALUES = {
    "vendorid": VENDORS,
    "ratecodeid": RATE_CODES,
    "payment_type": PAYMENT_TYPES,
    "store_and_fwd_flag": ("Y", "N"),
}
_CANDIDATE_KEYS = (
    rules.PrimaryKey("zone_draft", "locationid"),
    rules.PrimaryKey("stage_trips", TRIP_KEY),
)
_CANDIDATE_DEPENDENCIES = (
    rules.Dependency("zone_draft", ("locationid", "borough")),
    rules.Dependency("zone_draft", ("locationid", "zone_name")),
    rules.Dependency("fct_trips", ("pickup_zone_name", "pickup_location_id")),
    rules.Dependency("stage_trips", ("payment_type_description", "payment_type_id")),
)
_AGGREGATE_MARTS = (
    "daily_zone_performance",
    "daily_weather_trip_summary",
    "hourly_demand_patterns",
)


def run_data_tests(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
    suite: Sequence[rules.Rule] = DATA_TESTS,
) -> DataFrame:
    """Run every data test on the warehouse and store the outcomes, violations and overall status."""
    store = TableStore(spark, target)
    just_built = _build_if_empty(store, source, settings) and not is_warehouse(
        spark, source
    )
    return stored.run_suite(store, suite, count_rows=False, just_built=just_built)


def verify_model_contracts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
    contracts: Sequence[rules.Rule] = MODEL_CONTRACTS,
) -> DataFrame:
    """Validate the model contracts and summarize the results by relation and rule type.

    Stores one result per violated rule, along with the overall status.
    """
    store = TableStore(spark, target)
    _build_if_empty(store, source, settings)
    return stored.verify_contracts(store, contracts)


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    """Return staged records with a null timestamp, zone or total amount, one row per null value."""
    staged_df = Relations.over(spark, source)["stage_trips"]
    return checks.check_not_null(
        staged_df.select("source_file", *TRIP_KEY), REQUIRED_TRIP_COLUMNS
    )


def check_unique(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Return duplicate trip IDs (before and after validation), draft zone IDs and zone names."""
    relations = Relations.over(spark, source, settings)
    # Equal keys produce equal IDs, so only duplicate keys need to be hashed.
    duplicate_keys = checks.check_unique_combination(relations["stage_trips"], TRIP_KEY)
    duplicates_by_relation = {
        "fct_trips": checks.check_unique(relations.fact("trip_id"), "trip_id"),
        "stage_trips": duplicate_keys.select(trip_id(), "row_count"),
        "zone_draft": checks.check_unique(relations.source("zone_draft"), "locationid"),
        "zone_lookup": checks.check_unique(relations["zone_lookup"], "zone_name"),
    }
    return union_by_name(
        _normalize_value_counts(relation, df)
        for relation, df in duplicates_by_relation.items()
    )


def check_accepted_values(spark: SparkSession, source: str) -> DataFrame:
    """Return raw codes and flags that staging would silently map to 'Unknown' or false."""
    file_count = F.count_distinct("filename").alias("file_count")
    raw_df = Relations.over(spark, source).source("yellow_trips")
    return checks.check_accepted_values(raw_df, _ACCEPTED_RAW_VALUES, file_count)


def check_relationships(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Return foreign key values (zone IDs and dates) that are missing from their dimension table."""
    relations = Relations.over(spark, source, settings)
    relations.share_fact("dropoff_location_id")

    def find_orphan_keys(
        df: DataFrame, foreign_keys: list[rules.ForeignKey]
    ) -> DataFrame:
        parents = {
            key.column_name: (relations[key.parent], key.parent_column)
            for key in foreign_keys
        }
        return checks.check_foreign_keys(df, parents)

    return _check_each_relation(
        relations, get_declared_rules(rules.ForeignKey), find_orphan_keys
    )


def check_unique_combination(spark: SparkSession, source: str) -> DataFrame:
    """Return rides duplicated in the source, with their number of distinct total amounts."""
    distinct_totals = F.count_distinct("total_amount").alias("distinct_totals")
    staged_df = Relations.over(spark, source)["stage_trips"]
    return checks.check_unique_combination(staged_df, RIDE_KEY, distinct_totals)


def check_non_negative(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Return trips with a negative fare, tip or total in staging and in the fact table."""
    relations = Relations.over(spark, source, settings)
    trips_by_relation = {
        "stage_trips": relations["stage_trips"].select(
            trip_id(), *NON_NEGATIVE_AMOUNTS
        ),
        "fct_trips": relations.fact("trip_id", *NON_NEGATIVE_AMOUNTS),
    }
    return union_by_name(
        checks.check_non_negative(trips_df, NON_NEGATIVE_AMOUNTS).select(
            _relation_name(name), "*"
        )
        for name, trips_df in trips_by_relation.items()
    )


def check_reconciles(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Reconcile each stored mart's trips and revenue with the fact table. Missing marts count as empty."""
    store = TableStore(spark, target)
    _build_if_empty(store, source, settings)
    relations = Relations.as_stored(store)
    if "fct_trips" in relations.unpublished():
        raise FileNotFoundError(
            f"the warehouse in {target} has no fact to reconcile with"
        )
    marts = {
        name: relations[name].filter(F.lit(name not in relations.unpublished()))
        for name in _AGGREGATE_MARTS
    }
    return checks.reconciliation(relations["fct_trips"], marts)


def duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return duplicate trip keys in staging, including exact duplicates, with distinct counts per attribute."""
    return checks.find_duplicate_trip_groups(
        Relations.over(spark, source)["stage_trips"]
    )


def check_duplicate_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Return duplicates that conflict on passenger count, distance, fare or tip. These only log a warning."""
    staged_df = Relations.over(spark, source)["stage_trips"]
    conflicts = materialize(checks.check_duplicate_conflicts(staged_df))
    if conflict_count := conflicts.count():
        log.warning("%d trips have duplicate records that disagree", conflict_count)
    return conflicts


def check_primary_keys(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Count null and duplicate keys for each declared primary key and grain, plus two candidate keys."""
    relations = Relations.over(spark, source, settings)
    relations.share_fact("trip_id")
    relations["zone_draft"] = relations.source("zone_draft")
    key_rules = [*get_declared_rules(rules.PrimaryKey, rules.Grain), *_CANDIDATE_KEYS]
    return _check_each_relation(
        relations,
        key_rules,
        lambda df, relation_rules: checks.key_summary(df, relation_rules[0].columns),
    )


def check_ranges(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Return the violation count, min and max per range rule. Failing rows go to the ``range_violations`` view."""
    relations = Relations.over(spark, source, settings)
    range_rules = get_declared_rules(rules.Range)
    relations.share_fact()
    runs.violating_rows(spark, relations, range_rules).createOrReplaceTempView(
        "range_violations"
    )

    def summarize_ranges(df: DataFrame, relation_rules: list[rules.Range]) -> DataFrame:
        return checks.range_summary(
            df, {rule.column_name: rule.bounds for rule in relation_rules}
        )

    return _check_each_relation(relations, range_rules, summarize_ranges)


def check_dependencies(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Summarize violations of the declared functional dependencies and four candidate dependencies."""
    relations = Relations.over(spark, source, settings)
    relations.share_fact(
        "pickup_borough", "pickup_zone_name", "dropoff_location_id", "dropoff_borough"
    )
    relations["zone_draft"] = relations.source("zone_draft")

    def summarize_dependencies(
        df: DataFrame, relation_rules: list[rules.Dependency]
    ) -> DataFrame:
        return checks.dependency_summary(df, [rule.columns for rule in relation_rules])

    return _check_each_relation(
        relations,
        [*get_declared_rules(rules.Dependency), *_CANDIDATE_DEPENDENCIES],
        summarize_dependencies,
    )


def check_money(spark: SparkSession, source: str) -> DataFrame:
    """Return raw amounts with fractional US cents, which staging would round."""
    raw_df = Relations.over(spark, source).source("yellow_trips")
    violations = currency.check_money(raw_df, [*MONEY_COLUMNS.values()])
    return violations.select(
        "filename",
        "vendorid",
        "tpep_pickup_datetime",
        "column_name",
        "raw_amount",
        "currency",
    )


def _build_if_empty(store: TableStore, source: str, settings: Settings | None) -> bool:
    is_empty = not any(model.table in store for model in MODELS.values())
    if is_empty:
        publish_layers(Relations.over(store.spark, source, settings), store)
    return is_empty


def _check_each_relation(
    relations: Relations,
    selected_rules: Sequence[rules.Rule],
    check: Callable[..., DataFrame],
) -> DataFrame:
    """Apply ``check`` to each relation and its rules, and union the results."""
    return union_by_name(
        check(relations[name], relation_rules).select(_relation_name(name), "*")
        for name, relation_rules in runs.group_rules_by_relation(selected_rules).items()
    )


def _relation_name(name: str) -> Column:
    return F.lit(name).alias("relation_name")


def _normalize_value_counts(relation: str, counts: DataFrame) -> DataFrame:
    """Convert (value, count) rows for any column to a common schema."""
    value_column, count_column = counts.columns
    value_text = F.col(value_column).cast("string").alias("value_text")
    return counts.select(
        _relation_name(relation),
        F.lit(value_column).alias("column_name"),
        value_text,
        count_column,
    )
