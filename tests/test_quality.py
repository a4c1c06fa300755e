"""Test that each data quality rule passes on valid rows and fails on invalid rows."""

import json
from collections import Counter
from decimal import Decimal
from math import nan

import pytest

from hailstone.functions.money import get_currency
from hailstone.models.catalog import MODELS, ZONE_SEED, Relations
from hailstone.models.staging import stage_trips
from hailstone.plans import build
from hailstone.quality import checks, currency, jobs, rules, runs, stored
from hailstone.quality.contracts import MODEL_CONTRACTS
from hailstone.quality.suite import DATA_TESTS
from hailstone.runtime import create_small_df
from hailstone.sources.store import TableStore
from tests.builders import make_raw_trips_df, rows, trip, write_source

SCHEMA = "id bigint, kind string, amount double"
VALID_ROWS = [(1, "a", 0.1 + 0.2), (2, "b", 0.0), (3, None, None)]
INVALID_ROWS = [
    (1, "a", -1.0),
    (1, "x", 0.005),
    (1, "x", nan),
    *[(None, None, 1.0)] * 2,
    (9, "a", 11.0),
]

# Expected (failure count, violation row count) for each rule on INVALID_ROWS.
EXPECTED_VIOLATIONS = {
    rules.NotNull("t", "id"): (2, 2),
    rules.NonNegative("t", ("id", "amount")): (1, 1),
    rules.Range("t", "amount", checks.Bounds(ge=0, le=10)): (3, 3),
    rules.Money("t", "amount"): (2, 2),
    rules.Unique("t", "id"): (1, 1),
    rules.UniqueCombination("t", ("id", "kind")): (2, 2),
    rules.Grain("t", ("id", "kind")): (2, 2),
    rules.PrimaryKey("t", "id"): (4, 2),
    rules.AcceptedValues("t", "kind", ("a", "b")): (1, 1),
    rules.Relationship("t", "kind", "parent", "kind"): (2, 1),
    rules.Dependency("t", ("id", "kind")): (1, 1),
}


def relations(spark, records):
    return {
        "t": create_small_df(spark, records, SCHEMA),
        "parent": create_small_df(spark, VALID_ROWS, SCHEMA),
    }


def test_all_data_tests_and_contracts_are_declared():
    assert (len(set(DATA_TESTS)), len(set(MODEL_CONTRACTS))) == (34, 40)


@pytest.mark.parametrize("records", [VALID_ROWS, []])
def test_valid_and_empty_relations_pass(spark, records):
    outcomes = runs.run_checks(
        spark, relations(spark, records), list(EXPECTED_VIOLATIONS)
    )
    assert [outcome.failures for outcome in outcomes] == [0] * len(EXPECTED_VIOLATIONS)


def test_every_rule_reports_violations_on_invalid_rows(spark):
    invalid_relations = relations(spark, INVALID_ROWS)
    counts = Counter(
        rows(
            runs.violating_rows(spark, invalid_relations, list(EXPECTED_VIOLATIONS)),
            "test_kind",
        )
    )
    outcomes = runs.run_checks(spark, invalid_relations, list(EXPECTED_VIOLATIONS))
    assert {
        outcome.rule: (outcome.failures, counts[outcome.rule.kind])
        for outcome in outcomes
    } == EXPECTED_VIOLATIONS
    assert rows(
        checks.check_range(invalid_relations["t"], "id", checks.Bounds(gt=1)), "id"
    ) == [1, 1, 1]


def test_warnings_do_not_fail_a_run():
    warning, error = (
        rules.NotNull("t", "id", severity=level) for level in ("warn", "error")
    )
    assert runs.verdict([]) == "pass"
    assert runs.verdict([runs.Outcome(warning, 3), runs.Outcome(error, 0)]) == "warn"
    assert runs.verdict([runs.Outcome(warning, 3), runs.Outcome(error, 1)]) == "error"


@pytest.mark.parametrize(
    "rule",
    [
        rules.NotNull("absent", "id"),
        rules.NotNull("t", "absent"),
        rules.ForeignKey("t", "id", "parent", "absent"),
    ],
)
def test_rule_raises_on_missing_relation_or_column(spark, rule):
    with pytest.raises(ValueError, match="absent"):
        runs.run_checks(spark, relations(spark, VALID_ROWS), [rule])


def test_empty_mart_does_not_reconcile_with_non_empty_fact(spark):
    fact_df = create_small_df(spark, [(Decimal(5),)], "total_amount decimal(10,2)")
    empty_df, matching_df = (
        create_small_df(spark, counts, "trip_count bigint") for counts in ([], [(1,)])
    )
    assert rows(
        checks.check_reconciles(fact_df, {"empty": empty_df, "right": matching_df})
    ) == [("empty", 1, 0)]
    with pytest.raises(checks.DataError):
        checks.require_reconciled(empty_df, 1)


def test_null_in_duplicate_conflicts_only_for_passenger_count(spark):
    changes = [
        {"passenger_count": None},
        {"tip_amount": None},
        {},
        {"fare_amount": 1.0},
        {"extra": 9.0},
    ]
    records = [
        trip(pulocationid=n, **overrides)
        for n, change in enumerate(changes)
        for overrides in ({}, change)
    ]
    staged = {"staged": stage_trips(make_raw_trips_df(spark, records))}
    rule = rules.NoDuplicateConflicts("staged")
    assert rows(rule.violations(staged), "pickup_location_id") == [0, 3]
    assert runs.run_checks(spark, staged, [rule])[0].failures == 2


def test_currency_mismatch_is_reported(spark, caplog):
    eur_df = currency.tag_currency(
        create_small_df(spark, VALID_ROWS, SCHEMA), ["amount"], "EUR"
    )
    assert get_currency(currency.tag_currency(eur_df, ["amount"]), "amount") == "EUR"
    assert "already tagged as EUR" in caplog.text
    assert (
        runs.run_checks(spark, {"t": eur_df}, [rules.Money("t", "amount")])[0].failures
        == 2
    )
    invalid_eur_df = currency.tag_currency(
        create_small_df(spark, INVALID_ROWS, SCHEMA), ["amount"], "EUR"
    )
    assert rows(currency.check_money(invalid_eur_df, ["amount"]), "currency") == [
        "USD",
        "USD",
    ]


def test_run_persists_verdict_and_violating_rows(spark, store, tmp_path):
    source = write_source(tmp_path, [trip(), trip(dolocationid=99)])
    jobs.run_data_tests(
        spark,
        source,
        store.root,
        suite=runs.group_rules_by_relation(DATA_TESTS)["fct_trips"],
    )
    reopened_store = TableStore(spark, store.root)
    (violation,) = reopened_store.read(stored.TEST_VIOLATIONS).collect()
    assert reopened_store.notes["verdict"] == "error"
    assert json.loads(violation.record) == {"dropoff_location_id": 99, "orphan_rows": 1}


def get_relation_folders(store: TableStore) -> dict[str, list[str]]:
    reopened_store = TableStore(store.spark, store.root)
    return {name: reopened_store.folders(model.table) for name, model in MODELS.items()}


def test_checks_detect_drift_without_modifying_tables(spark, store, tmp_path):
    source = write_source(tmp_path, [trip(), trip("2025-02-02")])
    zone_mart = MODELS["daily_zone_performance"]
    build.publish_layers(Relations.over(spark, source), store)
    store.publish(
        zone_mart.table, store.read(zone_mart.table).filter("day(pickup_date) = 1")
    )
    store.publish(
        ZONE_SEED,
        store.read(ZONE_SEED).union(store.read(ZONE_SEED).filter("locationid = 3")),
    )
    folders_before = get_relation_folders(store)

    reconciliation_df = jobs.check_reconciles(spark, source, store.root)
    assert rows(reconciliation_df, "mart_name", "mart_trips", "reconciles") == [
        ("daily_weather_trip_summary", 2, True),
        ("daily_zone_performance", 1, False),
        ("hourly_demand_patterns", 2, True),
    ]
    assert rows(
        jobs.run_data_tests(spark, source, store.root).filter("status != 'pass'")
    ) == [
        ("daily_zone_performance", "reconciles", "*", 1, "error"),
        ("stage_zones", "unique", "location_id", 1, "error"),
        ("zone_lookup", "unique", "locationid", 1, "error"),
    ]
    assert get_relation_folders(store) == folders_before


def test_marts_blocked_by_quality_gate_report_errors_and_stay_unpublished(
    spark, store, tmp_path
):
    source = write_source(tmp_path, [trip(pulocationid=99)])
    build.build_with_test_gates(spark, source, store.root)
    folders_before = get_relation_folders(store)
    blocked_marts = {
        name for name, model in MODELS.items() if "fct_trips" in model.inputs
    }
    for job in (jobs.run_data_tests, jobs.verify_model_contracts):
        errors = rows(
            job(spark, source, store.root).filter("status = 'error'"),
            "relation_name",
            "failures",
        )
        assert set(errors) == {
            ("fct_trips", 1),
            *((name, None) for name in blocked_marts),
        }
    assert (
        rows(jobs.check_reconciles(spark, source, store.root), "reconciles")
        == [False] * 3
    )
    assert get_relation_folders(store) == folders_before and not any(
        folders_before[name] for name in blocked_marts
    )


def test_currency_propagates_to_models_and_eur_fare_fails_contracts(
    spark, store, tmp_path
):
    source = write_source(tmp_path / "source", [])
    eur_df = currency.tag_currency(
        make_raw_trips_df(spark, [trip()]), ["fare_amount"], "EUR"
    )
    eur_df.write.mode("overwrite").parquet(f"{source}/yellow_trips.parquet")
    errors_df = jobs.verify_model_contracts(spark, source, store.root).filter(
        "status = 'error'"
    )
    assert rows(errors_df, "relation_name", "rule_kind") == [
        ("fct_trips", "money"),
        ("stage_trips", "money"),
    ]

    reopened_store = TableStore(spark, store.root)
    currencies_df = stored.verify_currencies(reopened_store)
    assert Counter(rows(currencies_df, "currency")) == {"USD": 35, "EUR": 5}
    eur_columns_df = currencies_df.filter("currency = 'EUR'")
    assert rows(
        eur_columns_df, "relation_name", "column_name", "max_amount", "status"
    ) == [
        ("daily_zone_performance", "avg_fare_amount", 12, None),
        ("enriched_trips", "fare_amount", 12, None),
        ("fct_trips", "fare_amount", 12, "error"),
        ("stage_trips", "fare_amount", 12, "error"),
        ("validated_trips", "fare_amount", 12, None),
    ]
    assert rows(reopened_store.read(stored.CURRENCY_FINDINGS), "found") == [
        "EUR",
        "EUR",
    ]
    parquet_df = spark.read.parquet(
        *reopened_store.read(MODELS["daily_zone_performance"].table).inputFiles()
    )
    assert (
        get_currency(parquet_df, "total_revenue"),
        reopened_store.notes["currency_verdict"],
    ) == ("USD", "error")
