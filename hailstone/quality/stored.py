"""Data quality checks for an existing warehouse.

These checks never build, repair or publish a relation, so drifted tables are detected but left
unchanged. Findings are written to the store's ``results`` layer. A rule on a missing table reports
an error, and all other rules still run.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailstone.functions.money import get_currency
from hailstone.models.catalog import MODELS, Relations
from hailstone.models.validation import TRIP_KEY, trip_id, validated_trips
from hailstone.operators.frames import union_by_name
from hailstone.plans.build import TEST_RESULTS
from hailstone.quality import runs
from hailstone.quality.checks import check_unique
from hailstone.quality.contracts import MODEL_CONTRACTS, get_declared_rules
from hailstone.quality.currency import currency_summary, money_columns
from hailstone.quality.rules import ERROR, PASS, Money, Rule
from hailstone.quality.suite import DATA_TESTS
from hailstone.runtime import (
    run_concurrently,
    materialize,
    scratch_scope,
    create_small_df,
)
from hailstone.sources.store import Table, TableStore

TEST_VIOLATIONS = Table("results/test_violations")
CONTRACT_FINDINGS = Table("results/contract_findings")
CURRENCY_FINDINGS = Table("results/currency_findings")


def run_suite(
    store: TableStore,
    suite: Sequence[Rule] = DATA_TESTS,
    count_rows: bool = True,
    just_built: bool = False,
) -> DataFrame:
    """Run data tests, store the violations, outcomes and verdict, and return the outcomes.

    If ``count_rows`` is set, each outcome includes its relation's row count in ``relation_rows``. If
    ``just_built`` is set, the build's deduplicated trips are reused instead of being recomputed.
    """
    with scratch_scope(), store.transaction():
        relations = _open_warehouse_for_suite(store, suite, just_built)
        outcomes = runs.record_checks(
            store, TEST_VIOLATIONS, relations, suite, relations.unpublished()
        )
        store.notes["verdict"] = runs.report_outcomes("data tests", outcomes)
        results = runs.outcomes_to_df(store.spark, outcomes)
        if count_rows:
            tested = sorted(
                runs.group_rules_by_relation(suite).keys() - relations.unpublished()
            )
            counts = zip(
                tested,
                run_concurrently(
                    store.spark, [relations[name].count for name in tested]
                ),
            )
            counts_df = create_small_df(
                store.spark, counts, "relation_name string, relation_rows bigint"
            )
            results = results.join(counts_df, "relation_name", "left")
        return store.replace(TEST_RESULTS, results.coalesce(1))


def verify_contracts(
    store: TableStore, contracts: Sequence[Rule] = MODEL_CONTRACTS
) -> DataFrame:
    """Validate model contracts, store a finding per failed rule, and summarize by relation and rule kind."""
    relations = Relations.as_stored(store)
    outcomes = runs.run_checks(
        store.spark, relations, contracts, relations.unpublished()
    )
    results = create_small_df(
        store.spark,
        [
            (o.rule.relation, o.rule.kind, list(o.rule.columns), o.failures)
            for o in outcomes
        ],
        "relation_name string, rule_kind string, columns array<string>, failures bigint",
    )
    has_failed = ~F.col("failures").eqNullSafe(0)
    with store.transaction():
        store.notes["contract_verdict"] = runs.report_outcomes(
            "model contracts", outcomes
        )
        store.replace(CONTRACT_FINDINGS, results.filter(has_failed))
    return results.groupBy("relation_name", "rule_kind").agg(
        F.count("*").cast("int").alias("rule_count"),
        F.sum("failures").alias("failures"),
        F.when(F.bool_or(has_failed), ERROR).otherwise(PASS).alias("status"),
    )


def verify_currencies(store: TableStore) -> DataFrame:
    """Return every published column that has a currency, with a ``status`` where a currency rule applies.

    Stores the verdict and one finding for each rule whose column has a mismatched or missing currency.
    """
    relations = Relations.as_stored(store)
    published = {
        name: relations[name] for name in MODELS if name not in relations.unpublished()
    }
    actual = {
        rule: (
            get_currency(published[rule.relation], rule.column_name)
            if rule.relation in published
            else None
        )
        for rule in get_declared_rules(Money)
    }
    outcomes = [
        runs.Outcome(rule, int(currency != rule.currency))
        for rule, currency in actual.items()
    ]
    results = create_small_df(
        store.spark,
        [
            (
                o.rule.relation,
                o.rule.column_name,
                o.rule.currency,
                actual[o.rule],
                o.status,
            )
            for o in outcomes
        ],
        "relation_name string, column_name string, declared string, found string, status string",
    )
    with store.transaction():
        store.notes["currency_verdict"] = runs.report_outcomes("currencies", outcomes)
        store.replace(CURRENCY_FINDINGS, results.filter(F.col("status") != PASS))
    summary = union_by_name(
        currency_summary(df).withColumn("relation_name", F.lit(name))
        for name, df in published.items()
        if money_columns(df)
    )
    return summary.join(
        results.drop("declared", "found"), ["relation_name", "column_name"], "left"
    )


def _open_warehouse_for_suite(
    store: TableStore, suite: Sequence[Rule], just_built: bool
) -> Relations:
    """Open the warehouse, computing the ``validated_trips`` columns that ``suite`` needs at most once."""
    relations = Relations.as_stored(store)
    dependencies = {dependency for rule in suite for dependency in rule.reads()}
    required = {
        column for relation, column in dependencies if relation == "validated_trips"
    }
    if any(relation == "enriched_trips" for relation, _ in dependencies):
        relations["validated_trips"] = materialize(relations["validated_trips"])
    elif (
        just_built
        and required == {"trip_id"}
        and check_unique(relations["zone_lookup"], "locationid").isEmpty()
    ):
        # With unique zone ids the join can't fan out, so the fact table has exactly the view's trip ids.
        relations["validated_trips"] = relations["fct_trips"].select("trip_id")
    elif required == {"trip_id"}:
        # The id is derived from the trip key, so deduplication needs no tie-breaker columns.
        trips = validated_trips(relations["stage_trips"], relations.settings, order=())
        relations["validated_trips"] = materialize(trips.select(*TRIP_KEY)).select(
            trip_id()
        )
    elif available := [
        name for name in relations["validated_trips"].columns if name in required
    ]:
        relations["validated_trips"] = materialize(
            relations["validated_trips"].select(*available)
        )
    return relations
