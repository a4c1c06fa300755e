"""Build the warehouse layer by layer, optionally running data tests between layers.

Staging and intermediate relations are views, while the seed and the marts are stored tables. Each
table is read back after it is written, so the aggregate marts are built from the stored fact table.
Every published relation is available in Spark SQL as ``<layer>__<name>``.
"""

from collections import ChainMap
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstone.models.catalog import MODELS, Model, Relations
from hailstone.models.star import ENRICHMENT_INPUTS, enrich_with_zones
from hailstone.operators.frames import sum_or_zero, union_by_name
from hailstone.quality import runs
from hailstone.quality.rules import ERROR, Rule
from hailstone.quality.suite import DATA_TESTS
from hailstone.runtime import (
    run_concurrently,
    materialize,
    scratch_scope,
    create_small_df,
)
from hailstone.settings import Settings
from hailstone.sources.store import Table, TableStore

SKIPPED = "skipped"

RUN_RESULTS = Table("results/relations")
TEST_RESULTS = Table("results/data_tests")
_RUN_SCHEMA = "relation_name string, status string, row_count bigint, tests_run int, tests_failed int"


@dataclass(frozen=True)
class GatedBuildResult:
    """Result of a test-gated build: the overall verdict, per-relation statuses and stored results."""

    verdict: str
    statuses: dict[str, str]
    results: DataFrame
    relations: Relations

    def rows(self, name: str) -> DataFrame:
        """Return a relation as published by this build, or an empty DataFrame if it was skipped."""
        relation = self.relations[name]
        return (
            relation.filter(F.lit(False))
            if self.statuses[name] == SKIPPED
            else relation
        )


def publish_layers(
    relations: Relations, store: TableStore, names: Collection[str] = tuple(MODELS)
) -> None:
    """Build the named relations (all by default) without running tests. Tables are committed atomically."""
    with store.transaction():
        for level in _dependency_levels():
            _publish(
                relations, store, [model for model in level if model.name in names]
            )


@scratch_scope()
def publish_tested_layers(
    relations: Relations, store: TableStore, tests: Sequence[Rule] = DATA_TESTS
) -> GatedBuildResult:
    """Publish and test each relation before building its downstream relations.

    A relation with a failed or skipped dependency is skipped, leaving its stored table unchanged.
    Warnings are non-blocking, and branches unaffected by a failure run to completion.
    """
    runs.require_declared_columns(relations, tests)
    tests_by_relation = runs.group_rules_by_relation(tests)
    statuses = {}
    results = []
    outcomes = []
    test_inputs = ChainMap({}, relations)
    for level in _dependency_levels():
        ready_models = []
        for model in level:
            if any(statuses[name] in (ERROR, SKIPPED) for name in model.inputs):
                statuses[model.name] = SKIPPED
                results.append((model.name, SKIPPED, None, None, None))
            else:
                ready_models.append(model)
        _publish(relations, store, ready_models)
        if MODELS["validated_trips"] in ready_models:
            test_inputs.update(_prepare_trip_views(relations, tests))
        actions = [
            partial(
                runs.examine, test_inputs, model.name, tests_by_relation[model.name]
            )
            for model in ready_models
        ]
        for model, (row_count, model_outcomes) in zip(
            ready_models, run_concurrently(relations.spark, actions)
        ):
            statuses[model.name] = runs.verdict(model_outcomes)
            failed_count = sum(outcome.failures > 0 for outcome in model_outcomes)
            results.append(
                (
                    model.name,
                    runs.verdict(model_outcomes),
                    row_count,
                    len(model_outcomes),
                    failed_count,
                )
            )
            outcomes += model_outcomes

    with store.transaction():
        store.notes["verdict"] = overall_verdict = runs.report_outcomes(
            "build", outcomes
        )
        stored_results, _ = store.publish_together(
            {
                RUN_RESULTS: create_small_df(relations.spark, results, _RUN_SCHEMA),
                TEST_RESULTS: runs.outcomes_to_df(relations.spark, outcomes),
            }
        )
    return GatedBuildResult(overall_verdict, statuses, stored_results, relations)


def open_warehouse(store: TableStore) -> Relations:
    """Register an existing warehouse's views and tables in this session, using its last run's settings."""
    relations = Relations.as_stored(store)
    for name in MODELS.keys() - relations.unpublished():
        relations[name].createOrReplaceTempView(MODELS[name].sql_name)
    return relations


def list_published_relations(spark: SparkSession) -> DataFrame:
    """Return the row and column counts of each published relation, read back by its SQL name."""
    summaries = []
    for model in MODELS.values():
        relation = spark.table(model.sql_name)
        trips_covered = (
            sum_or_zero("trip_count")
            if "trip_count" in relation.columns
            else F.lit(None)
        )
        summaries.append(
            relation.agg(
                F.lit(model.name).alias("relation_name"),
                F.lit(model.layer).alias("layer"),
                F.lit("view" if model.is_view else "table").alias("stored_as"),
                F.lit(len(relation.columns)).alias("column_count"),
                F.count("*").alias("row_count"),
                trips_covered.cast("bigint").alias("trips_covered"),
            )
        )
    return union_by_name(summaries)


def build_warehouse(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Build and publish every layer for the run date in ``settings``, and list the published relations."""
    publish_layers(Relations.over(spark, source, settings), TableStore(spark, target))
    return list_published_relations(spark)


def build_with_test_gates(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Build the warehouse, skipping relations downstream of a failed test. Return per-relation results."""
    relations = Relations.over(spark, source, settings)
    return publish_tested_layers(relations, TableStore(spark, target)).results


def _dependency_levels() -> Iterator[list[Model]]:
    """Yield levels of models in topological order. Models within a level can be built concurrently."""
    pending = dict(MODELS)
    while pending:
        level = [
            model
            for model in pending.values()
            if pending.keys().isdisjoint(model.inputs)
        ]
        yield level
        for model in level:
            del pending[model.name]


def _prepare_trip_views(
    relations: Relations, tests: Sequence[Rule]
) -> dict[str, DataFrame]:
    """Return the validated and enriched trips, deduplicated once, with the columns that ``tests`` read.

    Querying the views directly would repeat the deduplication for every count and every test.
    """
    view_names = ("validated_trips", "enriched_trips")
    validated = relations["validated_trips"]
    tested_cols = {
        column
        for rule in tests
        for relation, column in rule.reads()
        if relation in view_names
    }
    required_cols = [
        name
        for name in validated.columns
        if name in tested_cols or name in ENRICHMENT_INPUTS
    ]
    trips = materialize(validated.select(*required_cols))
    return dict(
        zip(view_names, (trips, enrich_with_zones(trips, relations["stage_zones"])))
    )


def _publish(relations: Relations, store: TableStore, models: Sequence[Model]) -> None:
    if table_models := [model for model in models if not model.is_view]:
        with store.transaction():
            relations.record(store)
            stored_dfs = store.publish_together(
                dict(relations.for_storing(model.name) for model in table_models)
            )
        for model, df in zip(table_models, stored_dfs):
            relations[model.name] = df
    for model in models:
        relations[model.name].createOrReplaceTempView(model.sql_name)
