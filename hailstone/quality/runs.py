"""Run data quality rules against relations and record the results."""

import logging
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstone.operators.frames import any_of, explode_variants, union_by_name
from hailstone.quality.rules import (
    ERROR,
    PASS,
    WARN,
    Frames,
    Relationship,
    RowRule,
    Rule,
)
from hailstone.runtime import run_concurrently, create_small_df
from hailstone.sources.store import Table, TableStore, WriteResult

log = logging.getLogger(__name__)

_RULE_SCHEMA = "relation_name string, test_kind string, column_name string"
_OUTCOME_SCHEMA = f"{_RULE_SCHEMA}, failures bigint, status string"
_VIOLATION_SCHEMA = f"rule_no int, {_RULE_SCHEMA}, failures bigint, record string"


@dataclass(frozen=True)
class Outcome:
    """A rule and its failure count. None means a required relation is missing, which is an error."""

    rule: Rule
    failures: int | None

    @property
    def status(self) -> str:
        if self.failures is None:
            return ERROR
        return self.rule.severity if self.failures else PASS


class RelationCheckResult(NamedTuple):
    """A relation's row count and the outcomes of its rules."""

    row_count: int
    outcomes: list[Outcome]


def run_checks(
    spark: SparkSession,
    relations: Frames,
    rules: Sequence[Rule],
    missing_relations: Collection[str] = (),
) -> list[Outcome]:
    """Count failures for every rule without failing fast. Relations are checked concurrently."""

    def count_failures(relation_rules: list[Rule]) -> dict[Rule, int]:
        return _count_violations(
            violating_rows(spark, relations, relation_rules), relation_rules
        )

    rule_groups = group_rules_by_relation(
        _get_runnable_rules(relations, rules, missing_relations)
    ).values()
    results = run_concurrently(
        spark,
        [partial(count_failures, relation_rules) for relation_rules in rule_groups],
    )
    failures = {rule: count for result in results for rule, count in result.items()}
    return [Outcome(rule, failures.get(rule)) for rule in rules]


def record_checks(
    store: TableStore,
    table: Table,
    relations: Frames,
    rules: Sequence[Rule],
    missing_relations: Collection[str] = (),
) -> list[Outcome]:
    """Like ``run_checks``, but overwrite ``table`` with the violations and count failures from it."""
    runnable_rules = _get_runnable_rules(relations, rules, missing_relations)

    def write_violations(name: str | None) -> WriteResult:
        relation_rules = {
            number: rule
            for number, rule in enumerate(runnable_rules)
            if rule.relation == name
        }
        return store.write(
            table, _find_violations(store.spark, relations, relation_rules)
        )

    with store.transaction():
        store.forget(table)
        write_tasks = [
            partial(write_violations, name)
            for name in group_rules_by_relation(runnable_rules) or [None]
        ]
        for write_result in run_concurrently(store.spark, write_tasks):
            store.attach(write_result)
        failures = _count_violations(store.read(table), runnable_rules)
    return [Outcome(rule, failures.get(rule)) for rule in rules]


def examine(relations: Frames, name: str, rules: Sequence[Rule]) -> RelationCheckResult:
    """Count a relation's rows and run its rules concurrently."""
    df = relations[name]
    check_task = partial(run_checks, df.sparkSession, relations, rules)
    return RelationCheckResult(
        *run_concurrently(df.sparkSession, [df.count, check_task])
    )


def violating_rows(
    spark: SparkSession, relations: Frames, rules: Sequence[Rule]
) -> DataFrame:
    """Return each violation of ``rules`` as a JSON ``record`` with rule metadata and a ``failures`` count.

    Each relation is scanned once for all its row rules and once more for all its relationship rules.
    """
    return _find_violations(spark, relations, dict(enumerate(rules)))


def require_declared_columns(relations: Frames, rules: Iterable[Rule]) -> None:
    """Raise if a rule references an unknown relation or column, before any Spark job starts."""
    for rule in rules:
        for relation, column in rule.reads():
            if relation not in relations:
                raise ValueError(
                    f"a {rule.kind} rule names the unknown relation {relation!r}"
                )
            if column not in relations[relation].columns:
                raise ValueError(
                    f"a {rule.kind} rule names {column!r}, which {relation} lacks"
                )


def verdict(outcomes: Iterable[Outcome]) -> str:
    """Return the most severe status in ``outcomes``. Only 'error' fails a run."""
    statuses = {outcome.status for outcome in outcomes}
    return next((status for status in (ERROR, WARN) if status in statuses), PASS)


def report_outcomes(title: str, outcomes: Sequence[Outcome]) -> str:
    """Log each failed rule, then log and return the overall status."""
    failed_outcomes = [outcome for outcome in outcomes if outcome.status != PASS]
    for outcome in failed_outcomes:
        reason = (
            f"{outcome.failures} failures of"
            if outcome.failures
            else "a relation is missing for"
        )
        log.info("%s: %s %s", outcome.status, reason, outcome.rule)
    overall_status = verdict(outcomes)
    level = {PASS: logging.INFO, WARN: logging.WARNING, ERROR: logging.ERROR}[
        overall_status
    ]
    log.log(
        level,
        "%s: %s, %d of %d rules broken",
        title,
        overall_status,
        len(failed_outcomes),
        len(outcomes),
    )
    return overall_status


def outcomes_to_df(spark: SparkSession, outcomes: Iterable[Outcome]) -> DataFrame:
    """Return a DataFrame with one row per outcome."""
    rows = [
        (
            outcome.rule.relation,
            outcome.rule.kind,
            outcome.rule.column_name,
            outcome.failures,
            outcome.status,
        )
        for outcome in outcomes
    ]
    return create_small_df(spark, rows, _OUTCOME_SCHEMA)


def group_rules_by_relation(rules: Iterable[Rule]) -> dict[str, list[Rule]]:
    groups = defaultdict(list)
    for rule in rules:
        groups[rule.relation].append(rule)
    return groups


def _get_runnable_rules(
    relations: Frames, rules: Sequence[Rule], missing_relations: Collection[str]
) -> list[Rule]:
    runnable_rules = [
        rule
        for rule in rules
        if not any(relation in missing_relations for relation, _ in rule.reads())
    ]
    require_declared_columns(relations, runnable_rules)
    return runnable_rules


def _count_violations(violations: DataFrame, rules: Sequence[Rule]) -> dict[Rule, int]:
    counts = dict(violations.groupBy("rule_no").agg(F.sum("failures")).collect())
    return {rule: counts.get(number, 0) for number, rule in enumerate(rules)}


def _find_violations(
    spark: SparkSession, relations: Frames, rules: Mapping[int, Rule]
) -> DataFrame:
    rules_by_scan = defaultdict(dict)
    violation_dfs = [] if rules else [create_small_df(spark, [], _VIOLATION_SCHEMA)]
    for number, rule in rules.items():
        if isinstance(rule, RowRule | Relationship):
            rules_by_scan[
                rule.relation,
                (
                    _find_row_violations
                    if isinstance(rule, RowRule)
                    else _find_orphan_keys
                ),
            ][number] = rule
        else:
            violations = rule.violations(relations)
            output_columns = {
                **_rule_metadata_columns(number, rule),
                "record": _record(violations.columns),
            }
            violation_dfs.append(
                violations.select(*output_columns.values()).toDF(*output_columns)
            )
    violation_dfs += [
        scan(relations, relations[name], scan_rules)
        for (name, scan), scan_rules in rules_by_scan.items()
    ]
    return union_by_name(violation_dfs)


def _find_row_violations(
    _: Frames, df: DataFrame, rules: Mapping[int, RowRule]
) -> DataFrame:
    rule_results = explode_variants(
        {**_rule_metadata_columns(n, rule), "is_broken": rule.is_broken(df)}
        for n, rule in rules.items()
    )
    invalid_df = df.filter(any_of(rule.is_broken(df) for rule in rules.values()))
    return (
        invalid_df.select(rule_results, _record(df.columns).alias("record"))
        .filter("is_broken")
        .drop("is_broken")
    )


def _find_orphan_keys(
    relations: Frames, df: DataFrame, rules: Mapping[int, Relationship]
) -> DataFrame:
    columns = sorted({rule.column_name for rule in rules.values()})
    key_counts = df.groupingSets([[name] for name in columns], *columns).agg(
        F.count("*").alias("orphan_rows")
    )
    rule_results = []
    for number, rule in rules.items():
        child_key = F.col(rule.column_name)
        parent_key_alias = f"_listed_{number}"
        parent_keys = relations[rule.parent].select(
            F.col(rule.parent_column).alias(parent_key_alias)
        )
        key_counts = key_counts.join(
            parent_keys, child_key == F.col(parent_key_alias), "left"
        )
        record = _record([rule.column_name, "orphan_rows"])
        is_orphan = child_key.isNotNull() & F.isnull(parent_key_alias)
        rule_results.append(
            {
                **_rule_metadata_columns(number, rule),
                "record": record,
                "is_broken": is_orphan,
            }
        )
    # Duplicate parent keys fan out the join and would double-count violations of other rules on the same column.
    return (
        key_counts.select(explode_variants(rule_results))
        .filter("is_broken")
        .drop("is_broken")
        .distinct()
    )


def _rule_metadata_columns(number: int, rule: Rule) -> dict[str, Column]:
    return {
        "rule_no": F.lit(number),
        "relation_name": F.lit(rule.relation),
        "test_kind": F.lit(rule.kind),
        "column_name": F.lit(rule.column_name),
        "failures": rule.failures().cast("bigint"),
    }


def _record(columns: Sequence[str]) -> Column:
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
