"""Test the physical plan properties that jobs need to scale to very large tables."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailstone.audits import jobs as audits
from hailstone.models import jobs as models
from hailstone.models.catalog import Relations
from hailstone.models.validation import ROUTE_KEY
from hailstone.operators.skew import skew_join, prefix_scan
from hailstone.quality import jobs as quality
from hailstone.quality.rules import Relationship
from hailstone.quality.runs import violating_rows
from hailstone.quality.suite import DATA_TESTS
from hailstone.reports import jobs as reports
from tests.builders import rows, trip, write_source
from tests.comparing import assert_same_rows

# HotSpot does not JIT-compile methods above this bytecode size, so they run three times slower.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def explain(capsys):
    def capture_plan(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def static(spark):
    """Return a session with AQE disabled, so final plans can be inspected before execution."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


def test_fact_shuffles_once_after_partial_deduplication(static, small, explain):
    plan = explain(Relations.over(static, small)["fct_trips"])
    post_shuffle, pre_shuffle = plan.split("Exchange hashpartitioning")
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle)
    assert post_shuffle.count("BroadcastHashJoin") == 2
    assert re.search(r"PushedFilters: .*GreaterThan\(trip_distance,0.0\)", pre_shuffle)


def test_zone_lookup_above_threshold_is_not_broadcast(spark, static, small, explain):
    static.conf.set("spark.sql.autoBroadcastJoinThreshold", "10")
    fact_df = Relations.over(static, small)["fct_trips"]
    assert "Broadcast" not in explain(fact_df)
    assert_same_rows(fact_df, Relations.over(spark, small)["fct_trips"])


def test_key_projection_prunes_columns_and_avoids_sort_and_join(static, small, explain):
    plan = explain(Relations.over(static, small).fact(*ROUTE_KEY, "pickup_date"))
    assert "Sort" not in plan and "Join" not in plan
    assert len(re.search(r"ReadSchema: struct<(.*)>", plan)[1].split(",")) == 10


def test_fact_codegen_stays_below_jit_method_size_limit(static, small, explain):
    code = explain(Relations.over(static, small)["fct_trips"], "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))
        < MAX_COMPILED_METHOD_BYTES
    )


@pytest.mark.parametrize(
    "job",
    [
        audits.audit_join_fanout,
        audits.audit_join_row_loss,
        audits.audit_zone_draft_impact,
        audits.charge_mismatches,
        audits.load_funnel,
        audits.profile_source_files,
        quality.check_accepted_values,
        quality.check_money,
        reports.airport_traffic,
        reports.peak_trips_in_progress,
        reports.revenue_rollup,
        reports.route_duration_percentiles,
        reports.route_flows,
        reports.tipping_patterns,
        reports.zone_hourly_balance,
    ],
)
def test_job_scans_once_without_cross_join_single_partition_or_python_udf(
    static, small, explain, job
):
    plan = explain(job(static, small))
    assert plan.count("yellow_trips.parquet") == 1
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition|Python", plan)


@pytest.mark.parametrize("job", [quality.duplicate_groups, audits.audit_window_ties])
def test_duplicate_detection_scans_once_and_aggregates_before_shuffle(
    static, small, explain, job
):
    static.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = explain(job(static, small))
    assert plan.count("yellow_trips.parquet") == 1 and "Join" not in plan
    assert "partial_count" in plan.rpartition("Exchange")[2]


def test_fact_relationship_checks_share_one_scan(static, small, explain):
    relationship_rules = [rule for rule in DATA_TESTS if isinstance(rule, Relationship)]
    plan = explain(
        violating_rows(static, Relations.over(static, small), relationship_rules)
    )
    assert (len(relationship_rules), plan.count("yellow_trips.parquet")) == (3, 1)


def test_fact_writes_one_file_per_day_regardless_of_task_count(
    spark, store, tmp_path, explain
):
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    source = write_source(
        tmp_path, [trip(f"2025-02-0{1 + n % 3} 10:{n:02d}") for n in range(60)]
    )
    files = models.fct_trips(no_coalesce_session, source, store.root).inputFiles()
    assert sorted(file.split("/")[-2] for file in files) == [
        "day=20250201",
        "day=20250202",
        "day=20250203",
    ]

    route_flows_df = reports.route_flows(spark, store.root)
    assert "tpep_pickup_datetime" not in explain(route_flows_df)
    assert rows(route_flows_df, "trip_count") == [60]


def test_skew_join_keeps_hot_key_spread_across_partitions(static):
    static.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = static.range(3000, numPartitions=6).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id)")
    )
    joined_df = skew_join(
        skewed_df, skewed_df.groupBy("key").count().filter("key != 1"), "key", "count"
    )
    assert rows(joined_df, "id") == [0, *range(2, 3000)]
    assert max(rows(joined_df.groupBy(F.spark_partition_id()).count(), "count")) < 1000


def test_prefix_scan_accumulates_per_group_across_range_partitions(static):
    numbers_df = static.range(1, 200).withColumn(
        "kind", F.when(F.col("id") % 10 == 0, "round")
    )
    result_df = prefix_scan(
        numbers_df, ["id"], {"total": (F.sum, "id"), "last": (F.max, "id")}, ["kind"]
    )
    preceding_ids = {
        n: [m for m in range(1, n) if (m % 10 == 0) == (n % 10 == 0)]
        for n in range(1, 200)
    }
    expected = [(n, sum(ids), max(ids, default=0)) for n, ids in preceding_ids.items()]
    assert rows(result_df, "id", "total", "last") == expected
