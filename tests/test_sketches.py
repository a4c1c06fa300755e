"""Test that approximate aggregates stay within their stated error bounds."""

import math
import random
from collections import defaultdict

from hailstone.definitions import build_sql_definition
from hailstone.reports import jobs
from hailstone.reports.sketches import QUANTILE_MEASURES, trip_quantiles
from hailstone.runtime import create_small_df
from tests.builders import rows
from tests.comparing import query


def assert_within_rank_error(actual: list, trips: list[dict]) -> None:
    values = defaultdict(list)
    for record in trips:
        for measure in (name for name in QUANTILE_MEASURES if record[name] is not None):
            values[record["pickup_borough"], record["pickup_hour"], measure].append(
                float(record[measure])
            )
    assert {row[:3] for row in actual} == set(values)
    for row in actual:
        sorted_values = sorted(values[row[:3]])
        assert row[3] == len(sorted_values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:], strict=True):
            min_rank = max(1, math.floor((quantile - 0.005) * len(sorted_values)))
            max_rank = min(
                len(sorted_values), math.ceil((quantile + 0.005) * len(sorted_values))
            )
            assert (
                sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]
            )


def test_quantiles_of_small_groups(spark, odd):
    trips = query(odd, build_sql_definition("fct_trips")).to_pylist()
    assert_within_rank_error(rows(jobs.approx_trip_quantiles(spark, odd)), trips)


def test_quantiles_of_large_group_merged_across_partitions(spark):
    rng = random.Random(5)
    records = [
        (None, 8, rng.expovariate(1), float(n), None, float(n // 9000))
        for n in range(30_000)
    ]
    measures_ddl = ", ".join(f"{name} double" for name in QUANTILE_MEASURES)
    fact_df = create_small_df(
        spark, records, f"pickup_borough string, pickup_hour bigint, {measures_ddl}"
    )
    columns = fact_df.columns
    trips = [dict(zip(columns, record)) for record in records]
    assert_within_rank_error(rows(trip_quantiles(fact_df.repartition(23))), trips)


def test_per_file_and_cumulative_distinct_trip_and_route_counts(spark, odd):
    records_by_file = defaultdict(list)
    for record in query(odd, build_sql_definition("judged_records")).to_pylist():
        route = record["pickup_location_id"], record["dropoff_location_id"]
        records_by_file[record["source_file"]].append((record["trip_id"], route))
    actual, cumulative = rows(jobs.approx_distinct_trips(spark, odd)), []
    assert [row[:2] for row in actual] == [
        (name, len(records_by_file[name])) for name in sorted(records_by_file)
    ]
    for name, _, *estimates in actual:
        cumulative += records_by_file[name]
        exact_counts = [
            len(set(values))
            for records in (records_by_file[name], cumulative)
            for values in zip(*records)
        ]
        assert all(
            abs(estimate - n) <= max(2, 0.05 * n)
            for estimate, n in zip(estimates, exact_counts, strict=True)
        )
