"""Tests comparing the generic operators with brute-force results on random data with ties, nulls and key skew."""

import random
from collections import defaultdict
from datetime import datetime, time, timedelta
from itertools import combinations

from pyspark.sql import functions as F

from hailstone.operators.components import connected_components
from hailstone.operators.intervals import daily_peak_overlap, merge_intervals
from hailstone.operators.proximity import cluster_close_points
from hailstone.operators.quantiles import nearest_rank, upper_median, values_at_ranks
from hailstone.runtime import create_small_df
from tests.builders import rows


def get_components_from_labels(node_labels) -> set[frozenset]:
    nodes_by_label = defaultdict(set)
    for node, label in node_labels:
        nodes_by_label[label].add(node)
    return {
        frozenset(component)
        for component in nodes_by_label.values()
        if len(component) > 1
    }


def get_components_from_edges(edges) -> set[frozenset]:
    components = set()
    for edge in edges:
        connected = {
            component for component in components if component.intersection(edge)
        }
        components = components - connected | {frozenset(edge).union(*connected)}
    return components


def test_values_at_ranks_match_full_sort(spark):
    rng = random.Random(1)
    values_by_group = {
        "hot": [
            rng.choice([7.0, 7.0 + rng.random() / 1000, rng.gauss(0, 50)])
            for _ in range(1000)
        ],
        None: [-1e300, -0.0, 0.0, 1e300],
        "single": [3.0],
    }
    records = [
        (group, value)
        for group, values in values_by_group.items()
        for value in [*values, None]
    ]
    df = create_small_df(
        spark, [*records, ("blank", None)], "name string, value double"
    )
    ranks = {
        "p1": nearest_rank(1),
        "low": nearest_rank(50),
        "high": upper_median,
        "top": nearest_rank(100),
    }
    expected = set()
    for group, values in values_by_group.items():
        values, n = sorted(values), len(values)
        expected.add(
            (
                group,
                n,
                values[(n + 99) // 100 - 1],
                values[(n - 1) // 2],
                values[n // 2],
                values[-1],
            )
        )
    for few_values in (False, True):
        assert (
            set(
                rows(
                    values_at_ranks(df, ["name"], "value", ranks, few_values=few_values)
                )
            )
            == expected
        )


def test_daily_peak_overlap_matches_brute_force(spark):
    rng = random.Random(2)
    base_time = datetime(2025, 3, 8, 23)
    step = timedelta(seconds=20)
    intervals = [
        ("until midnight", base_time, base_time + timedelta(hours=1)),
        ("long", base_time, base_time + timedelta(2)),
    ]
    for _ in range(300):
        start = (
            base_time
            + step * rng.randrange(700)
            + timedelta(microseconds=rng.choice([0, 0, 1]))
        )
        intervals.append(
            (rng.choice(["a", "a", None]), start, start + step * rng.randint(1, 90))
        )

    daily_segments = defaultdict(list)
    for group, start, end in intervals:
        midnight = datetime.combine(start, time())
        while midnight < end:
            daily_segments[group, midnight.date()].append((max(start, midnight), end))
            midnight += timedelta(1)
    expected = set()
    for key, segments in daily_segments.items():
        overlap_counts = {
            ts: sum(start <= ts < end for start, end in segments)
            for ts, _ in sorted(segments)
        }
        peak_at = max(overlap_counts, key=overlap_counts.get)
        expected.add((*key, len(segments), overlap_counts[peak_at], peak_at))

    df = create_small_df(
        spark, intervals, "name string, start timestamp_ntz, end timestamp_ntz"
    )
    assert set(rows(daily_peak_overlap(df, ["name"], "start", "end"))) == expected


def test_nested_interval_does_not_truncate_merged_interval(spark):
    def make_ts(minute: int) -> datetime:
        return datetime(2025, 1, 1, 0, minute)

    minute_ranges = [(0, 30), (0, 1), (2, 3), (35, 36), (42, 42), (42, 43)]
    intervals = [(1, make_ts(start), make_ts(end)) for start, end in minute_ranges]
    df = create_small_df(
        spark, intervals, "name int, start timestamp_ntz, end timestamp_ntz"
    )
    merged_df = merge_intervals(
        df, ["name"], "start", "end", "5 minutes", F.count("*").alias("parts")
    )
    assert rows(merged_df) == [
        (1, make_ts(0), make_ts(36), 4),
        (1, make_ts(42), make_ts(43), 2),
    ]


def test_connected_components_handles_long_chain_star_and_pair(spark):
    chain = [(n, n + 1) for n in range(100)]
    star = [(1000, 1001 + n) for n in range(50)]
    edges = [*chain, *star, (-1, -2), (-2, -1)]
    components_df = connected_components(
        create_small_df(spark, edges, "a bigint, b bigint")
    )
    assert get_components_from_labels(rows(components_df)) == get_components_from_edges(
        edges
    )


def test_proximity_clusters_match_pairwise_comparison(spark):
    rng, max_distance = random.Random(3), 5
    points = [
        (n, rng.choice([1, 2, 3, None]), rng.randrange(90), rng.randrange(90))
        for n in range(500)
    ]
    points += [
        (500 + n, 9, rng.randrange(3, 8), rng.randrange(3, 8)) for n in range(250)
    ]
    edges = [
        (a[0], b[0])
        for a, b in combinations(points, 2)
        if a[1] == b[1]
        and abs(a[2] - b[2]) <= max_distance
        and abs(a[3] - b[3]) <= max_distance
    ]
    df = create_small_df(spark, points, "id int, kind int, x bigint, y bigint")
    cluster_labels = (
        cluster_close_points(df, ["kind"], "x", "y", max_distance)
        .select("id", "cluster")
        .collect()
    )
    assert get_components_from_labels(cluster_labels) == get_components_from_edges(
        edges
    )
