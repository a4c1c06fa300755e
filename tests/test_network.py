"""Tests for the graph algorithms, using in-memory reference implementations."""

import random

import numpy as np
import pytest

from hailstone.definitions import build_sql_definition
from hailstone.network.flow_rank import flow_rank
from hailstone.network.paths import shortest_paths
from hailstone.runtime import create_small_df
from tests.builders import rows
from tests.comparing import query

EDGE_SCHEMA = "origin bigint, destination bigint, weight bigint"


def build_flow_matrix(source: str) -> tuple[list[int], np.ndarray]:
    zone_ids = sorted(query(source, "FROM zone_lookup")["locationid"].to_pylist())
    flow_matrix = np.zeros((len(zone_ids), len(zone_ids)))
    for row in query(source, build_sql_definition("route_flows")).to_pylist():
        if row["pickup_borough"] is not None and row["dropoff_borough"] is not None:
            route_index = zone_ids.index(row["pickup_location_id"]), zone_ids.index(
                row["dropoff_location_id"]
            )
            flow_matrix[route_index] = row["trip_count"]
    return zone_ids, flow_matrix


def test_flow_rank_warns_when_not_converged(spark, caplog):
    edges_df = create_small_df(spark, [(0, 1, 1), (1, 0, 1), (2, 0, 1)], EDGE_SCHEMA)
    flow_rank(spark.range(3).toDF("node"), edges_df, max_steps=1)
    assert "did not converge" in caplog.text


def test_shortest_paths_match_bellman_ford(spark):
    rng = random.Random(4)
    edges = [
        (rng.randrange(30), rng.randrange(30), rng.randint(1, 3)) for _ in range(60)
    ]
    best_paths = {(source, source): (0, 0) for source in (0, 1, 99)}
    for _ in range(30):
        for (source, node), (cost, hops) in list(best_paths.items()):
            for _, destination, weight in (edge for edge in edges if edge[0] == node):
                candidate = cost + weight, hops + 1
                best_paths[source, destination] = min(
                    best_paths.get((source, destination), candidate), candidate
                )
    sources_df = create_small_df(spark, [(0,), (1,), (99,)], "source bigint")
    paths_df = shortest_paths(sources_df, create_small_df(spark, edges, EDGE_SCHEMA))
    assert rows(paths_df) == sorted(
        (*endpoints, *path) for endpoints, path in best_paths.items()
    )
