"""Tests that HNSW nearest neighbour search has high recall, exact scores and deterministic tie-breaking."""

from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from hailstone.llm import jobs
from hailstone.llm.hnsw import NO_NODE, Graph
from hailstone.llm.neighbours import build_index, measure_recall, search_index
from hailstone.runtime import create_small_df
from tests.builders import rows
from tests.llm import brute_force
from tests.llm.corpora import read_table_rows, with_clashing_columns

VECTOR_DISTRIBUTIONS = {
    "scattered": lambda rng, noise: noise,
    "clustered": lambda rng, noise: rng.choice(noise[:15], 3000) + noise / 10,
    "of many lengths": lambda rng, noise: noise * rng.lognormal(size=(3000, 1)),
    "with a giant": lambda rng, noise: np.vstack([noise[:-1], noise[-1] * 1e35]),
}


def create_vectors_df(spark, records):
    return create_small_df(spark, records, "vec_id long, embedding array<double>")


def compute_recall(neighbours: list[tuple], vectors: dict) -> float:
    query_ids = {row[0] for row in neighbours}
    expected = {
        (query_id, *match)
        for query_id in query_ids
        for match in brute_force.nearest(vectors, query_id, 20)
    }
    return len(expected.intersection(neighbours)) / len(expected)


def test_upper_layers_shrink_and_edges_stay_within_layer():
    rng = np.random.default_rng(0)
    graph = Graph.build(rng.normal(size=(1000, 8)).astype(np.float32), 4, 16, rng)
    assert (
        graph.layer_sizes[0] == 1000
        and 200 < graph.layer_sizes[1] < 300
        and len(graph.layer_sizes) > 3
    )
    for level, size in enumerate(graph.layer_sizes):
        for node, slots in enumerate(graph.layer(level)):
            neighbours = slots[slots != NO_NODE].tolist()
            assert (
                len(set(neighbours)) == len(neighbours)
                and node not in neighbours
                and max(neighbours, default=0) < size
            )


@pytest.mark.parametrize("shape", VECTOR_DISTRIBUTIONS)
def test_recall_across_multiple_shards_and_blocks(spark, shape):
    rng = np.random.default_rng(1)
    vectors = dict(
        enumerate(
            VECTOR_DISTRIBUTIONS[shape](rng, rng.normal(size=(3000, 32))).tolist()
        )
    )
    vectors_df = create_vectors_df(spark, vectors.items())
    index_df = build_index(vectors_df, shard_size=1000)
    assert rows(index_df.select(F.explode("member_ids")), "col") == list(vectors)
    queries_df = vectors_df.filter("vec_id % 60 = 0")
    neighbours = rows(
        search_index(index_df, queries_df, block_size=20), "query_id", "vec_id", "score"
    )
    assert len(neighbours) == 50 * 20 and compute_recall(neighbours, vectors) >= 0.95


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    random_vectors = np.random.default_rng(2).uniform(-0.5, 0.5, (900, 2)).tolist()
    vectors_df = create_vectors_df(
        spark, [(n, random_vectors[n] if n % 3 else [1.0, 1.0]) for n in range(900)]
    )
    index_df = build_index(vectors_df, shard_size=300)
    queries_df = vectors_df.filter("vec_id = 3")
    expected = [0, *range(6, 63, 3)]
    assert rows(search_index(index_df, queries_df)) == [
        (3, rank, n, 2.0) for rank, n in enumerate(expected, 1)
    ]
    assert measure_recall(index_df, queries_df) == 1


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [nan, 1.0], [inf, 1.0]]
    valid_records = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [1e100, 2.0]),
        (2, [-1.0, 1.0]),
        (2, [5.0, 5.0]),
    ]
    records = [
        *valid_records,
        (3, [1.0, 1.0, 1.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = with_clashing_columns(create_vectors_df(spark, records))
    assert rows(
        search_index(build_index(vectors_df), vectors_df.filter("vec_id != 1"))
    ) == [
        (0, 1, 1, 1e100),
        (0, 2, 2, -1.0),
        (2, 1, 0, -1.0),
        (2, 2, 1, -1e100),
    ]


def test_queries_search_only_shards_with_matching_dimension(spark):
    records = [(n, [float(n), 1.0]) for n in range(1, 40)] + [(50, [1.0, 2.0, 3.0])]
    index_df = build_index(create_vectors_df(spark, records), shard_size=10)
    queries_df = create_vectors_df(
        spark, [(100, [1.0]), (101, [1.0, 0.0]), (102, [1.0] * 3), (103, [1.0] * 4)]
    )
    result_df = search_index(index_df, queries_df, k=2, block_size=1)
    assert rows(result_df) == [
        (101, 1, 39, 39.0),
        (101, 2, 38, 38.0),
        (102, 1, 50, 6.0),
    ]


def test_empty_input_returns_no_rows(spark):
    vectors_df = create_vectors_df(spark, [])
    assert search_index(build_index(vectors_df), vectors_df).isEmpty()


def test_job_meets_recall_target(spark, small):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_table_rows(small, "embeddings")
    }
    neighbours = rows(
        jobs.find_nearest_neighbours(spark, small), "query_id", "vec_id", "score"
    )
    assert len(neighbours) == 20 * sum(vec_id % 20 == 0 for vec_id in vectors)
    assert compute_recall(neighbours, vectors) >= 0.95
