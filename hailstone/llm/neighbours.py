"""Approximate nearest neighbour search by inner product, using one HNSW graph per shard.

Rows are hash-partitioned into shards by ``vec_id``, so duplicate vectors do not cause skew. Queries
are grouped into blocks. Each task loads one shard and streams the blocks through it, then the per-shard
top results are merged for each query. The index is shuffled only once, regardless of the query count.
"""

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hailstone.llm.arrays import (
    lengths_to_offsets,
    single_row_list_array,
    ragged_range,
    iter_rows,
    run_starts,
)
from hailstone.llm.hnsw import NO_NODE, SEARCH_BATCH_SIZE, Graph
from hailstone.llm.tasks import Batches, map_batches, map_groups, get_shuffle_partitions
from hailstone.runtime import materialize

INDEX_SCHEMA = """
    dimension int, shard int, vectors array<double>, member_offsets array<long>, member_ids array<long>,
    degree long, layer_sizes array<long>, neighbours array<int>
"""
SEARCH_RESULT_SCHEMA = "query_id long, vec_id long, score double"


def build_index(
    vectors: DataFrame, shard_size: int = 8192, degree: int = 16, beam: int = 64
) -> DataFrame:
    """Build a materialized index over ``vec_id`` and ``embedding``, with one row of flat arrays per shard.

    Duplicate vectors within a shard share one node, with ``member_ids`` in ascending order. Rows are
    dropped if the id is null or the vector is null, zero, or has a null or non-finite component. For
    duplicate ids, the lexicographically smallest vector is kept. Other columns are ignored. Empty input
    returns no shards.
    """

    def build_shard(shard: pa.Table) -> pa.Table:
        ids, points = _ids_and_vectors(shard)
        unique_vectors, node_idx = np.unique(points, axis=0, return_inverse=True)
        rng = np.random.default_rng(shard["part"][0].as_py())
        permutation = rng.permutation(len(unique_vectors))
        unique_vectors = unique_vectors[permutation]
        node_idx = np.argsort(permutation)[node_idx]
        graph = Graph.build(_to_scaled_float32(unique_vectors), degree, beam, rng)
        arrays = {
            "vectors": unique_vectors.ravel(),
            "member_offsets": lengths_to_offsets(np.bincount(node_idx)),
            "member_ids": ids[np.argsort(node_idx, kind="stable")],
            "layer_sizes": graph.layer_sizes,
            "neighbours": graph.neighbours,
        }
        metadata = {
            "dimension": shard["dimension"][:1],
            "shard": shard["part"][:1],
            "degree": [degree],
        }
        return pa.table(
            metadata
            | {name: single_row_list_array(values) for name, values in arrays.items()}
        )

    return materialize(
        map_groups(
            _partition_vectors(vectors, shard_size),
            ["dimension", "part"],
            build_shard,
            INDEX_SCHEMA,
        )
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    beam: int | None = 128,
    block_size: int = 2048,
) -> DataFrame:
    """Return the top ``k`` neighbours found per query: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Scores are double-precision inner products of the original vectors, and ties go to the smaller id.
    A query never matches its own id or a vector of a different dimension. Queries are filtered as in
    ``build_index``. A wider ``beam`` improves recall; ``None`` runs an exact brute-force search.
    """

    def pack_query_block(block: pa.Table) -> pa.Table:
        ids, points = _ids_and_vectors(block)
        metadata = {"dimension": block["dimension"][:1], "block": block["part"][:1]}
        return pa.table(
            metadata
            | {
                "query_ids": single_row_list_array(ids),
                "queries": single_row_list_array(points.ravel()),
            }
        )

    def search_partition(batches: Batches) -> Batches:
        for _, rows in groupby(iter_rows(batches), itemgetter("dimension")):
            shard = next(rows)
            if shard["block"] is None:
                yield from _search_shard(shard, rows, k, beam)

    schema = "dimension int, block int, query_ids array<long>, queries array<double>"
    blocks = materialize(
        map_groups(
            _partition_vectors(queries, block_size),
            ["dimension", "part"],
            pack_query_block,
            schema,
        )
    )
    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    n_blocks = (blocks.agg(F.max("block")).first()[0] or 0) + 1
    # With fewer shards than tasks, replicate each shard and split the query blocks across the replicas.
    n_replicas = min(
        n_blocks, math.ceil(get_shuffle_partitions(index.sparkSession) / n_shards)
    )
    replicas = index.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    )
    shard_queries = blocks.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))
    )
    colocated = (
        replicas.unionByName(
            shard_queries.withColumn("lane", F.col("block") % n_replicas),
            allowMissingColumns=True,
        )
        .repartitionById(
            n_shards * n_replicas, F.col("shard") * n_replicas + F.col("lane")
        )
        .sortWithinPartitions("dimension", F.asc_nulls_first("block"))
    )
    candidates = map_batches(colocated, search_partition, SEARCH_RESULT_SCHEMA)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def measure_recall(
    index: DataFrame, queries: DataFrame, k: int = 20, beam: int = 128
) -> float:
    """Return recall@k for a search with the given ``beam``, using exact search as the ground truth."""
    approximate = search_index(index, queries, k, beam).select(
        "query_id", "vec_id", F.lit(1).alias("hit")
    )
    ground_truth = search_index(index, queries, k, beam=None).join(
        approximate, ["query_id", "vec_id"], "left"
    )
    n_hits, n_expected = ground_truth.agg(F.count("hit"), F.count("*")).first()
    return n_hits / n_expected if n_expected else 1.0


def _partition_vectors(vectors: DataFrame, partition_size: int) -> DataFrame:
    """Deduplicate valid rows by id, add ``dimension``, and hash into partitions of about ``partition_size`` rows."""
    embedding = F.col("embedding")
    is_finite = F.forall(embedding, lambda value: F.abs(value) < math.inf)
    rows = vectors.select(F.col("vec_id").cast("long"), embedding.cast("array<double>"))
    valid_rows = rows.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(embedding, lambda value: value != 0)
    )
    n_partitions = max(1, math.ceil(vectors.count() / partition_size))
    part = F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions)).cast("int")
    deduped = valid_rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    return deduped.withColumns(
        {"dimension": F.size(embedding), "part": part}
    ).repartitionById(n_partitions, "part")


def _ids_and_vectors(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    rows = rows.sort_by("vec_id")
    components = rows["embedding"].combine_chunks().flatten().to_numpy()
    return rows["vec_id"].to_numpy(), components.reshape(len(rows), -1)


def _to_scaled_float32(vectors: np.ndarray) -> np.ndarray:
    """Convert to float32 for graph traversal, dividing magnitudes by their median and clipping to stay in range."""
    magnitudes = np.abs(vectors).max(axis=1, keepdims=True)
    return (
        vectors / magnitudes * (magnitudes / np.median(magnitudes)).clip(1e-12, 1e12)
    ).astype(np.float32)


def _iter_query_batches(
    blocks: Iterator[dict],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each block's query ids and vectors in batches of up to ``SEARCH_BATCH_SIZE``."""
    for block in blocks:
        ids = block["query_ids"].to_numpy()
        splits = range(SEARCH_BATCH_SIZE, len(ids), SEARCH_BATCH_SIZE)
        yield from zip(
            np.split(ids, splits),
            np.split(block["queries"].to_numpy().reshape(len(ids), -1), splits),
        )


def _search_shard(
    shard: dict, blocks: Iterator[dict], k: int, beam: int | None
) -> Batches:
    arrays = {
        name: value.to_numpy()
        for name, value in shard.items()
        if isinstance(value, pa.Array)
    }
    vectors = arrays["vectors"].reshape(-1, shard["dimension"])
    graph = Graph(
        _to_scaled_float32(vectors),
        shard["degree"],
        arrays["layer_sizes"],
        arrays["neighbours"],
    )
    offsets = arrays["member_offsets"]
    for query_ids, queries in _iter_query_batches(blocks):
        if beam is None:
            query_idx, node_idx = _exact_top_k(queries, vectors, k + 1)
        else:
            candidates = graph.search(_to_scaled_float32(queries), max(beam, k + 1))
            query_idx = np.nonzero(candidates != NO_NODE)[0]
            node_idx = candidates[candidates != NO_NODE]
        score = np.zeros(len(node_idx))
        for component in range(shard["dimension"]):
            score += queries[query_idx, component] * vectors[node_idx, component]

        # A node's members tie on score, so only the first k can rank. Take one extra in case of a self-match.
        member_counts = np.minimum(offsets[node_idx + 1] - offsets[node_idx], k + 1)
        vec_id = arrays["member_ids"][ragged_range(offsets[node_idx], member_counts)]
        query_id = np.repeat(query_ids[query_idx], member_counts)
        score = np.repeat(score, member_counts)
        order = np.lexsort((vec_id, -score, query_id))
        order = order[vec_id[order] != query_id[order]]
        starts = run_starts(query_id[order])
        top_k = order[
            ragged_range(starts, np.minimum(np.diff(starts, append=len(order)), k))
        ]
        yield pa.record_batch(
            {
                "query_id": query_id[top_k],
                "vec_id": vec_id[top_k],
                "score": score[top_k],
            }
        )


def _exact_top_k(
    queries: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (query, node) indices for each query's top ``k`` nodes, including ties within rounding error."""
    scores = queries @ vectors.T
    kth_score = np.sort(scores, axis=1)[:, [-min(k, len(vectors))]]
    return np.nonzero(
        scores >= kth_score - 1e-12 * np.abs(scores).max(axis=1, keepdims=True)
    )
