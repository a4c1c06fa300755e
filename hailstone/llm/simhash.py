"""Near-duplicate detection by Hamming distance between SimHash fingerprints (Charikar, 2002).

Distinct fingerprints are partitioned into shards of bounded size, each shard is indexed with BK-trees,
and the trees are sent only to shards that could contain a match. When split into more blocks than
their Hamming distance, two fingerprints must match exactly on some blocks (Manku, Jain and
Das Sarma, 2007). Sharding on those blocks avoids comparing all shards without missing any match.
"""

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailstone.llm.arrays import bounded_slices, single_row_list_array, iter_rows
from hailstone.llm.bk_trees import Forest
from hailstone.llm.documents import (
    restore_columns,
    row_key,
    stash_columns,
    text_or_empty,
    split_words,
)
from hailstone.llm.tasks import (
    Batches,
    map_batches,
    map_column,
    map_groups,
    get_shuffle_partitions,
)
from hailstone.operators.components import connected_components
from hailstone.operators.duplicates import deduplicate
from hailstone.operators.skew import skew_join
from hailstone.runtime import materialize

ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SLICE_HASHES = 1 << 19
TREE_SIZE = 64

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    shard_size: int = 1 << 16,
    broadcast_nodes: int = 1 << 18,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``is_representative`` for each row.

    Fingerprints are connected if their Hamming distance is at most ``radius``, and ``component_id`` is
    the smallest ``doc_id`` in the connected component. ``key`` is the join key back to the input row;
    see ``keep_representatives``. Trees are broadcast if they total at most ``broadcast_nodes`` nodes
    (16 bytes each), and are shuffled to the same tasks otherwise.

    Text that is null or has no words gets fingerprint 0 and is matched like any other. Duplicate rows
    get the same result. A null ``doc_id`` sorts last, so ``component_id`` is null only if the group has
    no other ID. Other columns are ignored, and empty input returns no rows.
    """
    tokens = split_words(
        F.translate(text_or_empty(), ASCII_UPPERCASE, ASCII_UPPERCASE.lower())
    )
    tokenized_df = docs.select(row_key().alias("key"), tokens.alias("words"))
    hashed_df = tokenized_df.select(
        "key", shingle_hashes(F.col("words"), shingle_words).alias("hashes")
    )
    fingerprint = map_column(_majority_bits, F.col("hashes"), "long")
    fingerprints = materialize(
        hashed_df.select("key", fingerprint.alias("fingerprint"))
    )

    sort_key = F.struct(F.col("key.doc_id").isNull().alias("nameless"), "key")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("copies")
        )
    )
    edges = find_fingerprint_edges(
        distinct_fingerprints.select("fingerprint"), radius, shard_size, broadcast_nodes
    )
    representatives = _with_component_representative(
        distinct_fingerprints, connected_components(edges)
    )
    return skew_join(fingerprints, representatives, "fingerprint", "copies").select(
        "key.doc_id",
        "fingerprint",
        F.col("first.key.doc_id").alias("component_id"),
        (F.col("key") == F.col("first.key")).alias("is_representative"),
        "key",
    )


def keep_representatives(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep one row of ``docs`` per group from ``find_near_duplicate_groups``, even if that row is duplicated.

    Rows are first deduplicated within each task, so copies of a row never pile up in a single task.
    """
    representative_keys = groups.filter("is_representative").select("key").distinct()
    # Matching key types exactly lets the join reuse the ranking's partitioning, so text is shuffled only once.
    key = row_key().cast(representative_keys.schema["key"].dataType)
    stashed_df = stash_columns(
        docs, key=key, variant=F.xxhash64(F.struct("*").cast("string"))
    )
    return restore_columns(
        deduplicate(stashed_df, ["key"], ["variant"]).join(representative_keys, "key"),
        docs,
    )


def shingle_hashes(tokens: Column, size: int) -> Column:
    """Hash each ``size``-word shingle with XXH64 (seed 42). Shorter, non-empty input forms one shingle."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(tokens) - size + 1, F.lit(1)))
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.concat_ws(" ", F.slice(tokens, start, size)))
    )
    return F.when(F.size(tokens) > 0, hashes).otherwise(F.array().cast("array<long>"))


def find_fingerprint_edges(
    fingerprints: DataFrame, radius: int, shard_size: int, broadcast_nodes: int
) -> DataFrame:
    """Return edges (``a``, ``b``) that give the same connected components as all pairs within ``radius``.

    ``fingerprints`` must be distinct and materialized.
    """
    if not 0 <= radius < 32:
        raise ValueError("the radius must be from 0 to 31 bits")
    n_fingerprints = fingerprints.count()
    n_partitions = get_shuffle_partitions(fingerprints.sparkSession)
    masks = build_blocking_masks(radius, n_fingerprints)

    def build_forest(shard: pa.Table) -> pa.Table:
        forest = Forest.grow(shard["fingerprint"].to_numpy(), shard["mask"][0].as_py())
        shard_keys = {name: shard[name][:1] for name in ("cell", "shard", "mask")}
        return pa.table(
            {
                **shard_keys,
                "nodes": single_row_list_array(forest.nodes),
                "edges": single_row_list_array(forest.edges),
            }
        )

    def search_forests(batches: Batches) -> Batches:
        for row in iter_rows(batches):
            forest = Forest(
                row["mask"], row["nodes"].to_numpy(), row["edges"].to_numpy()
            )
            yield _spanning_edges(forest, row["probes"].to_numpy(), radius)

    n_buckets = max(
        math.ceil(2 * n_fingerprints / shard_size),
        math.ceil(4 * n_partitions / len(masks)),
    )
    schema = "cell long, shard long, mask long, nodes array<long>, edges array<long>"
    sharded_df = _shard_fingerprints(fingerprints, masks, n_buckets, shard_size)
    trees = materialize(map_groups(sharded_df, ["cell", "shard"], build_forest, schema))
    probes = trees.select("cell", "shard", F.col("nodes").alias("probes")).repartition(
        n_partitions, "cell", "shard"
    )
    if n_fingerprints * len(masks) <= broadcast_nodes:
        replicated_trees = F.broadcast(trees.withColumnRenamed("shard", "home"))
        shard_pairs = probes.join(replicated_trees, "cell").filter(
            F.col("shard") <= F.col("home")
        )
    else:
        replicated_trees = trees.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), "shard"))
        )
        shard_pairs = probes.join(replicated_trees, ["cell", "shard"])
    return map_batches(shard_pairs, search_forests, "a long, b long")


def build_blocking_masks(radius: int, n_fingerprints: int) -> list[int]:
    """Build bitmasks such that any two fingerprints within ``radius`` match exactly under at least one.

    Using more blocks produces more masks, but wider ones, which keeps trees small as ``n_fingerprints`` grows.
    """
    n_blocks = radius + 1
    while (
        n_fingerprints > TREE_SIZE << (64 // n_blocks * (n_blocks - radius))
        and n_blocks < radius + 3
    ):
        n_blocks += 1
    boundaries = [
        1 << (64 * block_idx // n_blocks) for block_idx in range(n_blocks + 1)
    ]
    block_masks = [high - low for low, high in zip(boundaries, boundaries[1:])]
    unsigned_masks = [
        sum(subset) for subset in combinations(block_masks, n_blocks - radius)
    ]
    return np.array(unsigned_masks, np.uint64).view(np.int64).tolist()


def _shard_fingerprints(
    fingerprints: DataFrame, masks: list[int], n_buckets: int, shard_size: int
) -> DataFrame:
    """Assign each fingerprint to one hash bucket (``cell``) per mask, and split oversized buckets into shards."""
    exploded_df = fingerprints.select(
        "fingerprint", F.posexplode(F.lit(np.array(masks))).alias("number", "mask")
    )
    bucket = F.pmod(
        F.xxhash64(F.col("fingerprint").bitwiseAND(F.col("mask"))), F.lit(n_buckets)
    )
    bucketed_df = exploded_df.select(
        "fingerprint", "mask", (bucket * len(masks) + F.col("number")).alias("cell")
    )
    bucket_sizes = materialize(
        bucketed_df.groupBy("cell").agg(F.count("*").alias("members"))
    )
    shard = F.pmod(
        F.xxhash64("cell", "fingerprint"), F.ceil(F.col("members") / shard_size)
    )
    return (
        skew_join(bucketed_df, bucket_sizes, "cell", "members")
        .withColumn("shard", shard)
        .drop("members")
    )


def _spanning_edges(forest: Forest, probes: np.ndarray, radius: int) -> pa.RecordBatch:
    """Merge matches incrementally with union-find, so a dense cluster emits at most one edge per member."""
    fingerprints, inverse_idx = np.unique(
        np.concatenate([probes, forest.nodes]), return_inverse=True
    )
    parent = np.arange(len(fingerprints))
    for probe_idx, node_idx in forest.search(probes, radius):
        a = inverse_idx[probe_idx]
        b = inverse_idx[len(probes) + node_idx]
        while (is_disjoint := parent[a] != parent[b]).any():
            a = parent[a[is_disjoint]]
            b = parent[b[is_disjoint]]
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while (parent[parent] != parent).any():
                parent = parent[parent]
    non_roots = np.flatnonzero(parent != np.arange(len(fingerprints)))
    return pa.record_batch(
        {"a": fingerprints[non_roots], "b": fingerprints[parent[non_roots]]}
    )


def _with_component_representative(
    fingerprints: DataFrame, components: DataFrame
) -> DataFrame:
    matched_df = materialize(
        fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
    )
    agg_exprs = F.min("first").alias("first"), F.count("*").alias("size")
    representatives = materialize(matched_df.groupBy("component").agg(*agg_exprs))
    updated_df = skew_join(
        matched_df.drop("first"), representatives, "component", "size"
    ).select(fingerprints.columns)
    return materialize(
        fingerprints.join(matched_df, "fingerprint", "left_anti").unionByName(
            updated_df
        )
    )


def _majority_bits(hashes: pa.Array) -> pa.Array:
    """Compute each list's SimHash: the bits that are set in more than half of its hashes."""
    lengths = hashes.value_lengths().to_numpy()
    result = np.zeros((len(hashes), 8), np.uint8)
    for row_slice in bounded_slices(lengths + 256, SLICE_HASHES):
        counts = lengths[row_slice]
        hash_bytes = (
            hashes[row_slice]
            .flatten()
            .to_numpy()
            .astype("<i8", copy=False)
            .view(np.uint8)
            .reshape(-1, 8)
        )
        bin_offsets = np.repeat(np.arange(len(counts)) * 256, counts)
        for byte_idx in range(8):
            histogram = np.bincount(
                bin_offsets + hash_bytes[:, byte_idx], minlength=len(counts) * 256
            ).reshape(-1, 256)
            is_majority = 2 * (histogram @ _BITS_OF_BYTE) > counts[:, None]
            result[row_slice, byte_idx] = np.packbits(
                is_majority, axis=1, bitorder="little"
            )[:, 0]
    return pa.array(result.view("<i8").ravel())
