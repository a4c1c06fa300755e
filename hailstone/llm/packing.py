"""Sequence packing: fill training sequences with documents while balancing their compute cost.

With attention masked between documents, a piece of ``n`` tokens has a linear cost for the dense
layers and a quadratic cost for attention. Sequences of equal length can therefore differ in cost,
and the most expensive one in a training step becomes a straggler that stalls all other devices.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailstone.llm.arrays import binary_array, lengths_to_offsets
from hailstone.llm.documents import select_id_and_text
from hailstone.llm.tasks import map_groups, get_shuffle_partitions
from hailstone.llm.tokens import TOKEN_ID_DTYPE, Vocabulary
from hailstone.runtime import materialize

PIECE_SCHEMA = """
    doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,
    cost double, ids binary
"""
MAX_POOLS_PER_TASK = 32

# Per-row overhead counted towards a pool's size, in addition to the text.
ROW_BYTES = 64

# Upper bound on the hot keys broadcast for salting: each must exceed 1 / MAX_SALTED_ROWS of the total bytes.
MAX_SALTED_ROWS = 10_000


@dataclass(frozen=True)
class AttentionCost:
    """Cost model for a piece, in units of one token's dense-layer cost. Defaults assume a hidden size of 1,024."""

    linear: float = 1.0
    quadratic: float = 1 / (6 * 1024)

    def of(self, length: int | np.ndarray) -> float | np.ndarray:
        return self.linear * length + self.quadratic * length * length


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    cost: AttentionCost = AttentionCost(),
    pool_bytes: int = 8 << 20,
) -> DataFrame:
    """Pack documents into sequences, returning one row per piece with its document and sequence offsets.

    Documents are hash-partitioned into pools of about ``pool_bytes`` of text, which are tokenized and
    packed independently. Each pool uses the minimum number of sequences, so its total padding is less
    than one sequence. ``ids`` holds a piece's token ids as little-endian unsigned 32-bit integers, and
    the upper 32 bits of ``sequence_id`` hold the pool id.

    A null or empty text is packed as just the end token. Every row is packed, including duplicates and
    rows with a null ``doc_id``. Documents of equal length are ordered by id. Other columns are ignored.
    Empty input returns no pieces.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        _, ids, lengths = zip(*vocabulary.encode(pool["text"].combine_chunks()))
        ids = np.concatenate(ids)
        lengths = np.concatenate(lengths)
        doc_idx, start, length, sequence, offset = np.array(
            sorted(assign_pieces(lengths, capacity, cost))
        ).T
        return pa.table(
            {
                "doc_id": pool["doc_id"].take(doc_idx),
                "start": start,
                "length": length,
                "doc_tokens": lengths[doc_idx],
                "sequence_id": (pool["pool"][0].as_py() << 32) + sequence,
                "offset": offset,
                "cost": cost.of(length.astype(float)),
                "ids": binary_array(ids, lengths_to_offsets(length)),
            }
        )

    return map_groups(
        _assign_pools(select_id_and_text(docs), pool_bytes),
        ["pool"],
        pack_pool,
        PIECE_SCHEMA,
    )


def assign_pieces(
    lengths: np.ndarray, capacity: int, cost: AttentionCost
) -> Iterator[tuple[int, ...]]:
    """Bin-pack one pool, yielding (document, start, length, sequence, offset) for each piece.

    Long documents fill whole sequences first. The remainders are then assigned, longest first, to the
    lowest-cost sequence with enough free space. A remainder is split only if it fits nowhere, in which
    case it fills the sequence with the most free space.
    """
    n_full, remainders = np.divmod(lengths, capacity)
    n_shared = math.ceil(remainders.sum() / capacity)
    for doc_idx, first_seq in zip(
        np.flatnonzero(n_full).tolist(), lengths_to_offsets(n_full[n_full > 0]).tolist()
    ):
        for piece_idx in range(n_full[doc_idx]):
            yield doc_idx, piece_idx * capacity, capacity, n_shared + first_seq + piece_idx, 0

    # Remainders are processed longest first, so a sequence that fits one also fits any later one.
    eligible_heap = [(0.0, sequence, capacity) for sequence in range(n_shared)]
    pending_heap: list[tuple[int, float, int]] = []
    for doc_idx in np.argsort(-remainders, kind="stable").tolist():
        remainder = unassigned = int(remainders[doc_idx])
        while unassigned:
            while pending_heap and -pending_heap[0][0] >= remainder:
                neg_free_space, sequence_cost, sequence = heapq.heappop(pending_heap)
                heapq.heappush(
                    eligible_heap, (sequence_cost, sequence, -neg_free_space)
                )
            if eligible_heap:
                sequence_cost, sequence, free_space = heapq.heappop(eligible_heap)
            else:
                neg_free_space, sequence_cost, sequence = heapq.heappop(pending_heap)
                free_space = -neg_free_space
            length = min(unassigned, free_space)
            yield doc_idx, int(
                lengths[doc_idx]
            ) - unassigned, length, sequence, capacity - free_space
            unassigned -= length
            if length < free_space:
                heapq.heappush(
                    pending_heap,
                    (length - free_space, sequence_cost + cost.of(length), sequence),
                )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate and pad each sequence's ``ids``, keeping the piece ``lengths`` for the attention mask."""
    sequences = pieces.groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(F.struct("offset", "length", "ids"))).alias(
            "pieces"
        ),
        F.sum("cost").alias("cost"),
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        token_ids,
        capacity * TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    lengths = F.col("pieces.length").alias("lengths")
    return sequences.select("sequence_id", padded.alias("ids"), lengths, "cost")


def _assign_pools(texts: DataFrame, pool_bytes: int) -> DataFrame:
    """Assign each row a ``pool`` by hash, salting by partition id if its duplicates exceed a pool's size."""
    hashed = texts.withColumn("lot", F.xxhash64("doc_id", "text"))
    key_sizes = materialize(
        hashed.groupBy("lot").agg(
            F.sum(F.octet_length("text") + ROW_BYTES).alias("bytes"),
            F.count("*").alias("copies"),
        )
    )
    total_bytes = key_sizes.agg(F.sum("bytes")).first()[0] or 1
    n_pools = math.ceil(total_bytes / pool_bytes)
    hot_keys = key_sizes.filter(
        (F.col("copies") > 1)
        & (F.col("bytes") > max(pool_bytes, total_bytes / MAX_SALTED_ROWS))
    )
    salt = F.when(F.isnotnull("copies"), F.spark_partition_id()).otherwise(0)
    pool = F.pmod(F.pmod("lot", F.lit(n_pools)) + salt, F.lit(n_pools)).cast("int")
    pooled = hashed.join(F.broadcast(hot_keys), "lot", "left").select(
        "doc_id", "text", pool.alias("pool")
    )
    n_tasks = max(
        min(n_pools, 2 * get_shuffle_partitions(texts.sparkSession)),
        math.ceil(n_pools / MAX_POOLS_PER_TASK),
    )
    return pooled.repartitionById(n_tasks, "pool")
