"""Find the candidate suffixes at which a cross-document repeat can start.

A full suffix array would be many times the size of the corpus, so two filter stages that shuffle only
hashes prune the suffixes first. Hash collisions can cause false positives, but never false negatives.

1. Identical windows of ``min_length`` bytes have the same minimizer (Schleimer et al., 2003). Keep only
   segments whose minimizers occur in another document. Sorting the segments by their smallest minimizer
   co-locates duplicates and near-duplicates, so each block emits their shared content only once.
2. A maximal repeat starts with a left-diverse window: one whose occurrences have different preceding
   bytes. Keep only suffixes that start with such a window, plus restart points within very long repeats.
"""

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailstone.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    single_row_list_array,
    iter_rows,
    run_starts,
    text_slices,
)
from hailstone.llm.tasks import (
    Batches,
    map_batches,
    map_groups,
    get_shuffle_partitions,
    materialize_step,
)
from hailstone.runtime import materialize

BLOCK_SCHEMA = "data binary, n_bytes long, doc_ids array<long>, starts array<long>, lengths array<long>"
POSITIONS_SCHEMA = "doc_ids array<long>, starts array<int>"
SUFFIX_SCHEMA = (
    f"suffix binary, block long, left short, restart boolean, {POSITIONS_SCHEMA}"
)
SIGNATURES_PER_BUCKET = 1 << 20
SUFFIX_BATCH_SIZE = 1 << 15

# Sentinel used in place of the preceding byte when it varies between occurrences or a segment starts there.
LEFT_DIVERSE = 256

# Packed signature layout: a hash in the upper 54 bits, a multi-document flag bit, then the predecessor.
_TAG_BITS = np.uint64(10)
_MULTI_DOC_FLAG = np.uint64(512)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Block(NamedTuple):
    """Document segments concatenated in ``data``; ``starts`` holds each segment's offset in its document."""

    data: bytes
    doc_ids: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, row: dict) -> "Block":
        return cls(row["data"], *(row[name].to_numpy() for name in cls._fields[1:]))

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        return pa.array(
            [
                self.data[start:end]
                for start, end in zip(starts.tolist(), ends.tolist())
            ],
            pa.binary(),
        )

    def stretch_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(lengths_to_offsets(self.lengths), positions, "right") - 1

    def has_window(self, length: int) -> np.ndarray:
        """Return a mask of the positions in ``data`` where a ``length``-byte window fits in one segment."""
        n_windows = (self.lengths - length + 1).clip(min=0)
        counts = np.column_stack([n_windows, self.lengths - n_windows]).ravel()
        return np.repeat(np.tile([True, False], len(n_windows)), counts)

    def hashes(self, length: int) -> np.ndarray:
        """Hash the ``length``-byte window starting at each position in ``data``."""
        size = len(self.data)
        chunks = np.ndarray(
            size + length, "<u8", self.data + bytes(length + 8), strides=1
        )
        chunks = (chunks << np.uint64(8 * max(8 - length, 0))) * _HASH_MULTIPLIER
        chunks ^= chunks >> np.uint64(29)
        hashes = np.zeros(size, np.uint64)
        for shift in [*range(0, length - 8, 8), max(length - 8, 0)]:
            hashes += chunks[shift : shift + size]
            hashes *= _HASH_MULTIPLIER
        return hashes


class Signatures(NamedTuple):
    """Positions in a block, each with the hash key of the window starting there and its predecessor."""

    places: np.ndarray
    keys: np.ndarray
    lefts: np.ndarray


def starting_suffixes(
    texts: DataFrame, min_length: int, depth: int, block_bytes: int
) -> DataFrame:
    """Return suffixes, truncated to ``depth`` bytes, that can start a repeat of at least ``min_length`` bytes.

    Identical suffixes within a block are grouped into one row listing their ``doc_ids`` and ``starts``.
    If a window starts a returned suffix, every other occurrence of that window does too.
    """
    spark = texts.sparkSession

    def extract_segments(batches: Batches) -> Batches:
        for row in iter_rows(batches):
            yield _find_shared_segments(
                Block.of(row), _decode_keys(row["passed"]), min_length
            )

    def extract_suffixes(batches: Batches) -> Batches:
        for row in iter_rows(batches):
            yield from _iter_suffix_batches(
                Block.of(row),
                row["block"],
                _decode_keys(row["passed"]),
                min_length,
                depth,
            )

    def compute_shared_segments() -> DataFrame:
        full_texts = texts.filter(F.octet_length("text") >= min_length).withColumn(
            "start", F.lit(0).cast("long")
        )
        candidates = _filter_candidate_keys(
            materialize(_build_blocks(full_texts, block_bytes)),
            partial(_minimizer_signatures, min_length=min_length),
        )
        return map_batches(
            candidates,
            extract_segments,
            "doc_id long, start long, text binary, kin long",
        )

    def build_clustered_blocks() -> DataFrame:
        shared_segments = materialize_step(
            spark, compute_shared_segments
        ).repartitionByRange("kin", "doc_id")
        return _build_blocks(
            shared_segments.sortWithinPartitions("kin", "text"), block_bytes
        )

    candidates = _filter_candidate_keys(
        materialize_step(spark, build_clustered_blocks),
        partial(_window_signatures, min_length=min_length, depth=depth),
    )
    return map_batches(candidates, extract_suffixes, SUFFIX_SCHEMA)


def _build_blocks(segments: DataFrame, block_bytes: int) -> DataFrame:
    """Pack consecutive segments into blocks with unique IDs. The result must be materialized before use."""

    def pack_segments(batches: Batches) -> Batches:
        for batch in _rebatch(batches, block_bytes):
            texts = batch["text"].to_pylist()
            lengths = np.array([len(text) for text in texts])
            metadata = {
                "doc_ids": batch["doc_id"],
                "starts": batch["start"],
                "lengths": lengths,
            }
            content = {"data": [b"".join(texts)], "n_bytes": [lengths.sum()]}
            yield pa.record_batch(
                content
                | {
                    name: single_row_list_array(values)
                    for name, values in metadata.items()
                }
            )

    return map_batches(segments, pack_segments, BLOCK_SCHEMA).withColumn(
        "block", F.monotonically_increasing_id()
    )


def _rebatch(batches: Batches, text_bytes: int) -> Batches:
    """Regroup rows into batches filled up to ``text_bytes``, regardless of input batch boundaries."""
    chunks = []
    for batch in batches:
        combined = pa.concat_batches([*chunks[-1:], batch])
        chunks = [
            combined[row_slice]
            for row_slice in text_slices(combined["text"], text_bytes)
        ]
        yield from chunks[:-1]
    yield from chunks[-1:]


def _filter_candidate_keys(
    blocks: DataFrame, signature_func: Callable[[Block], Signatures]
) -> DataFrame:
    """Add a ``passed`` column with each block's keys that are left-diverse and occur in multiple documents.

    Keys are deduplicated within each block before the shuffle, and their positions are not shuffled.
    """
    total_bytes = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    n_buckets = max(
        math.ceil(total_bytes / SIGNATURES_PER_BUCKET),
        4 * get_shuffle_partitions(blocks.sparkSession),
    )

    def bucket_signatures(batches: Batches) -> Batches:
        for row in iter_rows(batches):
            block = Block.of(row)
            positions, keys, predecessors = signature_func(block)
            order = np.argsort(keys)
            doc_ids = block.doc_ids[block.stretch_at(positions)]
            signatures, _ = _merge_signatures(
                (keys << _TAG_BITS | predecessors)[order], doc_ids[order]
            )
            bucket_ids = (
                (signatures >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
            ).astype(np.int64)
            bucket_starts = run_starts(bucket_ids)
            encoded = binary_array(
                signatures, np.append(bucket_starts, len(signatures))
            )
            block_ids = np.full(len(bucket_starts), row["block"])
            yield pa.record_batch(
                {
                    "bucket": bucket_ids[bucket_starts],
                    "block": block_ids,
                    "marks": encoded,
                }
            )

    def filter_bucket(bucket: pa.Table) -> pa.Table:
        encoded = bucket["marks"].combine_chunks()
        signatures = _decode_keys(encoded)
        row_idx = np.repeat(
            np.arange(len(encoded)), pc.binary_length(encoded).to_numpy() // 8
        )
        order = np.argsort(signatures)
        merged, counts = _merge_signatures(signatures[order], row_idx[order])
        is_candidate = np.empty(len(signatures), bool)
        is_candidate[order] = np.repeat(
            merged % (2 * _MULTI_DOC_FLAG) == _MULTI_DOC_FLAG + LEFT_DIVERSE, counts
        )
        row_starts = run_starts(row_idx[is_candidate])
        keys = binary_array(
            signatures[is_candidate] >> _TAG_BITS,
            np.append(row_starts, is_candidate.sum()),
        )
        return pa.table(
            {
                "block": bucket["block"].take(row_idx[is_candidate][row_starts]),
                "keys": keys,
            }
        )

    signatures_df = map_batches(
        blocks, bucket_signatures, "bucket long, block long, marks binary"
    )
    candidate_keys = map_groups(
        signatures_df, ["bucket"], filter_bucket, "block long, keys binary"
    )
    keys_by_block = candidate_keys.groupBy("block").agg(
        F.collect_list("keys").alias("passed")
    )
    return blocks.join(
        materialize_step(blocks.sparkSession, lambda: keys_by_block), "block"
    )


def _merge_signatures(
    signatures: np.ndarray, source_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge consecutive signatures with the same key. Return the merged signatures and their run lengths."""
    key_starts = run_starts(signatures >> _TAG_BITS)

    def varies_within_key(values: np.ndarray) -> np.ndarray:
        return np.minimum.reduceat(values, key_starts) != np.maximum.reduceat(
            values, key_starts
        )

    merged = (
        np.maximum.reduceat(signatures, key_starts)
        | varies_within_key(source_ids) * _MULTI_DOC_FLAG
    )
    left_diverse = merged - merged % _MULTI_DOC_FLAG + np.uint64(LEFT_DIVERSE)
    return np.where(
        varies_within_key(signatures % _MULTI_DOC_FLAG), left_diverse, merged
    ), np.diff(key_starts, append=len(signatures))


def _minimizer_signatures(block: Block, min_length: int) -> Signatures:
    """Return one signature per run of windows sharing a minimizer (smallest half-length substring hash)."""
    half_length = math.ceil(min_length / 2)
    minimizers = _sliding_extreme(
        np.minimum, block.hashes(half_length), min_length - half_length + 1
    )
    has_window = block.has_window(min_length)[: len(minimizers)]
    is_run_start = np.ones(len(minimizers), bool)
    is_run_start[1:] = minimizers[1:] != minimizers[:-1]
    is_run_start[lengths_to_offsets(block.lengths)[:-1]] = True
    positions = np.flatnonzero(is_run_start & has_window)
    return Signatures(
        positions,
        minimizers[positions] * _HASH_MULTIPLIER >> _TAG_BITS,
        np.full(len(positions), LEFT_DIVERSE, np.uint16),
    )


def _find_shared_segments(
    block: Block, candidate_keys: np.ndarray, min_length: int
) -> pa.RecordBatch:
    """Return the maximal segments whose minimizer keys are all candidates; ``kin`` is the smallest key."""
    positions, keys, _ = _minimizer_signatures(block, min_length)
    offsets = lengths_to_offsets(block.lengths)
    segment_idx = block.stretch_at(positions)
    run_ends = np.minimum(
        np.append(positions[1:], offsets[-1]) + min_length - 1, offsets[segment_idx + 1]
    )
    is_shared = _is_in(keys, candidate_keys)
    first = run_starts(2 * segment_idx + is_shared)
    last = np.append(first[1:], len(positions)) - 1
    cluster_keys = np.minimum.reduceat(keys, first).view(np.int64)
    first, last, cluster_keys = (
        values[is_shared[first]] for values in (first, last, cluster_keys)
    )
    starts = positions[first]
    ends = run_ends[last]
    segment_idx = segment_idx[first]
    locations = {
        "doc_id": block.doc_ids[segment_idx],
        "start": block.starts[segment_idx] + starts - offsets[segment_idx],
    }
    return pa.record_batch(
        locations | {"text": block.cut(starts, ends), "kin": cluster_keys}
    )


def _window_signatures(block: Block, min_length: int, depth: int) -> Signatures:
    """Return one signature per window. Restart points are marked left-diverse so they always pass that check."""
    hashes = block.hashes(min_length)
    predecessors = _predecessors(block)
    predecessors[_restart_mask(block, hashes, min_length, depth)] = LEFT_DIVERSE
    positions = np.flatnonzero(block.has_window(min_length))
    return Signatures(
        positions, hashes[positions] >> _TAG_BITS, predecessors[positions]
    )


def _restart_mask(
    block: Block, hashes: np.ndarray, min_length: int, depth: int
) -> np.ndarray:
    """Return a mask of the windows that have the minimum hash in some ``depth``-byte span of their segment.

    The choice depends only on the bytes in that span. All copies of a repeat too long for one suffix
    therefore share the same restart points, spaced closely enough for their suffixes to cover the repeat.
    """
    n_windows = depth - min_length + 1
    min_hashes = _sliding_extreme(
        np.minimum, np.pad(hashes, (0, n_windows - 1)), n_windows
    ) * block.has_window(depth)
    return (
        _sliding_extreme(np.maximum, np.pad(min_hashes, (n_windows - 1, 0)), n_windows)
        == hashes
    )


def _predecessors(block: Block) -> np.ndarray:
    predecessors = np.roll(np.frombuffer(block.data, np.uint8), 1).astype(np.uint16)
    predecessors[lengths_to_offsets(block.lengths)[:-1]] = LEFT_DIVERSE
    return predecessors


def _iter_suffix_batches(
    block: Block, block_id: int, candidate_keys: np.ndarray, min_length: int, depth: int
) -> Batches:
    hashes = block.hashes(min_length)
    offsets = lengths_to_offsets(block.lengths)
    predecessors = _predecessors(block)
    is_restart = _restart_mask(block, hashes, min_length, depth)
    candidate_positions = np.flatnonzero(
        block.has_window(min_length) & _is_in(hashes >> _TAG_BITS, candidate_keys)
    )
    candidate_positions = candidate_positions[
        np.argsort(hashes[candidate_positions], kind="stable")
    ]
    for batch_start in range(0, len(candidate_positions), SUFFIX_BATCH_SIZE):
        positions = candidate_positions[batch_start : batch_start + SUFFIX_BATCH_SIZE]
        ends = np.minimum(positions + depth, offsets[block.stretch_at(positions) + 1])
        encoded = block.cut(positions, ends).dictionary_encode()
        positions = positions[np.argsort(encoded.indices.to_numpy(), kind="stable")]
        segment_idx, group_offsets = block.stretch_at(positions), lengths_to_offsets(
            np.bincount(encoded.indices.to_numpy())
        )
        starts = block.starts[segment_idx] + positions - offsets[segment_idx]
        min_left, max_left = (
            ufunc.reduceat(predecessors[positions], group_offsets[:-1])
            for ufunc in (np.minimum, np.maximum)
        )
        yield pa.record_batch(
            {
                "suffix": encoded.dictionary,
                "block": np.full(len(min_left), block_id),
                "left": np.where(min_left == max_left, min_left, LEFT_DIVERSE).astype(
                    np.int16
                ),
                "restart": np.logical_or.reduceat(
                    is_restart[positions], group_offsets[:-1]
                ),
                "doc_ids": list_array(block.doc_ids[segment_idx], group_offsets),
                "starts": list_array(starts.astype(np.int32), group_offsets),
            }
        )


def _sliding_extreme(
    ufunc: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Compute the sliding minimum or maximum over ``window_size`` values in O(log window_size) passes."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = ufunc(values[:-step], values[step:])
        current_size = current_size + step
    return values


def _decode_keys(encoded: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(encoded.to_pylist()), np.uint64)


def _is_in(keys: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(keys), pa.array(value_set)).to_numpy(zero_copy_only=False)
