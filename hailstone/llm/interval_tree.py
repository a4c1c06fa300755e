"""The LCP interval tree (Abouelhoda, Kurtz and Ohlebusch, 2004) of a page of suffixes.

A page is a contiguous range of the sorted suffixes. Together with its longest common prefix (LCP)
array and the byte preceding each suffix, it forms an enhanced suffix array. All suffixes that start
with a given string form an interval; the string is a maximal repeat if the interval is
right-branching and left-diverse (its suffixes are not all preceded by the same byte).
"""

from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa

from hailstone.llm.arrays import lengths_to_offsets, struct_array
from hailstone.llm.repeat_sieve import LEFT_DIVERSE

Intervals = Iterator[tuple[int, int, int]]

INTERVAL_TYPE = """struct<
    repeat: binary, length: long, first: long, end: long, at_edge: boolean, first_doc_id: long,
    last_doc_id: long, left: long, right: long, restart: boolean
>"""


def find_repeat_intervals(page: pa.RecordBatch, min_length: int) -> pa.StructArray:
    """Find the repeats in a page, each with its interval ``[first, end)`` of the page's occurrences.

    ``left`` and ``right`` are the bytes before and after every occurrence, or ``LEFT_DIVERSE`` if they
    vary. Interior intervals are filtered here. An ``at_edge`` interval may continue in an adjacent page,
    so every prefix of the first and last suffix is emitted, to be filtered after merging across pages.
    """
    suffixes = page["suffix"].to_pylist()
    lengths = np.array([len(suffix) for suffix in suffixes])
    padded = np.full((len(suffixes), lengths.max() + 1), LEFT_DIVERSE, np.int16)
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = np.frombuffer(
        b"".join(suffixes), np.uint8
    )
    lcp = ((padded[1:] != padded[:-1]) | (padded[1:] == LEFT_DIVERSE)).argmax(axis=1)

    occurrence_offsets = lengths_to_offsets(page["doc_ids"].value_lengths().to_numpy())
    intervals = {
        *lcp_intervals(lcp.tolist(), min_length),
        *_leaf_intervals(lcp, lengths, np.diff(occurrence_offsets)),
        *_page_boundary_intervals(lcp, lengths, min_length),
    }
    length, start, end = np.array(sorted(intervals, key=itemgetter(1, 0))).T

    def reduce_intervals(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        return ufunc.reduceat(
            np.append(values, values[0]), np.column_stack([start, end]).ravel()
        )[::2]

    doc_ids = page["doc_ids"].flatten().to_numpy()
    left_bytes = page["left"].to_numpy().astype(np.int64)
    min_doc_id = reduce_intervals(
        np.minimum, np.minimum.reduceat(doc_ids, occurrence_offsets[:-1])
    )
    max_doc_id = reduce_intervals(
        np.maximum, np.maximum.reduceat(doc_ids, occurrence_offsets[:-1])
    )
    left_changes = lengths_to_offsets(left_bytes[1:] != left_bytes[:-1])
    left = np.where(
        left_changes[start] == left_changes[end - 1], left_bytes[start], LEFT_DIVERSE
    )
    right = np.where(
        padded[start, length] == padded[end - 1, length],
        padded[start, length],
        LEFT_DIVERSE,
    )
    restart = reduce_intervals(
        np.logical_or, page["restart"].to_numpy(zero_copy_only=False)
    )

    at_edge = (start == 0) | (end == len(suffixes))
    keep_idx = np.flatnonzero(
        at_edge | (min_doc_id < max_doc_id) & ((left == LEFT_DIVERSE) | restart)
    )
    return struct_array(
        repeat=pa.array(
            [
                suffixes[row][:n]
                for row, n in zip(start[keep_idx].tolist(), length[keep_idx].tolist())
            ]
        ),
        length=length[keep_idx],
        first=occurrence_offsets[start[keep_idx]],
        end=occurrence_offsets[end[keep_idx]],
        at_edge=at_edge[keep_idx],
        first_doc_id=min_doc_id[keep_idx],
        last_doc_id=max_doc_id[keep_idx],
        left=left[keep_idx],
        right=right[keep_idx].astype(np.int64),
        restart=restart[keep_idx],
    )


def lcp_intervals(lcp: list[int], min_length: int) -> Intervals:
    """Yield (length, start, end) for each node with a prefix length of at least ``min_length``, in post-order.

    ``lcp[i]`` is the length of the longest common prefix of suffixes ``i`` and ``i + 1``. The stack
    holds the open intervals, from the root down.
    """
    stack = [(0, 0)]
    for end, length in enumerate([*lcp, 0], start=1):
        start = end - 1
        while length < stack[-1][0]:
            closed_length, start = stack.pop()
            yield closed_length, start, end
        if length > stack[-1][0] and length >= min_length:
            stack.append((length, start))


def _leaf_intervals(
    lcp: np.ndarray, lengths: np.ndarray, counts: np.ndarray
) -> Intervals:
    """Return a single-row interval for each repeated suffix that is not a prefix of an adjacent suffix."""
    leaf_idx = np.flatnonzero(
        (counts > 1) & (lengths > np.maximum(np.append(lcp, 0), np.append(0, lcp)))
    )
    return zip(lengths[leaf_idx].tolist(), leaf_idx.tolist(), (leaf_idx + 1).tolist())


def _page_boundary_intervals(
    lcp: np.ndarray, lengths: np.ndarray, min_length: int
) -> Intervals:
    neg_lcp_first = -np.minimum.accumulate(lcp)
    neg_lcp_last = -np.minimum.accumulate(lcp[::-1])
    for length in range(min_length, lengths[0] + 1):
        yield length, 0, 1 + int(np.searchsorted(neg_lcp_first, -length, "right"))
    for length in range(min_length, lengths[-1] + 1):
        yield length, len(lcp) - int(
            np.searchsorted(neg_lcp_last, -length, "right")
        ), len(lengths)
