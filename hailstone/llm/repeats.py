"""Exact substring deduplication with a suffix array: keep shared passages only in the first document.

Spark sorts the candidate suffixes from ``repeat_sieve`` and splits them into pages of bounded size.
Page boundaries can fall anywhere, so even a passage found in a third of all documents just spans more
pages. Tasks scan each page's interval tree, and an aggregation merges the intervals that cross pages.
"""

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailstone.llm.arrays import (
    bounded_slices,
    list_array,
    lengths_to_offsets,
    single_row_list_array,
    iter_rows,
    struct_array,
)
from hailstone.llm.documents import (
    select_id_and_text,
    restore_columns,
    stash_columns,
    text_or_empty,
)
from hailstone.llm.interval_tree import INTERVAL_TYPE, find_repeat_intervals
from hailstone.llm.long_repeats import LongRepeats, extend_repeats
from hailstone.llm.repeat_sieve import LEFT_DIVERSE, POSITIONS_SCHEMA, starting_suffixes
from hailstone.llm.tasks import Batches, map_batches, map_column, materialize_step

PAGE_SCHEMA = f"{POSITIONS_SCHEMA}, intervals array<{INTERVAL_TYPE}>"
SPANS_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class Repeats:
    """The repeated substrings of a corpus, represented as suffix array intervals.

    ``pages`` lists the ``doc_ids`` and ``starts`` of each ``page`` in suffix order. ``intervals`` has one
    row per repeat and page it occurs in. A repeat at least as long as the sort depth is stored as
    overlapping chunks, the first flagged ``is_opening``. The chunks are enough to remove it, so it is
    extended to its full length from ``texts`` only when groups or occurrences are requested.
    """

    pages: DataFrame
    intervals: DataFrame
    texts: DataFrame
    page_size: int

    def groups(self) -> DataFrame:
        """Return the full bytes of each maximal ``repeat`` with its ``first_doc_id`` and ``n_occurrences``.

        A repeat is maximal if it can't be extended in either direction without losing an occurrence.
        """
        grouped = self.intervals.filter("is_maximal").groupBy("repeat", "first_doc_id")
        short_repeats = grouped.agg(
            F.sum(F.col("end") - F.col("first")).alias("n_occurrences")
        )
        return short_repeats.unionByName(self._long.groups)

    def occurrences(self) -> DataFrame:
        """Return the ``doc_id`` and ``start`` byte offset of every occurrence of each maximal ``repeat``."""
        return self._occurrences_where("is_maximal").unionByName(self._long.occurrences)

    def later_spans(self) -> DataFrame:
        """Return the ``start`` and ``end`` of the longest repeat shared with a lower ``doc_id``, per occurrence."""

        def find_longest_spans(batches: Batches) -> Batches:
            for page in iter_rows(batches):
                doc_ids = page["doc_ids"].to_numpy()
                starts = page["starts"].to_numpy()
                max_lengths = np.zeros(len(starts), np.int32)
                fields = page["intervals"].sort(by="length").flatten()
                for first, end, length, first_doc_id in zip(
                    *(field.to_numpy().tolist() for field in fields)
                ):
                    max_lengths[first:end][doc_ids[first:end] > first_doc_id] = length
                spans = pa.record_batch(
                    {"doc_id": doc_ids, "start": starts, "end": starts + max_lengths}
                )
                yield spans.filter(max_lengths > 0)

        pages = self._by_page(self.intervals, "length", "first_doc_id")
        return map_batches(pages, find_longest_spans, "doc_id long, start int, end int")

    @cached_property
    def _long(self) -> LongRepeats:
        return extend_repeats(
            self.texts, self._occurrences_where("is_opening"), self.page_size
        )

    def _occurrences_where(self, flag_column: str) -> DataFrame:
        pages = self._by_page(self.intervals.filter(flag_column), "repeat")
        exploded_df = pages.select("doc_ids", "starts", F.inline("intervals"))
        first = F.col("first") + 1
        count = F.col("end") - F.col("first")
        positions = F.arrays_zip(
            F.slice("doc_ids", first, count), F.slice("starts", first, count)
        )
        return exploded_df.select(
            "repeat", F.inline(positions).alias("doc_id", "start")
        )

    def _by_page(self, intervals: DataFrame, *fields: str) -> DataFrame:
        intervals_agg = F.collect_list(F.struct("first", "end", *fields)).alias(
            "intervals"
        )
        return self.pages.join(intervals.groupBy("page").agg(intervals_agg), "page")


def find_repeats(
    docs: DataFrame,
    min_length: int = 50,
    depth: int = 256,
    block_bytes: int = 1 << 20,
    page_size: int = 1 << 14,
) -> Repeats:
    """Find the maximal repeats of at least ``min_length`` UTF-8 bytes that occur in multiple documents.

    Suffixes are sorted by their first ``depth`` bytes; ``depth`` affects performance but not results.
    Repeats never cross document boundaries. Null text is treated as empty, and rows with a null
    ``doc_id`` are skipped. Duplicate rows count as one document, with occurrences listed once per row.
    Other columns are ignored, and empty input has no repeats.
    """
    if not 1 < min_length < depth:
        raise ValueError("min_length must be above 1 and below the depth")

    def scan_pages(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in bounded_slices(
                batch["starts"].value_lengths().to_numpy(), page_size
            ):
                page = batch[row_slice]
                positions = {
                    name: single_row_list_array(page[name].flatten())
                    for name in ("doc_ids", "starts")
                }
                yield pa.record_batch(
                    positions
                    | {
                        "intervals": single_row_list_array(
                            find_repeat_intervals(page, min_length)
                        )
                    }
                )

    def build_pages() -> DataFrame:
        suffixes = materialize_step(
            spark, partial(starting_suffixes, texts, min_length, depth, block_bytes)
        )
        sorted_suffixes = (
            suffixes.repartitionByRange("suffix", "block")
            .sortWithinPartitions("suffix")
            .drop("block")
        )
        return map_batches(sorted_suffixes, scan_pages, PAGE_SCHEMA).withColumn(
            "page", F.monotonically_increasing_id()
        )

    spark = docs.sparkSession
    texts = (
        select_id_and_text(docs)
        .dropna()
        .withColumn("text", F.col("text").cast("binary"))
    )
    pages = materialize_step(spark, build_pages)
    intervals = pages.select("page", F.inline("intervals"))
    merged_intervals = intervals.filter(~F.col("at_edge")).unionByName(
        _merge_boundary_intervals(intervals.filter("at_edge"))
    )
    is_diverse = F.col("left") == LEFT_DIVERSE
    is_short = F.col("length") < depth
    flags = (is_diverse & is_short).alias("is_maximal"), (is_diverse & ~is_short).alias(
        "is_opening"
    )
    flagged_intervals = merged_intervals.select(
        "page", "first", "end", "repeat", "length", "first_doc_id", *flags
    )
    return Repeats(pages.drop("intervals"), flagged_intervals, texts, page_size)


def remove_repeats(docs: DataFrame, repeats: Repeats) -> DataFrame:
    """Remove from each row of ``docs`` the bytes of any repeat that also occurs in a lower ``doc_id``.

    ``removed_spans`` lists the merged byte ranges (``start``, ``end``) in order, and ``kept_bytes`` holds
    the remainder. A span boundary may split a multi-byte character; ``make_valid_utf8`` can repair that.
    Repeats are detected in the original text, not in the remainder. Null text yields empty bytes, nothing
    is removed from rows with a null ``doc_id``, and rows with the same ID have the same spans removed.
    Input columns that share a name with an output column are overwritten; all others pass through.
    Empty input returns no rows.
    """
    spans_agg = map_column(
        _merge_spans, F.collect_list(F.struct("start", "end")), SPANS_TYPE
    ).alias("spans")
    spans_by_doc = materialize_step(
        docs.sparkSession,
        lambda: repeats.later_spans().groupBy("doc_id").agg(spans_agg),
    )
    stashed_df = stash_columns(
        docs, doc_id=F.col("doc_id").cast("long"), text=text_or_empty().cast("binary")
    )
    text = F.col("text")
    spans = F.coalesce("spans", F.array().cast(SPANS_TYPE))
    kept_segments = F.zip_with(
        F.array_prepend(spans["end"], 0),
        F.array_append(spans["start"], F.octet_length(text)),
        lambda start, end: F.substring(text, start + 1, end - start).cast("string"),
    )
    kept_bytes = F.array_join(kept_segments, "").cast("binary")
    return restore_columns(
        stashed_df.join(spans_by_doc, "doc_id", "left"),
        docs,
        removed_spans=spans,
        kept_bytes=kept_bytes,
    )


def _merge_boundary_intervals(boundary_intervals: DataFrame) -> DataFrame:
    """Aggregate partial intervals across page boundaries and keep those that belong to a repeat."""

    def merge_adjacent_byte(side: str) -> Column:
        return (
            F.when(F.min(side) == F.max(side), F.min(side))
            .otherwise(LEFT_DIVERSE)
            .alias(side)
        )

    repeat_stats = boundary_intervals.groupBy("repeat").agg(
        F.min("first_doc_id").alias("first_doc_id"),
        F.max("last_doc_id").alias("last_doc_id"),
        F.bool_or("restart").alias("restart"),
        merge_adjacent_byte("left"),
        merge_adjacent_byte("right"),
    )
    is_candidate = (F.col("right") == LEFT_DIVERSE) & (
        F.col("first_doc_id") < F.col("last_doc_id")
    )
    repeats = repeat_stats.filter(
        is_candidate & ((F.col("left") == LEFT_DIVERSE) | F.col("restart"))
    )
    return boundary_intervals.drop(*repeat_stats.columns[1:]).join(repeats, "repeat")


def _merge_spans(span_lists: pa.Array) -> pa.Array:
    """Sort the spans in each list and merge those that are adjacent or overlapping."""
    row_idx = np.repeat(
        np.arange(len(span_lists)), span_lists.value_lengths().to_numpy()
    )
    starts, ends = (
        np.sort((row_idx << 32) + field.to_numpy())
        for field in span_lists.flatten().flatten()
    )
    first = np.flatnonzero(starts > np.append(-1, ends[:-1]))
    last = np.append(first[1:], len(starts)) - 1
    spans = struct_array(
        start=starts[first].astype(np.int32), end=ends[last].astype(np.int32)
    )
    return list_array(
        spans,
        lengths_to_offsets(np.bincount(row_idx[first], minlength=len(span_lists))),
    )
