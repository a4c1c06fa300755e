"""Extension of the longest common prefix (LCP) interval tree beyond the suffix sort depth.

A family is a group of suffixes that share their first ``known`` bytes. Each pass compares them with a
pivot suffix from the family (the ``guide`` column), which yields all intervals on the path to the pivot's
leaf. Suffixes that branch off the path together form the next families. The pivot is chosen at random and
each pass reads a multiple of the known prefix length, so the number of passes is roughly logarithmic in
family size and repeat length.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailstone.llm.repeat_sieve import LEFT_DIVERSE
from hailstone.llm.tasks import map_column, materialize_step
from hailstone.operators.frames import union_by_name
from hailstone.operators.skew import skew_join
from hailstone.runtime import materialize

GROWTH_FACTOR = 8

_PART_KEY = ["family", "part"]
_SUMMARY_AGGREGATES = {
    "n_occurrences": F.sum,
    "first_doc_id": F.min,
    "last_doc_id": F.max,
    "least_left": F.min,
    "most_left": F.max,
}


class LongRepeats(NamedTuple):
    """Maximal repeats, with the same schemas as ``Repeats.groups`` and ``Repeats.occurrences``."""

    groups: DataFrame
    occurrences: DataFrame


def extend_repeats(
    texts: DataFrame, seed_occurrences: DataFrame, part_size: int
) -> LongRepeats:
    """Find the maximal repeats that start with a ``repeat`` in ``seed_occurrences``.

    ``seed_occurrences`` lists every occurrence of each ``repeat``, and ``texts`` holds binary text.
    Each family is hash-partitioned into parts of about ``part_size`` suffixes, with the pivot
    replicated to each, so no task has to hold an entire family.
    """
    spark = texts.sparkSession
    places = materialize(
        _assign_prefix_families(seed_occurrences, F.col("repeat"))
        .drop("repeat")
        .distinct()
    )
    groups, occurrences = [], []
    while not groups or not places.isEmpty():
        compared = materialize_step(
            spark, partial(_compare_with_pivots, texts, places, part_size)
        )
        path_intervals = materialize(_find_maximal_intervals(compared))
        part_intervals = path_intervals.withColumn("part", _explode_parts())
        prefix = F.substring("suffix", 1, F.col("length")).alias("repeat")
        enclosing = F.filter(
            "intervals", lambda interval: interval["length"] <= F.col("common")
        )
        members = compared.join(part_intervals, _PART_KEY).select(
            "doc_id", "start", "suffix", F.inline(enclosing)
        )
        occurrences.append(members.select(prefix, "doc_id", "start"))
        longest_matches = compared.groupBy("family").agg(
            F.max_by("suffix", "common").alias("suffix")
        )
        intervals_with_text = longest_matches.join(path_intervals, "family").select(
            "suffix", F.inline("intervals")
        )
        groups.append(
            intervals_with_text.select(prefix, "first_doc_id", "n_occurrences")
        )
        places = materialize_step(spark, partial(_next_families, compared))
    return LongRepeats(union_by_name(groups), union_by_name(occurrences))


def _assign_prefix_families(suffixes: DataFrame, prefix: Column) -> DataFrame:
    return suffixes.withColumns(
        {"family": F.unhex(F.sha2(prefix, 256)), "known": F.octet_length(prefix)}
    )


def _read_suffixes(texts: DataFrame, places: DataFrame) -> DataFrame:
    """Read the ``suffix`` at each position, up to this pass's read length, and the preceding byte (``left``)."""
    positions_by_doc = places.groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "known")).alias("places")
    )
    joined = texts.join(positions_by_doc, "doc_id").select(
        "doc_id", "text", F.inline("places")
    )
    start = F.col("start")
    left_byte = F.conv(F.hex(F.substring("text", start, 1)), 16, 10).cast("int")
    suffix = F.substring("text", start + 1, _read_length()).alias("suffix")
    suffixes = joined.select(
        "doc_id", "start", "known", suffix, F.when(start > 0, left_byte).alias("left")
    )
    # Different texts can share a doc_id, so keep only those with the family's prefix at this position.
    keyed = _assign_prefix_families(
        suffixes.fillna({"left": LEFT_DIVERSE}),
        F.substring("suffix", 1, F.col("known")),
    )
    return keyed.join(places, ["doc_id", "start", "family"], "left_semi")


def _compare_with_pivots(
    texts: DataFrame, places: DataFrame, part_size: int
) -> DataFrame:
    """Compute each suffix's LCP length with its pivot (``common``) and truncate it to ``common + 1`` bytes."""
    suffixes = materialize(_read_suffixes(texts, places))
    pivot = F.min_by("suffix", F.xxhash64("family", "doc_id", "start")).alias("guide")
    families = suffixes.groupBy("family").agg(pivot, F.count("*").alias("size"))
    pivots = materialize(
        families.withColumn("parts", F.ceil(F.col("size") / part_size))
    )
    with_part_counts = skew_join(suffixes, pivots.drop("guide"), "family", "size")
    joined = with_part_counts.withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "start"), "parts")
    ).join(pivots.select("family", "guide", _explode_parts().alias("part")), _PART_KEY)
    compared = joined.withColumn(
        "common", map_column(_common_prefix_lengths, F.struct("suffix", "guide"), "int")
    )
    return compared.withColumn(
        "suffix", F.substring("suffix", 1, F.col("common") + 1)
    ).drop("guide", "size")


def _find_maximal_intervals(compared: DataFrame) -> DataFrame:
    """Find the maximal ``intervals`` on each family's pivot path. Each interval contains all deeper ones."""
    depth_window = Window.partitionBy("family").orderBy(F.desc("common"))
    cumulative_stats = _summarise(
        compared, "family", "known", "parts", "common"
    ).withColumns(
        {
            name: agg_fn(name).over(depth_window)
            for name, agg_fn in _SUMMARY_AGGREGATES.items()
        }
    )
    interval = F.struct(
        F.col("common").alias("length"), "first_doc_id", "n_occurrences"
    )
    maximal = cumulative_stats.filter(
        _is_maximal_candidate() & (F.col("common") < _read_length())
    )
    return maximal.groupBy("family", "parts").agg(
        F.collect_list(interval).alias("intervals")
    )


def _next_families(compared: DataFrame) -> DataFrame:
    """Regroup the positions of suffixes that branch off on the same byte or match the full read length."""
    can_extend = (F.octet_length("suffix") > F.col("common")) | (
        F.col("common") == _read_length()
    )
    places = materialize(
        _assign_prefix_families(compared.filter(can_extend), F.col("suffix")).drop(
            "suffix"
        )
    )
    families = materialize(_summarise(places, "family").filter(_is_maximal_candidate()))
    candidates = skew_join(places, families, "family", "n_occurrences")
    return candidates.select("doc_id", "start", "family", "known")


def _summarise(suffixes: DataFrame, *keys: str) -> DataFrame:
    values = F.lit(1), "doc_id", "doc_id", "left", "left"
    aggregates = (
        agg_fn(value).alias(name)
        for (name, agg_fn), value in zip(_SUMMARY_AGGREGATES.items(), values)
    )
    return suffixes.groupBy(*keys).agg(*aggregates)


def _is_maximal_candidate() -> Column:
    """Check that a suffix group is left-diverse and spans multiple documents. If it fails, so does any subset."""
    is_left_diverse = (F.col("least_left") < F.col("most_left")) | (
        F.col("most_left") == LEFT_DIVERSE
    )
    return is_left_diverse & (F.col("first_doc_id") < F.col("last_doc_id"))


def _read_length() -> Column:
    return F.col("known") * GROWTH_FACTOR


def _explode_parts() -> Column:
    return F.explode(F.sequence(F.lit(0), F.col("parts") - 1))


def _common_prefix_lengths(pairs: pa.Array) -> pa.Array:
    def lcp_length(first: bytes, second: bytes) -> int:
        min_length = min(len(first), len(second))
        mismatches = np.frombuffer(first, np.uint8, min_length) != np.frombuffer(
            second, np.uint8, min_length
        )
        return int(mismatches.argmax()) if mismatches.any() else min_length

    return pa.array(
        map(lcp_length, *(field.to_pylist() for field in pairs.flatten())), pa.int32()
    )
