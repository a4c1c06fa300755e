"""Boilerplate removal for lines that appear on many different sites, such as licences and cookie notices."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailstone.llm.documents import restore_columns, row_key, stash_columns
from hailstone.llm.lines import hash_lines, remove_lines
from hailstone.operators.skew import skew_join
from hailstone.runtime import materialize

STANDARD_ERRORS = 6


def remove_cross_site_lines(
    docs: DataFrame, site: str = "source", min_sites: int = 10, sketch_bits: int = 10
) -> DataFrame:
    """Add ``clean_text``, ``n_removed_lines`` and ``n_removed_words`` to every row of ``docs``.

    A line is removed everywhere if it appears on at least ``min_sites`` distinct sites, ignoring case,
    spacing and numeric values. Repeats within a site and duplicate rows do not affect the count. Blank
    lines are kept. Null text stays null, and rows with a null site count as one site. Existing columns
    with an output name are replaced; others pass through. Empty input returns no rows.
    """
    lines = hash_lines(docs, site)
    rows = stash_columns(docs, key=row_key(site), text=F.col("text"))
    cleaned = remove_lines(
        rows, lines, find_cross_site_lines(lines, min_sites, sketch_bits), "line"
    )
    output_columns = {
        name: F.col(name)
        for name in ("clean_text", "n_removed_lines", "n_removed_words")
    }
    return restore_columns(cleaned, docs, **output_columns)


def find_cross_site_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int = 10
) -> DataFrame:
    """Find ``line`` hashes on at least ``min_sites`` hosts, with ``n_sites``, ``is_exact`` and ``occurrences``.

    Each task builds a HyperLogLog sketch of a line's sites with up to ``2 ** sketch_bits`` registers,
    and the aggregation merges them, so the cost stays bounded even for a line on a million sites.
    Estimates within the error margin of the threshold fall back to an exact distinct count.
    """
    error_factor = 1 + STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    estimates = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("host", sketch_bits)).alias("n_sites"),
        F.count("*").alias("occurrences"),
    )
    candidates = materialize(
        estimates.filter(F.col("n_sites") >= min_sites / error_factor - 1)
    )
    is_above_margin = F.col("n_sites") > min_sites * error_factor + 1
    exact_counts = (
        skew_join(
            lines.select("line", "host"),
            candidates.filter(~is_above_margin),
            "line",
            "occurrences",
        )
        .groupBy("line", "occurrences")
        .agg(F.count_distinct("host").alias("n_sites"), F.lit(True).alias("is_exact"))
        .filter(F.col("n_sites") >= min_sites)
    )
    return materialize(
        candidates.filter(is_above_margin)
        .withColumn("is_exact", F.lit(False))
        .unionByName(exact_counts)
    )
