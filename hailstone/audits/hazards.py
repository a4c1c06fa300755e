"""Structural hazards: joins, groupings and orderings that silently produce incorrect results.

Each function measures one hazard on real data without running the risky operation. Joins are
evaluated from per-key counts, so even a skewed key with a third of all rows reduces to one row.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailstone.functions.money import money_sum, total_or_zero
from hailstone.operators.duplicates import count_duplicate_variants
from hailstone.operators.frames import (
    explode_variants,
    group_by_each,
    sum_or_zero,
    union_by_name,
)


def audit_join_fanout(
    left: DataFrame,
    left_keys: Mapping[str, str],
    right: DataFrame,
    right_key: str,
    amount_col: str,
) -> DataFrame:
    """Measure the extra rows and amount that each duplicate key in ``right`` would add to a join.

    ``left_keys`` maps each join name to its join key in ``left``. Returns one row per ``join_name``
    and duplicate ``key``, whether or not any left row matches it.
    """
    join_keys = explode_variants(
        {"join_name": F.lit(name), "key": F.col(key)} for name, key in left_keys.items()
    )
    left_totals = (
        left.select(join_keys, amount_col)
        .groupBy("join_name", "key")
        .agg(F.count("*").alias("left_rows"), F.sum(amount_col).alias("left_amount"))
    )
    duplicate_keys = (
        right.groupBy(F.col(right_key).alias("key"))
        .agg(F.count(right_key).alias("right_rows"))
        .filter(F.col("right_rows") > 1)
        .withColumn("join_name", F.explode(F.lit(list(left_keys))))
    )
    left_rows = F.zeroifnull("left_rows")
    extra_matches = F.col("right_rows") - 1
    return duplicate_keys.join(left_totals, ["join_name", "key"], "left").select(
        "join_name",
        "key",
        left_rows.alias("left_rows"),
        "right_rows",
        (left_rows * extra_matches).alias("extra_rows"),
        total_or_zero(F.col("left_amount") * extra_matches).alias("extra_amount"),
    )


def audit_join_row_loss(
    left: DataFrame, joins: Mapping[str, tuple[str, DataFrame, str]], amount_col: str
) -> DataFrame:
    """Measure the rows and amount that inner joins would drop, per ``join_name`` and ``key_text``.

    Each join is (left key, right DataFrame, right key of the same type). Null keys never match.
    ``left`` is scanned once for all joins.
    """
    left_keys = {name: key for name, (key, _, _) in joins.items()}
    left_totals = group_by_each(left, left_keys, F.count("*"), money_sum(amount_col))
    right_key_values = union_by_name(
        right.select(
            F.lit(name).alias("join_name"), F.col(key).cast("string").alias("key_text")
        )
        for name, (_, right, key) in joins.items()
    )
    renamed_totals = left_totals.toDF(
        "join_name", "key_text", "lost_rows", "lost_amount"
    )
    return renamed_totals.join(right_key_values, ["join_name", "key_text"], "left_anti")


def audit_null_groups(
    left: DataFrame,
    key: str,
    right: DataFrame,
    right_key: str,
    label: str,
    per: Sequence[str],
) -> DataFrame:
    """Find where grouping a left join by ``per`` and the right side's ``label`` merges distinct keys.

    A row falls into the null group if it is unmatched or its match has a null label. Returns one row
    per value of ``per`` whose null group contains multiple keys, counting null as one key.
    """
    key_counts = left.groupBy(*per, key).agg(F.count("*").alias("row_count"))
    null_flags = right.groupBy(F.col(right_key).alias(key)).agg(
        F.bool_or(F.isnull(label)).alias("blank")
    )
    is_unmatched = F.isnull("blank")
    return (
        key_counts.join(null_flags, key, "left")
        .filter(is_unmatched | F.col("blank"))
        .groupBy(*per)
        .agg(
            F.count("*").alias("merged_keys"),
            F.sum("row_count").alias("row_count"),
            sum_or_zero("row_count", where=is_unmatched).alias("unmatched_rows"),
            F.min(key).alias("min_key"),
            F.max(key).alias("max_key"),
        )
        .filter(F.col("merged_keys") > 1)
    )


def audit_outer_filter(
    left: DataFrame,
    key: str,
    right: DataFrame,
    right_key: str,
    keep: Column,
    per: Column,
) -> DataFrame:
    """Measure the effect of applying the right-side predicate ``keep`` after a left join.

    ``right_key`` must be unique, and ``per`` is a grouping expression over ``key``. Each row counts
    as kept, filtered, undecided (the predicate is null) or unmatched. The filter also drops
    unmatched rows, which turns the left join into an inner join.
    """
    key_counts = left.groupBy(key).agg(F.count("*").alias("rows"))
    right_flags = right.select(
        F.col(right_key).alias(key), keep.alias("holds"), F.lit(True).alias("found")
    )
    passes = F.col("holds")
    matched = F.isnotnull("found")
    outcomes = {
        "kept": passes,
        "filtered": ~passes,
        "undecided": matched & passes.isNull(),
        "unmatched": ~matched,
    }
    return (
        key_counts.join(right_flags, key, "left")
        .groupBy(per)
        .agg(
            F.sum("rows").alias("row_count"),
            *(
                sum_or_zero("rows", where=cond).alias(f"{outcome}_rows")
                for outcome, cond in outcomes.items()
            ),
        )
        .withColumn("becomes_inner", F.col("unmatched_rows") > 0)
    )


def audit_coalesced_key(
    df: DataFrame, defaults: Mapping[str, int], per: Sequence[str]
) -> DataFrame:
    """Flag columns where filling nulls with the default would collide with existing values."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(default).cast("bigint").alias("default_value"),
            F.count_if(F.isnull(name)).alias("null_rows"),
            F.count_if(F.col(name) == default).alias("default_rows"),
        )
        for name, default in defaults.items()
    ]
    return (
        df.groupBy(*per)
        .agg(F.array(*column_stats).alias("figures"))
        .select(*per, F.inline("figures"))
        .withColumn("collides", (F.col("null_rows") > 0) & (F.col("default_rows") > 0))
    )


def audit_window_ties(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    attributes: Sequence[str],
) -> DataFrame:
    """Find differing rows that tie on ``order_by`` within a key, making their ranking nondeterministic.

    Returns one row per tie, with ``tied_rows``, the number of distinct attribute combinations
    (``variants``), and whether the tie is for the first rank.
    """
    ties = (
        count_duplicate_variants(df, keys, [*order_by, *attributes])
        .groupBy(*keys, *order_by)
        .agg(F.sum("copies").alias("tied_rows"), F.count("*").alias("variants"))
    )
    rank_window = Window.partitionBy(*keys).orderBy(
        *(F.asc_nulls_last(name) for name in order_by)
    )
    ranked = ties.withColumn("decides_survivor", F.row_number().over(rank_window) == 1)
    return ranked.filter(F.col("variants") > 1)


def audit_null_collapse(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """For each (label, measure) column pair, find labels assigned to both null and non-null measures."""
    label_cols = list(dict.fromkeys(label for label, _ in pairs))
    counts = df.groupBy(*label_cols).agg(
        F.count("*").alias("rows"),
        F.array(*(F.count(measure) for _, measure in pairs)).alias("measured"),
    )
    exploded_pairs = explode_variants(
        {
            "label_column": F.lit(label),
            "measure_column": F.lit(measure),
            "label_value": F.col(label).cast("string"),
            "measured": F.col("measured")[index],
        }
        for index, (label, measure) in enumerate(pairs)
    )
    null_count = F.sum("rows") - F.sum("measured")
    return (
        counts.select(exploded_pairs, "rows")
        .groupBy("label_column", "measure_column", "label_value")
        .agg(
            null_count.alias("missing_rows"),
            F.sum("measured").alias("measured_rows"),
            (null_count / F.sum("rows")).alias("missing_share"),
        )
        .filter((F.col("missing_rows") > 0) & (F.col("measured_rows") > 0))
    )
