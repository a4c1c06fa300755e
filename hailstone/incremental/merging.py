"""Upserts and partial overwrites for stored, partitioned tables.

A merge reads only the time partitions its rows fall in, and writes the upserted rows as new files.
Each time partition is subpartitioned by merge version. Replacing a row therefore rewrites only the
subpartition that contains it, and a stream of small batches doesn't rewrite whole days.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import date
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from hailstone.functions.keys import fingerprint
from hailstone.operators.days import SALT_COLUMN, DayShares
from hailstone.operators.duplicates import deduplicate
from hailstone.operators.frames import all_of
from hailstone.sources.store import (
    Table,
    TableStore,
    day_partitions,
    month_partitions,
    prune_partitions,
)

# Maximum number of incoming rows whose keys are broadcast as eight-byte hashes.
SMALL_DELIVERY_ROWS = 1_000_000

# Maximum number of full keys, such as trip IDs, in a single broadcast.
MOST_BROADCAST_KEYS = 500_000

MOST_FOLDERS_PER_PERIOD = 16

_VERSION_COLUMN = "version"


class MergeResult(NamedTuple):
    """Result of an upsert: the written rows (``changes``) and the insert and update counts."""

    changes: DataFrame
    inserted: int
    updated: int


def define_upsert_table(name: str, **partitions: str) -> Table:
    """Define a table for ``upsert``, with a time partition such as ``day=day_partition_expr("pickup_at")``."""
    return Table(name, {**partitions, _VERSION_COLUMN: "merged_in"}, compact=True)


def possible_matches(
    store: TableStore,
    table: Table,
    incoming_df: DataFrame,
    key: Sequence[str],
    time: str | None = None,
) -> DataFrame:
    """Return a superset of the stored rows that share a key with ``incoming_df``.

    Candidates come from the same time buckets: partitions, or hours if the key's ``time`` column is
    given. Buckets with the fewest incoming rows are also filtered with a broadcast semi join on key
    hashes. This avoids shuffling whole days for a partial-day batch or a large delivery's few late records.
    """
    base_table = _without_version_partition(table)
    partition_exprs = [F.expr(value) for value in base_table.partitions.values()]
    bucket_id = F.concat_ws("/", *partition_exprs, F.hour(time) if time else F.lit(0))
    counts = (
        incoming_df.groupBy(*base_table.partition_columns(), bucket_id.alias("_slot"))
        .count()
        .collect()
    )
    stored_partitions = {
        name: store.partition_values(table, name) for name in base_table.partitions
    }
    buckets = [
        row
        for row in counts
        if all(str(row[name]) in stored_partitions[name] for name in stored_partitions)
    ]
    buckets.sort(key=lambda row: row["count"])
    num_sparse = sum(
        total <= SMALL_DELIVERY_ROWS
        for total in accumulate(row["count"] for row in buckets)
    )
    sparse = buckets[:num_sparse]
    dense = buckets[num_sparse:]

    def filter_to_buckets(df: DataFrame, selected_buckets: Sequence[Row]) -> DataFrame:
        # A single SQL string passes thousands of values in one JVM call.
        in_list = ", ".join(f"'{row['_slot']}'" for row in selected_buckets)
        return (
            df.withColumn("_slot", bucket_id)
            .filter(f"_slot IN ({in_list or 'NULL'})")
            .drop("_slot")
        )

    dense_df = filter_to_buckets(
        store.read(table, **_partition_filter_for_rows(dense, stored_partitions)), dense
    )
    if not sparse:
        return dense_df
    key_hashes_df = F.broadcast(
        filter_to_buckets(incoming_df, sparse).select(
            fingerprint(*key).alias("_arriving")
        )
    )
    stored_df = store.read(
        table, **_partition_filter_for_rows(sparse, stored_partitions)
    )
    matched_df = stored_df.join(
        key_hashes_df, fingerprint(*key) == F.col("_arriving"), "left_semi"
    )
    return matched_df.unionByName(dense_df) if dense else matched_df


def select_rows_to_upsert(
    store: TableStore,
    table: Table,
    incoming_df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    greatest_wins: bool = False,
    stand_ins: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the top-ranked incoming row for each key, if the key is new or the row outranks the stored one.

    Rows are ranked by ``order`` ascending, or descending if ``greatest_wins``; null is greater than any
    value. Ties keep the stored row. The first key column must be non-null and determine the time
    partition; the others are compared null-safely. Adds ``replaces``: the replaced row's ``merged_in``,
    if any. If the table is partitioned by day, the result is clustered by day.

    ``stand_ins`` maps column names to more compact values with the same sort order. These are
    shuffled and returned in place of the original columns.
    """
    direction = F.desc_nulls_first if greatest_wins else F.asc_nulls_last
    sort_exprs = [direction(name) for name in order]
    df = incoming_df
    day_distribution = (
        DayShares.of(incoming_df, key[0]) if _is_partitioned_by_day(table) else None
    )
    if not day_distribution or day_distribution.is_flooded:
        df = deduplicate(df, key, sort_exprs)
    df = df.withColumn("merged_in", F.lit(None).cast("int"))
    if table in store:
        candidates_df = possible_matches(
            store, table, incoming_df, key, key[0] if day_distribution else None
        )
        df = df.unionByName(
            candidates_df.select(*key, *order, "merged_in"), allowMissingColumns=True
        )
    if stand_ins:
        df = df.withColumns(dict(stand_ins))
    if day_distribution:
        df = day_distribution.deal(df, key)
        key = [*key, SALT_COLUMN]

    # Rank incoming and stored rows together, in one shuffle and one sort.
    rank_window = Window.partitionBy(*key).orderBy(
        *sort_exprs, F.asc_nulls_last("merged_in")
    )
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_columns = {
        "_place": F.row_number().over(rank_window),
        "replaces": F.max("merged_in").over(full_window),
    }
    upserts_df = df.withColumns(window_columns).filter(
        (F.col("_place") == 1) & F.isnull("merged_in")
    )
    return upserts_df.select(*incoming_df.columns, "replaces")


def upsert(
    store: TableStore, table: Table, upserts_df: DataFrame, key: Sequence[str]
) -> MergeResult:
    """Write the output of ``select_rows_to_upsert`` and delete the rows it replaces, in one commit.

    ``table`` must come from ``define_upsert_table``, and ``key`` must be unique and non-null. ``merged_in``
    records the store version that wrote each row; ``compact`` overwrites it with a negative number.
    """
    layout = table.as_grouped if _is_partitioned_by_day(table) else table
    written = store.write(
        layout, upserts_df.withColumn("merged_in", F.lit(store.version + 1))
    )
    partition_exprs = [
        *_without_version_partition(table).partition_columns(),
        F.col("replaces").alias(_VERSION_COLUMN),
    ]
    counts = written.rows.groupBy(*partition_exprs).count().collect()
    update_counts = [row for row in counts if row[_VERSION_COLUMN] is not None]
    with store.transaction():
        for batch in split_into_broadcast_batches(sorted(update_counts)):
            folder_groups = [
                store.folders(
                    table, **_partition_filter_for_rows([row], table.partitions)
                )
                for row in batch
            ]
            old_folders = [folder for group in folder_groups for folder in group]
            new_folders = prune_partitions(
                written.folders,
                _partition_filter_for_rows(
                    batch, _without_version_partition(table).partitions
                ),
            )
            partition_ids = [
                "/".join(str(row[name]) for name in table.partitions) for row in batch
            ]
            updates_df = store.read_folders(table, new_folders).filter(
                F.concat_ws("/", *partition_exprs).isin(partition_ids)
            )
            replaced_keys_df, layout = updates_df.select(*key), table
            if can_broadcast(batch):
                replaced_keys_df, layout = (
                    F.broadcast(replaced_keys_df),
                    table.as_grouped,
                )
            unchanged_df = store.read_folders(table, old_folders).join(
                replaced_keys_df, list(key), "left_anti"
            )
            store.replace_folders(
                layout, unchanged_df.select(*written.rows.columns), old_folders
            )
        store.attach(written)
    num_changed, num_updated = (
        sum(row["count"] for row in rows) for rows in (counts, update_counts)
    )
    return MergeResult(written.rows, num_changed - num_updated, num_updated)


def compact(store: TableStore, table: Table) -> None:
    """Compact the smaller folders into one in each time partition that has too many folders.

    Compaction is size-tiered: a folder is included only if the smaller ones add up to its size, so a row
    is rewritten a logarithmic number of times. An unpartitioned table is treated as a single partition.
    """
    folders_by_partition = defaultdict(list)
    prefixes = tuple(
        f"{name}=" for name in _without_version_partition(table).partitions
    )
    for folder in store.folders(table):
        folders_by_partition[
            tuple(part for part in folder.split("/") if part.startswith(prefixes))
        ].append(folder)
    folders_to_compact = []
    for folders in folders_by_partition.values():
        if len(folders) > MOST_FOLDERS_PER_PERIOD:
            sizes, folders = zip(
                *sorted((store.folder_size(folder), folder) for folder in folders)
            )
            eligible_indices = [
                i for i, total in enumerate(accumulate(sizes)) if 2 * sizes[i] <= total
            ]
            folders_to_compact += folders[
                : max(len(folders) - MOST_FOLDERS_PER_PERIOD, *eligible_indices, 1) + 1
            ]
    if folders_to_compact:
        df = store.read_folders(table, folders_to_compact)
        if _VERSION_COLUMN in table.partitions:
            df = df.withColumn("merged_in", F.lit(-store.version - 1))
        with store.transaction():
            store.replace_folders(table, df, folders_to_compact)


def with_merge_action(merged_df: DataFrame, version: int) -> DataFrame:
    """Add ``merge_action``, indicating whether the upsert at ``version`` inserted, updated or kept each row."""
    action = (
        F.when(F.col("merged_in") != version, "kept")
        .when(F.isnull("replaces"), "inserted")
        .otherwise("updated")
    )
    return merged_df.withColumn("merge_action", action).drop("merged_in", "replaces")


def split_into_broadcast_batches(counts: Iterable[Row]) -> list[list[Row]]:
    """Split rows into batches whose total key ``count`` fits within the broadcast limit.

    A row that exceeds the limit by itself gets its own batch.
    """
    batches, remaining_capacity = [], 0
    for row in counts:
        if row["count"] > remaining_capacity:
            batches.append([])
            remaining_capacity = MOST_BROADCAST_KEYS
        batches[-1].append(row)
        remaining_capacity -= row["count"]
    return batches


def can_broadcast(counts: Iterable[Row]) -> bool:
    return sum(row["count"] for row in counts) <= MOST_BROADCAST_KEYS


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Collect the sorted distinct dates in ``column``, which must be non-null, as in valid trips or observations."""
    return sorted(
        row[0] for row in df.select(F.col(column).cast("date")).distinct().collect()
    )


def read_dates(
    store: TableStore, table: Table, column: str, dates: Collection[date]
) -> DataFrame:
    """Read the rows for ``dates``. Any day or month partitions must be derived from ``column``."""
    return store.read(table, **_partition_filter_for_dates(table, dates)).filter(
        is_in_dates(column, dates)
    )


def replace_dates(
    store: TableStore,
    table: Table,
    column: str,
    dates: Collection[date],
    rows: DataFrame,
) -> None:
    """Overwrite all data for ``dates`` with ``rows``. Dates with no new rows are deleted."""
    partition_filter = _partition_filter_for_dates(table, dates)
    if table in store and "day" not in partition_filter:
        rows = (
            store.read(table, **partition_filter)
            .filter(~is_in_dates(column, dates))
            .unionByName(rows)
        )
    store.replace(table, rows, **partition_filter)


def is_in_dates(column: str, dates: Collection[date]) -> Column:
    """Check whether the date or timestamp in ``column`` falls on one of ``dates``."""
    in_list = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return F.expr(f"date({column}) IN ({in_list})") if dates else F.lit(False)


def _is_partitioned_by_day(table: Table) -> bool:
    return "day" in table.partitions


def _without_version_partition(table: Table) -> Table:
    return Table(
        table.name,
        {
            name: value
            for name, value in table.partitions.items()
            if name != _VERSION_COLUMN
        },
    )


def _partition_filter_for_rows(
    rows: Sequence[Row], partitions: Iterable[str]
) -> dict[str, set[str]]:
    return {name: {str(row[name]) for row in rows} for name in partitions}


def _partition_filter_for_dates(
    table: Table, dates: Collection[date]
) -> dict[str, set[str]]:
    partition_values = {"day": day_partitions(dates), "month": month_partitions(dates)}
    return {
        name: values
        for name, values in partition_values.items()
        if name in table.partitions
    }
