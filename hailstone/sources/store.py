"""A Parquet table store with atomic commits.

Overwriting a Parquet folder in place leaves a partial table if the job fails, and can't update two
tables atomically. Instead, every change is written to a new folder, and a small versioned JSON
manifest lists the folders that make up each table. Writing the next manifest commits the change.
Committed data is never deleted; ``superseded_folders`` lists what a retention job can remove.
A store supports only one writer at a time.
"""

import json
import logging
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hailstone.runtime import (
    COMPRESSION,
    run_concurrently,
    limit_task_input,
    create_scratch_folder,
)
from hailstone.sources.filesystem import FileSystem

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Table:
    """A table definition: its name, as ``layer/relation``, and its partition layout.

    ``partitions`` maps each partition key to a SQL expression over the table's columns, whose
    values must be alphanumeric. Partition keys only affect the folder layout; they are not columns.

    Each task writes one file per partition it has rows for, which suits input already clustered by
    partition. A ``compact`` table is first rebalanced by partition into evenly sized tasks, so its
    file count is roughly the greater of its partition count and its size over the target file size.

    String columns named in ``unlisted`` are written to the files when present, but are excluded
    from the table's schema. Only ``read_with_unlisted`` returns them.
    """

    name: str
    partitions: Mapping[str, str] = field(default_factory=dict, compare=False)
    compact: bool = False
    unlisted: tuple[str, ...] = ()

    @property
    def as_grouped(self) -> "Table":
        """A copy of this table that skips the rebalance, for rows already clustered by partition."""
        return replace(self, compact=False)

    def partition_columns(self) -> list[Column]:
        return [F.expr(expr).alias(name) for name, expr in self.partitions.items()]


class WriteResult(NamedTuple):
    """The schema, folders and rows produced by a write to a table."""

    table: Table
    schema: dict
    folders: list[str]
    rows: DataFrame


def month_partition_expr(column: str) -> str:
    """Return the ``YYYYMM`` partition expression for a date or local timestamp. Null maps to 0."""
    return f"coalesce(year({column}) * 100 + month({column}), 0)"


def day_partition_expr(column: str) -> str:
    """Return the ``YYYYMMDD`` partition expression for a date or local timestamp. Null maps to 0."""
    return (
        f"coalesce(year({column}) * 10000 + month({column}) * 100 + day({column}), 0)"
    )


def day_partitions(dates: Iterable[date]) -> set[str]:
    """Return the ``day_partition_expr`` partition values for ``dates``."""
    return {str(day.year * 10000 + day.month * 100 + day.day) for day in dates}


def month_partitions(dates: Iterable[date]) -> set[str]:
    """Return the ``month_partition_expr`` partition values for ``dates``."""
    return {str(day.year * 100 + day.month) for day in dates}


class TableStore:
    """Versioned tables under ``root``, which defaults to an application-lifetime scratch folder.

    Methods that take ``**partitions`` filter by partition value, as in ``month=["202503"]``.
    ``notes`` holds small JSON metadata, such as job progress, that is committed with the tables.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        limit_task_input(spark)
        self.spark = spark
        self.root = (root or create_scratch_folder(spark, scoped=False)).rstrip("/")
        self._files = FileSystem(spark, self.root)
        self._in_transaction = False
        self._load_manifest()
        log.info("tables are in %s, at version %d", self.root, self.version)

    @staticmethod
    def exists(spark: SparkSession, root: str) -> bool:
        return FileSystem(spark, root).exists(f"{root}/_manifests")

    def __contains__(self, table: Table) -> bool:
        return table.name in self._tables

    def read(self, table: Table, **partitions: Collection[str]) -> DataFrame:
        """Read the current table, including uncommitted changes from the open transaction."""
        return self.read_folders(table, self.folders(table, **partitions))

    def read_with_unlisted(
        self, table: Table, **partitions: Collection[str]
    ) -> DataFrame:
        """Read the table with its ``unlisted`` columns, which are null in rows written without them."""
        schema = StructType.fromJson(self._tables[table.name]["schema"])
        for name in table.unlisted:
            schema.add(name, "string")
        return self._scan(schema.jsonValue(), self.folders(table, **partitions))

    def folders(self, table: Table, **partitions: Collection[str]) -> list[str]:
        """Return the folders of the selected partitions, oldest first and relative to ``root``."""
        return (
            prune_partitions(self._tables[table.name]["folders"], partitions)
            if table in self
            else []
        )

    def read_folders(self, table: Table, folders: list[str]) -> DataFrame:
        return self._scan(self._tables[table.name]["schema"], folders)

    def folder_size(self, folder: str) -> int:
        return self._files.size(f"{self.root}/{folder}")

    def partition_values(self, table: Table, key: str) -> set[str]:
        """Return the distinct values of a partition ``key`` in the stored table."""
        segments = (
            segment for folder in self.folders(table) for segment in folder.split("/")
        )
        return {
            segment.removeprefix(f"{key}=")
            for segment in segments
            if segment.startswith(f"{key}=")
        }

    def publish(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite a table, commit, and return the stored rows."""
        with self.transaction():
            return self.replace(table, rows)

    def publish_together(self, tables: Mapping[Table, DataFrame]) -> list[DataFrame]:
        """Overwrite several tables concurrently in a single commit."""
        with self.transaction():
            return run_concurrently(
                self.spark, (partial(self.replace, *item) for item in tables.items())
            )

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit the block's changes atomically, or roll them back if it raises.

        A nested transaction joins the outer one.
        """
        if self._in_transaction:
            yield
            return
        self._in_transaction = True
        try:
            yield
            manifest = json.dumps({"tables": self._tables, "notes": self.notes})
            self._files.create_text(self._manifest_path(self.version + 1), manifest)
            self.version += 1
        except BaseException:
            self._load_manifest()
            raise
        finally:
            self._in_transaction = False

    def replace(
        self, table: Table, rows: DataFrame, **partitions: Collection[str]
    ) -> DataFrame:
        """Overwrite the selected partitions with ``rows``, or the whole table if no filter is given.

        Selected partitions with no data in ``rows`` are dropped. Returns the stored rows.
        """
        return self.replace_folders(table, rows, self.folders(table, **partitions))

    def replace_folders(
        self, table: Table, rows: DataFrame, folders: Iterable[str]
    ) -> DataFrame:
        self._require_transaction()
        replaced_folders = set(folders)
        retained_folders = [
            folder for folder in self.folders(table) if folder not in replaced_folders
        ]
        return self._record(self.write(table, rows), retained_folders)

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to a table, creating it if needed. Returns the newly stored rows."""
        return self.attach(self.write(table, rows))

    def write(self, table: Table, rows: DataFrame) -> WriteResult:
        """Write rows in the table's partition layout, without adding them to the manifest."""
        schema = rows.drop(*table.unlisted).schema.jsonValue()
        folder = f"{table.name}/{uuid4().hex}"
        rows = rows.select("*", *table.partition_columns())
        if table.compact:
            rows = rows.hint("rebalance", *table.partitions)
        rows.write.partitionBy(*table.partitions).parquet(
            f"{self.root}/{folder}", compression=COMPRESSION
        )
        folders = [folder]
        if pattern := "/".join(f"{name}=*" for name in table.partitions):
            folders = [
                f"{folder}/{subpath}"
                for subpath in self._files.matches(f"{self.root}/{folder}", pattern)
            ]
        return WriteResult(table, schema, folders, self._scan(schema, folders))

    def attach(self, write_result: WriteResult) -> DataFrame:
        """Append previously written folders to their table."""
        self._require_transaction()
        return self._record(write_result, self.folders(write_result.table))

    def rename(self, table: Table, target: Table) -> None:
        """Rename ``table`` to ``target``, replacing any existing target. No data is moved."""
        self._require_transaction()
        self._tables[target.name] = self._tables.pop(table.name)

    def forget(self, table: Table) -> None:
        """Drop a table from the manifest if it exists. Its folders become superseded."""
        self._require_transaction()
        self._tables.pop(table.name, None)

    def superseded_folders(self, since: int = 1) -> list[str]:
        """Return folders referenced by version ``since`` or later, but not by the current version.

        A retention job can pass the last version it saw, so that each manifest is read only once.
        """
        superseded = set()
        for version in range(since, self.version):
            for entry in self._read_manifest(version)["tables"].values():
                superseded.update(entry["folders"])
        for entry in self._tables.values():
            superseded.difference_update(entry["folders"])
        return sorted(f"{self.root}/{folder}" for folder in superseded)

    def _record(
        self, write_result: WriteResult, retained_folders: list[str]
    ) -> DataFrame:
        name = write_result.table.name
        schema = (
            self._tables[name]["schema"] if retained_folders else write_result.schema
        )
        if schema_diff := _column_types(schema) ^ _column_types(write_result.schema):
            raise ValueError(f"{name} and its new rows differ in {sorted(schema_diff)}")
        self._tables[name] = {
            "schema": schema,
            "folders": retained_folders + write_result.folders,
        }
        return write_result.rows

    def _scan(self, schema: dict, folders: list[str]) -> DataFrame:
        paths = [f"{self.root}/{folder}" for folder in folders]
        return self.spark.read.schema(StructType.fromJson(schema)).parquet(*paths)

    def _require_transaction(self) -> None:
        if not self._in_transaction:
            raise RuntimeError("tables change only inside a transaction")

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_manifests/{version:010d}.json"

    def _read_manifest(self, version: int) -> dict:
        return json.loads(self._files.read_text(self._manifest_path(version)))

    def _load_manifest(self) -> None:
        names = self._files.names(f"{self.root}/_manifests")
        versions = [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]
        self.version = max(versions, default=0)
        manifest = self._read_manifest(self.version) if versions else {}
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self.notes: dict = manifest.get("notes", {})


def replace_table(store: TableStore, table: Table, rows: DataFrame) -> int:
    """Overwrite a table, then log and return its row count."""
    row_count = store.publish(table, rows).count()
    log.info("%s: %d rows", table.name, row_count)
    return row_count


def prune_partitions(
    folders: list[str], partitions: Mapping[str, Collection[str]]
) -> list[str]:
    """Return the folders that match one of the given values for every partition key."""
    for key, values in partitions.items():
        partition_segments = {f"{key}={value}" for value in values}
        folders = [
            folder
            for folder in folders
            if partition_segments.intersection(folder.split("/"))
        ]
    return folders


def _column_types(schema: dict) -> set[str]:
    return {column.simpleString() for column in StructType.fromJson(schema)}
