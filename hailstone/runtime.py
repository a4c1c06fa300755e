"""Spark utilities for session setup, tuning, materialization and concurrent actions."""

import math
import os
import sys
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hailstone.sources.filesystem import FileSystem

MAX_CONCURRENT_ACTIONS = 12

# Hex ids dominate trip storage. zstd halves their size; Spark's default codec can't compress them.
COMPRESSION = "zstd"

# Sorting trips takes about 14x their Parquet size in memory. At Spark's default split size of 128 MB,
# a task would need nearly 2 GB.
TASK_INPUT_BYTES = 16 * 2**20

T = TypeVar("T")

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def local_session(cores: int | None = None, memory: str = "8g") -> SparkSession:
    """Get or create a session tuned for one machine. On a cluster, use the spark-submit session instead.

    Without its native library, Hadoop spawns a process for every local file and folder it creates.
    To reduce that overhead, Linux uses vfork, and Parquet page checksums replace checksum files.
    """
    cores = cores or os.cpu_count()
    launch_option = (
        " -Djdk.lang.Process.launchMechanism=VFORK" if sys.platform == "linux" else ""
    )
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("hailstone")
        .config("spark.driver.memory", memory)
        .config("spark.driver.defaultJavaOptions", f"-XX:+UseParallelGC{launch_option}")
        .config("spark.hadoop.parquet.page.verify-checksum.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", cores)
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k")
        .config("spark.sql.files.openCostInBytes", "512k")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", 10_000)
        .config("spark.sql.codegen.cache.maxEntries", 2000)
        .config("spark.sql.codegen.hugeMethodLimit", 8000)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    FileSystem(spark, "file:///").omit_checksum_files()
    return spark


def limit_task_input(spark: SparkSession) -> None:
    """Cap the session's scan partition size at ``TASK_INPUT_BYTES``, unless it is already configured."""
    if spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None:
        spark.conf.set("spark.sql.files.maxPartitionBytes", TASK_INPUT_BYTES)


def tune_parallelism(spark: SparkSession, input_bytes: int) -> None:
    """Scale the session's scan and shuffle partition counts to the input size."""
    scale_scan_partitions(spark, input_bytes)
    scale_shuffle_partitions(spark, input_bytes)


def scale_scan_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Request one scan partition per ``TASK_INPUT_BYTES`` of input if the session allows larger splits.

    Otherwise Spark creates one split per core, which grows with the input and is fully sorted to deduplicate.
    """
    if (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        <= TASK_INPUT_BYTES
    ):
        return
    conf_key = "spark.sql.files.minPartitionNum"
    current = spark.conf.get(conf_key, None) or spark.conf.get(
        "spark.sql.leafNodeDefaultParallelism", None
    )
    required = math.ceil(input_bytes / TASK_INPUT_BYTES)
    if required > int(current or spark.sparkContext.defaultParallelism):
        spark.conf.set(conf_key, required)


def scale_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Raise the session's initial shuffle partition count to at least one per ``TASK_INPUT_BYTES`` of input.

    Adaptive query execution coalesces small partitions, but never splits those of a window operation.
    """
    conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    current = spark.conf.get(conf_key, None) or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    required = math.ceil(input_bytes / TASK_INPUT_BYTES)
    if current.isdigit() and required > int(current):
        spark.conf.set(conf_key, required)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder until it ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = os.path.realpath(tempfile.gettempdir())
        folder, _ = FileSystem(spark, temp_dir).make_scratch_folder(temp_dir)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession, scoped: bool = True) -> str:
    """Create a subfolder of the shared folder, deleted when the ``scratch_scope`` or application exits."""
    shared_folder = get_shared_folder(spark)
    folder, cleanup = FileSystem(spark, shared_folder).make_scratch_folder(
        shared_folder
    )
    if scoped and (scope := _scope.get()):
        scope.callback(cleanup)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit. DataFrames backed by them must not be used afterwards."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in a scratch folder and read it back, so it is computed only once.

    The data survives executor loss, readers can prune columns, and Spark knows the table's
    actual size, so later joins broadcast it only if it really is small.
    """
    return materialize_result(df.sparkSession, lambda: df)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables."""
    path = f"{create_scratch_folder(spark)}/rows"
    with scratch_scope():
        df = compute()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder to truncate lineage; faster than ``materialize`` for aggregates.

    The result keeps Spark's size estimate, and joins multiply estimates. Use ``materialize`` for
    iterative self-joins, or planning time grows exponentially.
    """
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        targets = (inheritable_thread_target(spark)(action) for action in actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows. Uses Arrow so that reading it starts no Python task."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(table, struct_type)
