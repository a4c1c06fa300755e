"""Helpers for running this package's NumPy code inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from urllib.parse import quote
from weakref import WeakSet

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstone.runtime import materialize_result, get_shared_folder
from hailstone.sources.filesystem import FileSystem

Batches = Iterator[pa.RecordBatch]

# Multiple copies of Arrow batches and Parquet pages are buffered off-heap, where Spark can't spill
# them. With 1 MB rows, the defaults let a batch reach 64 MB and a page 100 MB.
BATCH_BYTES = 2 * 2**20
ROW_GROUP_BYTES = 4 * 2**20

_STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": BATCH_BYTES,
    "parquet.block.size": ROW_GROUP_BYTES,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 8,
    # With statistics enabled, the writer holds every row group's min and max in memory until the file is closed.
    "parquet.column.statistics.enabled": "false",
}
_contexts_with_library = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship the library to the executors once per SparkContext, so it doesn't need to be installed there."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(__file__).parents[1]
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module_path in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        filesystem = FileSystem(spark, get_shared_folder(spark))
        scratch_dir, _ = filesystem.make_scratch_folder(get_shared_folder(spark))
        zip_path = f"{scratch_dir}/{package_dir.name}.zip"
        filesystem.create_file(zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
    _contexts_with_library.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group. Each group is loaded into memory, so the caller must bound its size."""
    ship_library(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(func, schema)


def map_column(
    func: Callable[[pa.Array], pa.Array], column: Column, return_type: str
) -> Column:
    ship_library(SparkSession.active())
    return F.arrow_udf(func, return_type)(column)


def materialize_step(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Run ``materialize_result`` for large rows, limiting Arrow batches and Parquet row groups to a few MB.

    Also cleans up the step's shuffle files without waiting for garbage collection.
    """
    original_conf = {name: spark.conf.get(name, None) for name in _STEP_SPARK_CONF}
    try:
        for name, value in _STEP_SPARK_CONF.items():
            spark.conf.set(name, value)
        return materialize_result(spark, compute)
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def open_file(path: str) -> pa.NativeFile:
    """Open a file in shared storage for ranged reads, from inside a task."""
    filesystem, file_path = _resolve_filesystem(path)
    return filesystem.open_input_file(file_path)


def create_file(path: str) -> pa.NativeFile:
    """Open a file in shared storage for writing, from inside a task."""
    filesystem, file_path = _resolve_filesystem(path)
    filesystem.create_dir(file_path.rpartition("/")[0])
    return filesystem.open_output_stream(file_path, compression=None)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe=":/@")
    )
