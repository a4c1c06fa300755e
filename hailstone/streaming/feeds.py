"""Streaming file sources, and exactly-once micro-batch writes to a table store."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hailstone.incremental.merging import compact
from hailstone.runtime import scratch_scope
from hailstone.sources.filesystem import FileSystem
from hailstone.sources.store import Table, TableStore
from hailstone.sources.tables import RAW_TRIP_SCHEMA


class CheckpointMismatchError(RuntimeError):
    """Raised when a job's checkpoint doesn't match the progress committed with its tables."""


@dataclass(frozen=True)
class Feed:
    """A streaming source backed by a landing folder of Parquet files.

    If ``every`` sets a trigger interval, such as '1 minute', the job runs until stopped. Otherwise it
    processes the available files and terminates; the next run picks up files that arrived since.
    """

    folder: str
    files_per_batch: int | None = None
    every: str | None = None

    def read(self, spark: SparkSession, schema: str = RAW_TRIP_SCHEMA) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.folder)

    @property
    def trigger(self) -> dict:
        return {"processingTime": self.every} if self.every else {"availableNow": True}


def start_job(
    store: TableStore,
    name: str,
    feed: Feed,
    stream: DataFrame,
    process_batch: Callable[[DataFrame], object],
    tables_to_compact: Sequence[Table] = (),
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch of ``stream`` inside a store transaction.

    Spark replays the last batch if a job stops before checkpointing it. The batch ID is committed
    with the batch's changes, so replays of committed batches are detected and skipped.
    If the checkpoint is lost or reset, batch IDs would refer to different files, so the job fails.

    After each batch, ``tables_to_compact`` are compacted as needed and scratch tables are removed.
    """
    progress_key = f"last_batch_of_{name}"
    checkpoint = f"{store.root}/_streams/{name}"

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        query_id = json.loads(
            FileSystem(store.spark, checkpoint).read_text(f"{checkpoint}/metadata")
        )["id"]
        last_commit = store.notes.get(progress_key, {"query": query_id, "number": -1})
        if query_id != last_commit["query"] or batch_id < last_commit["number"]:
            raise CheckpointMismatchError(
                f"{checkpoint} was lost or reset; restore it, or start on a new store"
            )
        # Replays are idempotent in complete mode, and Spark needs the batch consumed to commit its state.
        if batch_id > last_commit["number"] or output_mode == "complete":
            with scratch_scope(), store.transaction():
                process_batch(batch)
                for table in tables_to_compact:
                    compact(store, table)
                store.notes[progress_key] = {"query": query_id, "number": batch_id}

    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch_once)
        .option("checkpointLocation", checkpoint)
        .trigger(**feed.trigger)
        .start()
    )
