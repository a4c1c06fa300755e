"""Test that table writes are atomic and scratch data uses the cluster's configured shared folder."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hailstone.runtime import (
    run_concurrently,
    materialize,
    materialize_result,
    get_shared_folder,
    create_small_df,
)
from hailstone.sources.store import (
    Table,
    TableStore,
    month_partition_expr,
    replace_table,
)
from tests.builders import rows

PLAIN = Table("layer/plain")
OTHER = Table("layer/other")
MONTHLY_TABLE = Table("layer/monthly", {"month": month_partition_expr("day")})


def days(spark, *values):
    return create_small_df(spark, [(value,) for value in values], "day date")


def test_replace_table_overwrites_existing_rows(spark, store):
    assert [replace_table(store, PLAIN, spark.range(size)) for size in (5, 3)] == [5, 3]
    assert rows(TableStore(spark, store.root).read(PLAIN), "id") == [0, 1, 2]
    (superseded,) = store.superseded_folders()
    assert spark.read.parquet(superseded).count() == 5


def test_failed_write_rolls_back_all_tables(spark, store):
    store.publish(PLAIN, spark.range(1))
    with pytest.raises(PySparkException), store.transaction():
        store.replace(PLAIN, spark.range(2))
        store.notes["step"] = 1
        store.replace(
            OTHER, spark.range(4).select((F.lit(1) / F.col("id")).alias("inverse"))
        )
    for reader in (store, TableStore(spark, store.root)):
        assert (reader.read(PLAIN).count(), OTHER in reader, reader.notes) == (
            1,
            False,
            {},
        )


def test_transaction_is_invisible_to_other_readers_until_commit(spark, store):
    with store.transaction():
        store.publish(PLAIN, spark.range(1))
        assert PLAIN in store and PLAIN not in TableStore(spark, store.root)
    assert PLAIN in TableStore(spark, store.root)


def test_stale_writer_fails_on_commit_conflict(spark, store):
    stale_store = TableStore(spark, store.root)
    store.publish(PLAIN, spark.range(1))
    with pytest.raises(FileExistsError):
        stale_store.publish(OTHER, spark.range(1))


def test_only_selected_partitions_are_replaced(spark, store):
    january, february, march = (date(2025, month, 1) for month in (1, 2, 3))
    store.publish(MONTHLY_TABLE, days(spark, january, february, march, None))
    january_files = store.read(MONTHLY_TABLE, month=["202501"]).inputFiles()
    with store.transaction():
        store.replace(
            MONTHLY_TABLE, days(spark, date(2025, 2, 2)), month=["202502", "202503"]
        )
    assert rows(store.read(MONTHLY_TABLE), "day") == [january, date(2025, 2, 2), None]
    assert store.read(MONTHLY_TABLE, month=["202501"]).inputFiles() == january_files
    assert store.partition_values(MONTHLY_TABLE, "month") == {"0", "202501", "202502"}


def test_empty_table_preserves_schema(spark, store):
    store.publish(MONTHLY_TABLE, days(spark))
    assert TableStore(spark, store.root).read(MONTHLY_TABLE).dtypes == [("day", "date")]


def test_rejects_schema_mismatch_and_write_outside_transaction(spark, store):
    store.publish(PLAIN, spark.range(1))
    with pytest.raises(ValueError, match="id:double"), store.transaction():
        store.append(PLAIN, spark.range(1).select(F.col("id").cast("double")))
    with pytest.raises(RuntimeError, match="transaction"):
        store.replace(PLAIN, spark.range(1))


def test_scratch_tables_are_written_to_shared_folder(spark):
    assert all(
        Path(get_shared_folder(spark)).name in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_materialize_result_deletes_intermediate_scratch_tables(spark):
    files = []

    def compute():
        (intermediate_df,) = run_concurrently(
            spark, [lambda: materialize(spark.range(3))]
        )
        files.extend(
            Path(name.removeprefix("file:")) for name in intermediate_df.inputFiles()
        )
        assert files and all(file.exists() for file in files)
        return intermediate_df

    assert rows(materialize_result(spark, compute), "id") == [0, 1, 2]
    assert not any(file.exists() for file in files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
