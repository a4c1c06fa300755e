"""Test the jobs' shuffles, partitioning and intermediate writes. All trips are synthetic."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from hailstone.functions.keys import surrogate_key
from hailstone.incremental import jobs, merging, trips, warehouse
from hailstone.models.catalog import Relations
from hailstone.models.staging import stage_trips
from hailstone.models.star import build_fact_by_day
from hailstone.models.validation import TRIP_KEY, validated_trips
from hailstone.operators import days
from hailstone.plans.build import publish_layers, publish_tested_layers
from hailstone.quality import checks, rules, runs, stored
from hailstone.runtime import materialize
from hailstone.sources.filesystem import FileSystem
from hailstone.sources.store import Table, TableStore
from hailstone.streaming import demand, marts
from hailstone.streaming.feeds import Feed
from tests.builders import (
    RUN_SETTINGS,
    make_raw_trips_df,
    rows,
    make_spaced_trips,
    trip,
    make_trip_table,
    write_source,
    make_zones_df,
    make_zone_table,
)
from tests.comparing import assert_same_rows


def get_query_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
    """Return the input columns of each shuffle in the DataFrame's query plan."""
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", get_query_plan(df))
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


@pytest.fixture
def written(monkeypatch):
    """Record Parquet writes and return a function that looks up written DataFrames by table name."""
    writes = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, path, **options):
        writes.append((path, writer._df))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return lambda name: [df for path, df in writes if f"/{name}" in path]


def test_backfill_shuffles_records_once_and_never_shuffles_fact(
    spark, store, tmp_path, written
):
    archive = make_trip_table([trip(filename="a"), trip("2025-01-05", filename="a")])
    source = write_source(
        tmp_path,
        make_spaced_trips({"filename": "b"}, {"filename": "b"}),
        trips_archive=archive,
    )
    fact_df = jobs.backfill_archive(spark, source, store.root)
    assert not get_shuffle_columns(fact_df)
    assert rows(fact_df, "source_file") == ["a", "a", "b"]
    assert [len(get_shuffle_columns(df)) for df in written(warehouse.FACT.name)] == [
        1,
        1,
    ]


def test_missing_source_file_is_recovered_from_raw_trips(spark, store, tmp_path):
    relations = Relations.over(
        spark, write_source(tmp_path, [trip(filename="b"), trip(filename="a")])
    )
    with store.transaction():
        relations.record(store)
        store.replace(warehouse.FACT, relations["fct_trips"])
    assert rows(warehouse.read_fact_with_source_file(store), "source_file") == ["a"]


@pytest.mark.parametrize("copies, exchanges", [(1, 1), (30, 2)])
def test_skewed_day_is_split_and_hot_keys_are_deduplicated_first(
    spark, store, tmp_path, monkeypatch, written, copies, exchanges
):
    monkeypatch.setattr(days, "ROWS_PER_TASK", 10)
    source = write_source(
        tmp_path, make_spaced_trips(*[{}] * 50) + [trip(passenger_count=2)] * copies
    )
    publish_layers(Relations.over(spark, source), store, ["fct_trips"])
    assert len(get_shuffle_columns(*written(warehouse.FACT.name))) == exchanges
    assert 1 < len(store.read(warehouse.FACT).inputFiles()) <= 8
    assert_same_rows(
        store.read(warehouse.FACT), Relations.over(spark, source)["fct_trips"]
    )


def test_labels_are_decoded_after_shuffle_and_still_break_ties(spark):
    # Pairs of records whose fractional payment codes round to the same id.
    records = [
        trip(total_amount=total, extra=code)
        for total, code in [(1, 1.2), (1, 1), (6, 6), (6, 6.2)]
    ]
    raw_df = make_raw_trips_df(spark, records).withColumns(
        {"payment_type": F.col("extra"), "extra": F.lit(0.0)}
    )
    validated_df = validated_trips(stage_trips(raw_df), RUN_SETTINGS)
    assert (
        "Curb Mobility"
        not in get_query_plan(validated_df.select("fare_amount")).partition(
            ") Exchange"
        )[2]
    )
    assert "Curb Mobility" in get_query_plan(validated_df).partition(") Exchange")[2]
    assert rows(validated_df, "payment_type_id", "payment_type_description") == [
        (1, "Credit card"),
        (6, "Unknown"),
    ]


def test_stored_surrogate_key_takes_little_more_than_sixteen_bytes(spark, store):
    table = Table("marts/ids")
    store.publish(
        table,
        spark.range(20_000, numPartitions=1).select(
            surrogate_key("id").alias("trip_id")
        ),
    )
    assert store.folder_size(*store.folders(table)) < 20_000 * 22


def test_trip_id_uniqueness_check_shuffles_only_key_columns(
    spark, store, tmp_path, written
):
    source = write_source(
        tmp_path, [*make_spaced_trips({}, {}), trip(passenger_count=2)]
    )
    publish_layers(Relations.over(spark, source), store, ["zone_lookup"])
    results_df = stored.run_suite(store, [rules.Unique("validated_trips", "trip_id")])
    assert rows(results_df, "failures", "relation_rows") == [(0, 2)]
    assert get_shuffle_columns(*written("rows")) == [set(TRIP_KEY)]


@pytest.mark.parametrize("most_keys", [0, merging.MOST_BROADCAST_KEYS])
def test_change_log_compares_full_rows_only_for_changed_trips(
    spark, monkeypatch, written, most_keys
):
    def build_fact(*records: dict) -> DataFrame:
        return materialize(
            build_fact_by_day(
                stage_trips(make_raw_trips_df(spark, records)),
                make_zones_df(spark),
                RUN_SETTINGS,
            )
        )

    monkeypatch.setattr(merging, "MOST_BROADCAST_KEYS", most_keys)
    before_df = build_fact(
        trip(), trip("2025-02-02"), trip("2025-02-03"), trip("2025-02-04")
    )
    corrected_trips = trip("2025-02-02", passenger_count=None), trip(
        "2025-02-03", extra=2.0
    )
    changes_df = warehouse.fact_changes(
        before_df, build_fact(trip(), *corrected_trips, trip("2025-02-05"))
    )
    assert "passenger_count, passenger_count#" not in get_query_plan(written("rows")[2])
    assert not get_shuffle_columns(changes_df)
    assert rows(changes_df.fillna(""), "change_type", "changed_columns") == [
        ("added", ""),
        ("changed", "extra_amount"),
        ("changed", "passenger_count"),
        ("removed", ""),
    ]


def test_merge_shuffles_upserts_once_and_never_shuffles_unchanged_trips(
    spark, store, written
):
    trips.merge_trips(
        store,
        make_raw_trips_df(spark, make_spaced_trips({"passenger_count": 2}, {})),
        RUN_SETTINGS,
    )
    assert trips.merge_trips(
        store, make_raw_trips_df(spark, make_spaced_trips({}, {}, {})), RUN_SETTINGS
    )[1:] == (1, 1)
    assert [
        len(get_shuffle_columns(df)) for df in written(trips.MERGED_TRIPS.name)
    ] == [1, 1, 0]
    assert rows(store.read(trips.MERGED_TRIPS), "passenger_count") == [1, 1, 1]


def test_merge_handles_hot_keys_and_updates_above_broadcast_limit(
    spark, store, monkeypatch
):
    monkeypatch.setattr(merging, "MOST_BROADCAST_KEYS", 1)
    monkeypatch.setattr(days, "ROWS_PER_TASK", 3)
    times = [
        "2025-02-01 08:00",
        "2025-02-01 09:00",
        "2025-02-02 08:00",
        "2025-02-02 09:00",
    ]
    trips.merge_trips(
        store,
        make_raw_trips_df(spark, [trip(time, passenger_count=2) for time in times]),
        RUN_SETTINGS,
    )
    updates_df = make_raw_trips_df(spark, [trip(time) for time in times[:3]] * 4)
    assert trips.merge_trips(store, updates_df, RUN_SETTINGS)[1:] == (0, 3)
    assert rows(store.read(trips.MERGED_TRIPS), "passenger_count") == [1, 1, 1, 2]


def test_late_record_in_large_batch_does_not_shuffle_its_entire_day(
    spark, store, monkeypatch
):
    monkeypatch.setattr(merging, "SMALL_DELIVERY_ROWS", 2)
    earlier_trips = [
        trip(f"2025-01-05 0{hour}:00", passenger_count=hour) for hour in (2, 3, 4)
    ]
    trips.merge_trips(
        store, make_raw_trips_df(spark, [*earlier_trips, trip()]), RUN_SETTINGS
    )
    batch_df = stage_trips(
        make_raw_trips_df(spark, [earlier_trips[1], *make_spaced_trips({}, {}, {})])
    )
    matches_df = merging.possible_matches(store, trips.MERGED_TRIPS, batch_df, TRIP_KEY)
    assert rows(matches_df, "passenger_count") == [1, 3]


def test_stream_writes_each_fact_batch_with_one_shuffle(
    spark, store, tmp_path, written
):
    feed = Feed(str(tmp_path / "inbox"))
    make_raw_trips_df(spark, [trip(passenger_count=2), trip()]).write.parquet(
        feed.folder
    )
    marts.start_fact(store, feed, make_zones_df(spark), RUN_SETTINGS).awaitTermination()
    assert len(get_shuffle_columns(*written(trips.MERGED_FACT.name))) == 1
    assert rows(
        store.read(trips.MERGED_FACT), "passenger_count", "pickup_zone_name"
    ) == [(1, "Harbour")]


def test_zone_rename_avoids_shuffle_and_preserves_source_file(
    spark, store, tmp_path, written
):
    draft_df = spark.createDataFrame(
        make_zone_table([(1, "North", "Docks", "Core Zone")])
    )
    jobs.apply_zone_draft(
        spark, write_source(tmp_path, [trip(filename="a")]), store.root, draft=draft_df
    )
    assert not get_shuffle_columns(written(warehouse.FACT.name)[-1])
    fact_df = TableStore(spark, store.root).read_with_unlisted(warehouse.FACT)
    assert rows(fact_df, "pickup_zone_name", "source_file") == [("Docks", "a")]


def test_conflict_check_shuffles_all_records_once_unless_duplicates_cause_skew(
    spark, monkeypatch
):
    staged_df = stage_trips(
        make_raw_trips_df(
            spark, [*make_spaced_trips({}, {}) * 3, trip(passenger_count=2)]
        )
    )
    baseline_df = checks.check_duplicate_conflicts(staged_df)
    monkeypatch.setattr(days, "ROWS_PER_TASK", 3)
    skewed_df = checks.check_duplicate_conflicts(staged_df)
    # The last two shuffles count variants for the duplicate keys only.
    assert [len(get_shuffle_columns(df)[:-2]) for df in (baseline_df, skewed_df)] == [
        1,
        2,
    ]
    assert "count" in get_shuffle_columns(skewed_df)[0]
    assert rows(baseline_df, "row_count") == rows(skewed_df, "row_count") == [4]


@pytest.mark.parametrize("chosen, expected", [(None, str(16 * 2**20)), ("64m", "64m")])
def test_scans_use_small_splits_unless_overridden_in_session(
    spark, tmp_path, chosen, expected
):
    session = spark.newSession()
    config_key = "spark.sql.files.maxPartitionBytes"
    if chosen:
        session.conf.set(config_key, chosen)
    TableStore(session, str(tmp_path))
    assert session.conf.get(config_key) == expected


def test_date_restatement_partitions_scale_with_trip_count(
    spark, store, tmp_path, monkeypatch, written
):
    monkeypatch.setattr(days, "ROWS_PER_TASK", 2)
    source = write_source(
        tmp_path, [], trips_incoming=make_trip_table(make_spaced_trips(*[{}] * 40))
    )
    assert rows(jobs.refresh_zone_mart(spark, source, store.root), "trip_count") == [40]
    num_partitions = max(20, spark.sparkContext.defaultParallelism)
    assert f", {num_partitions}), REPARTITION_BY_NUM" in get_query_plan(
        written(warehouse.FACT.name)[-1]
    )


def test_stream_finds_new_trips_with_one_shuffle(spark, store, tmp_path, written):
    feed = Feed(str(tmp_path / "inbox"))
    null_vendor_trip = trip(vendorid=None)
    for batch in (
        [null_vendor_trip, null_vendor_trip],
        [null_vendor_trip, trip("2025-02-01 10:05")],
    ):
        make_raw_trips_df(spark, batch).write.parquet(feed.folder, mode="append")
        demand.start_busy_spells(store, feed, RUN_SETTINGS).awaitTermination()
    assert rows(store.read(demand.BUSY_SESSIONS), "trip_count") == [2]
    assert [len(get_shuffle_columns(df)) for df in written("streaming/trips_seen")] == [
        1,
        1,
    ]


@pytest.mark.parametrize("view", ["validated_trips", "enriched_trips"])
def test_deduplication_partitions_scale_with_input_size(
    spark, tmp_path, monkeypatch, view
):
    session = spark.newSession()
    source = write_source(tmp_path, make_spaced_trips({}, {}) * 2)
    session.conf.set("spark.sql.shuffle.partitions", 2)
    input_bytes = FileSystem(session, source).size(f"{source}/yellow_trips.parquet")
    monkeypatch.setattr("hailstone.runtime.TASK_INPUT_BYTES", input_bytes // 5 + 1)
    deduped_df = Relations.over(session, source)[view]
    assert ", 5), ENSURE_REQUIREMENTS" in get_query_plan(deduped_df)
    assert deduped_df.count() == 2


def test_validated_trips_are_scanned_in_bounded_splits(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    source = write_source(tmp_path, make_spaced_trips({}, {}))
    monkeypatch.setattr("hailstone.runtime.TASK_INPUT_BYTES", 2000)
    relations = Relations.over(session, source)
    assert relations["stage_trips"].rdd.getNumPartitions() > 1
    assert relations["validated_trips"].count() == 2


def test_stream_shuffles_only_stored_hours_present_in_batch(
    spark, store, tmp_path, monkeypatch, written
):
    monkeypatch.setattr(merging, "SMALL_DELIVERY_ROWS", 1)
    match_dfs = []
    find_matches = merging.possible_matches
    monkeypatch.setattr(
        merging,
        "possible_matches",
        lambda *args: match_dfs.append(find_matches(*args)) or match_dfs[-1],
    )
    feed = Feed(str(tmp_path / "inbox"))
    times = ["07:00", "08:00", "08:30", "10:00"]
    morning_trips = [
        trip(f"2025-02-01 {time}", passenger_count=count)
        for count, time in enumerate(times, 2)
    ]
    for batch in (
        morning_trips,
        [trip("2025-02-01 08:00"), *make_spaced_trips({}, {}, {})],
    ):
        make_raw_trips_df(spark, batch).write.parquet(feed.folder, mode="append")
        marts.start_fact(
            store, feed, make_zones_df(spark), RUN_SETTINGS
        ).awaitTermination()
    assert rows(*match_dfs, "passenger_count") == [3, 5]
    assert rows(store.read(trips.MERGED_FACT), "passenger_count") == [1, 1, 1, 1, 2, 4]
    assert (
        "Curb Mobility"
        in get_query_plan(written(trips.MERGED_FACT.name)[1]).partition(") Exchange")[2]
    )


def test_labels_break_ties_between_stored_and_incoming_trips(spark, store):
    # Fractional payment codes that round to the ids 1 and 6.
    for codes, expected_updates in [((1.2, 6.0), 0), ((1.0, 6.2), 2), ((1.2, 6.0), 0)]:
        raw_df = make_raw_trips_df(
            spark, make_spaced_trips(*({"extra": code} for code in codes))
        )
        raw_df = raw_df.withColumns(
            {"payment_type": F.col("extra"), "extra": F.lit(0.0)}
        )
        assert (
            trips.merge_trips(store, raw_df, RUN_SETTINGS).updated == expected_updates
        )
    assert rows(store.read(trips.MERGED_TRIPS), "payment_type_description") == [
        "Credit card",
        "Unknown",
    ]


def test_fact_partitions_hold_at_most_one_full_day(spark, monkeypatch):
    monkeypatch.setattr(days, "ROWS_PER_TASK", 4)
    full_day_trips = [
        trip(f"2025-02-{day:02d} 0{hour}:00")
        for day in range(1, 25)
        for hour in range(4)
    ]
    sparse_day_trips = [trip(f"2025-03-{day:02d}") for day in range(1, 9)]
    fact_df = build_fact_by_day(
        stage_trips(make_raw_trips_df(spark, full_day_trips + sparse_day_trips)),
        make_zones_df(spark),
        RUN_SETTINGS,
    )
    partition_sizes = rows(fact_df.groupBy(F.spark_partition_id()).count(), "count")
    assert (sum(partition_sizes), max(partition_sizes)) == (104, 4)


def test_repartitioning_keeps_rows_with_null_timestamps_or_uncounted_days(spark):
    staged_df = stage_trips(
        make_raw_trips_df(
            spark, [trip(), trip(tpep_pickup_datetime=None), trip("2025-03-01")] * 2
        )
    )
    partition_plan = days.DayShares.of(
        staged_df.filter("pickup_at IS NULL OR month(pickup_at) = 2"), "pickup_at"
    )
    repartitioned_df = partition_plan.deal(staged_df, ["pickup_at"])
    assert rows(
        repartitioned_df.groupBy("pickup_at", F.spark_partition_id()).count(), "count"
    ) == [2, 2, 2]


def build_view_over_raw_trips(
    spark, store: TableStore, source_dir, monkeypatch, view: str
) -> DataFrame:
    """Build a view over loaded raw trips sized for five tasks, in a session with two shuffle partitions."""
    publish_layers(
        Relations.over(spark, write_source(source_dir, [])), store, ["zone_lookup"]
    )
    with store.transaction():
        store.replace(
            warehouse.RAW_FILES,
            make_raw_trips_df(spark, [trip(), trip("2025-03-01")] * 2),
        )
        store.notes["loaded"] = ["yellow_trips"]
    input_bytes = sum(map(store.folder_size, store.folders(warehouse.RAW_FILES)))
    monkeypatch.setattr("hailstone.runtime.TASK_INPUT_BYTES", input_bytes // 5 + 1)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    return Relations.over(session, store.root)[view]


def test_enriched_trips_partitions_scale_with_warehouse_input_size(
    spark, store, tmp_path, monkeypatch
):
    enriched_df = build_view_over_raw_trips(
        spark, store, tmp_path, monkeypatch, "enriched_trips"
    )
    assert ", 5), ENSURE_REQUIREMENTS" in get_query_plan(enriched_df)
    assert rows(enriched_df, "pickup_zone_name") == ["Harbour", "Harbour"]


def test_validated_trips_partitions_scale_with_warehouse_input_size(
    spark, store, tmp_path, monkeypatch
):
    validated_df = build_view_over_raw_trips(
        spark, store, tmp_path, monkeypatch, "validated_trips"
    )
    assert ", 5), ENSURE_REQUIREMENTS" in get_query_plan(validated_df)
    assert validated_df.count() == 2


@pytest.mark.parametrize("loaded", [False, True])
def test_scan_partitions_scale_with_input_size_even_if_large_splits_are_allowed(
    spark, store, tmp_path, monkeypatch, loaded
):
    if loaded:
        build_view_over_raw_trips(
            spark, store, tmp_path, monkeypatch, "validated_trips"
        )
        source = store.root
        input_bytes = sum(map(store.folder_size, store.folders(warehouse.RAW_FILES)))
    else:
        source = write_source(tmp_path, make_spaced_trips({}, {}) * 2)
        input_bytes = FileSystem(spark, source).size(f"{source}/yellow_trips.parquet")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "128m")
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    session.conf.set("spark.sql.leafNodeDefaultParallelism", 2)
    for num_partitions in (5, 20):
        monkeypatch.setattr(
            "hailstone.runtime.TASK_INPUT_BYTES", input_bytes // num_partitions + 1
        )
        relations = Relations.over(session, source)
        assert relations["stage_trips"].rdd.getNumPartitions() >= num_partitions
        assert relations["validated_trips"].count() == 2
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "128m"


def test_quality_gated_build_deduplicates_once_for_all_view_tests(
    spark, store, tmp_path, monkeypatch
):
    plans, original_examine = {}, runs.examine

    def record_plan(relations, name, relation_tests):
        plans[name] = get_query_plan(relations[name])
        return original_examine(relations, name, relation_tests)

    monkeypatch.setattr(runs, "examine", record_plan)
    source = write_source(
        tmp_path,
        make_spaced_trips({}, {"passenger_count": None}, {"pulocationid": 99}) * 2,
    )
    tests = [
        rules.Unique("validated_trips", "trip_id"),
        rules.NotNull("enriched_trips", "passenger_count"),
        rules.NotNull("enriched_trips", "pickup_zone_name"),
        rules.NotNull("enriched_trips", "tip_percentage"),
    ]
    build = publish_tested_layers(Relations.over(spark, source), store, tests)
    assert "Window" not in plans["validated_trips"] + plans["enriched_trips"]
    assert rows(
        build.results.filter("tests_run > 0"),
        "relation_name",
        "row_count",
        "tests_failed",
    ) == [
        ("enriched_trips", 3, 2),
        ("validated_trips", 3, 0),
    ]
    assert build.statuses["fct_trips"] == "skipped"
    assert_same_rows(
        build.rows("validated_trips"), Relations.over(spark, source)["validated_trips"]
    )
