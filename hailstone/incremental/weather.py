"""Upsert overlapping weather fetches to maintain the latest row per site and day."""

from functools import partial

from pyspark.sql import DataFrame

from hailstone.incremental.merging import (
    MergeResult,
    define_upsert_table,
    upsert,
    select_rows_to_upsert,
)
from hailstone.quality.checks import DataError, check_unique_combination
from hailstone.runtime import run_concurrently
from hailstone.sources import weather
from hailstone.sources.store import TableStore

WEATHER_DAYS = define_upsert_table(
    "incremental/weather_days", year="year(observation_date)"
)


def upsert_responses(store: TableStore, responses: DataFrame) -> MergeResult:
    """Upsert a batch of responses into the daily weather table and quarantine unusable ones.

    The latest fetch is kept regardless of arrival order, so batches can be replayed or arrive out of order.
    """
    with store.transaction():
        tasks = [
            partial(_merge_days, store, responses),
            partial(_quarantine_unusable_responses, store, responses),
        ]
        return run_concurrently(store.spark, tasks)[0]


def read_verified_weather_days(store: TableStore) -> DataFrame:
    """Read daily weather with each row's source response, raising on duplicate site and day keys."""
    daily_weather = store.read(WEATHER_DAYS)
    if duplicate_count := check_unique_combination(
        daily_weather, weather.DAY_KEY
    ).count():
        raise DataError(
            f"{duplicate_count} days have several weather rows for one site"
        )
    measures = weather.MEASURE_ARRAYS.values()
    return daily_weather.select(
        "site", "observation_date", *measures, "response_id", "fetched_at"
    )


def _merge_days(store: TableStore, responses: DataFrame) -> MergeResult:
    daily_weather = weather.flatten_responses(responses)
    merge_key = weather.DAY_KEY
    updates = select_rows_to_upsert(
        store,
        WEATHER_DAYS,
        daily_weather,
        merge_key,
        weather.REVISION_ORDER,
        greatest_wins=True,
    )
    return upsert(store, WEATHER_DAYS, updates, merge_key)


def _quarantine_unusable_responses(store: TableStore, responses: DataFrame) -> None:
    unusable_df = weather.get_unusable_responses(responses)
    if weather.UNUSABLE_RESPONSES in store:
        unusable_df = unusable_df.join(
            store.read(weather.UNUSABLE_RESPONSES), "response_id", "left_anti"
        )
    store.append(weather.UNUSABLE_RESPONSES, unusable_df)
