"""Tests that models beat their baselines on holdout data, avoid data leakage, and handle edge cases."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hailstone.definitions import build_sql_definition
from hailstone.learning import jobs, trip_models
from hailstone.learning.least_squares import fit_least_squares
from hailstone.models.catalog import Relations
from hailstone.runtime import create_small_df
from hailstone.sources.store import TableStore
from tests.builders import rows, trip, make_weather_table, write_source
from tests.comparing import assert_same_rows, query

# (prediction job, fields that must not leak into the prediction, expected value after training on the default trip)
TRIP_MODELS = [
    (jobs.predict_trip_duration, {"seconds": 5000, "fare_amount": 70.0}, 15),
    (
        jobs.predict_fare,
        {"seconds": 5000, "fare_amount": 70.0, "trip_distance": 30.0},
        12,
    ),
    (jobs.estimate_unrecorded_tips, {"payment_type": 2, "tip_amount": 0.0}, 3),
    (jobs.predict_cash_payment, {"payment_type": 2, "tip_amount": 0.0}, 0),
]


@pytest.fixture(scope="module")
def fact(odd) -> pd.DataFrame:
    trips = (
        query(odd, build_sql_definition("fct_trips")).to_pandas().set_index("trip_id")
    )
    return trips.assign(is_later=trips.pickup_date >= jobs.TRAIN_TEST_SPLIT_DATE)


def run_prediction_job(job, spark, source: str, expected: pd.DataFrame) -> pd.DataFrame:
    result = job(spark, source).toArrow().to_pandas().set_index("trip_id")
    predictions = result.iloc[:, -1]
    assert sorted(result.index) == sorted(expected.index)
    assert np.isfinite(predictions).all() and (predictions >= 0).all()
    return result


def compute_error_ratio(
    actual: pd.Series, predicted: pd.Series, train_labels: pd.Series
) -> float:
    actual = actual.astype(float)
    return (actual - predicted).abs().median() / (
        actual - train_labels.astype(float).median()
    ).abs().median()


def test_duration_model_beats_median_baseline(spark, odd, fact):
    result = run_prediction_job(
        jobs.predict_trip_duration, spark, odd, fact[fact.is_later]
    )
    train_labels = fact[~fact.is_later].trip_duration_minutes
    assert (
        compute_error_ratio(
            result.actual_minutes, result.predicted_minutes, train_labels
        )
        <= 0.5
    )


def test_fare_model_beats_median_baseline(spark, odd, fact):
    result = run_prediction_job(jobs.predict_fare, spark, odd, fact[fact.is_later])
    assert (
        compute_error_ratio(
            result.fare_amount, result.predicted_fare, fact[~fact.is_later].fare_amount
        )
        <= 0.85
    )


def test_tip_model_scores_cash_trips_and_beats_median_baseline(spark, odd, fact):
    is_card = fact.payment_type_id == 1
    is_cash = fact.payment_type_id == 2
    result = run_prediction_job(
        jobs.estimate_unrecorded_tips,
        spark,
        odd,
        fact[is_card & fact.is_later | is_cash],
    )
    holdout = result[result.trip_role == "holdout"]
    train_labels = fact[is_card & ~fact.is_later].tip_amount
    assert (result.trip_role == "cash").sum() == is_cash.sum()
    assert (
        compute_error_ratio(holdout.recorded_tip, holdout.estimated_tip, train_labels)
        <= 0.8
    )


def test_cash_model_meets_auc_and_calibration_thresholds(spark, odd, fact):
    expected = fact[fact.is_later & fact.payment_type_id.isin([1, 2])]
    result = run_prediction_job(jobs.predict_cash_payment, spark, odd, expected)
    ranks = result.cash_probability.rank()
    cash_count = result.is_cash.sum()
    card_count = (~result.is_cash).sum()
    roc_auc = (ranks[result.is_cash].mean() - (cash_count + 1) / 2) / card_count
    assert roc_auc >= 0.62
    assert abs(result.cash_probability.mean() - result.is_cash.mean()) <= 0.07
    assert result.cash_probability.max() <= 1


@pytest.mark.parametrize("job", [job for job, *_ in TRIP_MODELS])
def test_prediction_is_null_without_training_data(spark, tmp_path, job):
    result_df = job(spark, write_source(tmp_path, [trip("2025-03-01")]))
    assert rows(result_df, result_df.columns[-1]) == [None]


@pytest.mark.parametrize(("job", "unknowable", "expected"), TRIP_MODELS)
def test_model_trains_on_single_trip_without_data_leakage(
    spark, tmp_path, job, unknowable, expected
):
    unseen_features = {
        "pickup": "2025-03-02 03:00",
        "pulocationid": None,
        "dolocationid": 77,
        "vendorid": None,
    }
    trips = [
        trip(),
        trip(**unseen_features),
        trip(**unseen_features, **unknowable, total_amount=99.0),
    ]
    result_df = job(spark, write_source(tmp_path, trips))
    assert rows(result_df, result_df.columns[-1]) == pytest.approx(
        [expected] * 2, abs=1e-3
    )


def test_reloaded_model_reproduces_predictions(spark, store, small):
    expected_df = jobs.predict_cash_payment(spark, small, store.root)
    trips_df = (
        Relations.over(spark, small)
        .fact(*trip_models.CASH_INPUTS)
        .join(expected_df, "trip_id", "left_semi")
    )
    model = jobs.load_model(TableStore(spark, store.root), "cash")
    assert_same_rows(trip_models.predict_cash(model, trips_df), expected_df)


def test_forecast_beats_seasonal_naive_baseline(spark, odd, fact):
    counts = fact.groupby(["pickup_location_id", "pickup_date"]).size().to_dict()
    forecast = rows(jobs.forecast_zone_demand(spark, odd))
    assert (
        len({row[:2] for row in forecast})
        == len(forecast)
        == 14 * query(odd, "FROM zone_lookup").num_rows
    )
    assert all(
        actual == counts.get((zone, day), 0) and predicted >= 0
        for zone, day, actual, predicted in forecast
    )
    baseline = [
        counts.get((zone, date(2025, 3, 11 + (day.day - 11) % 7)), 0)
        for zone, day, *_ in forecast
    ]
    actual, predictions = np.array([row[2:] for row in forecast]).T
    assert (
        np.square(predictions - actual).mean()
        < 0.8 * np.square(baseline - actual).mean()
    )


def test_forecast_captures_weekly_seasonality_despite_outlier(spark, tmp_path):
    def get_typical_demand(day: date) -> int:
        return 40 + 10 * day.weekday()

    history = {
        day: get_typical_demand(day)
        for day in (jobs.FORECAST_START - timedelta(lag) for lag in range(1, 141))
    }
    history[date(2025, 1, 5)] = 1400
    trips = [
        trip(f"{day} {n // 60:02d}:{n % 60:02d}")
        for day, count in history.items()
        for n in range(count)
    ]
    forecast = rows(jobs.forecast_zone_demand(spark, write_source(tmp_path, trips)))[
        :14
    ]
    assert [row[3] for row in forecast] == pytest.approx(
        [get_typical_demand(row[1]) for row in forecast], rel=0.03
    )


def test_forecast_learns_snow_effect_from_single_low_demand_day(spark, tmp_path):
    history = {jobs.FORECAST_START - timedelta(lag): 50 for lag in range(1, 43)} | {
        date(2025, 3, 5): 2
    }
    trips = [
        trip(f"{day} 10:{minute:02d}")
        for day, count in history.items()
        for minute in range(count)
    ]
    weather = make_weather_table({"2025-03-05": (20, 40), "2025-03-19": (20, 40)})
    forecast = rows(
        jobs.forecast_zone_demand(
            spark, write_source(tmp_path, trips, weather_daily=weather)
        )
    )
    # The ridge penalty shrinks an effect estimated from a single day.
    assert forecast[0][3] == pytest.approx(50, rel=0.03) and 2 < forecast[1][3] < 50 / 4


def test_estimated_tip_can_exceed_fare(spark, tmp_path):
    source = write_source(tmp_path, [trip(tip_amount=30.0), trip("2025-03-02")])
    assert rows(
        jobs.estimate_unrecorded_tips(spark, source), "estimated_tip"
    ) == pytest.approx([30])


@pytest.mark.parametrize("history", [[], [trip()]])
def test_forecast_handles_empty_history_and_ignores_future_trips(
    spark, tmp_path, history
):
    source = write_source(tmp_path, [*history, trip("2025-03-18", pulocationid=2)])
    forecast_df = jobs.forecast_zone_demand(spark, source)
    assert rows(forecast_df, "forecast_trips") == pytest.approx(
        [0] * 28 + [len(history)] * 14
    )


def test_zone_clusters_are_compact_converged_and_deterministic(spark, odd, fact):
    clusters_df = jobs.cluster_zone_profiles(spark, odd)
    zone_ids, trip_counts, peak_hours, labels, distances = map(
        np.array, zip(*rows(clusters_df))
    )
    matched_trips = fact[fact.pickup_borough.notna()]
    hourly_counts = pd.crosstab(
        matched_trips.pickup_location_id, matched_trips.pickup_hour
    )
    hourly_counts = hourly_counts[hourly_counts.sum(axis=1) >= 24]
    assert (list(zone_ids), list(trip_counts)) == (
        list(hourly_counts.index),
        list(hourly_counts.sum(axis=1)),
    )
    assert list(peak_hours) == list(hourly_counts.idxmax(axis=1))

    profiles = hourly_counts.to_numpy() / trip_counts[:, None]
    cluster_ids = sorted(set(labels))
    centroids = np.array(
        [profiles[labels == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
    )
    squared_distances = np.square(profiles[:, None] - centroids).sum(axis=2)
    assert (
        cluster_ids
        == [zone_ids[labels == cluster_id].min() for cluster_id in cluster_ids]
        and len(cluster_ids) == 4
    )
    assert distances == pytest.approx(squared_distances.min(axis=1))
    assert distances.sum() <= 0.7 * np.square(profiles - profiles.mean(axis=0)).sum()
    assert_same_rows(jobs.cluster_zone_profiles(spark, odd), clusters_df)


def test_one_cluster_per_distinct_profile_when_fewer_than_k(spark, tmp_path):
    trips = [
        trip(f"2025-02-01 0{hour}:{minute:02d}", pulocationid=zone)
        for zone, hour, pickup_count in [(1, 8, 24), (2, 8, 48), (3, 9, 24)]
        for minute in range(pickup_count)
    ]
    clusters_df = jobs.cluster_zone_profiles(spark, write_source(tmp_path, trips))
    assert rows(clusters_df) == [
        (1, 24, 8, 1, 0.0),
        (2, 48, 8, 1, 0.0),
        (3, 24, 9, 3, 0.0),
    ]


def test_weather_regression_matches_numpy_ols(spark, odd):
    terms = [
        "intercept",
        "is_weekend",
        "temperature_max_c",
        "precipitation_mm",
        "snowfall_cm",
    ]
    daily_summary = (
        query(odd, build_sql_definition("daily_weather_trip_summary"))
        .to_pandas()
        .assign(intercept=1)
    )
    daily_summary = daily_summary[
        np.isfinite(daily_summary[terms].astype(float)).all(axis=1)
    ]
    x = daily_summary[terms].to_numpy(float)
    y = daily_summary.trip_count.to_numpy(float)
    estimates, (rss,), *_ = np.linalg.lstsq(x, y)
    std_errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * rss / (len(y) - 5))
    actual = {
        row[0]: row[1:] for row in rows(jobs.fit_weather_demand_regression(spark, odd))
    }
    assert actual == {
        term: pytest.approx(
            (estimate, std_error, 1 - rss / y.var() / len(y), len(y)), rel=1e-9
        )
        for term, estimate, std_error in zip(terms, estimates, std_errors)
    }


@pytest.mark.parametrize(
    ("records", "has_fit"),
    [
        ([(n, n * n, 2.0) for n in range(3)], False),
        ([(n, 0.1, n) for n in range(9)], False),
        ([(n, 0.3 * n + 0.1, n * n) for n in range(9)], False),
        ([(n, n * n, 2.0) for n in range(9)], True),
    ],
)
def test_least_squares_returns_null_for_undefined_statistics(spark, records, has_fit):
    fit_df = fit_least_squares(
        create_small_df(spark, records, "a double, b double, y double"), "y", ["a", "b"]
    )
    assert rows(fit_df, "estimate") == (
        pytest.approx([0, 0, 2]) if has_fit else [None] * 3
    )
    assert rows(fit_df, "r_squared", "row_count") == [(None, len(records))] * 3


def test_injected_anomalies_are_ranked_with_main_reason(spark, store, small, tmp_path):
    injected_trips = {
        "high fare": trip(
            "2025-02-01 10:00:00.1", fare_amount=150.0, total_amount=158.0
        ),
        "high duration": trip("2025-02-01 10:00:00.2", seconds=20 * 3600),
        "high tip": trip("2025-02-01 10:00:00.3", tip_amount=90.0, total_amount=107.0),
        "high total": trip("2025-02-01 10:00:00.4", total_amount=400.0),
        None: trip("2025-02-01 10:00:00.5"),
    }
    trips = [*query(small, "FROM yellow_trips").to_pylist(), *injected_trips.values()]
    source = write_source(tmp_path, trips)
    anomalies_df = jobs.score_trip_anomalies(spark, source, store.root)
    reasons = dict(rows(anomalies_df, "pickup_at", "main_reason"))
    assert [
        reasons.get(record["tpep_pickup_datetime"])
        for record in injected_trips.values()
    ] == list(injected_trips)

    ranked = rows(anomalies_df, "review_rank", "anomaly_score")
    assert len(ranked) < len(trips) / 50
    assert all(
        rank == 1 + sum(other_score > score for _, other_score in ranked)
        for rank, score in ranked
    )
    scores_df = (
        TableStore(spark, store.root)
        .read(jobs.ANOMALY_SCORES)
        .where(F.col("anomaly_score") >= 0)
    )
    assert scores_df.count() == Relations.over(spark, source).fact("trip_id").count()


def test_anomaly_scores_vary_smoothly_with_peer_group_size(spark, tmp_path):
    trips = [trip(f"2025-02-01 10:{n // 60:02d}:{n % 60:02d}") for n in range(400)]
    for size in (18, 19, 20, 21):
        trips += [
            trip(f"2025-02-01 10:{n:02d}", dolocationid=size, trip_distance=30.0)
            for n in range(size)
        ]
    anomalies_df = jobs.score_trip_anomalies(
        spark, write_source(tmp_path, trips), threshold=0.5
    )
    scores = dict(rows(anomalies_df, "dropoff_location_id", "anomaly_score"))
    assert list(scores) == [18, 19, 20, 21]
    assert all(0 < scores[size] - scores[size + 1] < 0.3 for size in (18, 19, 20))
