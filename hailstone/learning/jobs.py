"""Machine learning jobs that run on a directory of source tables.

The trip models train on trips before ``split_date`` and score held-out trips, so their errors are
out-of-sample. Each job saves its model to the store at ``target``; use ``load_model`` to reload it.
"""

import logging
from datetime import date
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstone.functions.clock import midnight
from hailstone.functions.codes import CARD_PAYMENT_TYPE, CASH_PAYMENT_TYPE
from hailstone.learning import anomalies, forecast, trip_models, zone_profiles
from hailstone.learning.least_squares import fit_least_squares
from hailstone.models import marts
from hailstone.models.catalog import Relations
from hailstone.runtime import materialize
from hailstone.settings import Settings
from hailstone.sources.store import Table, TableStore

log = logging.getLogger(__name__)

TRAIN_TEST_SPLIT_DATE = date(2025, 3, 1)
FORECAST_START = date(2025, 3, 18)

FARE_MODEL = Table("models/fare")
TRIP_BASELINES = Table("models/trip_norms")
CLUSTER_CENTRES = Table("models/zone_cluster_centres")
ANOMALY_SCORES = Table("results/anomaly_scores")
DEMAND_FORECAST = Table("results/demand_forecast")


def predict_trip_duration(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
    split_date: date = TRAIN_TEST_SPLIT_DATE,
) -> DataFrame:
    """Return the actual and predicted duration in minutes for each trip in the test set."""
    relations = Relations.over(spark, source, settings)
    trips = marts.join_weather(
        relations.fact("pickup_at", *trip_models.DURATION_INPUTS),
        relations["stage_weather"],
    )
    train_df, test_df = _train_test_split(trips, split_date)
    model = trip_models.build_duration_model().fit(train_df)
    save_model(TableStore(spark, target), "duration", model)
    return trip_models.predict_durations(model, test_df, relations.settings.limits)


def predict_fare(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
    split_date: date = TRAIN_TEST_SPLIT_DATE,
) -> DataFrame:
    """Return the actual fare and predicted upfront quote for each trip in the test set."""
    relations = Relations.over(spark, source, settings)
    train_df, test_df = _train_test_split(
        relations.fact("pickup_at", *trip_models.FARE_INPUTS), split_date
    )
    model = TableStore(spark, target).publish(
        FARE_MODEL, trip_models.build_fare_model().fit(train_df)
    )
    return trip_models.predict_fares(model, test_df)


def estimate_unrecorded_tips(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
    split_date: date = TRAIN_TEST_SPLIT_DATE,
) -> DataFrame:
    """Estimate tips for all cash trips, and for held-out card trips to validate the model."""
    trips = materialize(
        Relations.over(spark, source, settings).fact(*trip_models.TIP_INPUTS)
    )
    payment_type = F.col("payment_type_id")
    is_train = (payment_type == CARD_PAYMENT_TYPE) & (F.col("pickup_date") < split_date)
    model = trip_models.build_tip_model().fit(trips.filter(is_train))
    save_model(TableStore(spark, target), "tip", model)
    return trip_models.estimate_tips(
        model,
        trips.filter(
            payment_type.isin(CARD_PAYMENT_TYPE, CASH_PAYMENT_TYPE) & ~is_train
        ),
    )


def predict_cash_payment(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
    split_date: date = TRAIN_TEST_SPLIT_DATE,
) -> DataFrame:
    """Return the actual payment method and cash probability for each card or cash trip in the test set."""
    trips = Relations.over(spark, source, settings).fact(
        "pickup_at", *trip_models.CASH_INPUTS
    )
    train_df, test_df = _train_test_split(
        trips.filter(
            F.col("payment_type_id").isin(CARD_PAYMENT_TYPE, CASH_PAYMENT_TYPE)
        ),
        split_date,
    )
    model = trip_models.build_cash_model().fit(train_df)
    save_model(TableStore(spark, target), "cash", model)
    return trip_models.predict_cash(model, test_df)


def forecast_zone_demand(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
    start_date: date = FORECAST_START,
    horizon_days: int = 14,
) -> DataFrame:
    """Save a forecast of daily pickups per zone and log its RMSE alongside the baseline's."""
    relations = Relations.over(spark, source, settings)
    fact = relations.fact("pickup_date", "pickup_location_id")
    forecast_df = forecast.forecast_demand(
        fact,
        relations["dim_zones"],
        relations["stage_weather"],
        start_date,
        horizon_days,
    )
    stored_df = TableStore(spark, target).publish(DEMAND_FORECAST, forecast_df)
    log.info(
        "root mean squared error %.3f; the baseline's is %.3f",
        *forecast.forecast_errors(stored_df),
    )
    return stored_df.drop("baseline_trips")


def cluster_zone_profiles(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Group zones into four clusters by hourly demand profile and save the cluster centres."""
    relations = Relations.over(spark, source, settings)
    profiles = zone_profiles.build_hourly_profiles(
        relations.fact("pickup_location_id", "pickup_hour"), relations["dim_zones"]
    )
    clustering = zone_profiles.cluster_profiles(profiles)
    TableStore(spark, target).publish(CLUSTER_CENTRES, clustering.centres)
    return clustering.zones


def fit_weather_demand_regression(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Estimate the change in daily trips per degree Celsius, millimetre of rain and centimetre of snow."""
    relations = Relations.over(spark, source, settings)
    totals = (
        relations.fact("pickup_date")
        .groupBy("pickup_date")
        .agg(F.count("*").alias("trip_count"))
    )
    enriched_df = marts.enrich_daily_totals(
        totals, relations["stage_weather"], relations["dim_dates"]
    )
    terms = ["is_weekend", "temperature_max_c", "precipitation_mm", "snowfall_cm"]
    return fit_least_squares(enriched_df, "trip_count", terms).withColumnRenamed(
        "row_count", "day_count"
    )


def score_trip_anomalies(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
    threshold: float = anomalies.ANOMALY_THRESHOLD,
) -> DataFrame:
    """Fit baselines, save every trip's anomaly score, and rank the trips scoring at least ``threshold``."""
    fact = materialize(
        Relations.over(spark, source, settings).fact(*anomalies.ANOMALY_INPUTS)
    )
    store = TableStore(spark, target)
    with store.transaction():
        baselines = store.replace(TRIP_BASELINES, anomalies.fit_baselines(fact))
        scores = store.replace(ANOMALY_SCORES, anomalies.score_trips(baselines, fact))
    return anomalies.build_review_queue(scores, threshold)


def save_model(store: TableStore, name: str, model: PipelineModel | None) -> None:
    """Save a fitted model as the current version of ``name``. If it is None, keep the previous version."""
    if model is None:
        log.warning("there are no trips to learn the %s model from", name)
        return
    model_dir = f"models/{name}/{uuid4().hex}"
    model.save(f"{store.root}/{model_dir}")
    with store.transaction():
        store.notes[f"{name}_model"] = model_dir


def load_model(store: TableStore, name: str) -> PipelineModel:
    """Load the saved 'duration', 'tip' or 'cash' model for the scoring functions in ``trip_models``."""
    return PipelineModel.load(f"{store.root}/{store.notes[f'{name}_model']}")


def _train_test_split(
    trips: DataFrame, split_date: date
) -> tuple[DataFrame, DataFrame]:
    """Split trips into a training set picked up before ``split_date`` and a test set of the rest.

    Pickup time is part of the trip key, so each set deduplicates only its own records.
    """
    is_train = F.col("pickup_at") < midnight(split_date)
    return trips.filter(is_train), trips.filter(~is_train)
