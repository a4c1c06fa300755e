"""Features, labels and predictions for the four trip-level models: duration, fare, tip and cash payment.

Duration, fare and tip labels are log-transformed. This limits the influence of outliers such as
day-long trips and tenfold charges, and makes the prediction a typical value instead of a mean.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailstone.functions.clock import is_weekend
from hailstone.functions.codes import CASH_PAYMENT_TYPE
from hailstone.learning.effects import GroupEffects, GroupingLevel
from hailstone.learning.regression import Regression
from hailstone.models.validation import ROUTE_KEY
from hailstone.settings import TripLimits

# Fact table columns that each model reads, including its label.
_BASE_INPUTS = ("trip_id", "pickup_date", "pickup_hour", "pickup_borough")
DURATION_INPUTS = (
    *_BASE_INPUTS,
    "dropoff_borough",
    "trip_distance_miles",
    "trip_duration_minutes",
)
FARE_INPUTS = (*_BASE_INPUTS, "dropoff_borough", *ROUTE_KEY, "fare_amount")
TIP_INPUTS = (*_BASE_INPUTS, "payment_type_id", "fare_amount", "tip_amount")
CASH_INPUTS = (
    *_BASE_INPUTS,
    "pickup_location_id",
    "trip_distance_miles",
    "payment_type_id",
    "fare_amount",
)

_BOROUGHS = ["pickup_borough", "dropoff_borough"]


def build_duration_model() -> Regression:
    """Model trip minutes from distance, boroughs, time of day and the daily ``weather_condition``."""
    return Regression(
        label=F.log("trip_duration_minutes"),
        categories={
            "slot": _time_slot(),
            "boroughs": F.struct(*_BOROUGHS),
            "weather": F.col("weather_condition"),
        },
        numbers={"miles": F.log("trip_distance_miles")},
    )


def predict_durations(
    model: PipelineModel | None, trips: DataFrame, limits: TripLimits
) -> DataFrame:
    """Predict trip durations, capped at the maximum valid duration in ``limits``."""
    raw_minutes = F.exp("prediction")
    max_minutes = limits.hours_below * 60.0
    predicted = (
        F.when(raw_minutes > max_minutes, max_minutes)
        .otherwise(raw_minutes)
        .alias("predicted_minutes")
    )
    actual = F.col("trip_duration_minutes").alias("actual_minutes")
    return (
        build_duration_model()
        .predict(model, trips)
        .select("trip_id", actual, predicted)
    )


def build_fare_model() -> GroupEffects:
    """Model the fare from features known before the trip: zones and time of day."""
    return GroupEffects(
        label=F.log1p("fare_amount"),
        levels={
            "boroughs": GroupingLevel(_BOROUGHS, prior_rows=3),
            "origin": GroupingLevel(["pickup_location_id"], prior_rows=10),
            "destination": GroupingLevel(["dropoff_location_id"], prior_rows=10),
            # Pool both directions of a route, since they are about equally long.
            "route": GroupingLevel([F.sort_array(F.array(*ROUTE_KEY))], prior_rows=1),
            "slot": GroupingLevel([_time_slot()], prior_rows=50),
        },
    )


def predict_fares(model: DataFrame, trips: DataFrame) -> DataFrame:
    predicted_fare = _clip_at_zero(F.expm1("prediction")).alias("predicted_fare")
    return (
        build_fare_model()
        .predict(model, trips)
        .select("trip_id", "fare_amount", predicted_fare)
    )


def build_tip_model() -> Regression:
    """Model the ratio of fare plus tip to fare."""
    return Regression(
        label=F.log1p(F.col("tip_amount").cast("double") / _tip_base()),
        categories={"slot": _time_slot(), "borough": F.col("pickup_borough")},
        numbers={"fare": F.log(_tip_base())},
        prior_rows=50,
    )


def estimate_tips(model: PipelineModel | None, trips: DataFrame) -> DataFrame:
    role = (
        F.when(F.col("payment_type_id") == CASH_PAYMENT_TYPE, "cash")
        .otherwise("holdout")
        .alias("trip_role")
    )
    estimated_tip = (_clip_at_zero(F.expm1("prediction")) * _tip_base()).alias(
        "estimated_tip"
    )
    recorded_tip = F.col("tip_amount").alias("recorded_tip")
    return (
        build_tip_model()
        .predict(model, trips)
        .select("trip_id", role, recorded_tip, estimated_tip)
    )


def build_cash_model() -> Regression:
    """Model the probability of a cash payment from pickup zone, distance and fare."""
    known_zone = F.when(F.isnotnull("pickup_borough"), F.col("pickup_location_id"))
    return Regression(
        label=(F.col("payment_type_id") == CASH_PAYMENT_TYPE).cast("double"),
        categories={"borough": F.col("pickup_borough"), "zone": known_zone},
        numbers={"miles": F.log("trip_distance_miles"), "fare": F.log1p("fare_amount")},
        family="binomial",
        prior_rows=15,
    )


def predict_cash(model: PipelineModel | None, trips: DataFrame) -> DataFrame:
    is_cash = (F.col("payment_type_id") == CASH_PAYMENT_TYPE).alias("is_cash")
    probability = F.col("prediction").alias("cash_probability")
    return (
        build_cash_model().predict(model, trips).select("trip_id", is_cash, probability)
    )


def _time_slot() -> Column:
    return is_weekend("pickup_date").cast("int") * 24 + F.col("pickup_hour")


def _tip_base() -> Column:
    return F.greatest(F.col("fare_amount").cast("double"), F.lit(1.0))


def _clip_at_zero(value: Column) -> Column:
    return F.when(value < 0, 0.0).otherwise(value)
