"""Top-down forecast of daily pickups per zone: the citywide daily total times the zone's share.

A single zone has too few trips to estimate weekday and weather effects, so these are fitted
citywide. Training uses every day with its actual count. A day is downweighted if it is old, if its
count far exceeds that of comparable days (as with a one-off event), or if the surrounding days also
have very few trips (as when the feed contains only late and misdated records). An isolated
low-volume day, such as during a blizzard, keeps its full weight.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailstone.functions.clock import is_weekend, iso_day_of_week
from hailstone.learning.regression import Regression
from hailstone.models.marts import join_weather
from hailstone.models.star import date_spine
from hailstone.runtime import checkpoint

HALF_LIFE_DAYS = 56

# Days on each side of the rolling median window, and the outlier ratio at which a day's weight is halved.
_SURROUNDING_DAYS = 7
_HALF_WEIGHT_RATIO = 3.0

# Weight of trips from the opposite day type (weekday or weekend) when computing a zone's share.
_OTHER_DAYS_WEIGHT = 0.05


def forecast_demand(
    fact: DataFrame,
    zones: DataFrame,
    weather: DataFrame,
    start_date: date,
    horizon_days: int,
) -> DataFrame:
    """Return actual, forecast and baseline trip counts for each zone in ``zones`` and each forecast date.

    Training uses only trips before ``start_date``. Observed weather over the horizon is a proxy for
    a weather forecast. The seasonal naive baseline repeats the zone's last week before ``start_date``.
    """
    zones = zones.select("location_id")
    pickup_date = F.col("pickup_date")
    daily_trips = fact.groupBy(
        F.col("pickup_location_id").alias("location_id"), pickup_date
    )
    daily_trips = checkpoint(
        daily_trips.agg(F.count("*").alias("trips")).join(zones, "location_id")
    )
    history = daily_trips.withColumn(
        "age", F.datediff(F.lit(start_date), pickup_date)
    ).filter(F.col("age") > 0)
    p90_trips = F.percentile("trips", 0.9).over(Window.partitionBy("location_id"))
    history = history.withColumns(
        {
            "ordinariness": _robust_weight(F.col("trips") / p90_trips),
            "recency": F.pow(0.5, F.col("age") / HALF_LIFE_DAYS),
        }
    )

    horizon = date_spine(
        fact.sparkSession, start_date, start_date + timedelta(horizon_days)
    ).toDF("pickup_date")
    city_forecast = _forecast_city_totals(history, horizon, weather).withColumn(
        "is_weekend", is_weekend(pickup_date)
    )
    baseline_date = F.date_add(
        F.lit(start_date), F.datediff(pickup_date, F.lit(start_date)) % 7 - 7
    )
    forecast_trips = F.zeroifnull(F.col("prediction") * F.col("share")).alias(
        "forecast_trips"
    )
    actual_join_keys = ["location_id", "pickup_date"]
    baseline_join_keys = ["location_id", "base_date"]
    return (
        _compute_zone_shares(history, zones)
        .join(city_forecast, "is_weekend")
        .withColumn("base_date", baseline_date)
        .join(
            daily_trips.toDF(*actual_join_keys, "actual_trips"),
            actual_join_keys,
            "left",
        )
        .join(
            daily_trips.toDF(*baseline_join_keys, "baseline_trips"),
            baseline_join_keys,
            "left",
        )
        .fillna(0, ["actual_trips", "baseline_trips"])
        .select(
            "location_id",
            pickup_date.alias("forecast_date"),
            "actual_trips",
            forecast_trips,
            "baseline_trips",
        )
    )


def forecast_errors(forecast: DataFrame) -> tuple[float, float]:
    """Return the root mean squared errors of the forecast and the baseline."""
    errors = (
        F.col(name) - F.col("actual_trips")
        for name in ("forecast_trips", "baseline_trips")
    )
    return tuple(
        forecast.agg(
            *(F.zeroifnull(F.sqrt(F.avg(F.pow(error, 2)))) for error in errors)
        ).first()
    )


def _robust_weight(ratio: Column) -> Column:
    """Return a weight that stays near 1 for ``ratio`` up to 1, then decays smoothly without reaching 0."""
    return 1 / (1 + F.pow(ratio / _HALF_WEIGHT_RATIO, 4))


def _forecast_city_totals(
    history: DataFrame, horizon: DataFrame, weather: DataFrame
) -> DataFrame:
    totals = checkpoint(
        history.groupBy("pickup_date", "age", "recency").agg(
            F.sum("trips").alias("trips")
        )
    )
    window_ages = F.explode(
        F.sequence(F.col("age") - _SURROUNDING_DAYS, F.col("age") + _SURROUNDING_DAYS)
    )
    medians_df = (
        totals.select(window_ages.alias("age"), "trips")
        .groupBy("age")
        .agg(F.median("trips").alias("level"))
    )
    recent_median = F.zeroifnull(
        totals.filter(F.col("age") <= 28).select(F.median("trips")).scalar()
    )
    rolling_median = F.col("level")
    weight = (
        F.col("recency")
        * _robust_weight(F.col("trips") / rolling_median)
        * _robust_weight(recent_median / rolling_median)
    )
    weighted_df = totals.join(medians_df, "age").withColumn("day_weight", weight)
    regression = Regression(
        label=F.col("trips").cast("double"),
        categories={
            "weekday": iso_day_of_week("pickup_date"),
            "weather": F.col("weather_condition"),
        },
        family="poisson",
        prior_rows=0.2,
    )
    model = regression.fit(
        join_weather(weighted_df, weather), weight=F.col("day_weight")
    )
    return regression.predict(model, join_weather(horizon, weather)).select(
        "pickup_date", "prediction"
    )


def _compute_zone_shares(history: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each zone's ``share`` of citywide trips, separately for weekdays and weekends."""
    day_types = F.explode(F.lit([False, True])).alias("is_weekend")
    day_type_weight = F.when(
        is_weekend("pickup_date") == F.col("is_weekend"), 1
    ).otherwise(_OTHER_DAYS_WEIGHT)
    zone_volumes = (
        history.select("*", day_types)
        .groupBy("location_id", "is_weekend")
        .agg(
            F.sum(
                F.col("trips")
                * F.col("recency")
                * F.col("ordinariness")
                * day_type_weight
            ).alias("volume")
        )
    )
    city_volumes = zone_volumes.groupBy("is_weekend").agg(
        F.sum("volume").alias("whole")
    )
    shares = zone_volumes.join(city_volumes, "is_weekend").withColumn(
        "share", F.col("volume") / F.col("whole")
    )
    return zones.select("location_id", day_types).join(
        shares, ["location_id", "is_weekend"], "left"
    )
