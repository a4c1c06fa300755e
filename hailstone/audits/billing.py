"""Audits of trips that pass validation but have suspicious charges or are likely duplicates."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hailstone.functions.clock import time_bucket_index
from hailstone.functions.money import TOTAL_TYPE, total_or_zero
from hailstone.models.marts import trip_and_revenue_aggs
from hailstone.models.staging import CHARGE_COLUMNS
from hailstone.models.validation import RIDE_KEY, ROUTE_KEY, TRIP_KEY, trip_id
from hailstone.operators.frames import any_of
from hailstone.operators.proximity import cluster_close_points
from hailstone.operators.quantiles import nearest_rank, values_at_ranks
from hailstone.operators.skew import skew_join
from hailstone.runtime import materialize

# Columns that stay the same when a record is resent with different timestamps.
NEAR_DUPLICATE_KEY = ("vendor_id", *ROUTE_KEY, "trip_distance_miles", "total_amount")


def find_charge_mismatches(fact: DataFrame) -> DataFrame:
    """Summarize gaps between the total and the sum of charges, by vendor, payment type and gap amount."""
    segment_cols = ["vendor_name", "payment_type_description"]
    gap = F.col("total_amount") - sum(
        F.coalesce(name, F.lit(Decimal(0))) for name in CHARGE_COLUMNS
    )
    gaps = fact.groupBy(*segment_cols, gap.alias("gap_amount")).agg(
        F.count("*").alias("trip_count"),
        F.count_if(any_of(F.isnull(name) for name in CHARGE_COLUMNS)).alias(
            "trips_with_null_charge"
        ),
    )
    trip_count = F.col("trip_count")
    gap_amount = F.col("gap_amount")
    metrics = {
        "gap_amount": gap_amount.cast(TOTAL_TYPE),
        "total_gap": (gap_amount * trip_count).cast(TOTAL_TYPE),
        "segment_share": trip_count
        / F.sum(trip_count).over(Window.partitionBy(*segment_cols)),
    }
    return gaps.withColumns(metrics).filter(gap_amount != 0)


def reversed_charges(staged: DataFrame, valid: DataFrame) -> DataFrame:
    """Return trips counted in the fact table despite having a full refund in ``staged``.

    ``valid`` holds the records that pass validation and may contain duplicates. Every reported trip
    column derives from the trip key, so one shuffle serves both the deduplication and the join.
    """
    total = F.col("total_amount")
    refunds = materialize(
        staged.filter(total < 0)
        .groupBy(F.struct(*RIDE_KEY, (-total).alias("total_amount")).alias("trip"))
        .agg(
            F.count("*").alias("refund_rows"), F.min("source_file").alias("refund_file")
        )
    )
    refunded = (
        valid.select(F.struct(*TRIP_KEY).alias("trip")).distinct().join(refunds, "trip")
    )
    return refunded.select("trip.*", "refund_rows", "refund_file").select(
        trip_id(),
        F.col("pickup_at").cast("date").alias("pickup_date"),
        "pickup_location_id",
        total,
        "refund_rows",
        "refund_file",
    )


def find_fare_outliers(
    fact: DataFrame,
    min_trips: int = 10,
    iqr_multiplier: int = 3,
    min_iqr: Decimal = Decimal("1.00"),
) -> DataFrame:
    """Return trips whose fare is more than ``iqr_multiplier`` IQRs outside their route's quartiles."""
    trips = materialize(fact.dropna(subset=ROUTE_KEY).select(*TRIP_KEY, "fare_amount"))
    ranks = {"q1_fare": nearest_rank(25), "q3_fare": nearest_rank(75)}
    quartiles = values_at_ranks(
        trips, ROUTE_KEY, "fare_amount", ranks, size="route_trips"
    )
    eligible_routes = materialize(quartiles.filter(F.col("route_trips") >= min_trips))

    fare = F.col("fare_amount")
    q1 = F.col("q1_fare")
    q3 = F.col("q3_fare")
    margin = F.greatest(q3 - q1, F.lit(min_iqr)) * iqr_multiplier
    side = F.when(fare > q3 + margin, "high").when(fare < q1 - margin, "low")
    return (
        trips.join(eligible_routes, list(ROUTE_KEY))
        .filter(side.isNotNull())
        .select(trip_id(), *ROUTE_KEY, fare, "route_trips", q1, q3, side.alias("side"))
    )


def near_duplicate_clusters(
    fact: DataFrame, tolerance: timedelta = timedelta(seconds=5)
) -> DataFrame:
    """Transitively cluster trips that match except for timestamp differences within ``tolerance``.

    The earliest trip's id becomes the cluster id, and the other trips are flagged ``is_surplus``.
    """
    points = fact.select(
        *TRIP_KEY,
        "trip_distance_miles",
        time_bucket_index(F.col("pickup_at"), "1 microsecond").alias("start"),
        time_bucket_index(F.col("dropoff_at"), "1 microsecond").alias("end"),
    )
    tolerance_micros = tolerance // timedelta(microseconds=1)
    clustered = cluster_close_points(
        points, NEAR_DUPLICATE_KEY, "start", "end", tolerance_micros
    )
    members = materialize(
        clustered.select(trip_id(), "cluster", "pickup_at", "total_amount")
    )
    earliest = F.min(F.struct("pickup_at", "trip_id"))
    clusters = materialize(
        members.groupBy("cluster")
        .agg(
            earliest["trip_id"].alias("cluster_id"), F.count("*").alias("cluster_size")
        )
        .filter(F.col("cluster_size") > 1)
    )
    is_surplus = (F.col("trip_id") != F.col("cluster_id")).alias("is_surplus")
    return skew_join(members, clusters, "cluster", "cluster_size").select(
        "trip_id", "cluster_id", "cluster_size", is_surplus, "pickup_at", "total_amount"
    )


def compute_restated_revenue(
    fact: DataFrame, refunded: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Compute daily revenue net of ``reversed_charges`` and surplus near duplicates.

    A trip in both categories is deducted once, as refunded.
    """
    resent = clusters.filter("is_surplus").join(refunded, "trip_id", "left_anti")
    deductions = {
        "refunded": refunded,
        "resent": resent.withColumn("pickup_date", F.to_date("pickup_at")),
    }
    totals = fact.groupBy("pickup_date").agg(*trip_and_revenue_aggs(fact))
    for reason, trips in deductions.items():
        count_col = f"{reason}_trips"
        amount_col = f"{reason}_revenue"
        deducted = (
            trips.groupBy("pickup_date")
            .agg(*trip_and_revenue_aggs(trips))
            .toDF("pickup_date", count_col, amount_col)
        )
        totals = totals.join(deducted, "pickup_date", "left")
        totals = totals.withColumns(
            {count_col: F.zeroifnull(count_col), amount_col: total_or_zero(amount_col)}
        )
    net_revenue = (
        F.col("total_revenue") - F.col("refunded_revenue") - F.col("resent_revenue")
    )
    return totals.withColumn("net_revenue", net_revenue.cast(TOTAL_TYPE))
