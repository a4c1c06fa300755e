"""Audits that compare zones against a draft zone lookup and against each other."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailstone.functions.codes import CARD_PAYMENT_TYPE
from hailstone.functions.money import total_or_zero
from hailstone.operators.frames import explode_variants

# Change type reported for each zone attribute, in descending order of severity.
_CHANGE_TYPE_BY_COLUMN = {
    "borough": "moved",
    "zone_name": "renamed",
    "service_zone": "reclassified",
}


def detect_zone_changes(current_df: DataFrame, draft_df: DataFrame) -> DataFrame:
    """Return the ``change_type`` of each ``location_id`` that differs between two staged zone lookups."""
    before_df = current_df.select(
        "location_id", F.struct(*_CHANGE_TYPE_BY_COLUMN).alias("before")
    )
    after_df = (
        draft_df.filter(F.isnotnull("location_id"))
        .groupBy("location_id")
        .agg(
            F.count("*").alias("listings"),
            F.min(F.struct(*_CHANGE_TYPE_BY_COLUMN)).alias("after"),
        )
    )
    change_type = (
        F.when(F.col("listings") > 1, "repeated")
        .when(F.isnull("after"), "removed")
        .when(F.isnull("before"), "added")
    )
    for name, label in _CHANGE_TYPE_BY_COLUMN.items():
        change_type = change_type.when(
            ~F.col("before")[name].eqNullSafe(F.col("after")[name]), label
        )
    joined_df = before_df.join(after_df, "location_id", "full")
    return joined_df.select("location_id", change_type.alias("change_type")).dropna(
        subset="change_type"
    )


def audit_zone_draft_impact(
    fact_df: DataFrame, current_df: DataFrame, draft_df: DataFrame
) -> DataFrame:
    """Return the result of ``detect_zone_changes`` with each zone's pickups, dropoffs and pickup revenue."""
    endpoints = explode_variants(
        {
            "location_id": F.col(f"{role}_location_id"),
            "is_pickup": F.lit(role == "pickup"),
        }
        for role in ("pickup", "dropoff")
    )
    is_pickup = F.col("is_pickup")
    zone_usage_df = (
        fact_df.select(endpoints, "total_amount")
        .groupBy("location_id")
        .agg(
            F.count_if(is_pickup).alias("pickup_trips"),
            F.count_if(~is_pickup).alias("dropoff_trips"),
            F.sum(F.when(is_pickup, F.col("total_amount"))).alias("pickup_revenue"),
        )
    )
    return (
        detect_zone_changes(current_df, draft_df)
        .join(zone_usage_df, "location_id", "left")
        .fillna(0, ["pickup_trips", "dropoff_trips"])
        .withColumn("pickup_revenue", total_or_zero("pickup_revenue"))
    )


def audit_tip_payment_mix(fact_df: DataFrame) -> DataFrame:
    """Compute the correlation between a zone's average tip and its share of card payments.

    Cash tips are not recorded, so an average over all trips partly reflects the payment mix. The
    same correlation using only card tips controls for that effect.
    """
    is_card = F.col("payment_type_id") == CARD_PAYMENT_TYPE
    # Whole basis points sum exactly, so zones with equal means get identical doubles.
    tip_bps = F.rint(F.col("tip_percentage") * 100)
    zone_stats_df = (
        fact_df.filter(F.isnotnull("pickup_location_id"))
        .groupBy("pickup_location_id")
        .agg(
            (F.count_if(is_card) / F.count("*")).alias("card_share"),
            F.avg(tip_bps).alias("blended_tip"),
            F.avg(F.when(is_card, tip_bps)).alias("card_tip"),
        )
    )
    return zone_stats_df.agg(
        F.count("blended_tip").alias("zone_count"),
        _correlation(F.col("blended_tip"), F.col("card_share")).alias(
            "blended_correlation"
        ),
        F.count("card_tip").alias("card_zone_count"),
        _correlation(F.col("card_tip"), F.col("card_share")).alias(
            "card_only_correlation"
        ),
    )


def _correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation, or null where ``corr`` would fail with a division by zero."""
    y = F.when(x.isNotNull(), y)
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )
