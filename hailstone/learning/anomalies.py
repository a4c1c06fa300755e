"""Anomaly scores for valid trips, relative to their peer groups.

Five signals are each standardized within a peer group, such as distance within a route. Baselines
use the group's median and interquartile range, so they are robust to the anomalies themselves.
A trip's score is the Euclidean norm of its five robust z-scores, and the signal with the largest
absolute z-score is reported as the reason.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailstone.functions.clock import is_weekend
from hailstone.models.staging import AMOUNT_COLUMNS, CHARGE_COLUMNS
from hailstone.models.validation import ROUTE_KEY
from hailstone.operators.frames import explode_variants
from hailstone.operators.quantiles import nearest_rank, ranks_from_histogram

# Fact columns: those output with each score, those that define peer groups, and the full input set.
_TRIP_DETAIL_COLUMNS = (
    "trip_id",
    "pickup_at",
    *ROUTE_KEY,
    "trip_distance_miles",
    "trip_duration_minutes",
)
_CONTEXT_COLUMNS = (
    "vendor_id",
    "pickup_hour",
    "rate_code_description",
    "payment_type_id",
)
ANOMALY_INPUTS = (*_TRIP_DETAIL_COLUMNS, *_CONTEXT_COLUMNS, *AMOUNT_COLUMNS)

ANOMALY_THRESHOLD = 8.0

# Small peer groups give noisy estimates. At this size, the group and global baselines have equal weight.
PRIOR_SAMPLE_SIZE = 10

# Signals are on a log scale and are binned in 2% increments.
_BINS_PER_UNIT = 50
_IQR_PER_STDDEV = 1.349


class _Signal(NamedTuple):
    value: Column
    peers: Column
    least_deviation: float


def fit_baselines(fact: DataFrame) -> DataFrame:
    """Estimate the ``centre`` and ``deviation`` of each ``signal`` for each group of ``peers``.

    Null ``peers`` marks the global baseline. A single pass aggregates the signals into histograms
    with a bounded number of bins, from which the quartiles are computed.
    """
    binned_signals = explode_variants(
        {
            "signal": F.lit(name),
            "peers": signal.peers,
            "step": F.rint(signal.value * _BINS_PER_UNIT),
        }
        for name, signal in _build_signals().items()
    )
    group_keys = ["signal", "peers"]
    histograms = (
        fact.select(binned_signals)
        .groupBy(*group_keys, "step")
        .count()
        .withColumn("peers", F.explode(F.array("peers", F.lit(None))))
        .groupBy(*group_keys, "step")
        .agg(F.sum("count").alias("count"))
    )
    quartiles = {"q1": nearest_rank(25), "q2": nearest_rank(50), "q3": nearest_rank(75)}
    return ranks_from_histogram(histograms, group_keys, "step", quartiles).select(
        *group_keys,
        "size",
        (F.col("q2") / _BINS_PER_UNIT).alias("centre"),
        ((F.col("q3") - F.col("q1")) / _BINS_PER_UNIT / _IQR_PER_STDDEV).alias(
            "deviation"
        ),
    )


def score_trips(baselines: DataFrame, fact: DataFrame) -> DataFrame:
    """Return every trip with its ``anomaly_score``, rounded to two decimals, and its ``main_reason``."""
    baselines = baselines.withColumn("norm", F.struct("size", "centre", "deviation"))
    deviations = []
    for name, signal in _build_signals().items():
        signal_baselines = baselines.filter(F.col("signal") == name).select(
            "peers", "norm"
        )
        global_baseline = (
            signal_baselines.filter(F.isnull("peers")).select("norm").scalar()
        )
        scale = F.greatest(
            _shrink_toward_global("deviation", global_baseline),
            F.lit(signal.least_deviation),
        )
        z_score = (
            signal.value - _shrink_toward_global("centre", global_baseline)
        ) / scale
        fact = fact.join(
            signal_baselines, signal.peers == F.col("peers"), "left"
        ).withColumn(f"_{name}", z_score)
        fact = fact.drop("peers", "norm")
        reason = F.when(F.col(f"_{name}") < 0, f"low {name}").otherwise(f"high {name}")
        deviations.append(
            F.struct(F.abs(f"_{name}").alias("size"), reason.alias("reason"))
        )
    l2_norm = F.sqrt(
        sum(deviation["size"] * deviation["size"] for deviation in deviations)
    )
    return fact.select(
        *_TRIP_DETAIL_COLUMNS,
        "fare_amount",
        "tip_amount",
        "total_amount",
        (F.rint(l2_norm * 100) / 100).alias("anomaly_score"),
        F.greatest(*deviations)["reason"].alias("main_reason"),
    )


def build_review_queue(
    scores: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return the trips scoring at least ``threshold``, with ``review_rank`` 1 for the highest score.

    Ties share a rank. Ranks are computed from the small table of counts per score, which avoids
    sorting the trips in a single task.
    """
    flagged_df = scores.filter(F.col("anomaly_score") >= threshold)
    cumulative_count = F.sum("count").over(Window.orderBy(F.desc("anomaly_score")))
    counts = flagged_df.groupBy("anomaly_score").count()
    ranks = counts.select(
        "anomaly_score", (cumulative_count - F.col("count") + 1).alias("review_rank")
    )
    return flagged_df.join(ranks, "anomaly_score").select(
        "review_rank", *scores.columns
    )


def _shrink_toward_global(statistic: str, global_baseline: Column) -> Column:
    """Shrink a statistic in the peer group's ``norm`` toward the global value; smaller groups shrink more."""
    peer_weight = F.col("norm.size") / (F.col("norm.size") + PRIOR_SAMPLE_SIZE)
    return global_baseline[statistic] + F.zeroifnull(
        peer_weight * (F.col("norm")[statistic] - global_baseline[statistic])
    )


def _build_signals() -> dict[str, _Signal]:
    log_miles = F.log1p("trip_distance_miles")
    log_fare = F.log1p("fare_amount")
    distance_bin = F.rint(log_miles * 5)
    total_charges = sum(
        F.zeroifnull(F.col(name).cast("double")) for name in CHARGE_COLUMNS
    )
    traffic_key = F.xxhash64(
        distance_bin, is_weekend("pickup_at"), F.floor(F.col("pickup_hour") / 6)
    )
    return {
        "distance": _Signal(
            log_miles, F.xxhash64(F.sort_array(F.array(*ROUTE_KEY))), 0.15
        ),
        "duration": _Signal(
            F.log1p("trip_duration_minutes") - log_miles, traffic_key, 0.2
        ),
        "fare": _Signal(
            log_fare - log_miles,
            F.xxhash64(distance_bin, "rate_code_description"),
            0.15,
        ),
        "tip": _Signal(
            F.log1p(F.col("fare_amount") + F.col("tip_amount")) - log_fare,
            F.xxhash64("payment_type_id"),
            0.08,
        ),
        "total": _Signal(
            F.log1p("total_amount") - F.log1p(F.greatest(total_charges, F.lit(0.0))),
            F.xxhash64("vendor_id", "payment_type_id"),
            0.08,
        ),
    }
