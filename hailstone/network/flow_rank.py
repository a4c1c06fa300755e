"""Weighted PageRank: the stationary distribution of cabs that follow the observed flows."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hailstone.operators.frames import explode_variants
from hailstone.runtime import checkpoint, materialize

log = logging.getLogger(__name__)

_CHECKPOINT_INTERVAL = 8


def flow_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    max_steps: int = 400,
) -> DataFrame:
    """Return each ``node`` with its ``outflow``, ``inflow`` and PageRank ``score``. Scores sum to 1.

    ``edges`` has one row (``origin``, ``destination``, ``weight``) per pair of nodes. A dangling
    node (no outflow) distributes its score uniformly over all nodes. Logs a warning if the L1
    error of the scores does not converge to within ``tolerance``.

    Uniform teleportation is routed through one virtual hub node. This keeps the graph sparse and
    each iteration a single join, without changing the relative scores of the real nodes.
    """
    edges = checkpoint(edges)
    flows = checkpoint(_compute_node_flows(nodes, edges))
    node_count, hub_id = flows.agg(F.count("*"), F.min("node") - 1).first()
    if not node_count:
        return flows.withColumn("score", F.lit(0.0))

    transitions = materialize(
        _build_transitions(flows, edges, hub_id, node_count, damping)
    )
    scores = transitions.groupBy(F.col("origin").alias("node")).agg(
        F.lit(1 / (node_count + 1)).alias("score")
    )
    steps, error = 0, float("inf")
    while error > tolerance and steps < max_steps:
        for _ in range(_CHECKPOINT_INTERVAL):
            scores = _propagate_scores(scores, transitions)
        scores = checkpoint(scores)
        steps = steps + _CHECKPOINT_INTERVAL
        error = _error_bound(scores, transitions, damping)
    if error > tolerance:
        log.warning(
            "the scores did not converge in %d steps; error at most %.1e", steps, error
        )
    else:
        log.info("the scores converged in %d steps; error at most %.1e", steps, error)

    total_score = scores.filter(F.col("node") != hub_id).select(F.sum("score")).scalar()
    return flows.join(scores, "node").withColumn("score", F.col("score") / total_score)


def _compute_node_flows(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    for endpoint_col, flow_col in {
        "origin": "outflow",
        "destination": "inflow",
    }.items():
        totals = edges.groupBy(F.col(endpoint_col).alias("node")).agg(
            F.sum("weight").alias(flow_col)
        )
        nodes = nodes.join(totals, "node", "left").fillna(0, [flow_col])
    return nodes


def _build_transitions(
    flows: DataFrame, edges: DataFrame, hub_id: int, node_count: int, damping: float
) -> DataFrame:
    """Build transition probabilities (``chance``). A hub self-loop of at least 0.5 damps oscillation."""
    self_loop_prob = max(0.5, 1 - damping)
    normalized_weight = F.col("weight") / F.sum("weight").over(
        Window.partitionBy("origin")
    )
    edge_transitions = edges.select(
        "origin", "destination", (normalized_weight * damping).alias("chance")
    )
    node = F.col("node")
    hub = F.lit(hub_id).cast("bigint")
    teleport_prob = F.when(F.col("outflow") > 0, 1 - damping).otherwise(1.0)
    hub_transitions = explode_variants(
        [
            {"origin": node, "destination": hub, "chance": teleport_prob},
            {
                "origin": hub,
                "destination": node,
                "chance": F.lit((1 - self_loop_prob) / node_count),
            },
            {
                "origin": hub,
                "destination": hub,
                "chance": F.lit(self_loop_prob / node_count),
            },
        ]
    )
    return edge_transitions.unionByName(flows.select(hub_transitions))


def _propagate_scores(scores: DataFrame, transitions: DataFrame) -> DataFrame:
    incoming_score = F.sum(F.col("score") * F.col("chance")).alias("score")
    contributions = scores.join(transitions, F.col("node") == F.col("origin"))
    return contributions.groupBy(F.col("destination").alias("node")).agg(incoming_score)


def _error_bound(scores: DataFrame, transitions: DataFrame, damping: float) -> float:
    """Return an upper bound on the L1 error of the scores.

    Each iteration removes at least ``1 - damping`` of the error, so the residual bounds the error.
    The hub holds up to two thirds of the total score, so excluding it amplifies errors up to 6x.
    """
    signed_scores = _propagate_scores(scores, transitions).unionByName(
        scores.withColumn("score", -F.col("score"))
    )
    residuals = signed_scores.groupBy("node").agg(F.abs(F.sum("score")).alias("change"))
    return 6 * residuals.agg(F.sum("change")).first()[0] / (1 - damping)
