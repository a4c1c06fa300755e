"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailstone.operators.frames import explode_variants
from hailstone.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``component`` label for each ``node`` in the undirected edges (``a``, ``b``).

    Each iteration maps every node to the node with the lowest hash among itself and its neighbours.
    The graph shrinks by a constant factor each time, so even a long chain takes a logarithmic
    number of iterations, and the total cost is a small multiple of the first iteration's.
    """
    a, b = F.col("a"), F.col("b")
    edges = materialize(edges.select(a, b))
    label_stack = []
    while not label_stack or not edges.isEmpty():
        min_priority = F.min(
            F.least(
                _hash_priority(a, len(label_stack)), _hash_priority(b, len(label_stack))
            )
        )
        symmetric_edges = edges.select(
            explode_variants([{"a": a, "b": b}, {"a": b, "b": a}])
        )
        leaders = materialize(
            symmetric_edges.groupBy(a.alias("node")).agg(
                min_priority["node"].alias("component")
            )
        )
        label_stack.append(leaders)
        contracted = _relabel(_relabel(edges, "a", leaders), "b", leaders).filter(
            a != b
        )
        canonical_edges = contracted.select(
            F.least(a, b).alias("a"), F.greatest(a, b).alias("b")
        )
        edges = materialize(canonical_edges.distinct())

    labels = label_stack.pop()
    while label_stack:
        labels = _relabel(label_stack.pop(), "component", labels)
    return labels.select("node", "component")


def _hash_priority(node: Column, seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(str(seed)), node).alias("lot"), node.alias("node"))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its label, leaving unlabelled nodes unchanged."""
    label_lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    relabelled = df.join(label_lookup, column, "left").withColumn(
        column, F.coalesce("_label", column)
    )
    return relabelled.drop("_label")
