"""Weighted shortest paths from a small set of sources to every reachable node."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailstone.runtime import checkpoint


def shortest_paths(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the minimum ``cost`` per ``source`` and reachable ``node``, breaking ties by fewest ``legs``.

    ``edges`` has rows (``origin``, ``destination``, ``weight``) with positive integer weights, and
    should be materialized because every iteration reads it. Each iteration extends only the paths
    that improved in the previous one, until none improves. There is no limit on the number of legs.
    """
    initial_path = F.struct(
        F.lit(0).cast("bigint").alias("cost"), F.lit(0).alias("legs")
    )
    is_new = F.lit(True).alias("is_new")
    best_paths = checkpoint(
        sources.select(
            "source", F.col("source").alias("node"), initial_path.alias("path"), is_new
        )
    )
    extended_path = F.struct(
        (F.col("path.cost") + F.col("weight")).alias("cost"),
        (F.col("path.legs") + 1).alias("legs"),
    )
    while not (frontier := best_paths.filter("is_new")).isEmpty():
        candidates = frontier.join(edges, F.col("node") == F.col("origin")).select(
            "source",
            F.col("destination").alias("node"),
            extended_path.alias("path"),
            is_new,
        )
        # Ties keep the existing path, because false sorts before true.
        best_paths = checkpoint(
            best_paths.withColumn("is_new", F.lit(False))
            .unionByName(candidates)
            .groupBy("source", "node")
            .agg(F.min(F.struct("path", "is_new")).alias("least"))
            .select("source", "node", "least.*")
        )
    return best_paths.select("source", "node", "path.*")
