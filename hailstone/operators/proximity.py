"""Grid-based clustering of nearby points, without pairwise comparisons.

Two points are linked if their blocking keys match and they differ by at most ``max_distance`` in
each of two integer coordinates. The plane is divided into square cells of that size. All points in
a cell are linked, and one sweep determines whether two adjacent cells contain a linked pair. Even
a dense cluster of a billion points therefore yields only a few nodes and edges, and no task sorts
more than ``max_distance`` rows per sweep.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailstone.operators.components import connected_components
from hailstone.operators.frames import explode_variants
from hailstone.runtime import materialize


def cluster_close_points(
    points: DataFrame, block_keys: Sequence[str], x: str, y: str, max_distance: int
) -> DataFrame:
    """Return candidate points with a ``cluster`` label shared by transitively linked points.

    Clearly isolated points are filtered out, but some singleton clusters may remain.
    Coordinates must be non-negative. Comparisons on ``block_keys`` are null-safe.
    """
    grid_points = materialize(points).withColumns(
        {
            "_kind": F.struct(*block_keys),
            "_column": F.call_function("div", F.col(x), F.lit(max_distance)),
            "_row": F.call_function("div", F.col(y), F.lit(max_distance)),
        }
    )
    candidates = materialize(_drop_isolated_points(grid_points)).withColumn(
        "node", _offset_cell(0, 0)
    )
    components = connected_components(
        _build_cell_edges(candidates, F.col(x) % max_distance, F.col(y) % max_distance)
    )
    cluster = F.coalesce("component", "node").alias("cluster")
    return candidates.join(components, "node", "left").select(*points.columns, cluster)


def _offset_cell(dx: Column | int, dy: Column | int) -> Column:
    """Return the grid cell at offset (``dx``, ``dy``) from the point's cell."""
    return F.struct(
        "_kind",
        (F.col("_column") + dx).alias("column"),
        (F.col("_row") + dy).alias("row"),
    )


def _drop_isolated_points(grid_points: DataFrame) -> DataFrame:
    """Keep points that share their blocking keys with another point in the same or an adjacent grid column.

    Points are counted by a hash of each pair of adjacent grid columns. Hash collisions only
    add a few false positives.
    """
    hashed_points = grid_points.withColumn(
        "_strip", F.shiftright(F.xxhash64("_kind"), 2) + F.col("_column")
    )
    strip = F.col("_strip")
    candidate_strips = (
        hashed_points.select(F.explode(F.array(strip, strip + 1)).alias("_strip"))
        .groupBy(strip)
        .count()
        .filter(F.col("count") > 1)
        .select(F.explode(F.array(strip - 1, strip)).alias("_strip"))
    )
    return hashed_points.join(
        materialize(candidate_strips), "_strip", "left_semi"
    ).drop("_strip")


def _build_cell_edges(points: DataFrame, u: Column, v: Column) -> DataFrame:
    """Build edges (``a``, ``b``) between linked adjacent cells, given cell-local coordinates ``u`` and ``v``.

    A point in the next grid column is in range if its ``u`` is no greater. The same applies to the
    row above with ``v`` and the row below with ``-v``. Two cells are therefore linked if some point
    in ``b`` has both ``sweep`` and ``height`` less than or equal to those of some point in ``a``.
    """
    zero = F.lit(0).cast("bigint")
    directions = {
        (1, 0): (zero, u),
        (0, 1): (zero, v),
        (1, 1): (u, v),
        (1, -1): (u, -v),
    }
    column = F.col("_column")
    row = F.col("_row")
    null = F.lit(None).cast("bigint")
    variants = []
    for (dx, dy), (sweep, height) in directions.items():
        direction_cols = {"right": F.lit(dx), "up": F.lit(dy), "sweep": sweep}
        variants.append(
            {
                "_column": column,
                "_row": row,
                **direction_cols,
                "in_a": height,
                "in_b": null,
            }
        )
        variants.append(
            {
                "_column": column - dx,
                "_row": row - dy,
                **direction_cols,
                "in_a": null,
                "in_b": height,
            }
        )
    pair_keys = ["_column", "_row", "right", "up", "_kind"]
    running_min = F.min("in_b").over(Window.partitionBy(*pair_keys).orderBy("sweep"))
    return (
        points.select("_kind", explode_variants(variants))
        .groupBy(*pair_keys, "sweep")
        .agg(F.max("in_a").alias("in_a"), F.min("in_b").alias("in_b"))
        .withColumn("linked", running_min <= F.col("in_a"))
        .filter("linked")
        .select(*pair_keys)
        .distinct()
        .select(
            _offset_cell(0, 0).alias("a"),
            _offset_cell(F.col("right"), F.col("up")).alias("b"),
        )
    )
