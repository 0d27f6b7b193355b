"""Nearest-region lookup by distance from a point to the region boundary."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from emberline.functions import geometry
from emberline.operators.joins import LookupTable
from emberline.session import task_count

_CELLS_PER_BLOCK = 8


def find_nearest_region(
    points: DataFrame, regions: DataFrame, key: str, reach: float, tolerance: float
) -> DataFrame:
    """Return ``x``, ``y``, ``key`` and ``distance`` for each distinct point with a region edge within ``reach``.

    Regions within ``tolerance`` of the minimum distance are tied, and the smallest key breaks the tie. Candidate
    edges are first selected per occupied grid cell: an edge can be nearest to a point only if it is almost the
    nearest to the centre of the point's cell. Each point is then compared with those candidates only.
    """
    blocks_per_unit = 2.0 ** math.floor(-math.log2(reach))
    cells_per_unit = blocks_per_unit * _CELLS_PER_BLOCK
    cell_margin = math.sqrt(0.5) / cells_per_unit + tolerance
    scaled = regions.withColumn("scale", lit(blocks_per_unit))
    edges = geometry.explode_edge_cells(
        geometry.orient_edges_north(geometry.explode_edges(scaled, key, "scale"))
    ).selectExpr(key, "x1", "y1", "x2", "y2", "cell_x AS block_x", "cell_y AS block_y")
    # Drop points with extreme coordinates: no region is nearby, and their cell indices would overflow.
    indexed_points = points.where("greatest(abs(x), abs(y)) < 1e12").selectExpr(
        "x",
        "y",
        *(f"floor({axis} * {cells_per_unit!r}D) AS cell_{axis}" for axis in "xy"),
    )
    num_partitions = task_count(points.sparkSession)
    cells = (
        indexed_points.select("cell_x", "cell_y")
        .distinct()
        .repartition(num_partitions, "cell_x", "cell_y")
    )
    for axis in "xy":
        block = f"floor(cell_{axis} / {_CELLS_PER_BLOCK})"
        cells = cells.selectExpr(
            "*", f"explode(sequence({block} - 1, {block} + 1)) AS block_{axis}"
        )
    centre = (f"((cell_{axis} + 0.5D) / {cells_per_unit!r}D)" for axis in "xy")
    candidate_edges = (
        LookupTable(edges)
        .join(cells, ["block_x", "block_y"])
        .withColumn("distance", geometry.distance_to_edge(*centre))
        .where(col("distance") <= reach + cell_margin)
        .withColumn(
            "least", F.min("distance").over(Window.partitionBy("cell_x", "cell_y"))
        )
        .where(col("distance") <= col("least") + 2 * cell_margin)
        .select("cell_x", "cell_y", key, "x1", "y1", "x2", "y2")
    )
    return (
        LookupTable(candidate_edges)
        .join(
            indexed_points.repartition(num_partitions, "x", "y"),
            ["cell_x", "cell_y"],
            keys_from=indexed_points,
        )
        .groupBy("x", "y", key)
        .agg(F.min(geometry.distance_to_edge("x", "y")).alias("distance"))
        .withColumn("least", F.min("distance").over(Window.partitionBy("x", "y")))
        .where((col("least") <= reach) & (col("distance") <= col("least") + tolerance))
        .groupBy("x", "y")
        .agg(F.min(key).alias(key), F.min("distance").alias("distance"))
    )
