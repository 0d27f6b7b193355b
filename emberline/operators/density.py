"""Distributed density-based clustering (DBSCAN).

The connectivity graph has one node per grid cell rather than one edge per pair of neighbouring points, so the cost
of a dense area scales with its number of points.
"""

from __future__ import annotations

from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from emberline.functions.grid import (
    CELLS_PER_PERIOD,
    cell_id,
    cell_id_offset,
    extract_period,
)
from emberline.operators.box_tree import BoxSearch
from emberline.operators.components import connected_components
from emberline.operators.joins import LookupTable
from emberline.operators.proximity import NeighbourSearch, PointBatch
from emberline.sources.storage import materialize

# Cell side length as a fraction of the search radius. The diagonal is just under the radius, so all points in a cell
# are neighbours, and any two neighbours are at most two cells apart.
_CELL_SIZE_RATIO = 0.7
_NEIGHBOUR_OFFSETS = np.array(
    [cell_id_offset(dx, dy) for dx, dy in product(range(-2, 3), repeat=2)]
)
_CORE_LINKS_SCHEMA = "x double, y double, cell bigint, is_core boolean, reached bigint"


def _cells_by_group(points: PointBatch) -> np.ndarray:
    """Return cell ids with the period replaced by the group index. The period is constant within a group."""
    return (
        points.groups * CELLS_PER_PERIOD
        + points.rows["cell"].to_numpy() % CELLS_PER_PERIOD
    )


def _find_core_links(queries: PointBatch, cores: PointBatch, reach: float) -> pa.Table:
    """Link each cell of core points, and each non-core point, to the core cells within the radius (``reached``)."""
    cells = _cells_by_group(queries)
    is_core = queries.rows["is_core"].to_numpy()
    query_trees = PointBatch(
        queries.rows, np.where(is_core, cells, -1 - np.arange(len(cells)))
    ).trees()
    target_trees = PointBatch(cores.rows, _cells_by_group(cores)).trees()
    representatives = query_trees.representatives()

    neighbour_cells = _NEIGHBOUR_OFFSETS[:, None] + cells[representatives]
    positions = np.searchsorted(target_trees.groups, neighbour_cells)
    # Links between core cells are symmetric, so only search in one direction.
    should_search = (_NEIGHBOUR_OFFSETS[:, None] > 0) | ~is_core[representatives]
    offset_idx, query_idx = np.nonzero(
        should_search
        & (np.append(target_trees.groups, -1)[positions] == neighbour_cells)
    )
    target_idx = positions[offset_idx, query_idx]
    has_match = BoxSearch(
        query_trees, target_trees, reach, (query_idx, target_idx)
    ).touching()
    matched_cells = cores.rows["cell"].take(
        target_trees.representatives()[target_idx[has_match]]
    )
    matched_queries = queries.rows.select(["x", "y", "cell", "is_core"]).take(
        representatives[query_idx[has_match]]
    )
    return matched_queries.append_column("reached", matched_cells)


def density_cluster(
    points_df: DataFrame, period_col: str, reach: float, min_points: int
) -> DataFrame:
    """Add ``role`` and ``cluster`` to distinct points with ``x``, ``y`` and an integer ``period_col``, such as a year.

    A ``core`` point has at least ``min_points`` points of the same period within ``reach``, including itself. A cluster's
    id is the smallest (x, y) of its core points. A ``border`` point takes the smallest cluster id among the core points
    within ``reach``, and ``noise`` points have a null cluster.
    """
    all_points_df = points_df.withColumns(
        {"is_query": lit(True), "is_target": lit(True)}
    )
    counts_df = NeighbourSearch(all_points_df, reach, [period_col]).count(
        enough=min_points
    )
    is_core = col("neighbours") >= min_points
    flags = {
        "is_core": is_core,
        "is_target": is_core,
        "is_query": is_core | (col("neighbours") > 1),
    }
    gridded_df = counts_df.withColumns(
        {"cell": cell_id(period_col, 1 / (_CELL_SIZE_RATIO * reach)), **flags}
    ).drop("neighbours")
    search = NeighbourSearch(gridded_df, reach, [period_col])
    links_df = materialize(
        search.apply(partial(_find_core_links, reach=reach), _CORE_LINKS_SCHEMA)
    )
    edges_df = links_df.where("is_core").selectExpr("cell AS a", "reached AS b")
    component_lookup = LookupTable(
        connected_components(edges_df).withColumnRenamed("node", "cell")
    )

    def with_component(df: DataFrame) -> DataFrame:
        return component_lookup.join(df, ["cell"], "left").withColumn(
            "component", coalesce("component", "cell")
        )

    point_cols = [period_col, "x", "y"]
    core_df = with_component(search.points.where("is_core").select(*point_cols, "cell"))
    cluster_lookup = LookupTable(
        core_df.groupBy("component").agg(F.min(struct("x", "y")).alias("cluster"))
    )
    border_links_df = links_df.where("NOT is_core").withColumns(
        {period_col: extract_period("cell"), "cell": col("reached")}
    )
    non_core_df = (
        cluster_lookup.join(with_component(border_links_df), ["component"])
        .select(*point_cols, "cluster")
        .unionByName(
            search.points.where("NOT is_core").select(*point_cols),
            allowMissingColumns=True,
        )
        .groupBy("x", "y", period_col)
        .agg(F.min("cluster").alias("cluster"))
        .selectExpr(
            *point_cols, "if(cluster IS NULL, 'noise', 'border') AS role", "cluster"
        )
    )
    return (
        cluster_lookup.join(core_df, ["component"])
        .select(*point_cols, lit("core").alias("role"), "cluster")
        .unionByName(non_core_df)
    )
