"""Polygon topology: shared borders and self-intersection checks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, collect_set, expr, when

from emberline.functions import geometry
from emberline.functions.arrays import Rings, expand_runs, run_offsets

OK = "ok"

_PAIRS_PER_STEP = 1 << 16


def find_shared_borders(polygons: DataFrame, key: str) -> DataFrame:
    """Return the polygon pairs ``a`` < ``b`` that have an edge with identical endpoints, with their ``shared_length``.

    Edges are grouped by their endpoints, so non-adjacent polygons are never compared.
    """
    endpoints_sql = "struct(x1 AS x, y1 AS y), struct(x2 AS x, y2 AS y)"
    return (
        geometry.explode_edges(polygons, key)
        .where("x1 != x2 OR y1 != y2")
        .selectExpr(
            key, f"least({endpoints_sql}) AS low", f"greatest({endpoints_sql}) AS high"
        )
        .selectExpr(key, "low.x AS x1", "low.y AS y1", "high.x AS x2", "high.y AS y2")
        .groupBy("x1", "y1", "x2", "y2")
        .agg(collect_set(key).alias("owners"))
        .selectExpr(
            "hypot(x2 - x1, y2 - y1) AS length", "owners", "explode(owners) AS a"
        )
        .selectExpr("length", "a", "explode(owners) AS b")
        .where("a < b")
        .groupBy("a", "b")
        .agg(F.sum("length").alias("shared_length"))
    )


def _detect_self_intersections(geometries: pa.Array) -> pa.Array:
    """Return whether each geometry has two edges that cross at a point interior to both.

    Edges are swept from south to north, and each is compared only with those that start before it ends.
    The polygon index and y are packed into a complex number, so one sort and one search cover all polygons.
    """
    rings = Rings.from_arrow(geometries)
    ring_ids, positions = expand_runs(rings.vertices_per_ring)
    end_idx = np.flatnonzero(positions > 0)
    shape_ids = expand_runs(rings.rings_per_shape)[0][ring_ids[end_idx]]
    south, north = shape_ids + 1j * np.sort(
        [rings.y[end_idx - 1], rings.y[end_idx]], axis=0
    )
    order = np.argsort(south)
    shape_ids = shape_ids[order]
    end_idx = end_idx[order]
    candidate_counts = np.maximum(
        np.searchsorted(south[order], north[order]) - np.arange(len(order)) - 1, 0
    )

    def separates_endpoints(edge: np.ndarray, other: np.ndarray) -> np.ndarray:
        x, y = rings.x[edge - 1], rings.y[edge - 1]
        dx, dy = rings.x[edge] - x, rings.y[edge] - y
        start_side, end_side = (
            np.sign(dx * (rings.y[i] - y) - dy * (rings.x[i] - x))
            for i in (other - 1, other)
        )
        return start_side * end_side < 0

    has_intersection = np.zeros(len(geometries), bool)
    chunk_bounds = (
        np.flatnonzero(np.diff(run_offsets(candidate_counts) // _PAIRS_PER_STEP)) + 1
    )
    for edges in np.split(np.arange(len(candidate_counts)), chunk_bounds):
        edge_idx, offsets = expand_runs(candidate_counts[edges])
        a = end_idx[edges[edge_idx]]
        b = end_idx[edges[edge_idx] + 1 + offsets]
        has_intersection[
            shape_ids[edges[edge_idx]][
                separates_endpoints(a, b) & separates_endpoints(b, a)
            ]
        ] = True
    return pa.array(has_intersection)


def is_self_intersecting() -> Column:
    """Return whether any two edges of the polygon cross. Evaluated per row, without a shuffle."""
    return arrow_udf(_detect_self_intersections, "boolean")("geometry")


def with_status(polygons: DataFrame) -> DataFrame:
    """Add ``status``: ``ok``, or the first failure among ``no_geometry``, ``short_ring``, ``open_ring``, ``crossing_edges``."""
    status = (
        when(expr("coalesce(array_size(geometry), 0) = 0"), "no_geometry")
        .when(expr("exists(geometry, ring -> size(ring) < 4)"), "short_ring")
        .when(
            expr("exists(geometry, ring -> ring[0] != element_at(ring, -1))"),
            "open_ring",
        )
        .when(is_self_intersecting(), "crossing_edges")
    )
    return polygons.withColumn("status", status.otherwise(OK))
