"""Polygon simplification that preserves shared borders.

Spark finds the junctions, the vertices where a shared border begins or ends, by grouping all vertices by
coordinates. Between two pinned vertices, Douglas-Peucker gives the same result in either direction, so
each polygon can then be simplified independently.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count_if,
    expr,
    max_by,
    sort_array,
    struct,
)

from emberline.functions.arrays import Rings, expand_runs


def _flag_pinned_vertices(polygons: DataFrame, key: str) -> DataFrame:
    """Return one row per vertex, excluding closing vertices, with ``pinned`` set on those that must be kept."""
    neighbours_sql = "element_at(ring, if(place = 0, -2, place)), ring[place + 1]"
    vertices = (
        polygons.selectExpr(key, "posexplode(geometry) AS (ring_no, ring)")
        .selectExpr(
            "*", "posexplode(slice(ring, 1, size(ring) - 1)) AS (place, vertex)"
        )
        .selectExpr(
            key,
            "ring_no",
            "place",
            "vertex.*",
            f"struct(least({neighbours_sql}), greatest({neighbours_sql})) AS neighbours",
        )
    )
    point_window = Window.partitionBy("x", "y")
    ring_window = Window.partitionBy(key, "ring_no")
    point = struct("x", "y")
    # A valid ring needs three vertices. If it has fewer junctions, pin a triangle that spans it,
    # and pin the same vertices in every ring that shares them.
    axis_offset = expr(
        "abs((last.x - first.x) * (y - first.y) - (last.y - first.y) * (x - first.x))"
    )
    return (
        vertices.withColumn(
            "pinned",
            F.min("neighbours").over(point_window)
            != F.max("neighbours").over(point_window),
        )
        .drop("neighbours")
        .withColumns(
            {
                "junctions": count_if("pinned").over(ring_window),
                "first": F.min(point).over(ring_window),
                "last": F.max(point).over(ring_window),
            }
        )
        .withColumn(
            "apex", max_by(point, struct(axis_offset, "x", "y")).over(ring_window)
        )
        .withColumn(
            "pinned",
            expr("pinned OR junctions < 3 AND struct(x, y) IN (first, last, apex)"),
        )
        .select(
            key,
            "ring_no",
            "place",
            "x",
            "y",
            F.max("pinned").over(point_window).alias("pinned"),
        )
    )


def _douglas_peucker(
    points: np.ndarray, keep_mask: np.ndarray, tolerance: float
) -> np.ndarray:
    """Run vectorized Douglas-Peucker on all segments between kept points and return the updated mask.

    Points are complex numbers. Chord endpoints are sorted and ties go to the lexicographically smaller point,
    so a segment gives the same result in both directions.
    """
    keep_mask, pending = keep_mask.copy(), np.flatnonzero(~keep_mask)
    while len(pending):
        anchors = np.flatnonzero(keep_mask)
        segment_ids = np.searchsorted(anchors, pending)
        start, end = np.sort(
            [points[anchors[segment_ids - 1]], points[anchors[segment_ids]]], axis=0
        )
        chord = end - start
        offset = points[pending] - start
        projection = np.divide(
            offset, chord, out=np.zeros_like(offset), where=chord != 0
        ).real.clip(0, 1)
        distance = np.hypot(
            offset.real - projection * chord.real, offset.imag - projection * chord.imag
        )
        order = np.lexsort((offset.imag, offset.real, -distance, segment_ids))
        farthest = order[np.diff(segment_ids[order], prepend=-1) > 0]
        split_idx = farthest[distance[farthest] > tolerance]
        keep_mask[pending[split_idx]] = True
        pending = pending[
            np.isin(segment_ids, segment_ids[split_idx]) & ~keep_mask[pending]
        ]
    return keep_mask


def _simplify_shapes(vertex_lists: pa.Array, tolerance: float) -> pa.Array:
    """Build simplified geometries from ordered vertices, rotating each ring to start and end at a pinned vertex."""
    _, positions, x, y, pinned = (
        field.to_numpy(zero_copy_only=False)
        for field in vertex_lists.flatten().flatten()
    )
    ring_starts = np.flatnonzero(positions == 0)
    ring_sizes = np.diff(ring_starts, append=len(positions))
    first_pinned = np.minimum.reduceat(
        np.where(pinned, positions, len(positions)), ring_starts
    )
    ring_ids, offsets = expand_runs(ring_sizes + 1)
    source_idx = (
        ring_starts[ring_ids]
        + (first_pinned[ring_ids] + offsets) % ring_sizes[ring_ids]
    )
    keep_mask = _douglas_peucker(
        (x + 1j * y)[source_idx], pinned[source_idx], tolerance
    )
    shape_ids = expand_runs(vertex_lists.value_lengths().to_numpy())[0]
    return Rings(
        np.bincount(shape_ids[ring_starts]),
        np.bincount(ring_ids[keep_mask]),
        x[source_idx[keep_mask]],
        y[source_idx[keep_mask]],
    ).to_arrow()


def simplify(polygons: DataFrame, key: str, tolerance: float) -> DataFrame:
    """Return ``key`` and the simplified ``geometry`` of each polygon. Rings must be closed.

    Every dropped vertex is within ``tolerance`` of the edge that replaces it, and a border that two polygons
    share keeps the same vertices in both.
    """

    def simplify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [batch[key], _simplify_shapes(batch["vertices"], tolerance)],
                [key, "geometry"],
            )

    vertices = sort_array(
        collect_list(struct("ring_no", "place", "x", "y", "pinned"))
    ).alias("vertices")
    shapes = _flag_pinned_vertices(polygons, key).groupBy(key).agg(vertices)
    return shapes.mapInArrow(simplify_batches, polygons.select(key, "geometry").schema)
