"""Compute the area of each region covered by a group of polygons, counting overlaps once.

The union is never built. Both layers are clipped to grid cells, which are processed independently. If one polygon fully
covers a cell, the others are skipped. Cells with few polygons use a plane sweep, and dense cells are subdivided. However
many polygons overlap, the work is therefore concentrated along the boundary of their union, in many small tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    count_distinct,
    count_if,
    first,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from emberline.functions import geometry
from emberline.functions.arrays import Rings, expand_runs
from emberline.operators.joins import LookupTable
from emberline.operators.overlay import compute_signed_edges
from emberline.session import run_concurrently, task_count
from emberline.sources.storage import materialize

_CELL_KEY = ["cell_x", "cell_y"]
# Cells per degree at each grid level. At the finest, even dense cells are swept: only coincident edges get that far.
_GRID_SCALES = (2, 16, 128, 1024, 8192)
_SHAPES_PER_STEP = 256
# Edge crossings that affect less than this area, in square degrees, are ignored.
_EPSILON = 1e-18


class _Outlines(NamedTuple):
    """The vertices of open rings, each with its ring index and shape index."""

    points: np.ndarray
    ring: np.ndarray
    shape: np.ndarray

    def clipped(self, axis: int, limits: np.ndarray, outward_sign: int) -> _Outlines:
        """Clip each shape to one side of its limit using the Sutherland-Hodgman algorithm."""
        next_vertex = np.arange(1, len(self.ring) + 1)
        next_vertex[np.diff(self.ring, append=-1) != 0] = np.flatnonzero(
            np.diff(self.ring, prepend=-1)
        )
        signed_dist = outward_sign * (self.points[:, axis] - limits[self.shape])
        crosses = (signed_dist > 0) != (signed_dist[next_vertex] > 0)
        fraction = np.divide(
            signed_dist,
            signed_dist - signed_dist[next_vertex],
            out=np.zeros(len(signed_dist)),
            where=crosses,
        )
        intersections = self.points + fraction[:, None] * (
            self.points[next_vertex] - self.points
        )
        intersections[:, axis] = limits[self.shape]
        vertex, is_intersection = np.nonzero(
            np.column_stack([signed_dist <= 0, crosses])
        )
        return _Outlines(
            np.stack([self.points, intersections])[is_intersection, vertex],
            self.ring[vertex],
            self.shape[vertex],
        )


def _clip_to_cells(
    geometries: pa.Array, window: np.ndarray, scale: int
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Clip polygons to grid cells by bisecting their windows. Return each piece's source row, cell and closed rings."""
    rings = Rings.from_arrow(geometries)
    ring = expand_runs(rings.vertices_per_ring)[0]
    outlines = _Outlines(
        np.column_stack([rings.x, rings.y]),
        ring,
        expand_runs(rings.rings_per_shape)[0][ring],
    )
    rows, low, high = (
        np.arange(len(window)),
        np.floor(window[:, :2] * scale),
        np.ceil(window[:, 2:] * scale),
    )
    for axis in (0, 1):
        outlines = outlines.clipped(axis, low[:, axis] / scale, -1).clipped(
            axis, high[:, axis] / scale, 1
        )
        while (needs_split := high[:, axis] - low[:, axis] > 1).any():
            midpoint = np.where(
                needs_split, (low[:, axis] + high[:, axis]) // 2, high[:, axis]
            )
            upper = _Outlines(
                *(arr[needs_split[outlines.shape]] for arr in outlines)
            ).clipped(axis, midpoint / scale, -1)
            upper = _Outlines(
                upper.points,
                upper.ring + outlines.ring.max(initial=0) + 1,
                (np.cumsum(needs_split) + len(rows) - 1)[upper.shape],
            )
            outlines = _Outlines(
                *map(
                    np.concatenate,
                    zip(outlines.clipped(axis, midpoint / scale, 1), upper),
                )
            )
            rows, low, high = (
                np.concatenate([arr, arr[needs_split]]) for arr in (rows, low, high)
            )
            high[: len(needs_split), axis], low[len(needs_split) :, axis] = (
                midpoint,
                midpoint[needs_split],
            )

    points, ring, shape = (
        arr[np.argsort(outlines.shape, kind="stable")] for arr in outlines
    )
    ring_starts = np.flatnonzero(np.diff(ring, prepend=-1))
    ring_sizes = np.diff(ring_starts, append=len(ring))
    closed_points = np.insert(
        points, ring_starts + ring_sizes, points[ring_starts], axis=0
    )
    return (
        rows,
        low.astype(np.int64),
        Rings(
            np.bincount(shape[ring_starts], None, len(rows)),
            ring_sizes + 1,
            *closed_points.T,
        ).to_arrow(),
    )


def _split_polygons_by_cell(
    polygons: DataFrame, key: str, window: Column, scale: int
) -> DataFrame:
    """Split polygons by cell within ``window`` (west, south, east, north). ``fills`` flags pieces that cover their cell."""

    def clip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch.slice(start, _SHAPES_PER_STEP)
                for start in range(0, len(batch), _SHAPES_PER_STEP)
            ):
                rows, cells, shapes = _clip_to_cells(
                    chunk["geometry"],
                    chunk["window"].flatten().to_numpy().reshape(-1, 4),
                    scale,
                )
                covered_fraction = compute_signed_edges(shapes)[1].to_numpy() * scale**2
                columns = [
                    chunk[key].take(rows),
                    shapes,
                    *cells.T,
                    covered_fraction > 1 - 1e-11,
                ]
                yield pa.record_batch(
                    columns, [key, "geometry", *_CELL_KEY, "fills"]
                ).filter(covered_fraction > 0)

    schema = f"{polygons.select(key, 'geometry').schema.toNullable().toDDL()}, cell_x long, cell_y long, fills boolean"
    windowed_df = polygons.select(key, "geometry", window.alias("window")).where(
        "window[0] < window[2] AND window[1] < window[3]"
    )
    repartitioned_df = windowed_df.repartition(
        task_count(polygons.sparkSession), xxhash64("geometry")
    )
    return materialize(repartitioned_df.mapInArrow(clip_batches, schema))


def _intersection_area(regions: pa.Array, polygon_lists: pa.Array) -> pa.Array:
    """Compute the intersection area of each row's region with the union of that row's polygons.

    The plane is split into horizontal slabs at every vertex and edge crossing. Within a slab the edges keep their order,
    and the cumulative sum of their signs from west to east counts the polygons covering each gap between edges.
    """
    signed_edges = pa.concat_arrays(
        [
            compute_signed_edges(regions)[0],
            compute_signed_edges(polygon_lists.flatten())[0],
        ]
    )
    shape = signed_edges.value_parent_indices().to_numpy()
    row = np.append(np.arange(len(regions)), polygon_lists.value_parent_indices())[
        shape
    ]
    x1, y1, x2, y2, sign = (
        field.to_numpy() for field in signed_edges.flatten().flatten()
    )
    slab_bounds, bound_idx = np.unique(
        np.tile(row, 2) + 1j * np.append(y1, y2), return_inverse=True
    )
    edge, offset = expand_runs(bound_idx[len(row) :] - bound_idx[: len(row)])
    slab = bound_idx[edge] + offset
    bottom, top, areas = (
        slab_bounds.imag[slab],
        slab_bounds.imag[slab + 1],
        np.zeros(len(regions)),
    )
    while len(edge):
        x_bottom, x_top = (
            x1[edge] + (x2 - x1)[edge] * ((y - y1[edge]) / (y2 - y1)[edge])
            for y in (bottom, top)
        )
        order = np.lexsort((x_bottom + x_top, slab))
        edge, slab, bottom, top = (arr[order] for arr in (edge, slab, bottom, top))
        bottom_gap, top_gap = (
            np.diff(x[order], append=0) * (np.diff(slab, append=-1) == 0)
            for x in (x_bottom, x_top)
        )

        # Adjacent edges that swap order cross inside the slab. Split it at the crossing nearest to its midpoint.
        fraction = np.abs(bottom_gap) / np.maximum(
            np.abs(bottom_gap) + np.abs(top_gap), 1e-300
        )
        swapped = (
            np.maximum(-bottom_gap * fraction, -top_gap * (1 - fraction))
            * (top - bottom)
            > _EPSILON
        )
        crossing_y = bottom + fraction * (top - bottom)
        swapped = np.flatnonzero(
            swapped
            & (bottom < crossing_y)
            & (crossing_y < top)
            & (np.minimum(bottom_gap, top_gap) < -1e-12)
        )
        swapped = swapped[np.argsort(-np.abs(fraction[swapped] - 0.5))]
        split_y = np.full(slab[-1] + 1, np.nan)
        split_y[slab[swapped]] = crossing_y[swapped]
        split_y = split_y[slab]

        in_region, is_covered = (
            np.cumsum(sign[edge] * ((shape[edge] < len(regions)) == is_region)) < 0
            for is_region in (True, False)
        )
        gap_areas = (
            (bottom_gap + top_gap)
            / 2
            * (top - bottom)
            * (in_region & is_covered & np.isnan(split_y))
        )
        areas += np.bincount(row[edge], gap_areas, len(regions))
        edge, slab, bottom, top, split_y = (
            arr[~np.isnan(split_y)] for arr in (edge, slab, bottom, top, split_y)
        )
        slab = 2 * np.unique(slab, return_inverse=True)[1]
        edge, slab, bottom, top = (
            np.tile(edge, 2),
            np.append(slab, slab + 1),
            np.append(bottom, split_y),
            np.append(split_y, top),
        )
    return pa.array(areas)


def _intersect_with_regions(
    cells_df: DataFrame, region_pieces_df: DataFrame
) -> DataFrame:
    def compute_areas_in_chunks(regions: pa.Array, polygon_lists: pa.Array) -> pa.Array:
        chunks = (
            slice(start, start + _SHAPES_PER_STEP)
            for start in range(0, len(regions), _SHAPES_PER_STEP)
        )
        return pa.concat_arrays(
            [
                _intersection_area(regions[chunk], polygon_lists[chunk])
                for chunk in chunks
            ]
        )

    area = arrow_udf(compute_areas_in_chunks, "double")("geometry", "covers")
    return (
        LookupTable(region_pieces_df).join(cells_df, _CELL_KEY).withColumn("area", area)
    )


def compute_covered_area(
    polygons: DataFrame,
    group_col: str,
    regions: DataFrame,
    key: str,
    max_polygons_per_cell: int = 24,
) -> DataFrame:
    """Compute the ``area`` of each region covered by each group of polygons. Pairs that are far apart produce no row.

    Polygons must have closed rings with no crossing edges, and their interior follows the even-odd rule. Nulls in
    ``group_col`` form their own group. A cell with more than ``max_polygons_per_cell`` distinct polygons from one group
    is subdivided.
    """
    sides = ("west", "south", "east", "north")
    bbox = geometry.bounds()
    agg_funcs = (F.min, F.min, F.max, F.max)
    extent = regions.agg(
        *(agg_func(bbox[side]) for side, agg_func in zip(sides, agg_funcs))
    ).first()
    clamp_funcs = (greatest, greatest, least, least)
    window = array(
        *(
            clamp(bbox[side], lit(limit or 0.0))
            for side, clamp, limit in zip(sides, clamp_funcs, extent)
        )
    )
    polygons = polygons.select(struct(group_col).alias("_group"), "geometry")
    group_keys = ["_group", *_CELL_KEY]
    area_dfs = []
    for scale in _GRID_SCALES:
        split_jobs = partial(
            _split_polygons_by_cell, polygons, "_group", window, scale
        ), partial(_split_polygons_by_cell, regions, key, window, scale)
        polygons, regions = run_concurrently(regions.sparkSession, *split_jobs)
        # If any piece fully covers a cell, keep one such piece and drop all others in that cell.
        is_dense = (
            col("filling").isNull()
            & (col("pieces") > max_polygons_per_cell)
            & lit(scale < _GRID_SCALES[-1])
        )
        covering_piece = first(
            when(col("fills"), col("geometry")), ignorenulls=True
        ).alias("filling")
        cell_stats = polygons.groupBy(*group_keys).agg(
            covering_piece, count_distinct(xxhash64("geometry")).alias("pieces")
        )
        cell_stats = LookupTable(cell_stats, crowded=count_if(is_dense))
        polygons = cell_stats.join(polygons, group_keys)
        sweep_df = polygons.where(col("filling").isNull() & ~is_dense).select(
            *group_keys, "geometry"
        )
        sweep_df = sweep_df.union(
            cell_stats.rows.where(col("filling").isNotNull()).select(
                *group_keys, "filling"
            )
        ).distinct()
        grouped_cells = sweep_df.repartition(
            task_count(regions.sparkSession), *group_keys
        ).groupBy(*group_keys)
        area_dfs.append(
            _intersect_with_regions(
                grouped_cells.agg(collect_list("geometry").alias("covers")), regions
            )
        )
        if not cell_stats.measures["crowded"]:
            break
        polygons = polygons.where(is_dense).distinct()
        regions = regions.join(cell_stats.rows.where(is_dense), _CELL_KEY, "left_semi")
        window = array(
            *((col(axis) + offset) / scale for offset in (0, 1) for axis in _CELL_KEY)
        )
    return (
        reduce(DataFrame.union, area_dfs)
        .groupBy(key, f"_group.{group_col}")
        .agg(F.sum("area").alias("area"))
    )
