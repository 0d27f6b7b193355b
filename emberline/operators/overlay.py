"""Intersection areas between two polygon layers, computed by joining their edges and aggregating.

No intersection polygon is built. On any horizontal line, a polygon is a set of intervals; give each edge the
sign +1 if the polygon lies to its west and -1 if to its east. The overlap length of two polygons on the line
is then -1/2 times the sum, over all pairs of their edges, of both signs times the distance between the two
edges. Integrating over y gives the area, so only edges with overlapping y ranges need to be joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from emberline.functions import geometry
from emberline.functions.arrays import Rings, to_list_array, expand_runs, run_offsets
from emberline.operators.joins import LookupTable

_EDGE_FIELDS = ("x1", "y1", "x2", "y2", "sign")
_EDGES_TYPE = f"array<struct<{', '.join(f'{name}: double' for name in _EDGE_FIELDS)}>>"
_SHAPES_PER_STEP = 512
# Grid resolution: blocks are the join key for nearby regions, and latitude bands for edge pairs.
_BLOCKS_PER_DEGREE, _BANDS_PER_DEGREE = 1, 64


def compute_signed_edges(geometries: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return each geometry's signed, northward edges and its area. Rings must be closed, with no crossing edges.

    Signs follow the even-odd rule, so they hold for any winding order and for touching or duplicate rings.
    Within a slab between consecutive vertex y values, edges keep their order and signs alternate from west to east.
    """
    rings = Rings.from_arrow(geometries)
    ring_ids, positions = expand_runs(rings.vertices_per_ring)
    shape_ids = expand_runs(rings.rings_per_shape)[0][ring_ids]
    y_order = np.lexsort((rings.y, shape_ids))
    is_new_level = np.diff(shape_ids[y_order], prepend=-1).astype(bool) | np.diff(
        rings.y[y_order], prepend=0
    ).astype(bool)
    y_levels = rings.y[y_order][is_new_level]
    level_ids = np.empty(len(shape_ids), int)
    level_ids[y_order] = np.cumsum(is_new_level) - 1

    end_idx = np.flatnonzero(positions > 0)
    low, high = np.where(
        level_ids[end_idx - 1] <= level_ids[end_idx],
        [end_idx - 1, end_idx],
        [end_idx, end_idx - 1],
    )
    edge_ids, slab_offsets = expand_runs(level_ids[high] - level_ids[low])
    low, high = low[edge_ids], high[edge_ids]
    slab_ids = level_ids[low] + slab_offsets
    y1, y2 = y_levels[slab_ids], y_levels[slab_ids + 1]
    slope = (rings.x[high] - rings.x[low]) / (rings.y[high] - rings.y[low])
    x1, x2 = (rings.x[low] + slope * (y - rings.y[low]) for y in (y1, y2))
    sign = np.empty(len(edge_ids))
    sign[np.lexsort((x1 + x2, slab_ids))] = np.resize([-1.0, 1.0], len(edge_ids))

    # Merge consecutive segments of an edge that have the same sign.
    first = np.flatnonzero((slab_offsets == 0) | (np.diff(sign, prepend=0) != 0))
    last = np.append(first, len(edge_ids))[1:] - 1
    x1, y1, x2, y2, sign, edge_shape_ids = (
        x1[first],
        y1[first],
        x2[last],
        y2[last],
        sign[first],
        shape_ids[low[first]],
    )
    edge_counts = np.bincount(edge_shape_ids, minlength=len(geometries))
    origin = x1[run_offsets(edge_counts)[edge_shape_ids]]
    area = np.bincount(
        edge_shape_ids,
        sign * (y2 - y1) * (x1 - origin + x2 - origin) / 2,
        len(geometries),
    )
    edges = pa.StructArray.from_arrays(
        [pa.array(values) for values in (x1, y1, x2, y2, sign)], names=_EDGE_FIELDS
    )
    return to_list_array(edges, edge_counts), pa.array(area, pa.float64())


def _with_signed_edges(polygons: DataFrame, key: str) -> DataFrame:
    with_bounds = polygons.select(key, "geometry").withColumns(geometry.bounds())

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, _SHAPES_PER_STEP):
                chunk = batch.slice(offset, _SHAPES_PER_STEP)
                edges, area = compute_signed_edges(chunk["geometry"])
                yield chunk.drop_columns("geometry").append_column(
                    "sides", edges
                ).append_column("whole", area)

    schema = (
        with_bounds.drop("geometry")
        .selectExpr(
            "*", f"CAST(NULL AS {_EDGES_TYPE}) AS sides", "double(NULL) AS whole"
        )
        .schema
    )
    return with_bounds.mapInArrow(convert_batches, schema).where(
        "whole > 1e-12 * (east - west) * (north - south)"
    )


def _block_sql(coordinate: str) -> str:
    return f"floor(least(greatest({coordinate}, -180D), 180D) * {_BLOCKS_PER_DEGREE})"


def _explode_to_blocks(boxes: DataFrame, prefix: str = "") -> DataFrame:
    def explode_range_sql(low: str, high: str) -> str:
        return f"explode(sequence({_block_sql(prefix + low)}, {_block_sql(prefix + high)}))"

    return boxes.selectExpr(
        "*", f"{explode_range_sql('west', 'east')} AS block_x"
    ).selectExpr("*", f"{explode_range_sql('south', 'north')} AS block_y")


def _band_sql(y: str) -> str:
    return f"floor(least(greatest({y}, -90D), 90D) * {_BANDS_PER_DEGREE})"


def overlay(
    polygons: DataFrame, key: str, regions: DataFrame, region_key: str
) -> DataFrame:
    """Return the intersection ``area`` of each polygon with each nearby region, and its ``share`` of the polygon.

    Polygons need closed rings without crossing edges; zero-area polygons produce no rows. Regions must use
    shapefile winding order. Nearby pairs that do not intersect have an area of about 0, and the caller must drop them.
    """
    bbox = struct(*(bound.alias(name) for name, bound in geometry.bounds().items()))
    region_boxes = regions.select(region_key, bbox.alias("box"))
    candidates = (
        LookupTable(_explode_to_blocks(region_boxes, "box."))
        .join(
            _explode_to_blocks(_with_signed_edges(polygons, key)),
            ["block_x", "block_y"],
        )
        .where(
            "west < box.east AND box.west < east AND south < box.north AND box.south < north"
        )
        .where(f"block_x = {_block_sql('greatest(west, box.west)')}")
        .where(f"block_y = {_block_sql('greatest(south, box.south)')}")
    )
    signed_edges = (
        geometry.explode_edges(regions, region_key)
        .where("y1 != y2")
        .withColumn("sign", expr("signum(y1 - y2)"))
    )
    region_edges = geometry.orient_edges_north(signed_edges).selectExpr(
        region_key,
        f"struct({', '.join(_EDGE_FIELDS)}) AS other",
        f"explode(sequence({_band_sql('y1')}, {_band_sql('y2')})) AS band",
    )
    polygon_edges = (
        candidates.selectExpr(key, region_key, "whole", "box", "inline(sides)")
        .where("y1 < box.north AND box.south < y2")
        .selectExpr(
            "*",
            f"explode(sequence({_band_sql('greatest(y1, box.south)')}, {_band_sql('least(y2, box.north)')})) AS band",
        )
        .drop("box")
    )
    gap_exprs = (
        f"{geometry.x_at_sql(y)} - {geometry.x_at_sql(y, 'other.')} AS {y}_gap"
        for y in ("bottom", "top")
    )
    mean_gap = """if(bottom_gap * top_gap >= 0, abs(bottom_gap + top_gap),
                     (bottom_gap * bottom_gap + top_gap * top_gap) / (abs(bottom_gap) + abs(top_gap))) / 2"""
    return (
        LookupTable(region_edges)
        .join(polygon_edges, [region_key, "band"])
        .selectExpr(
            "*", "greatest(y1, other.y1) AS bottom", "least(y2, other.y2) AS top"
        )
        .where(f"bottom < top AND band = {_band_sql('bottom')}")
        .selectExpr("*", *gap_exprs)
        .groupBy(key, region_key, "whole")
        .agg(expr(f"sum(-sign * other.sign * (top - bottom) * {mean_gap}) / 2 AS area"))
        .selectExpr(key, region_key, "area", "area / whole AS share")
    )
