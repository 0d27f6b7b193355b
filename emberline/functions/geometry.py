"""Planar geometry on polygons stored as ``array<array<struct<x, y>>>``, a list of rings.

Formulas are written as SQL strings, which stay close to the mathematical notation and are parsed in one step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, greatest, least

# Absolute tolerance for distance comparisons, in degrees.
DISTANCE_TOLERANCE = 1e-9


def bounds(geometry: str = "geometry") -> dict[str, Column]:
    """Return the bounding box as ``west``, ``east``, ``south`` and ``north``; null if there are no vertices."""
    return {
        "west": expr(f"array_min(flatten({geometry}).x)"),
        "east": expr(f"array_max(flatten({geometry}).x)"),
        "south": expr(f"array_min(flatten({geometry}).y)"),
        "north": expr(f"array_max(flatten({geometry}).y)"),
    }


def vertex_count(geometry: str = "geometry") -> Column:
    """Count the stored vertices, including closing vertices. Returns 0 for a null geometry."""
    return expr(f"coalesce(array_size(flatten({geometry})), 0)")


def area(geometry: str = "geometry") -> Column:
    """Compute the area of closed rings in shapefile winding order: outer rings clockwise, holes anticlockwise.

    Y coordinates are taken relative to each ring's first vertex to preserve precision for small rings far from the origin.
    """
    return expr(f"""
        aggregate({geometry}, 0D, (total, ring) -> total + aggregate(
            zip_with(slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring) - 1),
                     (a, b) -> (b.x - a.x) * ((a.y - ring[0].y) + (b.y - ring[0].y))),
            0D, (strips, strip) -> strips + strip) / 2)
    """)


def explode_edges(polygons: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``geometry`` into one row per edge, from (``x1``, ``y1``) to (``x2``, ``y2``), closing any open rings."""
    return (
        polygons.selectExpr(*keep_cols, "explode(geometry) AS ring")
        .where("size(ring) > 0")
        .selectExpr(
            *keep_cols,
            "if(size(ring) > 1 AND ring[0] = element_at(ring, -1), ring, array_append(ring, ring[0])) AS ring",
        )
        .selectExpr(
            *keep_cols,
            "inline(arrays_zip(slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring) - 1))) AS (tail, head)",
        )
        .selectExpr(
            *keep_cols, "tail.x AS x1", "tail.y AS y1", "head.x AS x2", "head.y AS y2"
        )
    )


def orient_edges_north(edges: DataFrame) -> DataFrame:
    """Swap edge endpoints where needed so that ``y1 <= y2``."""
    return edges.withColumns(
        {
            "x1": expr("if(y1 <= y2, x1, x2)"),
            "x2": expr("if(y1 <= y2, x2, x1)"),
            "y1": least("y1", "y2"),
            "y2": greatest("y1", "y2"),
        }
    )


def side_sql(x: str, y: str, prefix: str = "") -> str:
    """Build SQL for an orientation test: positive if the point is left of the edge, negative if right, 0 if collinear.

    ``prefix`` qualifies the edge's four columns or fields, for example ``"e."``.
    """
    return f"(({prefix}x2 - {prefix}x1) * ({y} - {prefix}y1) - ({prefix}y2 - {prefix}y1) * ({x} - {prefix}x1))"


def contains_sql(geometry: str, x: str, y: str) -> str:
    """Build SQL for an even-odd point-in-polygon test that scans every edge. Boundary points are excluded."""
    side = f"((b.x - a.x) * ({y} - a.y) - (b.y - a.y) * ({x} - a.x))"
    in_x_range = f"{x} >= least(a.x, b.x) AND {x} <= greatest(a.x, b.x)"
    factors = f"""
        flatten(transform({geometry}, ring -> zip_with(ring, slice(concat(ring, ring), 2, size(ring)), (a, b) -> CASE
            WHEN {y} < least(a.y, b.y) OR {y} > greatest(a.y, b.y) THEN 1
            WHEN {side} = 0 AND {in_x_range} THEN 0
            WHEN (a.y > {y}) != (b.y > {y}) AND ({side} > 0) = (b.y > a.y) THEN -1
            ELSE 1 END)))"""
    return f"aggregate({factors}, 1, (product, factor) -> product * factor) < 0"


def x_at_sql(y: str, prefix: str = "") -> str:
    """Build SQL that interpolates the x coordinate of a non-horizontal edge at ``y``."""
    return f"({prefix}x1 + ({prefix}x2 - {prefix}x1) * try_divide({y} - {prefix}y1, {prefix}y2 - {prefix}y1))"


def distance_to_edge(x: str, y: str) -> Column:
    """Compute the shortest distance from a point to the edge defined by ``x1``, ``y1``, ``x2``, ``y2``."""
    fraction = f"""least(1D, greatest(0D, try_divide(({x} - x1) * (x2 - x1) + ({y} - y1) * (y2 - y1),
                                                  (x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1))))"""
    return expr(
        f"hypot({x} - x1 - {fraction} * (x2 - x1), {y} - y1 - {fraction} * (y2 - y1))"
    )


def explode_edge_cells(edges: DataFrame) -> DataFrame:
    """Explode north-oriented edges into one row per intersected grid cell; ``scale`` gives the cells per unit.

    Adds ``cell_x``, ``cell_y`` and ``first_x``, the edge's westernmost cell in that grid row. Cost scales with
    the edge's length, not its bounding box. Cells within a small tolerance of the edge may also be included.
    """
    entry_x = f"coalesce({x_at_sql('greatest(y1, cell_y / scale)')}, x1)"
    exit_x = f"coalesce({x_at_sql('least(y2, (cell_y + 1) / scale)')}, x2)"
    return (
        edges.selectExpr(
            "*", "explode(sequence(floor(y1 * scale), floor(y2 * scale))) AS cell_y"
        )
        .selectExpr(
            "*",
            f"floor(greatest(least({entry_x}, {exit_x}) * scale - 1e-6, least(x1, x2) * scale)) AS first_x",
            f"floor(least(greatest({entry_x}, {exit_x}) * scale + 1e-6, greatest(x1, x2) * scale)) AS last_x",
        )
        .selectExpr("*", "explode(sequence(first_x, last_x)) AS cell_x")
        .drop("last_x")
    )
