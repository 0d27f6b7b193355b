"""Zonal statistics of detections for polygons that have date ranges and may overlap arbitrarily.

Detections are equi-joined to polygon pieces on grid cell and time slot. In hot cells, where many polygons cover
many detections, that join would produce every pair. Sampling finds the affected polygons, which are split on a
finer grid: interior cells join to pre-aggregated daily totals, and only boundary cells test individual positions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, pmod, size

from emberline.detections import rollup_aggregates
from emberline.functions.values import finite_or_null
from emberline.operators.containment import (
    INSIDE,
    PolygonGrid,
    cell_keys,
    placement_sql,
)
from emberline.operators.joins import LookupTable, skew_sample_fraction
from emberline.session import rows_per_task
from emberline.sources.storage import materialize

# Time is part of the join key, bucketed into slots of 2**5 days modulo 64. An open-ended or very long range thus
# spans at most 64 slots, and the exact dates are compared after the join.
_SLOT_BITS, _SLOTS = 5, 64
_JOIN_KEYS = ["cell", "slot"]
# A cell is hot if it exceeds both this polygon count and this fraction of a task's rows.
_FEW_POLYGONS, _BUSY_SHARE = 4, 1 / 256
# Building a polygon piece costs about as much as this many point-in-polygon tests against one.
_TESTS_PER_PIECE = 8
_MAX_REFINEMENT = 8


def _time_slot_sql(date_col: str) -> str:
    return f"shiftright(unix_date({date_col}), {_SLOT_BITS})"


def _explode_time_slots(pieces: DataFrame) -> DataFrame:
    """Explode each polygon piece into one row per time ``slot`` that its date range overlaps."""
    first_slot = _time_slot_sql("start_date")
    last_slot = _time_slot_sql("end_date")
    exploded = pieces.selectExpr(
        "*",
        f"explode(sequence({first_slot}, least({last_slot}, {first_slot} + {_SLOTS - 1}))) AS slot",
    )
    return exploded.withColumn("slot", pmod("slot", lit(_SLOTS)))


def _index_detections(
    detections: DataFrame, by: Sequence[str], levels: list[int]
) -> DataFrame:
    """Key each detection by its time ``slot`` and its ``cell`` at each grid level, with an initial count of one."""
    return detections.select(
        *by,
        "x",
        "y",
        "acq_date",
        lit(1).alias("detections"),
        coalesce(finite_or_null("frp"), lit(0.0)).alias("total_frp"),
        expr(f"pmod({_time_slot_sql('acq_date')}, {_SLOTS}) AS slot"),
        cell_keys(levels).alias("cell"),
    )


def _aggregate_matches(candidates: DataFrame, *group_cols: str) -> DataFrame:
    """Filter candidate pairs by exact date range and containment, then aggregate by ``group_cols``."""
    return (
        candidates.where(
            f"acq_date BETWEEN start_date AND end_date AND {placement_sql()} = {INSIDE}"
        )
        .groupBy(*group_cols)
        .agg(
            *rollup_aggregates(),
            F.min("acq_date").alias("first_seen"),
            F.max("acq_date").alias("last_seen"),
        )
    )


def _find_hot_cell_polygons(
    pieces: DataFrame, key: str, points: DataFrame
) -> LookupTable | None:
    """Return the polygons that overlap a hot cell, with total ``tests`` and ``pieces`` as measures, or ``None``."""
    skew_threshold = math.ceil(rows_per_task(points.sparkSession) * _BUSY_SHARE)
    fraction = skew_sample_fraction(skew_threshold)
    sampled = points.select(*_JOIN_KEYS).sample(fraction, seed=0).groupBy(*_JOIN_KEYS)
    dense_cells = LookupTable(
        sampled.agg((count("*") / fraction).alias("tests")).where(
            col("tests") > skew_threshold
        )
    )
    if not dense_cells.count:
        return None
    hot_cells = (
        dense_cells.join(pieces, _JOIN_KEYS)
        .groupBy(*_JOIN_KEYS, "tests")
        .count()
        .where(col("count") > _FEW_POLYGONS)
    )
    polygon_costs = (
        LookupTable(hot_cells)
        .join(pieces.select(key, *_JOIN_KEYS), _JOIN_KEYS, "left")
        .groupBy(key)
    )
    polygon_costs = polygon_costs.agg(
        F.sum("tests").alias("tests"), count("*").alias("pieces")
    ).where("tests > 0")
    hot_polygons = LookupTable(
        polygon_costs, tests=F.sum("tests"), pieces=F.sum("pieces")
    )
    return hot_polygons if hot_polygons.count else None


def _join_preaggregated_points(
    pieces: DataFrame, points: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join boundary pieces to their cell's per-position totals, and interior pieces to its daily totals."""
    piece_lookup = LookupTable(pieces.withColumn("is_whole", size("edges") == 0))
    candidate_points = LookupTable(
        piece_lookup.rows.select(*_JOIN_KEYS).distinct()
    ).join(points, _JOIN_KEYS, "left_semi")
    group_cols = [*by, *_JOIN_KEYS, "acq_date"]
    totals = candidate_points.groupingSets(
        [[*group_cols, "x", "y"], group_cols], *group_cols, "x", "y"
    ).agg(*rollup_aggregates())
    return piece_lookup.join(
        materialize(totals.withColumn("is_whole", col("x").isNull())),
        [*_JOIN_KEYS, "is_whole"],
    )


def _coalesce_date_bound(date_col: str, default_date: str) -> Column:
    return coalesce(date_col, lit(default_date).cast("date")).alias(date_col)


def compute_zonal_totals(
    polygons: DataFrame, key: str, detections: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``detections``, ``total_frp``, ``first_seen`` and ``last_seen`` for each polygon with dated detections.

    A detection must be strictly inside the polygon and dated from ``start_date`` to ``end_date`` inclusive; a null
    date leaves that end unbounded. ``by`` lists additional detection columns to group by.
    """
    date_bounds = (
        _coalesce_date_bound("start_date", "0000-01-01"),
        _coalesce_date_bound("end_date", "9999-12-31"),
    )
    dated_polygons = polygons.select(key, "geometry", *date_bounds).where(
        "start_date <= end_date"
    )
    polygon_keys = [key, "start_date", "end_date"]
    grid = PolygonGrid(dated_polygons, polygon_keys)
    pieces = LookupTable(_explode_time_slots(grid.pieces()))
    points = _index_detections(detections, by, grid.levels())
    hot_polygons = _find_hot_cell_polygons(pieces.rows, key, points)
    if hot_polygons is None:
        return _aggregate_matches(pieces.join(points, _JOIN_KEYS), key, *by)

    # Each refinement level halves the point-in-polygon tests and quadruples the pieces.
    ideal_refinement = (
        math.log2(
            hot_polygons.measures["tests"]
            / (hot_polygons.measures["pieces"] * _TESTS_PER_PIECE)
        )
        / 3
    )
    refinement = min(max(round(ideal_refinement), 0), _MAX_REFINEMENT)
    fine_grid = PolygonGrid(
        hot_polygons.join(dated_polygons, [key], "left_semi"), polygon_keys
    )
    fine_points = _index_detections(detections, by, fine_grid.levels(refinement))
    preaggregated_pairs = _join_preaggregated_points(
        _explode_time_slots(fine_grid.pieces(refinement)), fine_points, by
    )
    direct_pairs = LookupTable(hot_polygons.join(pieces.rows, [key], "left_anti")).join(
        points, _JOIN_KEYS
    )
    return _aggregate_matches(direct_pairs, key, *by).unionByName(
        _aggregate_matches(preaggregated_pairs, key, *by)
    )
