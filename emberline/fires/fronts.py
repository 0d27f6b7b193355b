"""Daily history of each fire's burned area, outline and active fronts.

A fire is an event as defined in ``events``. A *front* is a connected component of the fire's cells that burn on
one day. Its parents are the fronts that last burned at its cells' corners, if within ``gap_days``. A front
with no parent is an ignition, one with multiple parents is a merge, and one with multiple children on the
same day is a split. The *outline* consists of the cell edges between burned and unburned cells; an edge is
*active* on days when its inner cell burns.

All results are derived from per-cell, per-edge or per-front rows, so even a huge fire is never collected in one task.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    count_if,
    date_from_unix_date,
    expr,
    lag,
    lit,
    sort_array,
    unix_date,
)

from emberline.detections import (
    filter_valid_dates,
    aggregate_detections,
    rollup_aggregates,
)
from emberline.fires.events import (
    CELLS_PER_DEGREE,
    GAP_DAYS,
    explode_corners,
    cell_day_id,
    event_key_columns,
    link_cell_days,
)
from emberline.functions.grid import column_of, extract_period, row_of
from emberline.session import run_concurrently
from emberline.sources.storage import materialize, resolve_output_folder, write_parquet
from emberline.sources.tables import read_table

# A cell's extent in each of eight directions, clockwise from north, in terms of its grid column and row.
_EXTENT_EXPRS = {
    "n": "cell_y + 1",
    "ne": "cell_x + cell_y + 2",
    "e": "cell_x + 1",
    "se": "cell_x - cell_y + 1",
    "s": "-cell_y",
    "sw": "-cell_x - cell_y",
    "w": "-cell_x",
    "nw": "cell_y - cell_x + 1",
}
# Vertices of the bounding octagon defined by those extents, in clockwise order.
_OCTAGON = (
    ("ne - n", "n"),
    ("e", "ne - e"),
    ("e", "e - se"),
    ("se - s", "-s"),
    ("s - sw", "-s"),
    ("-w", "w - sw"),
    ("-w", "nw - w"),
    ("n - nw", "n"),
)


class FireHistory(NamedTuple):
    """Fire history tables. Each ``fire`` and ``front`` uses its first cell-day id; days count from 1970-01-01."""

    cells: DataFrame
    lineage: DataFrame
    outline: DataFrame


def aggregate_burning_cells(detections: DataFrame, gap_days: int) -> DataFrame:
    """Aggregate detections by cell and day, and label each row with its ``fire`` and ``front`` ids."""
    nodes = materialize(
        aggregate_detections(
            filter_valid_dates(detections), cell_day_id().alias("node")
        )
    )

    def label_components(output_col: str, max_gap_days: int) -> DataFrame:
        return link_cell_days(nodes.select("node"), max_gap_days).withColumnRenamed(
            "component", output_col
        )

    fires, fronts = run_concurrently(
        nodes.sparkSession,
        lambda: label_components("fire", gap_days),
        lambda: label_components("front", 0),
    )
    cell_day_cols = {
        "day": extract_period("node"),
        "cell_x": column_of("node"),
        "cell_y": row_of("node"),
    }
    component_cols = {name: coalesce(name, "node") for name in ("fire", "front")}
    return (
        nodes.join(fires, "node", "left")
        .join(fronts, "node", "left")
        .withColumns({**component_cols, **cell_day_cols})
    )


def build_front_lineage(cells: DataFrame, gap_days: int) -> DataFrame:
    """Return one row per ``front`` and ``parent``. All cells that burn at a corner on the same day share a front."""
    corner_window = Window.partitionBy("corner").orderBy("day")
    return (
        explode_corners(cells.select("node", "fire", "front", "day"))
        .withColumn("parent", lag("front").over(corner_window))
        .where((col("day") - extract_period("parent")).between(1, gap_days))
        .select("fire", "day", "front", "parent")
        .distinct()
    )


def build_outline_edges(cells: DataFrame) -> DataFrame:
    """Return one row per cell edge that is ever on its fire's outline, oriented clockwise around the burned area.

    The edge is on the outline from ``from_day`` (inclusive) to ``until_day`` (exclusive), which is null if the
    outer cell never burns. ``active_days`` lists the days in that interval on which the inner cell burns.
    """
    end_x = "x + int(NOT upright)"
    end_y = "y + int(upright)"
    endpoint_exprs = {
        "x1": ("x", end_x),
        "y1": ("y", end_y),
        "x2": (end_x, "x"),
        "y2": (end_y, "y"),
    }
    return (
        cells.groupBy("fire", "cell_x", "cell_y")
        .agg(F.min("day").alias("first"), sort_array(collect_list("day")).alias("days"))
        .selectExpr(
            "fire",
            "first",
            "days",
            """stack(4, cell_x, cell_y, true, true,
                        cell_x + 1, cell_y, true, false,
                        cell_x, cell_y + 1, false, true,
                        cell_x, cell_y, false, false) AS (x, y, upright, forward)""",
        )
        .groupBy("fire", "x", "y", "upright")
        .agg(
            expr("min_by(struct(first, forward, days), first) AS owner"),
            expr("CASE WHEN count(*) = 2 THEN max(first) END AS until_day"),
        )
        .where("until_day IS NULL OR until_day > owner.first")
        .selectExpr(
            "fire",
            *(
                f"if(owner.forward, {', '.join(exprs)}) / {CELLS_PER_DEGREE} AS {name}"
                for name, exprs in endpoint_exprs.items()
            ),
            "owner.first AS from_day",
            "until_day",
            "filter(owner.days, day -> until_day IS NULL OR day < until_day) AS active_days",
        )
    )


def get_outline_as_of(outline: DataFrame, as_of_date: date) -> DataFrame:
    """Return each fire's outline edges at the end of ``as_of_date``, with an ``is_active`` flag for that day."""
    epoch_day = unix_date(lit(as_of_date))
    edges = outline.where(
        (col("from_day") <= epoch_day)
        & coalesce(col("until_day") > epoch_day, lit(True))
    )
    is_active = array_contains("active_days", epoch_day).alias("is_active")
    return edges.select(*event_key_columns("fire"), "x1", "y1", "x2", "y2", is_active)


def _octagon_geometry() -> Column:
    vertices = [
        f"struct(({x}) / {CELLS_PER_DEGREE} AS x, ({y}) / {CELLS_PER_DEGREE} AS y)"
        for x, y in _OCTAGON
    ]
    return expr(f"array(array({', '.join(vertices)}, {vertices[0]}))")


def _cell_metrics(cells: DataFrame) -> DataFrame:
    first_day = F.min("day").over(Window.partitionBy("fire", "cell_x", "cell_y"))
    return cells.withColumn("new_cells", col("day") == first_day).selectExpr(
        *(
            "fire",
            "day",
            "detections",
            "total_frp",
            "true AS active_cells",
            "node = front AS fronts",
            "new_cells",
        ),
        *(f"{extent} AS {direction}" for direction, extent in _EXTENT_EXPRS.items()),
    )


def _lineage_metrics(lineage: DataFrame) -> DataFrame:
    endpoints = lineage.selectExpr(
        "fire", "day", "stack(2, true, front, false, parent) AS (descended, front)"
    )
    return (
        endpoints.groupBy(*endpoints.columns)
        .count()
        .selectExpr(
            "fire",
            "day",
            "descended",
            "descended AND count > 1 AS merges",
            "NOT descended AND count > 1 AS splits",
        )
    )


def _outline_metrics(outline: DataFrame) -> DataFrame:
    edge_days = outline.selectExpr(
        "fire",
        "posexplode(concat(array(from_day, until_day), active_days)) AS (kind, day)",
    )
    return edge_days.where("day IS NOT NULL").selectExpr(
        "fire",
        "day",
        "kind = 0 AS sides_gained",
        "kind = 1 AS sides_lost",
        "kind > 1 AS active_sides",
    )


def build_daily_summary(history: FireHistory) -> DataFrame:
    """Return one row per fire and active day, scanning each table once. Lengths are in degrees."""
    metrics = _cell_metrics(history.cells)
    for other_metrics in (
        _lineage_metrics(history.lineage),
        _outline_metrics(history.outline),
    ):
        metrics = metrics.unionByName(other_metrics, allowMissingColumns=True)
    cumulative_window = Window.partitionBy("fire").orderBy("day")
    return (
        metrics.groupBy("fire", "day")
        .agg(
            *rollup_aggregates(),
            *(
                count_if(name).alias(name)
                for name, dtype in metrics.dtypes
                if dtype == "boolean"
            ),
            *(F.max(direction).alias(direction) for direction in _EXTENT_EXPRS),
        )
        .withColumn("active_hull", _octagon_geometry())
        .withColumns(
            {
                "burned_cells": F.sum("new_cells").over(cumulative_window),
                "sides": F.sum(col("sides_gained") - col("sides_lost")).over(
                    cumulative_window
                ),
                **{
                    direction: F.max(direction).over(cumulative_window)
                    for direction in _EXTENT_EXPRS
                },
            }
        )
        .select(
            *event_key_columns("fire"),
            date_from_unix_date("day").alias("acq_date"),
            "detections",
            "total_frp",
            "active_cells",
            "new_cells",
            "burned_cells",
            "fronts",
            (col("fronts") - col("descended")).alias("ignitions"),
            "merges",
            "splits",
            (col("active_sides") / CELLS_PER_DEGREE).alias("front_length"),
            (col("sides") / CELLS_PER_DEGREE).alias("outline_length"),
            _octagon_geometry().alias("hull"),
            "active_hull",
        )
    )


def fire_front_history(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    gap_days: int = GAP_DAYS,
) -> DataFrame:
    """Summarise each fire's daily growth, fronts, merges and splits.

    ``hull`` is the bounding octagon of the cumulative burned area; ``active_hull`` bounds that day's burning cells.
    The front cells, front lineage and exact outlines are written under ``output``;
    use ``get_outline_as_of`` to query the outlines for a given day.
    """
    output = resolve_output_folder(spark, output, "fire-fronts")
    cells = write_parquet(
        aggregate_burning_cells(read_table(spark, tables, "detections"), gap_days),
        f"{output}/cells",
    )
    lineage, outline = run_concurrently(
        spark,
        lambda: write_parquet(
            build_front_lineage(cells, gap_days), f"{output}/lineage"
        ),
        lambda: write_parquet(build_outline_edges(cells), f"{output}/outline"),
    )
    return build_daily_summary(FireHistory(cells, lineage, outline))
