"""Proximity analysis of detections: next-day spread and density-based clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from emberline.detections import filter_valid_dates
from emberline.operators.density import density_cluster
from emberline.operators.proximity import NeighbourSearch
from emberline.sources.tables import read_table

NEIGHBOUR_RADIUS = 1 / 128
MIN_POINTS = 5


def next_day_spread(
    spark: SparkSession, tables: str, reach: float = NEIGHBOUR_RADIUS
) -> DataFrame:
    """Count next-day neighbours within ``reach`` of each distinct position and day, with min and max distances."""
    points = (
        filter_valid_dates(read_table(spark, tables, "detections"))
        .select("x", "y", "acq_date")
        .distinct()
    )
    # Emit each point twice: as a query on its own date, and as a target for the previous day's queries.
    roles_expr = "stack(2, acq_date, true, false, date_sub(acq_date, 1), false, true) AS (acq_date, is_query, is_target)"
    neighbour_stats = NeighbourSearch(
        points.selectExpr("x", "y", roles_expr), reach, ["acq_date"]
    ).summarize()
    return neighbour_stats.selectExpr(
        "x", "y", "acq_date", "neighbours AS followers", "nearest", "farthest"
    )


def density_clusters(
    spark: SparkSession,
    tables: str,
    reach: float = NEIGHBOUR_RADIUS,
    min_points: int = MIN_POINTS,
) -> DataFrame:
    """Cluster each year's distinct positions and label them as core, border or noise points."""
    points = filter_valid_dates(read_table(spark, tables, "detections")).select(
        year("acq_date").alias("year"), "x", "y"
    )
    clustered = density_cluster(points.distinct(), "year", reach, min_points)
    return clustered.selectExpr(
        "year", "x", "y", "role", "cluster.x AS cluster_x", "cluster.y AS cluster_y"
    )
