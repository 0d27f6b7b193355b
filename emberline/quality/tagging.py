"""County tagging checks: unmatched detections, nearest-county matching and validation of stored tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_if,
    lit,
    size,
    struct,
    when,
)

from emberline.functions.geometry import DISTANCE_TOLERANCE
from emberline.functions.values import all_finite, finite_sum, try_cast_double
from emberline.operators.containment import RegionIndex
from emberline.operators.nearest_region import find_nearest_region
from emberline.sources.storage import materialize
from emberline.sources.tables import DETECTION_KEY, read_table


def unmatched_detections(spark: SparkSession, tables: str) -> DataFrame:
    """Return the raw rows that are not strictly inside any county, each with a ``reason``."""
    raw_df = read_table(spark, tables, "raw_detections").select(
        struct("delivery_id", *DETECTION_KEY, "frp").alias("raw"),
        try_cast_double("x").alias("x"),
        try_cast_double("y").alias("y"),
    )
    reason = (
        when(~all_finite("x", "y"), "no_position")
        .when(col("on_border"), "on_border")
        .otherwise("outside")
    )
    located_df = RegionIndex(read_table(spark, tables, "counties")).locate(raw_df)
    return located_df.where(size("regions") == 0).select(
        "raw.*", reason.alias("reason")
    )


def nearest_county(spark: SparkSession, tables: str, reach: float = 0.25) -> DataFrame:
    """Find the nearest county within ``reach`` degrees, and its distance, for each unmatched raw position."""
    counties_df = read_table(spark, tables, "counties")
    positions_df = read_table(spark, tables, "raw_detections").select(
        try_cast_double("x").alias("x"), try_cast_double("y").alias("y")
    )
    unmatched_df = (
        RegionIndex(counties_df).locate(positions_df).where(size("regions") == 0)
    )
    unmatched_counts_df = materialize(
        unmatched_df.groupBy("x", "y").agg(count("*").alias("detections"))
    ).where(all_finite("x", "y"))
    nearest_df = find_nearest_region(
        unmatched_counts_df, counties_df, "geoid", reach, DISTANCE_TOLERANCE
    )
    distance = when(col("distance") < DISTANCE_TOLERANCE, 0.0).otherwise(
        col("distance")
    )
    return unmatched_counts_df.join(nearest_df, ["x", "y"], "left").withColumn(
        "distance", distance
    )


def audit_county_tags(spark: SparkSession, tables: str) -> DataFrame:
    """Check each stored county code against the county layer and total the rows and FRP outside that county."""
    counties_df = read_table(spark, tables, "counties")
    detections_df = read_table(spark, tables, "detections").select(
        "x", "y", "frp", "county"
    )
    known_counties_df = counties_df.select(
        col("geoid").alias("county"), lit(True).alias("known")
    )
    return (
        RegionIndex(counties_df)
        .locate(detections_df)
        .select(
            "county",
            "frp",
            (~array_contains("regions", col("county"))).alias("is_misplaced"),
        )
        .groupBy("county")
        .agg(
            count("*").alias("detections"),
            count_if("is_misplaced").alias("misplaced"),
            finite_sum(when(col("is_misplaced"), col("frp"))).alias("misplaced_frp"),
        )
        .join(known_counties_df, "county", "left")
        .select(
            "county",
            col("known").isNotNull().alias("known"),
            "detections",
            "misplaced",
            "misplaced_frp",
        )
    )
