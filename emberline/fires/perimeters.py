"""Jobs for mapped fire perimeters, a polygon layer that, unlike the counties, is unbounded in size and overlap."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    min_by,
    struct,
    when,
)

from emberline.detections import filter_valid_dates, aggregate_detections
from emberline.fires.events import event_key_columns, with_events
from emberline.fires.zonal import compute_zonal_totals
from emberline.functions import geometry
from emberline.operators.coverage import compute_covered_area
from emberline.operators.overlay import overlay
from emberline.operators.topology import OK, with_status
from emberline.sources.storage import (
    materialize,
    materialize_measuring,
    resolve_output_folder,
    write_parquet,
)
from emberline.sources.tables import read_table

log = logging.getLogger(__name__)

# Burned areas below this threshold, in square degrees, are treated as zero.
MIN_AREA = 1e-9


def validate_perimeters(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return each perimeter's ring count, vertex count and status, and write invalid records in full to ``output``."""
    validated = with_status(
        read_table(spark, tables, "fire_perimeters", keep_others=True)
    )
    is_invalid = col("status") != OK
    report = materialize(
        validated.select(
            "perimeter_id",
            coalesce(array_size("geometry"), lit(0)).alias("rings"),
            geometry.vertex_count().alias("vertices"),
            "status",
            when(is_invalid, struct(*validated.columns)).alias("faulty"),
        )
    )
    write_parquet(
        report.where(is_invalid).select("faulty.*"),
        resolve_output_folder(spark, output, "faulty-perimeters"),
    )
    return report.drop("faulty")


def perimeter_intensity(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate the detections within each perimeter and its date range: count, total FRP, first and last date."""
    perimeters = read_table(spark, tables, "fire_perimeters")
    matched = compute_zonal_totals(
        perimeters,
        "perimeter_id",
        filter_valid_dates(read_table(spark, tables, "detections")),
    )
    totals = perimeters.select("perimeter_id").join(matched, "perimeter_id", "left")
    return totals.fillna(0, ["detections", "total_frp"])


def fire_event_perimeters(spark: SparkSession, tables: str) -> DataFrame:
    """Match each fire event to the perimeter containing the most of its detections, or to null if it is unmapped.

    ``perimeters`` counts the perimeters containing any of its detections. Ties are broken by the smallest id.
    """
    event_detections = materialize(
        with_events(
            read_table(spark, tables, "detections").select("x", "y", "acq_date", "frp")
        )
    )
    matches = (
        compute_zonal_totals(
            read_table(spark, tables, "fire_perimeters"),
            "perimeter_id",
            event_detections,
            by=["event"],
        )
        .groupBy("event")
        .agg(
            count("*").alias("perimeters"),
            min_by("perimeter_id", struct(-col("detections"), "perimeter_id")).alias(
                "perimeter_id"
            ),
            F.max("detections").alias("mapped"),
        )
    )
    fires = (
        aggregate_detections(event_detections, "event")
        .join(matches, "event", "left")
        .fillna(0, ["perimeters", "mapped"])
    )
    mapped_share = (col("mapped") / col("detections")).alias("mapped_share")
    return fires.select(
        *event_key_columns("event"),
        "detections",
        "total_frp",
        "perimeters",
        "perimeter_id",
        mapped_share,
    )


def perimeter_county_overlay(
    spark: SparkSession, tables: str, min_share: float = 0.0001
) -> DataFrame:
    """Split each valid perimeter's area by county, dropping slivers with a share below ``min_share``."""
    perimeters = read_table(spark, tables, "fire_perimeters").select(
        "perimeter_id", "geometry"
    )
    is_valid = col("status") == OK
    validated, metrics = materialize_measuring(
        with_status(perimeters), broken=count_if(~is_valid)
    )
    log.info("Left out %d broken perimeters", metrics["broken"])
    intersections = overlay(
        validated.where(is_valid),
        "perimeter_id",
        read_table(spark, tables, "counties"),
        "geoid",
    )
    return intersections.where(col("share") >= min_share)


def county_burned_area(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the area and share of each county covered by valid perimeters per year, counting overlaps once."""
    perimeters = read_table(spark, tables, "fire_perimeters").select(
        F.year("start_date").alias("year"), "geometry"
    )
    valid_perimeters = materialize(with_status(perimeters).where(col("status") == OK))
    counties = read_table(spark, tables, "counties")
    years = lit(
        [year for year, in valid_perimeters.select("year").distinct().collect()]
    ).cast("array<int>")
    coverage = compute_covered_area(valid_perimeters, "year", counties, "geoid").select(
        "geoid", struct("year").alias("key"), "area"
    )
    burned_area = when(col("area") >= MIN_AREA, least("area", "whole")).otherwise(0.0)
    return (
        counties.select("geoid", geometry.area().alias("whole"))
        .withColumn("year", explode(years))
        .withColumn("key", struct("year"))
        .join(coverage, ["geoid", "key"], "left")
        .select(
            "geoid",
            "year",
            burned_area.alias("burned_area"),
            (burned_area / col("whole")).alias("burned_share"),
        )
    )
