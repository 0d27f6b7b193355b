"""Fire intensity aggregated by grid cell, independent of county boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, year

from emberline.detections import (
    filter_valid_dates,
    filter_valid_measurements,
    aggregate_detections,
    detection_aggregates,
    rollup_aggregates,
)
from emberline.functions.grid import cell_columns
from emberline.functions.values import round_for_comparison, finite_or_null, is_finite
from emberline.operators.breaks import natural_breaks
from emberline.operators.joins import LookupTable
from emberline.sources.storage import materialize, resolve_output_folder, write_parquet
from emberline.sources.tables import DETECTION_KEY, read_table

MAP_CLASSES = 5
# A persistent heat source is a cell at this resolution with detections in at least this many months of the year.
SOURCE_CELLS_PER_DEGREE, SOURCE_MONTHS = 128, 6


def heatmap_pyramid(
    spark: SparkSession, tables: str, output: str | None = None, max_zoom: int = 7
) -> DataFrame:
    """Yearly totals on grids of 2**zoom cells per degree, written with one folder per zoom.

    Only the finest grid is summed from the detections; the others are summed from its cells.
    """
    cells = (
        filter_valid_dates(read_table(spark, tables, "detections"))
        .groupBy(year("acq_date").alias("year"), *cell_columns(2**max_zoom))
        .agg(*detection_aggregates(), F.max(finite_or_null("frp")).alias("max_frp"))
        .selectExpr("*", f"explode(sequence(0, {max_zoom})) AS zoom")
        .groupBy(
            "year",
            "zoom",
            *(
                expr(f"shiftright({c}, {max_zoom} - zoom) AS {c}")
                for c in ("cell_x", "cell_y")
            ),
        )
        .agg(*rollup_aggregates(), F.max("max_frp").alias("max_frp"))
    )
    return write_parquet(cells, resolve_output_folder(spark, output, "heatmap"), "zoom")


def natural_break_classes(
    spark: SparkSession,
    tables: str,
    classes: int = MAP_CLASSES,
    cells_per_degree: int = 32,
) -> DataFrame:
    """Classify cells with detections by natural breaks in total intensity, so that similar cells share a colour."""
    cells = materialize(
        read_table(spark, tables, "detections")
        .where(is_finite("frp"))
        .groupBy(*cell_columns(cells_per_degree))
        .agg(F.sum("frp").alias("total_frp"))
        .withColumn("level", round_for_comparison("total_frp"))
    )
    breaks = natural_breaks(cells.where(is_finite("level")), "level", classes)
    classified = cells.withColumn(
        "map_class",
        sum(
            ((col("level") >= lower_bound).cast("int") for lower_bound in breaks),
            lit(1),
        ),
    )
    class_means = LookupTable(
        classified.groupBy("map_class").agg(avg("total_frp").alias("class_mean"))
    )
    return class_means.join(classified, ["map_class"]).select(
        "cell_x", "cell_y", "total_frp", "map_class", "class_mean"
    )


def find_heat_sources(
    detections: DataFrame, min_months: int, cells_per_degree: int
) -> DataFrame:
    """Return totals for the cells with dated detections in at least ``min_months`` distinct months of the year."""
    daily_totals = aggregate_detections(
        filter_valid_dates(detections), *cell_columns(cells_per_degree), "acq_date"
    )
    return (
        daily_totals.groupBy("cell_x", "cell_y")
        .agg(
            expr("bit_count(bit_or(shiftleft(1, month(acq_date)))) AS months"),
            count("*").cast("int").alias("active_days"),
            F.min("acq_date").alias("first_seen"),
            F.max("acq_date").alias("last_seen"),
            *rollup_aggregates(),
        )
        .where(col("months") >= min_months)
    )


def persistent_heat_sources(
    spark: SparkSession,
    tables: str,
    min_months: int = SOURCE_MONTHS,
    cells_per_degree: int = SOURCE_CELLS_PER_DEGREE,
) -> DataFrame:
    """Return the cells active in many months of the year, which suggests flares or furnaces rather than wildfires."""
    return find_heat_sources(
        read_table(spark, tables, "detections"), min_months, cells_per_degree
    )


def net_county_intensity(
    spark: SparkSession, tables: str, min_months: int = SOURCE_MONTHS
) -> DataFrame:
    """Break down each county's yearly intensity into duplicate rows, persistent heat sources and wildfire.

    Detections are deduplicated within each county, keeping the maximum FRP.
    """
    detections = read_table(spark, tables, "detections")
    join_keys = ["cell_x", "cell_y"]
    heat_sources = LookupTable(
        find_heat_sources(detections, min_months, SOURCE_CELLS_PER_DEGREE).select(
            *join_keys, "months"
        )
    )
    gridded = filter_valid_measurements(detections).select(
        "county", *DETECTION_KEY, "frp", *cell_columns(SOURCE_CELLS_PER_DEGREE)
    )
    return (
        heat_sources.join(gridded, join_keys, "left")
        .groupBy("county", *DETECTION_KEY, col("months").isNotNull().alias("is_source"))
        .agg(F.sum("frp").alias("as_stored"), F.max("frp").alias("once"))
        .groupBy("county", year("acq_date").alias("year"))
        .agg(
            expr("sum(as_stored) AS total_frp"),
            expr("sum(as_stored - once) AS repeated_frp"),
            expr("sum(if(is_source, once, 0D)) AS heat_source_frp"),
            expr("sum(if(is_source, 0D, once)) AS wildfire_frp"),
        )
    )
