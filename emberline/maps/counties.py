"""County maps based on geometry: area, shared borders and simplified boundaries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    floor,
    lit,
    rank,
    stddev_pop,
    struct,
    trunc,
    when,
    year,
)

from emberline.detections import filter_valid_measurements
from emberline.functions import geometry
from emberline.functions.dates import DateRange, year_month
from emberline.functions.values import finite_sum
from emberline.maps.heat import MAP_CLASSES
from emberline.operators.components import connected_components
from emberline.operators.simplify import simplify
from emberline.operators.topology import find_shared_borders
from emberline.sources.storage import materialize
from emberline.sources.tables import read_table


def classify_county_density(
    detections: DataFrame, counties: DataFrame, classes: int
) -> DataFrame:
    """Add ``area``, ``total_frp``, ``density`` and a quantile ``map_class`` (0 if there was no fire) to each county."""
    totals = detections.groupBy(col("county").alias("geoid")).agg(
        finite_sum("frp").alias("total_frp")
    )
    rounded_density = F.round("density", 6)
    window = Window.partitionBy(rounded_density > 0)
    quantile = floor(
        classes
        * (rank().over(window.orderBy(rounded_density)) - 1)
        / count("*").over(window)
    ).cast("int")
    return (
        counties.withColumn("area", geometry.area())
        .join(totals, "geoid", "left")
        .withColumn("total_frp", coalesce("total_frp", lit(0.0)))
        .withColumn("density", col("total_frp") / col("area"))
        .withColumn("map_class", when(rounded_density > 0, 1 + quantile).otherwise(0))
    )


def intensity_density_classes(
    spark: SparkSession,
    tables: str,
    start: date = date(2016, 1, 1),
    end: date = date(2017, 12, 31),
    classes: int = MAP_CLASSES,
) -> DataFrame:
    """Assign counties to quantile classes by intensity per square degree, to avoid a bias towards large counties."""
    detections = read_table(spark, tables, "detections")
    counties = read_table(spark, tables, "counties")
    classified = classify_county_density(
        filter_valid_measurements(detections, DateRange(start, end)), counties, classes
    )
    return classified.select("geoid", "area", "total_frp", "density", "map_class")


def county_adjacency(spark: SparkSession, tables: str) -> DataFrame:
    """Return each pair of adjacent counties, with the shared border length and whether they are in the same state."""
    counties = read_table(spark, tables, "counties").select(
        struct("geoid", "statefp").alias("county"), "geometry"
    )
    return find_shared_borders(counties, "county").selectExpr(
        "a.geoid AS geoid_a",
        "b.geoid AS geoid_b",
        "shared_length",
        "a.statefp = b.statefp AS same_state",
    )


def county_hotspots(spark: SparkSession, tables: str) -> DataFrame:
    """Compute yearly Getis-Ord Gi* scores, comparing the intensity of each county and its neighbours to the national mean."""
    counties = read_table(spark, tables, "counties")
    yearly_totals = (
        filter_valid_measurements(read_table(spark, tables, "detections"))
        .groupBy(col("county").alias("geoid"), year("acq_date").alias("year"))
        .agg(F.sum("frp").alias("total_frp"))
        .join(counties, "geoid", "left_semi")
    )
    yearly_totals = materialize(yearly_totals)
    years = lit(yearly_totals.agg(collect_set("year")).first()[0]).cast("array<int>")
    edges = find_shared_borders(counties, "geoid").selectExpr(
        "stack(2, a, b, b, a) AS (geoid, neighbour)"
    )
    neighbours = edges.groupBy("geoid").agg(collect_list("neighbour").alias("around"))
    # Each county's yearly total is exploded into one row for itself and one for each neighbour.
    is_self = col("receiver") == col("geoid")
    year_window = Window.partitionBy("year")
    return (
        counties.select("geoid")
        .join(neighbours, "geoid", "left")
        .withColumn("year", explode(years))
        .join(yearly_totals, ["geoid", "year"], "left")
        .selectExpr(
            "geoid",
            "year",
            "coalesce(total_frp, 0D) AS total_frp",
            "explode(array_append(coalesce(around, array()), geoid)) AS receiver",
        )
        .groupBy("receiver", "year")
        .agg(
            F.max(when(is_self, col("total_frp"))).alias("total_frp"),
            count("*").alias("k"),
            F.sum("total_frp").alias("local"),
        )
        .withColumns(
            {
                "n": count("*").over(year_window),
                "mean": avg("total_frp").over(year_window),
                "deviation": stddev_pop("total_frp").over(year_window),
            }
        )
        .selectExpr(
            "receiver AS geoid",
            "year",
            "total_frp",
            "int(k - 1) AS neighbours",
            "try_divide(local - k * mean, deviation * sqrt(try_divide(k * (n - k), n - 1))) AS z_score",
        )
    )


def burning_regions(spark: SparkSession, tables: str) -> DataFrame:
    """Find each month's connected components of adjacent counties with fires, labelled by their smallest geoid."""
    counties = read_table(spark, tables, "counties")
    monthly_totals = materialize(
        filter_valid_measurements(read_table(spark, tables, "detections"))
        .groupBy(
            col("county").alias("geoid"), trunc("acq_date", "month").alias("month")
        )
        .agg(F.sum("frp").alias("total_frp"))
        .join(counties, "geoid", "left_semi")
        .select(year_month("month").alias("year_month"), "geoid", "total_frp")
        .withColumn("node", concat("year_month", "geoid"))
    )
    edges = (
        monthly_totals.join(
            find_shared_borders(counties, "geoid").withColumnRenamed("a", "geoid"),
            "geoid",
        )
        .select(
            "year_month", col("node").alias("a"), concat("year_month", "b").alias("b")
        )
        .join(monthly_totals.select(col("node").alias("b")), "b", "left_semi")
        .repartition("year_month")
        .sortWithinPartitions("a", "b")
    )
    region_window = Window.partitionBy("year_month", "region")
    return (
        monthly_totals.join(connected_components(edges), "node", "left")
        .withColumn(
            "region",
            expr("substring(coalesce(component, node), length(year_month) + 1)"),
        )
        .select(
            "year_month",
            "geoid",
            "region",
            count("*").over(region_window).cast("int").alias("region_counties"),
            F.sum("total_frp").over(region_window).alias("region_frp"),
        )
    )


def simplify_county_boundaries(
    spark: SparkSession, tables: str, tolerance: float = 0.01
) -> DataFrame:
    """Simplify county boundaries to ``tolerance`` degrees, without gaps or overlaps along shared borders."""
    counties = read_table(spark, tables, "counties")
    original_counts = counties.select(
        "geoid", geometry.vertex_count().alias("vertices_before")
    )
    simplified = simplify(counties, "geoid", tolerance)
    return simplified.join(original_counts, "geoid").withColumn(
        "vertices_after", geometry.vertex_count()
    )
