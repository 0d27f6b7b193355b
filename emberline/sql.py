"""Temporary views and point-in-polygon functions for querying the tables with Spark SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.detections import clean_detections
from emberline.functions.geometry import contains_sql
from emberline.operators.containment import RegionIndex
from emberline.sources.shapefile_source import register_shapefile_format
from emberline.sources.storage import exists
from emberline.sources.tables import GEOMETRY, POINT, TABLES, read_table, table_path

_SQL_FUNCTIONS = {
    f"st_point(x double, y double) RETURNS {POINT}": "named_struct('x', x, 'y', y)",
    f"st_contains(shape {GEOMETRY}, point {POINT}) RETURNS boolean": contains_sql(
        "shape", "point.x", "point.y"
    ),
}


def register_functions(spark: SparkSession) -> None:
    """Register ``st_point(x, y)`` and ``st_contains(geometry, point)``, which Spark inlines into each statement.

    ``st_contains`` checks every edge, so use it as a filter or an extra predicate on an equi-join. As the only join
    condition it would test every pair of rows; the ``tagged_detections`` view avoids that by joining on grid cells.
    """
    for signature, body in _SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


def register_tables(spark: SparkSession, tables: str) -> list[str]:
    """Create or replace a view for each known table in the folder. Returns their names."""
    table_names = [name for name in TABLES if exists(spark, table_path(tables, name))]
    for name in table_names:
        read_table(spark, tables, name, keep_others=True).createOrReplaceTempView(name)
    return table_names


def register_feed(raw_df: DataFrame, counties_df: DataFrame) -> None:
    """Create or replace the views ``counties``, ``cleaned_detections`` and ``tagged_detections``.

    ``tagged_detections`` has one row per cleaned detection and ``county`` that strictly contains it. It joins on grid
    cells and supports predicate pushdown and column pruning on the raw scan.
    """
    counties_df.createOrReplaceTempView("counties")
    clean_detections(raw_df).createOrReplaceTempView("cleaned_detections")
    RegionIndex(counties_df).tag(
        clean_detections(raw_df), "county"
    ).createOrReplaceTempView("tagged_detections")


def run_statement(spark: SparkSession, tables: str, statement: str) -> DataFrame:
    """Register the spatial functions, shapefile format, and table and feed views, then run a Spark SQL statement."""
    register_functions(spark)
    register_shapefile_format(spark)
    if {"raw_detections", "counties"} <= set(register_tables(spark, tables)):
        register_feed(
            *(
                read_table(spark, tables, name, keep_others=True)
                for name in ("raw_detections", "counties")
            )
        )
    return spark.sql(statement)
