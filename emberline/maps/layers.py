"""County shapefiles for publication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from emberline.detections import FIRST_YEAR, LAST_YEAR, filter_valid_measurements
from emberline.functions.dates import DateRange
from emberline.sources.shapefile import write_shapefile
from emberline.sources.storage import resolve_output_folder
from emberline.sources.tables import read_table


def export_state_layers(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Write one shapefile per state, containing all its counties with their yearly fire intensity."""
    years = list(range(first_year, last_year + 1))
    totals = (
        filter_valid_measurements(
            read_table(spark, tables, "detections"),
            DateRange.of_years(first_year, last_year),
        )
        .select(col("county").alias("geoid"), F.year("acq_date").alias("year"), "frp")
        .groupBy("geoid")
        .pivot("year", years)
        .sum("frp")
    )
    yearly_frp_exprs = (f"coalesce(`{year}`, 0D) AS frp_{year}" for year in years)
    counties = read_table(spark, tables, "counties").join(totals, "geoid", "left")
    layers = counties.selectExpr(
        "geoid", "statefp", "name", "geometry", *yearly_frp_exprs
    )
    return write_shapefile(
        layers,
        resolve_output_folder(spark, output, "state-layers"),
        concat(lit("state_"), "statefp"),
    )
