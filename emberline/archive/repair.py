"""Write deduplicated, weather-imputed or sampled copies of the archive."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    struct,
    unix_date,
    when,
)

from emberline.functions.dates import valid_date
from emberline.functions.geometry import DISTANCE_TOLERANCE
from emberline.functions.values import all_finite, finite_or_null
from emberline.operators.joins import LookupTable
from emberline.operators.proximity import NeighbourSearch
from emberline.operators.sampling import stratified_sample
from emberline.sources.storage import resolve_output_folder, write_parquet
from emberline.sources.tables import DETECTION_KEY, read_table

TEMPERATURES = ("temp_ave", "temp_min", "temp_max")


def deduplicate(detections: DataFrame) -> DataFrame:
    """Keep one full row per detection key, with the key's original row count in ``copies``.

    The row with the highest finite FRP is kept. Ties go to the smallest county, then the remaining columns, so the result
    is independent of row order. Using an aggregate instead of a window allows partial aggregation before the shuffle.
    """
    payload = struct(
        *(name for name in detections.columns if name not in DETECTION_KEY)
    )
    frp_sort_key = coalesce(-finite_or_null("frp"), lit(float("inf")))
    return (
        detections.groupBy(*DETECTION_KEY)
        .agg(
            F.min(struct(frp_sort_key, "county", payload.alias("row"))).alias("best"),
            count("*").alias("copies"),
        )
        .select(*DETECTION_KEY, "best.row.*", "copies")
        .select(*detections.columns, "copies")
    )


def deduplicate_detections(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the archive with one row per detection, so that resent rows and overlaps do not inflate totals."""
    deduplicated = deduplicate(read_table(spark, tables, "detections"))
    stored = write_parquet(
        deduplicated, resolve_output_folder(spark, output, "deduplicated")
    )
    return stored.select(
        *DETECTION_KEY, finite_or_null("frp").alias("frp"), "county", "copies"
    )


def impute_temperatures(detections: DataFrame, reach: float) -> DataFrame:
    """Impute missing temperatures from the nearest complete same-day detection within ``reach`` degrees.

    All rows are returned. ``filled`` indicates whether a donor was found for an incomplete row and is null for complete rows.
    """
    with_day = detections.withColumn("day", unix_date(valid_date("acq_date")))
    point_key = ["x", "y", "day"]
    is_complete = all_finite(*TEMPERATURES)
    points = (
        with_day.where(col("day").isNotNull())
        .groupBy(*point_key)
        .agg(
            F.min(when(is_complete, struct(*TEMPERATURES))).alias("donor"),
            bool_or(is_complete).alias("is_target"),
            bool_or(~is_complete).alias("is_query"),
        )
    )
    nearest_donors = NeighbourSearch(points, reach, ["day"]).nearest(
        "donor", DISTANCE_TOLERANCE
    )
    imputed = (
        LookupTable(
            nearest_donors.groupBy(*point_key).agg(F.min("donor").alias("donor"))
        )
        .join(with_day.where(~is_complete), point_key, "left")
        .withColumns(
            {
                name: coalesce(finite_or_null(name), f"donor.{name}")
                for name in TEMPERATURES
            }
        )
        .select(*detections.columns, col("donor").isNotNull().alias("filled"))
    )
    return imputed.unionByName(detections.where(is_complete), allowMissingColumns=True)


def fill_missing_weather(
    spark: SparkSession, tables: str, output: str | None = None, reach: float = 0.25
) -> DataFrame:
    """Write the archive with missing temperatures imputed, and return the rows that were missing any."""
    archive = impute_temperatures(read_table(spark, tables, "detections"), reach)
    stored = write_parquet(
        archive, resolve_output_folder(spark, output, "weather-filled")
    )
    return stored.where(col("filled").isNotNull()).select(
        *DETECTION_KEY, "county", *TEMPERATURES, "filled"
    )


def sample_detections(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    share: float = 0.01,
    seed: int = 0,
) -> DataFrame:
    """Write a reproducible, weighted sample of the archive for trial runs, stratified to cover every county."""
    if not 0 < share <= 1:
        raise ValueError(f"the share must be above 0 and at most 1, not {share}")
    sample = stratified_sample(
        read_table(spark, tables, "detections"), "county", Fraction(str(share)), seed
    )
    return write_parquet(sample, resolve_output_folder(spark, output, "sample"))
