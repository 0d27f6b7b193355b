"""Fire return intervals: how often the same grid cell reburns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, lag, try_divide, when

from emberline.detections import filter_valid_dates
from emberline.fires.events import CELLS_PER_DEGREE
from emberline.functions.grid import cell_columns
from emberline.sources.tables import read_table

QUIET_DAYS = 180


def fire_return_intervals(
    spark: SparkSession, tables: str, quiet_days: int = QUIET_DAYS
) -> DataFrame:
    """Compute each county's burned and reburned cell counts and its fire return intervals in days.

    A return is a detection in a cell more than ``quiet_days`` after the previous one, which excludes
    long-running fires and persistent heat sources. Each window partition has at most one row per day.
    """
    cell_key = ["county", "cell_x", "cell_y"]
    gap_days = datediff(
        "acq_date",
        lag("acq_date").over(Window.partitionBy(*cell_key).orderBy("acq_date")),
    )
    return (
        filter_valid_dates(read_table(spark, tables, "detections"))
        .select("county", *cell_columns(CELLS_PER_DEGREE), "acq_date")
        .distinct()
        .withColumn("gap", when(gap_days > quiet_days, gap_days))
        .groupBy(*cell_key)
        .agg(
            count("gap").alias("returns"),
            F.sum("gap").alias("days"),
            F.min("gap").alias("shortest"),
        )
        .groupBy("county")
        .agg(
            count("*").alias("burned_cells"),
            count("days").alias("reburned_cells"),
            F.sum("returns").alias("returns"),
            try_divide(F.sum("days"), F.sum("returns")).alias("mean_return_days"),
            F.min("shortest").alias("shortest_return_days"),
        )
    )
