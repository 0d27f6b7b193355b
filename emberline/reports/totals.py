"""Totals and rankings by county, state and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    floor,
    lit,
    pmod,
    row_number,
    try_divide,
    year,
)

from emberline.detections import filter_valid_measurements, rollup_aggregates
from emberline.functions.dates import minute_of_day
from emberline.functions.values import round_for_comparison, finite_or_null
from emberline.operators.joins import LookupTable
from emberline.sources.tables import DETECTION_KEY, read_table

PLACES = 10
MINUTES_PER_DEGREE = 4


def state_county_year_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Compute county, state and national totals, by year and over all years. Null marks a rolled-up level."""
    daily_df = (
        filter_valid_measurements(read_table(spark, tables, "detections"))
        .groupBy(col("county").alias("geoid"), "acq_date")
        .agg(
            count("*").alias("detections"),
            F.sum("frp").alias("total_frp"),
            F.max("frp").alias("max_frp"),
        )
    )
    grouping_sets = [
        [*region_keys, *period_keys]
        for region_keys in (["statefp", "geoid"], ["statefp"], [])
        for period_keys in (["year"], [])
    ]
    detection_count, total_frp = rollup_aggregates()
    return (
        daily_df.join(
            read_table(spark, tables, "counties").select("geoid", "statefp"), "geoid"
        )
        .withColumn("year", year("acq_date"))
        .groupingSets(grouping_sets, "statefp", "geoid", "year")
        .agg(
            detection_count,
            count_distinct("acq_date").alias("fire_days"),
            total_frp,
            F.max("max_frp").alias("max_frp"),
        )
    )


def top_counties_per_state_year(
    spark: SparkSession, tables: str, places: int = PLACES
) -> DataFrame:
    """Return the top counties by total FRP for each state and year, with their share of the state total."""
    state_year_window = Window.partitionBy("statefp", "year")
    return (
        filter_valid_measurements(read_table(spark, tables, "detections"))
        .groupBy(col("county").alias("geoid"), year("acq_date").alias("year"))
        .agg(F.sum("frp").alias("total_frp"))
        .join(read_table(spark, tables, "counties").drop("geometry"), "geoid")
        .select(
            "statefp",
            "year",
            row_number()
            .over(
                state_year_window.orderBy(
                    round_for_comparison("total_frp").desc(), "geoid"
                )
            )
            .alias("place"),
            "geoid",
            "name",
            "total_frp",
            try_divide("total_frp", F.sum("total_frp").over(state_year_window)).alias(
                "state_share"
            ),
        )
        .where(col("place") <= places)
    )


def strongest_detections(
    spark: SparkSession, tables: str, places: int = PLACES
) -> DataFrame:
    """Return the top detections by FRP for each county and year, keeping the maximum FRP among duplicates.

    Deduplicating every row would shuffle the whole archive. Detections on different days cannot be duplicates,
    so the Nth largest daily maximum is a lower bound for the top N, where N is ``places``. Only rows that
    meet this threshold are deduplicated and ranked.
    """
    valid_df = filter_valid_measurements(
        read_table(spark, tables, "detections")
    ).withColumn("year", year("acq_date"))
    county_year_window = Window.partitionBy("county", "year")
    thresholds_df = (
        valid_df.groupBy("county", "year", "acq_date")
        .agg(F.max("frp").alias("bar"))
        .withColumn("place", row_number().over(county_year_window.orderBy(desc("bar"))))
        .where(col("place") == places)
        .select("county", "year", "bar")
    )
    rank_window = county_year_window.orderBy(
        desc("frp"), "acq_date", "acq_time", "x", "y"
    )
    return (
        LookupTable(thresholds_df)
        .join(valid_df, ["county", "year"], "left")
        .where("bar IS NULL OR frp >= bar")
        .groupBy("county", "year", *DETECTION_KEY)
        .agg(F.max("frp").alias("frp"))
        .select(
            "county",
            "year",
            row_number().over(rank_window).alias("place"),
            *DETECTION_KEY,
            "frp",
        )
        .where(col("place") <= places)
    )


def day_night_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the detection count and mean FRP per state and local solar hour. Unparseable times get a null hour."""
    solar_minute = minute_of_day("acq_time") + MINUTES_PER_DEGREE * col("x")
    solar_hour = pmod(floor(solar_minute / 60), lit(24)).cast("int").alias("solar_hour")
    finite_frp = finite_or_null("frp")
    return (
        read_table(spark, tables, "detections")
        .groupBy(col("county").alias("geoid"), solar_hour)
        .agg(
            count("*").alias("rows"),
            F.sum(finite_frp).alias("power"),
            count(finite_frp).alias("readings"),
        )
        .join(read_table(spark, tables, "counties").select("geoid", "statefp"), "geoid")
        .groupBy("statefp", "solar_hour")
        .agg(
            F.sum("rows").alias("detections"),
            try_divide(F.sum("power"), F.sum("readings")).alias("mean_frp"),
        )
    )
