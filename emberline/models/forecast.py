"""Forecasting each county's fire intensity one month ahead."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expm1,
    greatest,
    lag,
    lit,
    log1p,
    try_divide,
)

from emberline.detections import LAST_YEAR, filter_valid_measurements
from emberline.functions.values import root_mean_square
from emberline.models.features import feature_table
from emberline.reports.series import build_monthly_grid
from emberline.sources.tables import read_table

log = logging.getLogger(__name__)

PREDICTORS = ("same_month", "last_month", "usual", "state_season", "usual_in_season")


def with_predictors(monthly_df: DataFrame) -> DataFrame:
    """Add ``level``, defined as ``log1p(total_frp)``, and its predictors, computed from prior months only.

    The predictors are the county's mean level for that calendar month, its previous level, its overall mean level,
    the state's mean level for that calendar month, and the county's mean scaled by the state's seasonal index.
    """

    def historical_mean(*partition_cols: str) -> Column:
        history_window = (
            Window.partitionBy(*partition_cols)
            .orderBy("year", "month")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return avg("level").over(history_window)

    state_month_window = Window.partitionBy("statefp", "year", "month")
    seasonal_index = try_divide(
        avg("same_month").over(state_month_window),
        avg("usual").over(state_month_window),
    )
    return (
        monthly_df.withColumn("level", log1p("total_frp"))
        .withColumns(
            {
                "usual": historical_mean("geoid"),
                "last_month": lag("level").over(
                    Window.partitionBy("geoid").orderBy("year", "month")
                ),
                "same_month": historical_mean("geoid", "month"),
            }
        )
        .withColumns(
            {
                "state_season": avg("same_month").over(state_month_window),
                "usual_in_season": col("usual") * coalesce(seasonal_index, lit(0.0)),
            }
        )
    )


def forecast_next_month(
    spark: SparkSession, tables: str, year: int = LAST_YEAR
) -> DataFrame:
    """Forecast each county-month of ``year`` from the preceding months.

    A single regression, pooled across all counties, is fitted on every earlier year that has detections.
    """
    detections = read_table(spark, tables, "detections").where(col("frp") >= 0)
    observed_years = (
        filter_valid_measurements(detections)
        .select(F.year("acq_date"))
        .distinct()
        .collect()
    )
    years = sorted(
        {
            year - 1,
            year,
            *(
                prior_year
                for prior_year, in observed_years
                if date.min.year <= prior_year < year
            ),
        }
    )
    monthly_df = with_predictors(
        build_monthly_grid(detections, read_table(spark, tables, "counties"), years)
    )
    table = feature_table(
        monthly_df.where(col("year") > years[0]), features=PREDICTORS, label="level"
    )
    model = table.design.moments(table.rows.where(col("year") < year)).fit()
    predicted_level = greatest(model.prediction(), lit(0.0))
    scored_df = table.rows.where(col("year") == year)

    rmse_exprs = (
        root_mean_square(col("level") - prediction)
        for prediction in (predicted_level, log1p("year_before"), lit(0.0))
    )
    log.info(
        "Forecast error %s; repeating last year gives %s, forecasting 0 gives %s",
        *scored_df.agg(*rmse_exprs).first(),
    )
    return scored_df.select(
        "geoid",
        "year_month",
        col("total_frp").alias("actual"),
        expm1(predicted_level).alias("forecast"),
    )
