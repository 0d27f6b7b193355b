"""Batch processing of user report requests in a single pass over the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from emberline.detections import filter_valid_dates, aggregate_detections
from emberline.functions.dates import month_first_date
from emberline.operators.intervals import sum_over_ranges
from emberline.operators.joins import LookupTable
from emberline.sources.delimited import write_report
from emberline.sources.storage import resolve_output_folder
from emberline.sources.tables import read_table


def answer_requests(
    requests_df: DataFrame, counties_df: DataFrame, detections_df: DataFrame
) -> DataFrame:
    """Return each request's ``status`` and, if ``ok``, the detection count and total FRP for its county and dates.

    User input is only compared as data, so quotes or SQL in a county name cannot cause SQL injection.
    """
    county_lookup_df = counties_df.groupBy(
        "statefp", col("name").alias("county_name")
    ).agg(F.min("geoid").alias("geoid"))
    date_bounds = (
        month_first_date(f"{bound}_date").alias(bound) for bound in ("start", "end")
    )
    parsed_requests_df = (
        LookupTable(county_lookup_df)
        .join(requests_df, ["statefp", "county_name"], "left")
        .select("request_id", "geoid", *date_bounds)
    )
    daily_df = aggregate_detections(
        filter_valid_dates(detections_df),
        col("county").alias("geoid"),
        col("acq_date").alias("day"),
    )
    status_expr = "CASE WHEN geoid IS NULL THEN 'unknown_county' WHEN start <= end THEN 'ok' ELSE 'bad_dates' END"
    return (
        sum_over_ranges(
            parsed_requests_df, daily_df, ["geoid"], ["detections", "total_frp"]
        )
        .withColumn("status", expr(status_expr))
        .selectExpr(
            "request_id",
            "status",
            "geoid",
            "if(status = 'ok', coalesce(detections, 0L), NULL) AS detections",
            "if(status = 'ok', coalesce(total_frp, 0D), NULL) AS total_frp",
        )
    )


def answer_report_requests(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Process all report requests, each for its own county and date range, and write the results as CSV."""
    input_dfs = (
        read_table(spark, tables, name)
        for name in ("report_requests", "counties", "detections")
    )
    return write_report(
        answer_requests(*input_dfs), resolve_output_folder(spark, output, "answers")
    )
