"""Fire intensity time series per county: monthly series, rolling totals, anomalies, trends and seasons.

Window partitions contain one county's days, months or years, so their size is bounded by the date range
rather than the number of detections.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    datediff,
    explode,
    expr,
    lag,
    lit,
    min_by,
    month,
    struct,
    unix_date,
    when,
)

from emberline.detections import (
    FIRST_YEAR,
    LAST_YEAR,
    filter_valid_dates,
    filter_valid_measurements,
    aggregate_detections,
)
from emberline.functions.dates import DateRange
from emberline.functions.values import round_for_comparison
from emberline.session import task_count
from emberline.sources.delimited import write_report
from emberline.sources.storage import resolve_output_folder
from emberline.sources.tables import read_table

# Minimum baseline standard deviation for a z-score to be meaningful.
MIN_BASELINE_DEVIATION = 0.001
# Cumulative percentage of a year's detections that marks each stage of the fire season.
SEASON_STAGES = {"season_start": 5, "season_middle": 50, "season_end": 95}


def compute_monthly_totals(
    detections_df: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Compute ``total_frp`` for each ``county``, ``year`` and ``month`` with valid measurements."""
    valid_df = filter_valid_measurements(
        detections_df, DateRange.of_years(first_year, last_year)
    )
    by_county_month = valid_df.groupBy(
        "county", F.year("acq_date").alias("year"), month("acq_date").alias("month")
    )
    return by_county_month.agg(F.sum("frp").alias("total_frp"))


def build_monthly_grid(
    detections_df: DataFrame, counties_df: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Return ``total_frp``, ``year_to_date`` and the 12-month lag ``year_before`` for every county and month."""
    totals_df = (
        compute_monthly_totals(detections_df, min(years), max(years))
        .groupBy(col("county").alias("geoid"))
        .agg(
            expr(
                "map_from_entries(collect_list(struct(year * 12 + month, total_frp))) AS totals"
            )
        )
    )
    county_window = Window.partitionBy("geoid").orderBy("year", "month")
    return (
        counties_df.select("geoid", "statefp")
        .join(totals_df, "geoid", "left")
        .repartition(task_count(counties_df.sparkSession), "geoid")
        .withColumn("year", explode(lit(list(years))))
        .selectExpr("*", "explode(sequence(1, 12)) AS month")
        .selectExpr(
            "geoid",
            "statefp",
            "year",
            "month",
            "concat_ws('-', lpad(string(year), 4, '0'), lpad(string(month), 2, '0')) AS year_month",
            "coalesce(totals[year * 12 + month], 0D) AS total_frp",
        )
        .withColumns(
            {
                "year_to_date": F.sum("total_frp").over(
                    Window.partitionBy("geoid", "year").orderBy("month")
                ),
                "year_before": lag("total_frp", 12).over(county_window),
            }
        )
    )


def all_county_monthly_series(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Write a zero-filled monthly series for every county as CSV, partitioned by state."""
    detections_df = read_table(spark, tables, "detections")
    counties_df = read_table(spark, tables, "counties")
    series_df = build_monthly_grid(
        detections_df, counties_df, range(first_year, last_year + 1)
    ).drop("year", "month")
    sorted_df = series_df.repartition(
        task_count(spark), "statefp"
    ).sortWithinPartitions("statefp", "geoid", "year_month")
    return write_report(
        sorted_df, resolve_output_folder(spark, output, "monthly-series"), "statefp"
    ).drop("statefp")


def rolling_county_intensity(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each county's daily intensity and its rolling totals over 7 and 30 calendar days."""
    daily_df = aggregate_detections(
        filter_valid_measurements(read_table(spark, tables, "detections")),
        "county",
        "acq_date",
    )
    county_window = Window.partitionBy("county").orderBy(unix_date("acq_date"))
    return daily_df.withColumns(
        {
            f"total_{days}d": F.sum("total_frp").over(
                county_window.rangeBetween(1 - days, 0)
            )
            for days in (7, 30)
        }
    )


def monthly_intensity_anomalies(
    spark: SparkSession,
    tables: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Compute each county-month's z-score against the same calendar month in the other years.

    The leave-one-out baseline is summed directly from the other years. Subtracting the current month from a
    shared sum would lose precision when the baseline is small and that month is extreme.
    """
    num_baseline_years = last_year - first_year
    same_month_totals = collect_list(struct("year", "total_frp")).over(
        Window.partitionBy("county", "month")
    )
    sum_of_squares_expr = f"""aggregate(others, ({num_baseline_years} - size(others)) * pow(baseline_mean, 2),
                            (squares, other) -> squares + pow(other - baseline_mean, 2))"""
    z_score = (col("total_frp") - col("baseline_mean")) / col("deviation")
    return (
        compute_monthly_totals(
            read_table(spark, tables, "detections"), first_year, last_year
        )
        .withColumn("others", same_month_totals)
        .withColumn(
            "others", expr("filter(others, other -> other.year != year).total_frp")
        )
        .withColumn(
            "baseline_mean",
            expr(
                f"try_divide(aggregate(others, 0D, (a, b) -> a + b), {num_baseline_years})"
            ),
        )
        .withColumn(
            "deviation",
            expr(f"sqrt(try_divide({sum_of_squares_expr}, {num_baseline_years - 1}))"),
        )
        .withColumn(
            "z_score", when(col("deviation") >= MIN_BASELINE_DEVIATION, z_score)
        )
        .drop("others", "deviation")
    )


def county_intensity_trends(
    spark: SparkSession,
    tables: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Estimate each county's trend as the median slope over all year pairs (Theil-Sen), which is robust to outliers."""
    if last_year <= first_year:
        raise ValueError("a trend needs at least two years")
    years = list(range(first_year, last_year + 1))
    slope_exprs = [
        f"(`{later}` - `{earlier}`) / {later - earlier}"
        for earlier, later in combinations(years, 2)
    ]
    return (
        filter_valid_measurements(
            read_table(spark, tables, "detections"),
            DateRange.of_years(first_year, last_year),
        )
        .withColumn("year", F.year("acq_date"))
        .groupBy("county")
        .pivot("year", years)
        .agg(round_for_comparison(F.sum("frp")))
        .selectExpr(
            "county", *(f"coalesce(`{year}`, 0D) AS `{year}`" for year in years)
        )
        .selectExpr("county", f"sort_array(array({', '.join(slope_exprs)})) AS slopes")
        .selectExpr(
            "county",
            f"(slopes[{(len(slope_exprs) - 1) // 2}] + slopes[{len(slope_exprs) // 2}]) / 2 AS median_slope",
            "size(filter(slopes, slope -> slope > 0)) AS rising_pairs",
            "size(filter(slopes, slope -> slope < 0)) AS falling_pairs",
        )
    )


def fire_season_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Return the start, middle, end and peak dates of the fire season for each county and year."""
    season_window = Window.partitionBy("county", "year")

    def percentile_date(percent: int) -> Column:
        return F.min(
            when(col("so_far") * 100 >= col("whole") * percent, col("acq_date"))
        )

    return (
        filter_valid_dates(read_table(spark, tables, "detections"))
        .groupBy("county", "acq_date")
        .count()
        .withColumn("year", F.year("acq_date"))
        .withColumns(
            {
                "so_far": F.sum("count").over(season_window.orderBy("acq_date")),
                "whole": F.sum("count").over(season_window),
            }
        )
        .groupBy("county", "year")
        .agg(
            F.sum("count").alias("detections"),
            *(
                percentile_date(percent).alias(stage)
                for stage, percent in SEASON_STAGES.items()
            ),
            min_by("acq_date", struct(-col("count"), "acq_date")).alias("peak_date"),
        )
        .withColumn("season_days", datediff("season_end", "season_start") + 1)
        .select(
            "county", "year", "detections", *SEASON_STAGES, "season_days", "peak_date"
        )
    )
