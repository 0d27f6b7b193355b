"""Feature drift between newly delivered detections and the archive used for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    try_divide,
    when,
    year,
)

from emberline.detections import clean_detections
from emberline.functions.dates import utc_date
from emberline.functions.values import quantize, finite_or_null
from emberline.sources.tables import ATTRIBUTES, read_table

MONITORED_COLUMNS = ("frp", *ATTRIBUTES)
NUM_BINS = 10
# Conventional population stability index (PSI) thresholds for moderate and major drift.
MODERATE, MAJOR = 0.1, 0.25


def compute_psi(
    baseline_df: DataFrame, current_df: DataFrame, period_col: str
) -> DataFrame:
    """Compute the population stability index of each baseline column for each period in ``current_df``.

    Bins are the baseline's deciles, plus one for missing values. Values are quantized and counted first, so the
    window functions run over a table of bounded size. A pseudocount of 0.5 is added to every bin to avoid empty bins.
    """
    counts = (
        baseline_df.unionByName(current_df, allowMissingColumns=True)
        .unpivot(period_col, baseline_df.columns, "column_name", "value")
        .groupBy(
            "column_name", period_col, quantize(finite_or_null("value")).alias("value")
        )
        .count()
    )
    is_baseline = col(period_col).isNull()
    column_window = Window.partitionBy("column_name")
    baseline_count = F.sum(
        when(is_baseline & col("value").isNotNull(), col("count")).otherwise(0)
    )
    scaled_cdf = coalesce(
        try_divide(
            NUM_BINS * baseline_count.over(column_window.orderBy("value")),
            baseline_count.over(column_window),
        ),
        lit(0),
    )
    bin_index = when(col("value").isNull(), 0).otherwise(
        greatest(ceil(scaled_cdf), lit(1))
    )
    share_exprs = (
        f"(sum(if(bin = {n}, count, 0)) + 0.5D) / (sum(count) + {(NUM_BINS + 1) / 2}D)"
        for n in range(NUM_BINS + 1)
    )
    return (
        counts.withColumn("bin", bin_index)
        .groupBy("column_name", period_col)
        .agg(
            F.sum("count").alias("row_count"),
            expr("sum(if(bin = 0, count, 0)) / sum(count) AS missing_share"),
            expr(f"array({', '.join(share_exprs)}) AS shares"),
        )
        .withColumn(
            "expected", F.max(when(is_baseline, col("shares"))).over(column_window)
        )
        .where(~is_baseline)
        .selectExpr(
            period_col,
            "column_name",
            "row_count",
            "missing_share",
            "aggregate(zip_with(shares, expected, (p, q) -> (p - q) * ln(p / q)), 0D, (a, b) -> a + b) AS psi",
        )
    )


def feature_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Measure drift in fire power and each attribute between the raw feed and the archive, by year received."""
    cleaned_df = clean_detections(
        read_table(spark, tables, "raw_detections"), "received_at"
    )
    current_df = cleaned_df.select(
        year(utc_date("received_at")).alias("received_year"), *MONITORED_COLUMNS
    )
    psi = col("psi")
    drift_level = (
        when(psi >= MAJOR, "major")
        .when(psi >= MODERATE, "moderate")
        .when(psi < MODERATE, "none")
    )
    baseline_df = read_table(spark, tables, "detections").select(*MONITORED_COLUMNS)
    return compute_psi(baseline_df, current_df, "received_year").withColumn(
        "shift", drift_level
    )
