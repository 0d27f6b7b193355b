"""Reports relating fire radiative power (FRP) to terrain, vegetation and weather."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    when,
)

from emberline.functions.values import all_finite, is_finite
from emberline.operators.ranks import covers_position, rank_distinct_values, with_ranks
from emberline.sources.tables import ATTRIBUTES, read_table

# Maps each band column to its source attribute and band width.
BANDS = {
    "elev_band": ("elev_mean", 500),
    "slope_band": ("slp_mean", 10),
    "temp_band": ("temp_max", 5),
}
MAX_BANDED_VALUE = 1e9


def _band_lower_bound(attribute: str, width: int) -> Column:
    floored = when(F.abs(attribute) <= MAX_BANDED_VALUE, floor(attribute))
    return floored - pmod(floored, lit(width))


def terrain_weather_intensity(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the count, mean and exact median of FRP per band of elevation, slope and maximum temperature."""
    banded_df = (
        read_table(spark, tables, "detections")
        .where(is_finite("frp"))
        .select(
            *(
                _band_lower_bound(*definition).alias(name)
                for name, definition in BANDS.items()
            ),
            "frp",
        )
    )
    lower_median, upper_median = (
        F.max(when(covers_position(expr(position)), col("frp")))
        for position in ("(total + 1) div 2", "total div 2 + 1")
    )
    return (
        rank_distinct_values(banded_df, list(BANDS), "frp")
        .groupBy(*BANDS)
        .agg(
            F.sum("copies").alias("detections"),
            (F.sum(col("frp") * col("copies")) / F.sum("copies")).alias("mean_frp"),
            (lower_median / 2 + upper_median / 2).alias("median_frp"),
        )
    )


def compute_correlations(df: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations for each pair of columns. All values must be finite.

    Values and ranks are mean-centered, so plain sums of products are sufficient and numerically stable.
    """
    columns = sorted(df.columns)
    # Clamp the mean to the column's range so that it is exact for a constant column.
    mean_exprs = (
        least(greatest(avg(name), F.min(name)), F.max(name)) for name in columns
    )
    row_count, *means = df.agg(count("*"), *mean_exprs).first()
    centered_df = with_ranks(df).selectExpr(
        *(f"{name} - {mean or 0.0!r}D AS {name}" for name, mean in zip(columns, means)),
        *(f"{name}_rank - {(row_count + 1) / 2}D AS {name}_rank" for name in columns),
    )

    def correlation_sql(a: str, b: str) -> str:
        return (
            f"try_divide(sum({a} * {b}), sqrt(sum({a} * {a})) * sqrt(sum({b} * {b})))"
        )

    pair_exprs = (
        f"""struct('{a}' AS column_a, '{b}' AS column_b, count(*) AS detections,
                   {correlation_sql(a, b)} AS pearson, {correlation_sql(f"{a}_rank", f"{b}_rank")} AS spearman)"""
        for a, b in combinations(columns, 2)
    )
    return centered_df.agg(expr(f"array({', '.join(pair_exprs)}) AS pairs")).selectExpr(
        "inline(pairs)"
    )


def attribute_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Compute linear and rank correlations among FRP and the eight attributes, for rows where all nine are finite."""
    columns = ("frp", *ATTRIBUTES)
    return compute_correlations(
        read_table(spark, tables, "detections")
        .where(all_finite(*columns))
        .select(*columns)
    )
