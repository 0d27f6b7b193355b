"""Prediction intervals for county-month fire intensity, using split conformal prediction.

Intensities span orders of magnitude, so a single error metric says little about an individual county-month. The model
is fitted to asinh-transformed intensities on the training folds, and its residuals on the calibration folds set the
interval. Regardless of their distribution, the interval covers a new county-month with at least the stated probability.
"""

from __future__ import annotations

import logging
import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, avg, coalesce, col, expr, lit, sinh, when

from emberline.models.features import (
    GROUP_KEY,
    LABEL,
    county_month_features,
    feature_table,
)
from emberline.models.splits import DEFAULT_SEED, with_folds
from emberline.operators.ranks import covers_position, rank_distinct_values

log = logging.getLogger(__name__)

CALIBRATION_FOLDS = 2


def compute_error_bounds(errors: DataFrame, coverage: Fraction) -> tuple[float, float]:
    """Return bounds that contain a new ``error`` with probability ``coverage``; infinite if there are too few rows."""
    tail_probability = (1 - coverage) / 2
    lower_rank = expr(
        f"(total + 1) * {tail_probability.numerator} div {tail_probability.denominator}"
    )

    def error_at_rank(rank: Column, default: float) -> Column:
        return coalesce(F.max(when(covers_position(rank), col("error"))), lit(default))

    ranked_df = rank_distinct_values(errors, [], "error")
    return tuple(
        ranked_df.agg(
            error_at_rank(lower_rank, -math.inf),
            error_at_rank(col("total") + 1 - lower_rank, math.inf),
        ).first()
    )


def intensity_prediction_intervals(
    spark: SparkSession, tables: str, coverage: float = 0.9, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the predicted intensity and an interval with the given ``coverage`` for each held-out county-month."""
    if not 0 < coverage < 1:
        raise ValueError(f"the coverage must lie between 0 and 1, not {coverage}")
    # asinh acts like a log transform but also handles the zero and negative totals found in dirty feeds.
    table = feature_table(
        county_month_features(spark, tables).withColumn("level", asinh(LABEL)),
        label="level",
    )
    features_df = with_folds(table.rows, seed)
    is_calibration = col("fold") < CALIBRATION_FOLDS
    predicted_level = (
        table.design.moments(features_df.where(~is_calibration)).fit().prediction()
    )
    errors = features_df.where(is_calibration).select(
        (col("level") - predicted_level).alias("error")
    )
    lower_offset, upper_offset = compute_error_bounds(errors, Fraction(str(coverage)))

    scored_df = features_df.where("held_out").select(
        *GROUP_KEY,
        LABEL,
        sinh(predicted_level).alias("prediction"),
        sinh(predicted_level + lower_offset).alias("lower"),
        sinh(predicted_level + upper_offset).alias("upper"),
    )
    empirical_coverage = scored_df.agg(
        avg(col(LABEL).between(col("lower"), col("upper")).cast("double"))
    ).first()[0]
    log.info(
        "The intervals hold a share of %s of the held-out groups", empirical_coverage
    )
    return scored_df
