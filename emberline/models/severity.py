"""Predicting the probability that a county-month with fires is in the top decile of intensity."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from emberline.detections import LAST_YEAR
from emberline.functions.values import round_for_comparison
from emberline.models.estimators import assembler
from emberline.models.features import GROUP_KEY, LABEL, archive_features
from emberline.operators.ranks import covers_position, rank_distinct_values

log = logging.getLogger(__name__)


def compute_severity_threshold(features_df: DataFrame) -> float:
    """Return the 90th percentile of county-month intensity, using the nearest-rank method."""
    intensities = rank_distinct_values(
        features_df.select(round_for_comparison(LABEL).alias("intensity")),
        [],
        "intensity",
    )
    threshold = (
        intensities.where(covers_position(expr("(9 * total + 9) div 10")))
        .agg(F.min("intensity"))
        .first()[0]
    )
    if threshold is None:
        raise ValueError("there is no complete county-month to learn from")
    return threshold


def severe_month_classifier(
    spark: SparkSession, tables: str, test_year: int = LAST_YEAR
) -> DataFrame:
    """Fit a logistic regression on the years before ``test_year`` and predict probabilities for that year's county-months."""
    features_df = archive_features(spark, tables).rows
    is_train = col("year") < test_year
    threshold = compute_severity_threshold(features_df.where(is_train))
    is_severe = round_for_comparison(LABEL) > threshold
    labelled_df = features_df.withColumns(
        {"severe": is_severe, "label": is_severe.cast("double")}
    )
    model = Pipeline(stages=[assembler(), LogisticRegression(family="binomial")]).fit(
        labelled_df.where(is_train)
    )
    scored_df = model.transform(labelled_df.where(col("year") == test_year))
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        scored_df
    )
    log.info(
        "A month is severe above %s; the area under the ROC curve in %d is %.3f",
        threshold,
        test_year,
        auc,
    )
    return scored_df.select(
        *GROUP_KEY,
        "severe",
        vector_to_array(col("probability"))[1].alias("probability"),
    )
