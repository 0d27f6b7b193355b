"""Clustering counties into fire regimes by their mean detection attributes."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    lit,
    sqrt,
    stddev_samp,
)

from emberline.functions.values import all_finite
from emberline.models.moments import varies
from emberline.models.splits import DEFAULT_SEED
from emberline.session import run_concurrently
from emberline.sources.storage import materialize
from emberline.sources.tables import ATTRIBUTES, read_table

NUM_REGIMES = 5
# k-means converges to a local optimum, so keep the best of several initializations.
NUM_INITIALIZATIONS = 4


def _build_county_profiles(
    detections: DataFrame, counties: DataFrame
) -> tuple[DataFrame, int]:
    """Return each county's standardized attribute means and the number of distinct profiles."""
    county_means = materialize(
        detections.where(all_finite(*ATTRIBUTES))
        .groupBy(col("county").alias("geoid"))
        .agg(
            count("*").alias("detections"),
            *(avg(name).alias(name) for name in ATTRIBUTES),
        )
        .join(counties, "geoid", "left_semi")
        .orderBy("geoid")
    )
    stats = county_means.agg(
        *(array(avg(name), stddev_samp(name)) for name in ATTRIBUTES)
    ).first()
    z_scores = {
        name: (
            (col(name) - mean) / stddev if stddev and varies(stddev, mean) else lit(0.0)
        )
        for name, (mean, stddev) in zip(ATTRIBUTES, stats)
    }
    profiles = county_means.withColumns(z_scores).withColumn(
        "features", array_to_vector(array(*ATTRIBUTES))
    )
    return profiles, profiles.select(*ATTRIBUTES).distinct().count()


def _fit_best_kmeans(profiles: DataFrame, num_clusters: int, seed: int) -> KMeansModel:
    estimators = (
        KMeans(
            k=num_clusters, seed=seed * NUM_INITIALIZATIONS + run, maxIter=300, tol=1e-3
        )
        for run in range(NUM_INITIALIZATIONS)
    )
    models = run_concurrently(
        profiles.sparkSession,
        *(partial(estimator.fit, profiles) for estimator in estimators),
    )
    return min(models, key=lambda model: model.summary.trainingCost)


def county_fire_regimes(
    spark: SparkSession,
    tables: str,
    regimes: int = NUM_REGIMES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the regime and centroid distance for each county with detections, numbering regimes by smallest geoid."""
    profiles, distinct_count = _build_county_profiles(
        read_table(spark, tables, "detections"), read_table(spark, tables, "counties")
    )
    if (num_clusters := min(regimes, distinct_count)) > 1:
        clustered_df = _fit_best_kmeans(profiles, num_clusters, seed).transform(
            profiles
        )
    else:
        clustered_df = profiles.withColumn("prediction", lit(0))
    cluster_window = Window.partitionBy("prediction")
    offsets = [col(name) - avg(name).over(cluster_window) for name in ATTRIBUTES]
    sorted_clusters = (
        clustered_df.groupBy("prediction")
        .agg(F.min("geoid").alias("first"))
        .orderBy("first")
        .collect()
    )
    cluster_ids = lit([row.prediction for row in sorted_clusters]).cast("array<int>")
    return clustered_df.select(
        "geoid",
        "detections",
        array_position(cluster_ids, col("prediction")).cast("int").alias("regime"),
        sqrt(sum(offset * offset for offset in offsets)).alias("distance"),
    )
