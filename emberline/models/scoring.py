"""Intensity model persistence and batch scoring of new deliveries."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from emberline.models.estimators import intensity_pipeline
from emberline.models.features import (
    GROUP_KEY,
    LABEL,
    archive_features,
    feature_table,
    monthly_features,
)
from emberline.operators.containment import RegionIndex
from emberline.plans.prepare import prepare
from emberline.session import run_concurrently
from emberline.sources.storage import (
    exists,
    resolve_output_folder,
    require_absent,
    write_parquet,
)
from emberline.sources.tables import read_table


def save_intensity_model(spark: SparkSession, tables: str, model: str) -> None:
    """Fit the least-squares pipeline, including scaling, on the archive and save it to the new folder ``model``."""
    require_absent(spark, model)
    table = archive_features(spark, tables)
    if not table.count:
        raise ValueError("the archive has no complete county-month to learn from")
    intensity_pipeline().fit(table.rows).save(model)


def apply_intensity_model(
    spark: SparkSession, tables: str, model: str, output: str | None = None
) -> DataFrame:
    """Prepare the raw deliveries and write the saved model's prediction for each of their county-months."""
    if not exists(spark, model):
        raise FileNotFoundError(f"no saved model at {model}")
    raw_detections = read_table(spark, tables, "raw_detections")
    counties = read_table(spark, tables, "counties")
    pipeline_model, table = run_concurrently(
        spark,
        lambda: PipelineModel.read().session(spark).load(model),
        lambda: feature_table(
            monthly_features(prepare(raw_detections, RegionIndex(counties)))
        ),
    )
    scored_df = pipeline_model.transform(table.rows)
    return write_parquet(
        scored_df.select(*GROUP_KEY, LABEL, "prediction"),
        resolve_output_folder(spark, output, "predictions"),
    )


def score_raw_deliveries(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train on the archive, then score the raw deliveries. The two steps share only the saved model."""
    output = resolve_output_folder(spark, output, "scoring")
    save_intensity_model(spark, tables, f"{output}/model")
    return apply_intensity_model(
        spark, tables, f"{output}/model", f"{output}/predictions"
    )
