"""A non-linear model of a single detection's fire power.

Each attribute gets its own piecewise-linear curve, with knots at the attribute's quantiles. The curves are
linear in their parameters, so they are fitted directly in one pass over the detections, whereas a random forest or
boosted trees would need one pass per tree level. The linear baseline is fitted in the same pass.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer, SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, log1p, percentile

from emberline.detections import LAST_YEAR, filter_valid_measurements
from emberline.functions.dates import DateRange
from emberline.functions.values import all_finite, quantize, root_mean_square
from emberline.models.moments import LEAST_SQUARES, Design, LinearModel
from emberline.sources.storage import resolve_output_folder, require_absent
from emberline.sources.tables import ATTRIBUTES, DETECTION_KEY, read_table

log = logging.getLogger(__name__)

LABEL = "log_frp"
NUM_SEGMENTS = 16
# The curves are flat beyond these quantiles, so outliers cannot produce extreme predictions.
TAIL_FRACTION = 0.001
# A small ridge penalty on slope changes keeps the curves smooth and the equations solvable.
SMOOTHING = 1e-5

Knots = dict[str, np.ndarray]


def prepare_examples(detections: DataFrame, date_range: DateRange) -> DataFrame:
    """Filter to valid detections within ``date_range`` and add the ``log_frp`` label."""
    valid_df = filter_valid_measurements(detections, date_range).where(
        all_finite(*ATTRIBUTES) & (col("frp") >= 0)
    )
    return valid_df.withColumn(LABEL, log1p("frp"))


def find_knots(train_df: DataFrame) -> Knots:
    """Return the distinct quantiles of each attribute to use as knots.

    Values are quantized and counted first. This bounds the input size of the exact percentile, which,
    unlike an approximate sketch, gives the same knots regardless of partitioning.
    """
    probabilities = [
        TAIL_FRACTION,
        *(step / NUM_SEGMENTS for step in range(1, NUM_SEGMENTS)),
        1 - TAIL_FRACTION,
    ]
    values = train_df.unpivot([], list(ATTRIBUTES), "name", "value")
    counts = values.groupBy("name", quantize("value").alias("value")).count()
    quantiles = dict(
        counts.groupBy("name")
        .agg(percentile("value", probabilities, col("count")))
        .collect()
    )
    if not quantiles:
        raise ValueError("there are no usable detections to learn from")
    return {name: np.unique(quantiles[name]) for name in ATTRIBUTES}


def _hinge_features(name: str, knots: np.ndarray) -> list[str]:
    """Return a hinge feature name for each knot but the last. Each feature is the attribute's excess over its knot."""
    return [f"{name}_{index}" for index in range(len(knots) - 1)]


def _build_pipeline_model(hinge_model: LinearModel, knots: Knots) -> PipelineModel:
    """Build a pipeline of standard Spark ML stages that bucketizes each attribute and sums the per-segment linear terms."""

    def segment_lookup_sql(name: str, values: Iterable[float]) -> str:
        return f"array({', '.join(f'{float(value)!r}D' for value in values)})[int({name}_segment)]"

    terms = [f"{hinge_model.intercept!r}D"]
    curve_knots = {name: points for name, points in knots.items() if len(points) > 1}
    for name, points in curve_knots.items():
        slopes = np.cumsum(
            [hinge_model.coefficients[hinge] for hinge in _hinge_features(name, points)]
        )
        base_value = segment_lookup_sql(
            name, [0, 0, *np.cumsum(slopes * np.diff(points))]
        )
        slope = segment_lookup_sql(name, [0, *slopes, 0])
        start = segment_lookup_sql(name, [0, *points])
        terms.append(f"{base_value} + {slope} * ({name} - {start})")
    bucketizer = Bucketizer(
        splitsArray=[[-np.inf, *points, np.inf] for points in knots.values()],
        inputCols=list(knots),
        outputCols=[f"{name}_segment" for name in knots],
    )
    predictor = SQLTransformer(
        statement=f"SELECT *, {' + '.join(terms)} AS prediction FROM __THIS__"
    )
    return PipelineModel([bucketizer, predictor])


def fit_curves(train_df: DataFrame, knots: Knots) -> tuple[PipelineModel, LinearModel]:
    """Fit the piecewise-linear model and an ordinary least-squares baseline on the same rows."""

    def derive_features(batch: pa.RecordBatch) -> np.ndarray:
        values = {name: batch[name].to_numpy() for name in (*ATTRIBUTES, LABEL)}
        hinge_values = (
            values[name].clip(points[:-1, None], points[-1]) - points[:-1, None]
            for name, points in knots.items()
        )
        return np.vstack([*hinge_values, *values.values()])

    hinge_names = [
        hinge
        for name, points in knots.items()
        for hinge in _hinge_features(name, points)
    ]
    knot_medians = {name: [float(np.median(points))] for name, points in knots.items()}
    centre = derive_features(pa.record_batch({**knot_medians, LABEL: [0.0]})).ravel()
    design = Design((*hinge_names, *ATTRIBUTES), LABEL)
    moments = design.derived_moments(
        train_df.select(*ATTRIBUTES, LABEL), derive_features, centre
    )
    hinge_model = moments.fit(
        LEAST_SQUARES._replace(penalty=SMOOTHING), without=ATTRIBUTES
    )
    return _build_pipeline_model(hinge_model, knots), moments.fit(without=hinge_names)


def detection_intensity_model(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    test_year: int = LAST_YEAR,
) -> DataFrame:
    """Train a log fire power model on the years before ``test_year``, save it, and score that year's detections."""
    output = resolve_output_folder(spark, output, "fire-power-model")
    require_absent(spark, output)
    detections = read_table(spark, tables, "detections")
    train_df = prepare_examples(
        detections, DateRange.of_years(date.min.year, test_year - 1)
    )
    model, baseline_model = fit_curves(train_df, find_knots(train_df))
    model.save(output)

    scored_df = model.transform(
        prepare_examples(detections, DateRange.of_years(test_year, test_year))
    )
    rmse_exprs = (
        root_mean_square(col(LABEL) - prediction)
        for prediction in (col("prediction"), baseline_model.prediction())
    )
    log.info(
        "RMSE in %d: %s, against %s for the linear model",
        test_year,
        *scored_df.agg(*rmse_exprs).first(),
    )
    return scored_df.select(*DETECTION_KEY, "county", LABEL, "prediction")
