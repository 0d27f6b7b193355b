"""Tests that compare the models with NumPy and ``pyspark.ml`` fits and check their accuracy on held-out data."""

from __future__ import annotations

import math
import random
from bisect import bisect
from collections import Counter
from datetime import date, timedelta
from fractions import Fraction
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from emberline.functions.duckdb_sql import (
    DATED_DETECTIONS,
    COUNTY_JOIN,
    MEASURED_DETECTIONS,
    all_finite,
    cells,
    complete_monthly_features,
)
from emberline.models.drift import feature_drift
from emberline.models.fire_power import detection_intensity_model
from emberline.models.forecast import forecast_next_month
from emberline.models.intervals import (
    compute_error_bounds,
    intensity_prediction_intervals,
)
from emberline.models.regimes import county_fire_regimes
from emberline.models.scoring import score_raw_deliveries
from emberline.models.severity import severe_month_classifier
from emberline.models.spread import (
    FEATURE_THRESHOLDS,
    predict_fire_spread,
    build_spread_examples,
)
from emberline.sources.tables import ATTRIBUTES, read_table
from tests import awkward, seasons
from tests.support import (
    assert_same_rows,
    make_detection,
    utc_timestamp,
    make_raw_detection,
    collect_rows,
    run_sql,
    count_shuffled_rows,
    write_tables,
)


def rmse(actual, predicted):
    return math.sqrt(np.mean((np.asarray(actual) - np.asarray(predicted)) ** 2))


def write_modified_detections(spark, tables, output_dir, transform):
    transform(read_table(spark, tables, "detections")).write.parquet(
        f"{output_dir}/detections.parquet"
    )
    read_table(spark, tables, "counties").write.parquet(
        f"{output_dir}/counties.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module", params=["sample", "built"])
def tables(request, tables, tmp_path_factory):
    """Provide the sample tables, then small synthetic tables with edge-case rows and skew towards one county."""
    return (
        tables
        if request.param == "sample"
        else write_tables(tmp_path_factory.mktemp("seasons"), **seasons.tables())
    )


@pytest.fixture(scope="module")
def groups(tables):
    return run_sql(
        f"SELECT * FROM {complete_monthly_features('detections')} LEFT {COUNTY_JOIN}",
        tables,
    ).to_pandas()


@pytest.mark.parametrize(
    ("count", "bounds"), [(18, (-math.inf, math.inf)), (19, (1, 19)), (99, (5, 95))]
)
def test_error_bounds_are_order_statistics_with_finite_sample_correction(
    spark, count, bounds
):
    assert (
        compute_error_bounds(
            spark.range(count).selectExpr("id + 1D AS error"), Fraction(9, 10)
        )
        == bounds
    )


def test_drift_is_detected_only_in_shifted_column_and_year(spark, tmp_path):
    archive = [make_detection(elev_mean=float(n)) for n in range(1, 101)]
    stable_rows = [
        make_raw_detection(
            elev_mean=str(n), received_at=utc_timestamp("2020-12-31 23:59")
        )
        for n in range(1, 101)
    ]
    elevations = [*map(str, range(51, 141)), *["NaN", None] * 5]
    shifted_rows = [
        make_raw_detection(elev_mean=text, received_at=utc_timestamp("2021-01-01"))
        for text in elevations
    ]
    drift_df = feature_drift(
        spark,
        write_tables(
            tmp_path, detections=archive, raw_detections=stable_rows + shifted_rows
        ),
    )

    expected, observed = (
        (np.array(bins) + 0.5) / 105.5
        for bins in ([0, *[10] * 10], [10, *[0] * 5, *[10] * 4, 50])
    )
    psi = float((observed - expected) @ np.log(observed / expected))
    assert_same_rows(
        drift_df.where("psi != 0"), [(2021, "elev_mean", 100, 0.1, psi, "major")]
    )
    assert drift_df.where("shift = 'none'").count() == 17


def test_intensity_model_handles_constant_features_and_outliers(spark, tmp_path):
    rows = [
        make_detection(slp_mean=float(n % 40), frp=math.expm1(abs(n % 40 - 20) / 10))
        for n in range(4000)
    ]
    rows += [
        make_detection(acq_date="2021-07-01", x=x, slp_mean=x)
        for x in (-1e300, 0.0, 10.0, 30.0)
    ]
    predictions = (
        detection_intensity_model(spark, write_tables(tmp_path, detections=rows))
        .toPandas()
        .sort_values("x")
    )
    assert predictions.prediction.to_numpy() == pytest.approx([2, 2, 1, 1], abs=0.02)


def test_forecast_beats_both_baselines_without_data_leakage(
    spark, tables, tmp_path, reported
):
    forecast_df = forecast_next_month(spark, tables)
    prior_year_sql = f"""SELECT county AS geoid, strftime(acq_date, '2021-%m') AS year_month, sum(frp) AS earlier
                  FROM {MEASURED_DETECTIONS} WHERE frp >= 0 AND year(acq_date) = 2020 GROUP BY ALL"""
    rows = (
        forecast_df.toPandas()
        .merge(run_sql(prior_year_sql, tables).to_pandas(), how="left")
        .fillna(0)
    )
    model_error, *baseline_errors = (
        rmse(np.log1p(rows.actual), np.log1p(predicted))
        for predicted in (rows.forecast, rows.earlier, 0)
    )
    assert len(rows) == 12 * read_table(spark, tables, "counties").count()
    assert model_error < min(baseline_errors)
    assert reported("Forecast error") == [
        pytest.approx((model_error, *baseline_errors))
    ]

    scaled_frp = col("frp") * when(col("acq_date") >= "2021-07", 100).otherwise(1)
    modified_tables = write_modified_detections(
        spark, tables, tmp_path, lambda df: df.withColumn("frp", scaled_frp)
    )
    before_df, after_df = (
        df.where("year_month <= '2021-07'")
        for df in (forecast_df, forecast_next_month(spark, modified_tables))
    )
    assert_same_rows(after_df.drop("actual"), before_df.drop("actual"))


def test_forecast_uses_full_history(spark, tmp_path):
    base_tables = seasons.tables()

    def run_forecast(*extra_rows):
        tables = write_tables(
            tmp_path / str(len(extra_rows)),
            **{**base_tables, "detections": [*base_tables["detections"], *extra_rows]},
        )
        return (
            forecast_next_month(spark, tables)
            .where("geoid = '08060' AND year_month = '2021-02'")
            .first()
            .forecast
        )

    old_rows = [
        make_detection(county="06001", acq_date="2014-02-01"),
        make_detection(county="08060", acq_date="2014-02-01", frp=1e6),
    ]
    assert run_forecast(*old_rows) > run_forecast(old_rows[0]) + 0.5


def test_spread_examples_match_hand_computed_labels(spark, tmp_path):
    cell_days = [
        (0, "2020-12-30"),
        (0, "2020-12-31"),
        (0, "2020-12-31"),
        (1, "2021-01-01"),
        (9, "2021-12-31"),
        (5, "2021-1-1"),
    ]
    rows = [
        make_detection(x=(column + 0.5) / 128, y=-0.001, acq_date=day)
        for column, day in cell_days
    ]
    predictions_df = predict_fire_spread(spark, write_tables(tmp_path, detections=rows))
    neighbourhood = list(product((-1, 0, 1), (-2, -1, 0)))
    expected = [(x, y, date(2020, 12, 31), (x, y) == (1, -1)) for x, y in neighbourhood]
    expected += [(x + 1, y, date(2021, 1, 1), False) for x, y in neighbourhood]
    assert_same_rows(
        predictions_df.where("probability BETWEEN 0 AND 1").drop("probability"),
        expected,
    )


def test_spread_model_beats_baseline(spark, many_tables, reported):
    predictions = predict_fire_spread(spark, many_tables).toPandas()
    baseline_sql = f"""
        WITH burning AS (SELECT DISTINCT {cells(128)}, acq_date FROM {DATED_DETECTIONS}),
        near AS (SELECT cell_x + i AS cell_x, cell_y + j AS cell_y, acq_date + 1 AS acq_date, bool_or(i = 0 AND j = 0) AS own,
                        count(*) AS n FROM burning, range(-1, 2) a(i), range(-1, 2) b(j) GROUP BY 1, 2, 3),
        cases AS (SELECT own, n, year(acq_date) AS year, (b.cell_x IS NOT NULL)::INT AS hit
                  FROM near LEFT JOIN burning b USING (cell_x, cell_y, acq_date))
        SELECT count(*), sum(hit)::BIGINT, avg((hit - coalesce(share, 0)) ** 2) FROM cases
        LEFT JOIN (SELECT own, n, avg(hit) AS share FROM cases WHERE year < 2021 GROUP BY ALL) USING (own, n)
        WHERE year = 2021"""
    ((count, positive_count, baseline_mse),) = collect_rows(
        run_sql(baseline_sql, many_tables)
    )
    model_mse = rmse(predictions.burns_next.astype(float), predictions.probability) ** 2
    assert (len(predictions), predictions.burns_next.sum()) == (
        count,
        positive_count,
    ) and model_mse < 0.99 * baseline_mse
    assert reported("Mean squared error") == [pytest.approx((model_mse, baseline_mse))]


def test_spread_model_does_not_leak_future_data(spark, few_tables, tmp_path):
    truncated_tables = write_modified_detections(
        spark, few_tables, tmp_path, lambda df: df.where("acq_date <= '2021-08-10'")
    )
    expected_df = predict_fire_spread(spark, few_tables).where(
        "acq_date <= '2021-08-10'"
    )
    assert_same_rows(predict_fire_spread(spark, truncated_tables), expected_df)


def write_fire_tables(output_dir, cell_days):
    rows = [
        make_detection(x=(x + 0.5) / 128, y=(y + 0.5) / 128, acq_date=str(day))
        for x, y, day in cell_days
    ]
    return write_tables(output_dir, detections=rows)


def compute_expected_spread_case(detection_counts, x, y, day):
    """Compute one expected spread example by looking up every cell and day it depends on."""

    def get_nearby_counts(radius, lags=(0,)):
        offsets = product(range(-radius, radius + 1), range(-radius, radius + 1), lags)
        return [
            count
            for i, j, lag in offsets
            if (count := detection_counts[x + i, y + j, day - timedelta(lag)])
        ]

    features = {
        "neighbours": len(get_nearby_counts(1)) - len(get_nearby_counts(0)),
        "side_neighbours": sum(
            (x + i, y + j, day) in detection_counts
            for i, j in ((0, 1), (1, 0), (0, -1), (-1, 0))
        ),
        "detections_around": sum(get_nearby_counts(1)),
        "burning_further_out": len(get_nearby_counts(3)) - len(get_nearby_counts(1)),
        "burning_day_before": len(get_nearby_counts(1, [1])),
        "burning_earlier_in_week": len(get_nearby_counts(1, range(2, 8))),
        "own_days_last_week": len(get_nearby_counts(0, range(1, 8))),
        "own_days_last_year": len(get_nearby_counts(0, range(8, 366))),
    }
    return (
        x,
        y,
        day,
        bool(get_nearby_counts(0)),
        bool(get_nearby_counts(0, [-1])),
        *(
            bisect(thresholds, features[name])
            for name, thresholds in FEATURE_THRESHOLDS.items()
        ),
    )


def test_spread_features_span_tile_and_year_boundaries(spark, tmp_path):
    rng = random.Random(0)
    coords = [*range(-5, 5), *range(28, 36)]
    days = [
        date(2019, 12, 28) + timedelta(offset)
        for offset in (0, 1, 2, 7, 8, 9, 365, 366, 367)
    ]
    cell_days = [
        (rng.choice(coords), rng.choice(coords), rng.choice(days)) for _ in range(700)
    ]
    cell_days += [cell_days[0]] * 15 + [
        (-23040, -11520, date(1900, 1, 1)),
        (23039, 11519, date(9999, 1, 1)),
    ]
    detection_counts = Counter(cell_days)
    example_keys = {
        (x + i, y + j, day)
        for x, y, day in detection_counts
        for i, j in product((-1, 0, 1), repeat=2)
    }
    examples_df = build_spread_examples(
        read_table(spark, write_fire_tables(tmp_path, cell_days), "detections")
    )
    assert_same_rows(
        examples_df.select(
            "cell_x", "cell_y", "acq_date", "burns", "burns_next", *FEATURE_THRESHOLDS
        ),
        [compute_expected_spread_case(detection_counts, *key) for key in example_keys],
    )


def test_spread_examples_shuffle_burning_cells_but_not_neighbours(spark, tmp_path):
    cell_days = [
        (7 * x, 7 * y, date(2020, 7, 1)) for x, y in product(range(32), repeat=2)
    ]
    examples_df = build_spread_examples(
        read_table(spark, write_fire_tables(tmp_path, cell_days), "detections")
    )
    assert len(cell_days) <= count_shuffled_rows(examples_df) <= 3 * len(cell_days)
    assert examples_df.count() == 9 * len(cell_days)


def test_first_scored_spread_example_has_full_year_lookback(spark, tmp_path):
    first_scored_date = date(2020, 12, 31)
    training_cells = [(90, 0, date(2018, 1, day)) for day in (1, 20, 21, 22)]
    lookback_cells = [
        (0, 0, first_scored_date - timedelta(365)),
        (10, 0, first_scored_date - timedelta(366)),
    ]
    predictions_df = predict_fire_spread(
        spark,
        write_fire_tables(
            tmp_path,
            training_cells
            + lookback_cells
            + [(x, 0, first_scored_date) for x in (0, 10, 20)],
        ),
    )
    probabilities = dict(
        collect_rows(predictions_df.where("cell_y = 0").select("cell_x", "probability"))
    )
    assert probabilities[0] > probabilities[10] == probabilities[20]


def compute_k_means_cost(points, seed):
    centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
    for _ in range(100):
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        centroids = np.array(
            [
                points[squared_distances.argmin(axis=1) == cluster].mean(axis=0)
                for cluster in range(5)
            ]
        )
    return squared_distances.min(axis=1).sum()


def test_regime_clustering_is_comparable_to_reference_k_means(spark, tables):
    avg_exprs = ", ".join(f"avg({name}) AS {name}" for name in ATTRIBUTES)
    profiles_sql = f"SELECT geoid, {avg_exprs} FROM detections {COUNTY_JOIN} WHERE {all_finite(*ATTRIBUTES)} GROUP BY geoid"
    profiles = run_sql(profiles_sql, tables).to_pandas().set_index("geoid").sort_index()
    profiles = (profiles - profiles.mean()) / profiles.std()
    regimes = (
        county_fire_regimes(spark, tables).toPandas().set_index("geoid").sort_index()
    )
    centroids = profiles.groupby(regimes.regime).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert list(regimes.regime.unique()) == [1, 2, 3, 4, 5]
    assert regimes.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(regimes)), regimes.regime - 1]
    )
    assert np.mean(distances.argmin(axis=1) + 1 == regimes.regime) >= 0.98
    assert (regimes.distance**2).sum() <= 1.15 * min(
        compute_k_means_cost(profiles.to_numpy(), seed) for seed in range(10)
    )


def test_fewer_profiles_than_regimes(spark, tmp_path):
    rows = [
        make_detection(county="07001"),
        make_detection(county="06001"),
        make_detection(county="06003", ch_mean=9.0),
    ]
    regimes_df = county_fire_regimes(
        spark, write_tables(tmp_path, detections=rows, counties=awkward.COUNTIES)
    )
    assert_same_rows(
        regimes_df, [("06001", 1, 1, 0.0), ("06003", 1, 2, 0.0), ("07001", 1, 1, 0.0)]
    )


@pytest.mark.parametrize(
    "job", [score_raw_deliveries, detection_intensity_model, severe_month_classifier]
)
def test_training_raises_on_empty_archive(spark, empty_tables, job):
    with pytest.raises(ValueError, match="to learn from"):
        job(spark, empty_tables)
