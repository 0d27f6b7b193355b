"""Fire spread model: the probability that a grid cell at or next to a fire has a detection on the following day.

Only burning cells are shuffled. They are partitioned by tile, and each task generates the many examples around them.
Every feature is a small count, so Spark aggregates the training examples into a frequency table whose size does not
depend on the archive, and a logistic regression is fitted to that table.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    exp,
    explode,
    floor,
    get,
    lit,
    sequence,
    year,
)

from emberline.detections import LAST_YEAR, filter_valid_dates
from emberline.fires.events import CELLS_PER_DEGREE
from emberline.functions.dates import valid_date
from emberline.functions.grid import cell_columns
from emberline.operators.proximity import rebatch_by_group
from emberline.session import task_count
from emberline.sources.storage import materialize
from emberline.sources.tables import to_ddl, read_table

log = logging.getLogger(__name__)

# Bucket thresholds per feature. A value's bucket index is the number of thresholds it meets or exceeds.
FEATURE_THRESHOLDS = {
    "neighbours": (1, 2, 3, 4, 5, 6, 7, 8),
    "side_neighbours": (1, 2),
    "detections_around": (2, 5, 15),
    "burning_further_out": (1, 2, 4, 8),
    "burning_day_before": (1, 3),
    "burning_earlier_in_week": (1, 3, 8),
    "own_days_last_week": (1, 2),
    "own_days_last_year": (1, 3, 10),
}

# Neighbourhood radius used to distinguish a large fire from an isolated detection.
_RADIUS_CELLS = 3
# Maximum lookback window of any feature.
_HISTORY_DAYS = 365
_RIDGE_PENALTY = 1.0
_NEWTON_STEPS = 25

_TILE_SIDE = 32
# Sentinel tile index for null coordinates, outside the range of real tiles.
_NO_TILE = 1 << 30
_TILE_KEY = ["tile_x", "tile_y"]
_EXAMPLE_COLUMNS = {
    "cell_x": "int",
    "cell_y": "int",
    "acq_date": "date",
    "burns": "boolean",
    "burns_next": "boolean",
}


def _partition_by_tile(cells_df: DataFrame) -> DataFrame:
    """Replicate each burning cell to every tile within the neighbourhood radius, then partition and sort by tile."""
    for axis in "xy":
        first_tile, last_tile = (
            floor((col(f"cell_{axis}") + offset) / _TILE_SIDE)
            for offset in (-_RADIUS_CELLS, _RADIUS_CELLS)
        )
        tiles = coalesce(sequence(first_tile, last_tile), array(lit(_NO_TILE)))
        cells_df = cells_df.withColumn(f"tile_{axis}", explode(tiles))
    return cells_df.repartition(
        task_count(cells_df.sparkSession), *_TILE_KEY
    ).sortWithinPartitions(*_TILE_KEY)


def _build_tile_examples(rows: pa.Table, tile_ids: np.ndarray) -> pa.Table:
    """Build examples with raw feature counts for a batch of complete tiles. ``tile_ids`` gives each row's tile."""
    # Encode tile, column, row and day as one key so that offsets are additions. Margins prevent overflow between fields.
    margin = 2 * _RADIUS_CELLS
    padded_side = _TILE_SIDE + 4 * _RADIUS_CELLS
    has_coord = np.array([rows[name].to_numpy() != _NO_TILE for name in _TILE_KEY])
    origins = (
        np.array([rows[name].to_numpy() for name in _TILE_KEY]) * has_coord * _TILE_SIDE
        - margin
    )
    cells = np.array(
        [rows[name].fill_null(0).to_numpy() for name in ("cell_x", "cell_y")]
    )
    days = rows["acq_date"].cast(pa.int32()).to_numpy().astype(np.int64)
    first_day = days.min() - _HISTORY_DAYS
    shape = (tile_ids[-1] + 1, padded_side, padded_side, days.max() + 2 - first_day)
    keys = np.ravel_multi_index((tile_ids, *(cells - origins), days - first_day), shape)
    order = np.argsort(keys)
    burning_keys = keys[order]
    detection_counts = rows["count"].to_numpy()[order]
    # Null coordinates get a zero stride, so they stay null when offset.
    strides = has_coord[:, order] * [[padded_side * shape[-1]], [shape[-1]]]
    dx, dy = np.mgrid[
        -_RADIUS_CELLS : _RADIUS_CELLS + 1, -_RADIUS_CELLS : _RADIUS_CELLS + 1
    ]
    distance = np.maximum(abs(dx), abs(dy))

    def shift_keys(offset_mask: np.ndarray) -> Iterator[np.ndarray]:
        return (
            burning_keys + x * strides[0] + y * strides[1]
            for x, y in zip(dx[offset_mask], dy[offset_mask])
        )

    candidate_keys = np.sort(np.concatenate(list(shift_keys(distance <= 1))))
    example_keys = candidate_keys[
        np.append(True, candidate_keys[1:] != candidate_keys[:-1])
    ]

    def sum_neighbourhood(
        offset_mask: np.ndarray, weights: np.ndarray | int = 1
    ) -> np.ndarray:
        sums = np.zeros(len(example_keys), np.int64)
        for target_keys in shift_keys(offset_mask):
            indices = np.searchsorted(example_keys[:-1], target_keys)
            np.add.at(sums, indices, (example_keys[indices] == target_keys) * weights)
        return sums

    def sum_day_window(values: np.ndarray, start: int, end: int) -> np.ndarray:
        sums = np.append(0, np.cumsum(values))
        return (
            sums[np.searchsorted(example_keys, example_keys + end, side="right")]
            - sums[np.searchsorted(example_keys, example_keys + start)]
        )

    tile, *local_coords, day = np.unravel_index(example_keys, shape)
    tile_row = np.searchsorted(tile_ids, np.arange(shape[0]))[tile]
    burns = sum_neighbourhood(distance == 0)
    neighbours = sum_neighbourhood(distance == 1)
    columns = {
        "cell_x": pa.array(
            local_coords[0] + origins[0, tile_row],
            pa.int32(),
            mask=~has_coord[0, tile_row],
        ),
        "cell_y": pa.array(
            local_coords[1] + origins[1, tile_row],
            pa.int32(),
            mask=~has_coord[1, tile_row],
        ),
        "acq_date": pa.array(np.int32(day + first_day), pa.date32()),
        "burns": burns > 0,
        "burns_next": sum_day_window(burns, 1, 1) > 0,
        "neighbours": neighbours,
        "side_neighbours": sum_neighbourhood(abs(dx) + abs(dy) == 1),
        "detections_around": sum_neighbourhood(distance <= 1, detection_counts),
        "burning_further_out": sum_neighbourhood(distance > 1),
        "burning_day_before": sum_day_window(burns + neighbours, -1, -1),
        "burning_earlier_in_week": sum_day_window(burns + neighbours, -7, -2),
        "own_days_last_week": sum_day_window(burns, -7, -1),
        "own_days_last_year": sum_day_window(burns, -_HISTORY_DAYS, -8),
    }
    # Drop examples in the margin. They belong to the adjacent tile, which has their full neighbourhood.
    return pa.table(columns).filter(
        np.all([(coord - margin) // _TILE_SIDE == 0 for coord in local_coords], axis=0)
    )


def build_spread_examples(detections_df: DataFrame) -> DataFrame:
    """Return ``burns``, ``burns_next`` and bucketed features for each cell and day on which it or a neighbour burns.

    Features only use data up to and including that day. A tile has at most one row per cell and day.
    """

    def build_partition_examples(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, tile_ids in rebatch_by_group(batches, _TILE_KEY):
            yield from _build_tile_examples(rows, tile_ids).to_batches()

    burning_df = (
        filter_valid_dates(detections_df)
        .groupBy(*cell_columns(CELLS_PER_DEGREE), "acq_date")
        .count()
    )
    return (
        _partition_by_tile(burning_df)
        .mapInArrow(
            build_partition_examples,
            to_ddl({**_EXAMPLE_COLUMNS, **dict.fromkeys(FEATURE_THRESHOLDS, "bigint")}),
        )
        .withColumns(
            {
                name: sum((col(name) >= t).cast("int") for t in thresholds)
                for name, thresholds in FEATURE_THRESHOLDS.items()
            }
        )
    )


def _lookup_by_level(table: np.ndarray, feature: str) -> Column:
    """Look up each example's value in a table indexed by ``burns`` and the bucket of ``feature``."""
    return get(
        lit(table.ravel().tolist()),
        col("burns").cast("int") * table.shape[1] + col(feature),
    )


def _fit_probabilities(counts: pa.Table) -> tuple[Column, Column]:
    """Fit the model and baseline probabilities. The baseline is the positive rate by ``burns`` and ``neighbours``."""
    burns, totals, positives = (
        counts[name].cast(pa.int64()).to_numpy() for name in ("burns", "cases", "hits")
    )
    one_hot_blocks = [
        np.eye(2 * (len(edges) + 1))[burns * (len(edges) + 1) + counts[name].to_numpy()]
        for name, edges in FEATURE_THRESHOLDS.items()
    ]
    design = np.hstack(one_hot_blocks)
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probability = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * (
            totals * probability * (1 - probability)
        ) @ design + _RIDGE_PENALTY * np.eye(len(weights))
        weights += np.linalg.solve(
            hessian,
            design.T @ (positives - totals * probability) - _RIDGE_PENALTY * weights,
        )
    weight_tables = np.split(
        weights, np.cumsum([block.shape[1] for block in one_hot_blocks])
    )
    log_odds = sum(
        _lookup_by_level(table.reshape(2, -1), name)
        for name, table in zip(FEATURE_THRESHOLDS, weight_tables)
    )
    baseline_rates = (
        positives @ one_hot_blocks[0] / np.maximum(totals @ one_hot_blocks[0], 1)
    )
    return 1 / (1 + exp(-log_odds)), _lookup_by_level(
        baseline_rates.reshape(2, -1), "neighbours"
    )


def predict_fire_spread(
    spark: SparkSession, tables: str, test_year: int = LAST_YEAR
) -> DataFrame:
    """Train on the years before ``test_year`` and predict next-day burn probabilities for that year's cells."""
    detections_df = read_table(spark, tables, "detections")
    label_year = year(date_add("acq_date", 1))
    counts_df = materialize(
        build_spread_examples(detections_df)
        .where(label_year <= test_year)
        .groupBy(
            (label_year == test_year).alias("tested"), "burns", *FEATURE_THRESHOLDS
        )
        .agg(count("*").alias("cases"), count_if("burns_next").alias("hits"))
    )
    train_counts = counts_df.where("NOT tested").drop("tested").toArrow()
    probability, baseline = _fit_probabilities(
        train_counts.sort_by(
            [(name, "ascending") for name in train_counts.column_names]
        )
    )

    positives = col("hits")
    negatives = col("cases") - col("hits")
    brier_scores = (
        F.sum(positives * (1 - p) ** 2 + negatives * p**2) / F.sum("cases")
        for p in (probability, baseline)
    )
    log.info(
        "Mean squared error %s, against %s for the baseline",
        *counts_df.where("tested").agg(*brier_scores).first(),
    )

    # Recomputing the test year's examples from its lookback window is cheaper than materializing those of all years.
    day = valid_date("acq_date")
    history_df = detections_df.where(
        (year(day) <= test_year) & (year(date_add(day, _HISTORY_DAYS + 1)) >= test_year)
    )
    test_df = build_spread_examples(history_df).where(label_year == test_year)
    return test_df.select(
        "cell_x", "cell_y", "acq_date", "burns_next", probability.alias("probability")
    )
