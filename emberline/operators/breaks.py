"""Approximate Jenks natural breaks: classify a numeric column with a near-minimal sum of squared errors (SSE).

The exact optimum requires collecting all values. Instead, Spark aggregates them into a histogram, and the breaks
are optimized over the bin edges. The within-bin SSE bounds the approximation error. While that bound is too
loose, the bins that contribute the most SSE are split and the histogram is recomputed.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, var_pop

_NEW_BINS_PER_PASS = 1024


def _compute_histogram(df: DataFrame, column: str, edges: list[float]) -> np.ndarray:
    """Return the min, max, count, mean and SSE of each non-empty bin."""
    bucketizer = Bucketizer(
        splits=[-math.inf, *edges, math.inf], inputCol=column, outputCol="_bin"
    )
    bins = bucketizer.transform(df).groupBy("_bin")
    sse = var_pop(column) * count(column)
    stats_df = bins.agg(F.min(column), F.max(column), count(column), avg(column), sse)
    return np.array(sorted(stats_df.collect())).reshape(-1, 6).T[1:]


def _find_optimal_class_starts(
    counts: np.ndarray, means: np.ndarray, num_classes: int
) -> tuple[list[int], float]:
    """Return the first bin of each class except the lowest, and the weighted SSE of bin means from class means."""
    num_bins = len(counts)
    num_classes = min(num_classes, num_bins)
    cost = np.full((num_classes + 1, num_bins + 1), np.inf)
    best_start = np.zeros(cost.shape, int)
    cost[0, 0] = 0.0
    for stop in range(1, num_bins + 1):
        offset = means[:stop] - means[stop - 1]
        row_counts, sums, sum_squares = (
            np.cumsum((counts[:stop] * offset**power)[::-1])[::-1] for power in range(3)
        )
        candidate_costs = cost[:-1, :stop] + (sum_squares - sums * sums / row_counts)
        best_start[1:, stop], cost[1:, stop] = candidate_costs.argmin(
            axis=1
        ), candidate_costs.min(axis=1)
    starts = [num_bins]
    for k in range(num_classes, 1, -1):
        starts.append(best_start[k, starts[-1]])
    return starts[:0:-1], max(cost[num_classes, num_bins], 0.0)


def natural_breaks(
    df: DataFrame, column: str, num_classes: int, tolerance: float = 0.02
) -> list[float]:
    """Return the minimum of each class except the lowest, with an SSE within a relative ``tolerance`` of the optimum.

    Values must be finite. ``df`` is scanned several times, so it should be materialized.
    """
    edges = [0.0]
    while True:
        bin_min, bin_max, counts, means, bin_sse = _compute_histogram(df, column, edges)
        starts, between_sse = _find_optimal_class_starts(counts, means, num_classes)
        within_sse = bin_sse.sum()
        lower_bound = max(math.sqrt(between_sse) - math.sqrt(within_sse), 0.0) ** 2
        if (
            between_sse + within_sse <= (1 + tolerance) * lower_bound
            or (bin_min == bin_max).all()
        ):
            return bin_min[starts].tolist()
        # Splitting a bin into k parts leaves about 1/k^2 of its SSE, so allocating new bins by cube root is optimal.
        weight = np.cbrt(np.nan_to_num(bin_sse))
        num_parts = np.ceil(_NEW_BINS_PER_PASS * weight / weight.sum()).astype(int)
        new_edges = (
            np.linspace(low, high, max(k, 1), endpoint=False)
            for low, high, k in zip(bin_min, bin_max, num_parts)
        )
        edges = np.unique(np.concatenate([*new_edges, bin_max[num_parts > 1]])).tolist()
