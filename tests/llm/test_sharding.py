"""Tests that shards have exact sizes and contiguous slots, and that the shuffle is uniform."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest

from emberline.llm.sharding import (
    document_shards,
    sample_without_replacement,
    sample_shuffle_matrix_row,
    shuffle_into_shards,
)
from tests.llm.support import (
    assert_extra_columns_preserved,
    column_by_id,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


def places(num_rows: int, num_shards: int) -> list[tuple[int, int]]:
    return [(i % num_shards, i // num_shards) for i in range(num_rows)]


def test_shards_sample_corpus(spark, tables):
    texts = column_by_id(tables, "documents", "text")
    result = document_shards(spark, tables).toArrow()
    assert_same_rows(result.select(["shard", "slot"]), places(len(texts), 16))
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in texts.items()
    ]
    assert_same_rows(result.drop_columns(["shard", "slot"]), expected)


def test_separately_sampled_matrix_rows_follow_hypergeometric_distribution():
    source_sizes = np.array([30, 0, 50, 5, 15])
    destination_sizes = np.array([40, 35, 25])
    matrices = np.array(
        [
            [
                sample_shuffle_matrix_row(source_sizes, destination_sizes, row, seed)
                for row in range(5)
            ]
            for seed in range(1500)
        ]
    )
    assert (matrices.sum(axis=2) == source_sizes).all() and (
        matrices.sum(axis=1) == destination_sizes
    ).all()
    mean = np.outer(source_sizes, destination_sizes) / 100
    assert matrices.mean(axis=0) == pytest.approx(mean, abs=0.25)
    assert matrices.var(axis=0) == pytest.approx(
        mean * np.outer(100 - source_sizes, 100 - destination_sizes) / 9900, rel=0.15
    )


def test_sampling_scales_to_100_billion_rows():
    population_counts = np.array([6 * 10**10, 0, 4 * 10**10])
    rng = np.random.default_rng(0)
    samples = np.array(
        [
            sample_without_replacement(rng, population_counts, 5 * 10**10)
            for _ in range(1500)
        ]
    )
    assert (samples.sum(axis=1) == 5 * 10**10).all() and not samples[:, 1].any()
    assert samples[:, 0].var() == pytest.approx(5e10 * 0.6 * 0.4 * 0.5, rel=0.15)


def test_shuffle_is_deterministic_and_uncorrelated_with_input_order(spark):
    def get_shuffled_ids(seed: int) -> np.ndarray:
        shuffled = shuffle_into_shards(
            spark.range(0, 5003, 1, 7), shards=5, seed=seed, run_rows=90
        ).toArrow()
        assert_same_rows(shuffled.select(["shard", "slot"]), places(5003, 5))
        return shuffled.sort_by([("shard", "ascending"), ("slot", "ascending")])[
            "id"
        ].to_numpy()

    shuffled_ids = get_shuffled_ids(seed=1)
    assert (
        sorted(shuffled_ids) == list(range(5003))
        and (get_shuffled_ids(seed=1) == shuffled_ids).all()
    )
    for other_ids in (
        np.arange(5003),
        np.roll(shuffled_ids, 1),
        get_shuffled_ids(seed=2),
    ):
        assert abs(np.corrcoef(shuffled_ids, other_ids)[0, 1]) < 0.05


def test_handles_edge_case_rows_and_more_shards_than_rows(spark):
    rows = [(1, None), (None, ""), (2, "twice"), (2, "twice"), (3, "long " * 400_000)]
    shuffled = shuffle_into_shards(
        with_conflicting_columns(
            make_documents_df(spark, rows), "shard", "Slot", "destination"
        )
    ).toArrow()
    assert_extra_columns_preserved(shuffled)
    assert Counter(collect_rows(shuffled.select(["doc_id", "text"]))) == Counter(rows)
    assert_same_rows(shuffled.select(["shard", "slot"]), places(5, 16))


def test_handles_empty_input(spark):
    assert shuffle_into_shards(make_documents_df(spark, [])).toArrow().num_rows == 0
