"""Test that source mixing meets each source's target as closely as possible without splitting documents."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from emberline.llm.corpus import word_count
from emberline.llm.mixing import (
    assign_cyclic_weights,
    fit_budget,
    mix_sources,
    nearest_subset_sum,
    plan_mix,
    source_mix,
)
from emberline.sources.tables import create_small_dataframe
from tests.llm.support import assert_extra_columns_preserved, with_conflicting_columns
from tests.support import assert_same_rows

SCHEMA = "doc_id long, text string, source string"


def test_nearest_subset_sum_matches_brute_force():
    rng = np.random.default_rng(0)
    for _ in range(300):
        lengths, available_counts, budget = (
            rng.integers(1, 60, 4),
            rng.integers(0, 6, 4),
            int(rng.integers(0, 300)),
        )
        selected_counts = nearest_subset_sum(lengths, available_counts, budget)
        subset_sums = (
            np.array(list(product(*(range(count + 1) for count in available_counts))))
            @ lengths
        )
        assert ((selected_counts >= 0) & (selected_counts <= available_counts)).all()
        assert (
            abs(selected_counts @ lengths - budget)
            == np.abs(subset_sums - budget).min()
        )


def test_meets_large_budget_exactly_and_preserves_length_distribution():
    lengths = np.arange(1, 3000)
    available_counts = 10**9 // lengths
    budget = int(lengths @ available_counts) // 3
    selected_counts = fit_budget(
        lengths, available_counts, budget, np.random.default_rng(0)
    )
    assert selected_counts @ lengths == budget
    assert selected_counts / available_counts == pytest.approx(1 / 3, abs=1e-4)


def test_meets_source_targets_on_sample_corpus(spark, tables):
    mix_pdf = source_mix(spark, tables).toPandas()
    source_stats = mix_pdf.groupby("source").agg(
        {"size": "sum", "taken": "sum", "source_size": "max", "target": "max"}
    )
    assert (source_stats["size"] == source_stats["source_size"]).all()
    assert source_stats["target"].sum() == pytest.approx(1.5 * mix_pdf["size"].sum())
    assert (
        source_stats["taken"] - source_stats["target"]
    ).abs().max() <= 0.002 * source_stats["target"].min()
    target_per_weight = source_stats["target"] / np.resize([3, 1, 2], len(source_stats))
    is_capped = np.isclose(source_stats["target"], 2 * source_stats["size"])
    assert (
        np.allclose(target_per_weight[~is_capped], target_per_weight.max())
        and (source_stats["target"] <= 2 * source_stats["size"]).all()
    )
    assert (mix_pdf.groupby("source")["copies"].agg(np.ptp) <= 1).all() and mix_pdf[
        "copies"
    ].max() == 2


def test_edge_case_rows_match_hand_computed_targets(spark, either_size):
    # Sources of size 10, 60 and 30 with weights 3, 1 and 2 share 150 words. "B" is capped at 20, then the null source at 60.
    rows = [
        (1, "w " * 10, "B"),
        (2, None, "B"),
        (None, "w " * 30, None),
        (4, "", "a"),
        *[(3, "w " * 10, "a")] * 6,
    ]
    docs_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, SCHEMA), "size", "Copies", "weight", "quota"
    )
    plan = plan_mix(docs_df, assign_cyclic_weights(docs_df), word_count()).toArrow()
    assert_extra_columns_preserved(plan)
    expected = [
        (1, 10, 10, 20.0, 2),
        (2, 0, 10, 20.0, 2),
        (None, 30, 30, 60.0, 2),
        (4, 0, 60, 70.0, 1),
    ]
    expected += [(3, 10, 60, 70.0, 2), *[(3, 10, 60, 70.0, 1)] * 5]
    assert_same_rows(
        plan.select(["doc_id", "size", "source_size", "target", "copies"]), expected
    )
    mix_df = mix_sources(docs_df, assign_cyclic_weights(docs_df), word_count())
    assert mix_df.dtypes == docs_df.dtypes
    assert_same_rows(
        mix_df.groupBy("doc_id").count(), [(1, 2), (2, 2), (None, 2), (4, 1), (3, 7)]
    )


def test_sampling_equal_length_documents_depends_only_on_seed(spark):
    weights_df = create_small_dataframe(
        spark, [("web", 1.0), ("absent", 9.0)], "source string, weight double"
    )

    def sample_doc_ids(partitions: int, seed: int) -> set[int]:
        docs_df = spark.range(0, 3000, 1, partitions).selectExpr(
            "id AS doc_id", "if(id < 2000, 'web', 'spam') AS source"
        )
        return {
            row.doc_id
            for row in mix_sources(
                docs_df, weights_df, lit(7), budget_share=0.25, seed=seed
            ).collect()
        }

    baseline_ids = sample_doc_ids(partitions=2, seed=0)
    assert len(baseline_ids) == 750 and max(baseline_ids) < 2000
    assert (
        sample_doc_ids(partitions=5, seed=0)
        == baseline_ids
        != sample_doc_ids(partitions=2, seed=1)
    )


def test_does_not_split_very_long_document(spark):
    docs_df = create_small_dataframe(spark, [(1, "w " * 500_000, "a")], SCHEMA)
    plan_df = plan_mix(
        docs_df, assign_cyclic_weights(docs_df), word_count(), budget_share=1.6
    )
    assert_same_rows(
        plan_df.select("size", "target", "copies"), [(500_000, 800_000.0, 2)]
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_returns_empty_mix_when_input_has_no_words(spark, rows):
    docs_df = create_small_dataframe(spark, rows, SCHEMA)
    assert mix_sources(docs_df, assign_cyclic_weights(docs_df), word_count()).isEmpty()
