"""Test that near-duplicate groups match those from a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from emberline.llm import duckdb_sql, near_dedup
from emberline.llm.lsh_forest import LSHForest, find_forest_neighbours
from emberline.llm.near_dedup import (
    drop_near_duplicates,
    group_near_duplicates,
    near_copy_groups,
)
from emberline.llm.shingles import minhash_summary
from emberline.sources.tables import create_small_dataframe
from tests.llm.support import (
    make_documents_df,
    run_sql,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, find_connected_components


def brute_force_components(texts, percent):
    """Return each text's index, its shingle count and the smallest index in its connected component."""
    tokenized = [text.encode().lower().split() for text in texts]
    shingles = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        for tokens in tokenized
    ]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b])
        >= percent * len(shingles[a] | shingles[b])
    ]
    return [
        (doc_id, len(shingles[doc_id]), root)
        for doc_id, root in find_connected_components(range(len(texts)), edges).items()
    ]


def apply_random_edits(rng, tokens, num_edits):
    edited_tokens = list(tokens)
    for _ in range(num_edits):
        index = rng.randrange(len(edited_tokens))
        edited_tokens[index : index + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return edited_tokens


def assert_matches_brute_force(spark, texts, percent):
    result_df = group_near_duplicates(
        make_documents_df(spark, enumerate(texts)), percent=percent
    )
    assert_same_rows(
        result_df.select("doc_id", "n_shingles", "component_id"),
        brute_force_components(texts, percent),
    )


def test_matches_duckdb_on_sample_corpus(spark, tables):
    assert_same_rows(
        near_copy_groups(spark, tables), run_sql(duckdb_sql.NEAR_COPY_GROUPS, tables)
    )


def test_clusters_and_chains_near_threshold_match_brute_force(spark, either_size):
    rng = random.Random(0)
    base_tokens = words(rng, 120)
    edit_chain = [words(rng, 90)]
    for _ in range(60):
        edit_chain.append(apply_random_edits(rng, rng.choice(edit_chain[-3:]), 2))
    texts = [
        *(apply_random_edits(rng, base_tokens, rng.randint(2, 5)) for _ in range(200)),
        *edit_chain,
    ]
    texts += [base_tokens[:size] for size in range(20, 120, 7)]
    for original in (words(rng, 70) for _ in range(40)):
        texts += [apply_random_edits(rng, original, 1) for _ in range(3)]
    rng.shuffle(texts)
    assert_matches_brute_force(spark, [" ".join(text) for text in texts], 85)


def test_large_cluster_and_shared_prefix_need_few_comparisons(spark, monkeypatch):
    rng = random.Random(1)
    pair_counts = []
    original_confirmed = near_dedup._confirmed
    base_tokens = words(rng, 150)
    shared_prefix = words(rng, 100)
    texts = [apply_random_edits(rng, base_tokens, 2) for _ in range(400)] + [
        shared_prefix + words(rng, 25) for _ in range(400)
    ]

    def count_and_confirm_pairs(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", count_and_confirm_pairs)
    assert_matches_brute_force(spark, [" ".join(text) for text in texts], 80)
    assert sum(pair_counts) < 5 * len(texts)


def test_deduplicates_edge_case_rows(spark):
    unique_tokens = [f"w{i}" for i in range(24)]
    long_text = " ".join(words(random.Random(2), 200_000))
    # Each case is an input doc_id and text, then the expected n_shingles, component_id and whether the row is retained.
    cases = [
        (1, " ".join(unique_tokens), 20, 1, True),
        (2, " ".join(unique_tokens[:21]), 17, 1, False),
        (3, " ".join(unique_tokens[4:]), 16, 3, True),
        (5, "Two  WORDS", 1, 4, False),
        (4, "two\nwords", 1, 4, True),
        (None, "two words", 1, 4, False),
        (6, "words two", 1, 6, True),
        (7, "É", 1, 7, True),
        (8, "é", 1, 8, True),
        (9, None, 0, 9, True),
        (10, " ", 0, 10, True),
        (11, "twice", 1, 11, True),
        (11, "twice", 1, 11, False),
        (None, "nameless", 1, None, True),
        (12, long_text, 199_996, 12, True),
        (13, f"{long_text} more", 199_997, 12, False),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [case[:2] for case in cases]),
        "kept",
        "component",
        "leads",
        "signature",
    )
    grouped_df = group_near_duplicates(docs_df, percent=85).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )
    assert_same_rows(
        grouped_df,
        [
            (doc_id, n_shingles, root, doc_id == root)
            for doc_id, _, n_shingles, root, _ in cases
        ],
    )
    deduped_df = drop_near_duplicates(docs_df, percent=85)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduped_df.select("doc_id", "text"), [case[:2] for case in cases if case[-1]]
    )


def test_minhash_signatures_approximate_jaccard_similarity(spark):
    tokens = words(random.Random(3), 1004)
    docs_df = make_documents_df(
        spark, [(1, " ".join(tokens[:804])), (2, " ".join(tokens[200:]))]
    )
    a, b = (
        np.frombuffer(row[0].signature, "<u2")
        for row in docs_df.select(minhash_summary(5, 3000, seed=0)).collect()
    )
    assert (a == b).mean() == pytest.approx(0.6, abs=0.03)


def test_lsh_forest_splits_only_large_regions(spark):
    paths = {
        "a": "1111aa",
        "b": "1111bb",
        "c": "2222cc",
        "d": "2222cd",
        "e": "2222ee",
        "f": "3333ff",
    }
    paths |= dict.fromkeys("xyz", "444444")
    signatures_df = create_small_dataframe(
        spark,
        [(node, path.encode("utf-16-le")) for node, path in paths.items()],
        "node string, signature binary",
    )
    neighbours_df = find_forest_neighbours(
        signatures_df, LSHForest(trees=1, region_sets=2)
    )
    expected = [
        ("a", False, [], None, None),
        ("b", False, ["a"], "a", 4),
        ("c", False, [], None, None),
    ]
    expected += [
        ("d", False, ["c"], "c", 5),
        ("x", True, None, None, None),
        ("y", True, None, "x", 6),
    ]
    assert_same_rows(neighbours_df, [*expected, ("z", True, None, "y", 6)])


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
