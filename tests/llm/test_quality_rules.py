"""Tests that quality counts match the reference SQL and that the decision list recovers the true labelling rules."""

from __future__ import annotations

import logging
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import coalesce, col, expr, when

from emberline.llm import duckdb_sql
from emberline.llm.decision_list import (
    Condition,
    Rule,
    first_matching_rule,
    learn_rules,
)
from emberline.llm.quality_rules import (
    BASE_COUNTS,
    drop_low_quality,
    apply_quality_rules,
    learn_quality_rules,
    quality_verdicts,
)
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_documents_df,
    random_low_quality_text,
    make_labels_df,
    random_prose,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan


def make_numbered_words(count):
    return " ".join(f"w{i:06d}" for i in range(count))


def test_sample_corpus_counts_match_duckdb(spark, tables):
    verdicts = quality_verdicts(spark, tables)
    assert_same_rows(
        verdicts.drop("kept", "rejected_by"),
        run_sql(duckdb_sql.BASE_QUALITY_COUNTS, tables),
    )


def test_edge_case_rows_match_hand_computed_counts(spark):
    rules = [Rule((Condition("symbols_per_word", True, 0.5),))]
    # Fields: doc_id, text, counts (words, word characters, symbols, repeated lines, words in repeated windows), rejection reason.
    cases = [
        (1, None, 0, 0, 0, 0, 0, "too few words"),
        (None, "", 0, 0, 0, 0, 0, "too few words"),
        (2, "a a a a", 4, 4, 0, 0, 4, "too few words"),
        (3, "a b c\n\n \n \na b c\na b c\r", 9, 9, 0, 1, 9, "too few words"),
        (4, "é🙂 <x>\x0b#", 2, 7, 3, 0, 0, "too few words"),
        (5, make_numbered_words(49), 49, 343, 0, 0, 0, "too few words"),
        (6, make_numbered_words(50), 50, 350, 0, 0, 0, None),
        (6, make_numbered_words(50), 50, 350, 0, 0, 0, None),
        (
            7,
            f"{make_numbered_words(45)} {make_numbered_words(15)}",
            60,
            420,
            0,
            0,
            30,
            None,
        ),
        (
            8,
            f"{make_numbered_words(44)} {make_numbered_words(15)}",
            59,
            413,
            0,
            0,
            30,
            "repetition",
        ),
        (
            9,
            make_numbered_words(50).replace("w", "$"),
            50,
            350,
            50,
            0,
            0,
            "symbols_per_word > 0.5",
        ),
        (
            10,
            f"{make_numbered_words(300_000)} {make_numbered_words(3)}",
            300_003,
            2_100_021,
            0,
            0,
            6,
            None,
        ),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [case[:2] for case in cases]),
        "n_words",
        "KEPT",
        "rejected_by",
    )
    verdicts = apply_quality_rules(docs, rules).toArrow()
    assert_extra_columns_preserved(verdicts)
    expected = [
        (
            case[0],
            *case[2:],
            case[-1] in ("too few words", "repetition"),
            case[-1] is None,
        )
        for case in cases
    ]
    assert_same_rows(
        verdicts.select(["doc_id", *BASE_COUNTS, "rejected_by", "base_failed", "kept"]),
        expected,
    )
    filtered_docs = drop_low_quality(docs, rules)
    assert (
        filtered_docs.dtypes == docs.dtypes
        and get_executed_plan(filtered_docs).count("ArrowEvalPython") == 1
    )
    assert_same_rows(filtered_docs.select("doc_id"), [(6,), (6,), (7,), (10,)])


def test_learns_conjunctions_from_noisy_labels_and_evaluates_them_in_spark(spark):
    def make_examples(seed):
        a, b, c, noise = np.random.default_rng(seed).random((4, 4000))
        return (
            {"a": a, "b": b, "c": c},
            ((a > 0.6) & (b <= 0.3)) | (c > 0.9),
            noise < 0.02,
        )

    train_features, true_labels, flip_mask = make_examples(0)
    rules = learn_rules(train_features, true_labels ^ flip_mask)
    assert 2 <= len(rules) <= 4
    holdout_features, true_labels, _ = make_examples(1)
    column_expr = first_matching_rule(
        rules, {name: col(name) for name in holdout_features}
    )
    sql_expr = coalesce(*(when(expr(str(rule)), str(rule)) for rule in rules))
    column_matches, sql_matches = (
        spark.createDataFrame(pa.table(holdout_features))
        .select(column_expr, sql_expr)
        .toArrow()
        .columns
    )
    assert column_matches == sql_matches
    assert (column_matches.is_valid().to_numpy() == true_labels).mean() > 0.985


def test_learns_no_rules_from_random_labels():
    a, b, noise = np.random.default_rng(0).random((3, 4000))
    assert learn_rules({"a": a, "b": b, "same": np.ones(4000)}, noise < 0.15) == []


def test_learned_rules_reject_all_low_quality_types_and_are_logged(spark, caplog):
    rng = random.Random(0)
    texts = [
        random_low_quality_text(rng, i) if i % 4 == 0 else random_prose(rng)
        for i in range(600)
    ]
    docs = make_documents_df(spark, enumerate(texts))
    with caplog.at_level(logging.INFO, "emberline"):
        rules = learn_quality_rules(
            docs, make_labels_df(spark, [(n, int(n % 4 > 0)) for n in range(300)])
        )
    assert f"quality rule 1 rejects {rules[0]}" in caplog.messages
    assert_same_rows(
        drop_low_quality(docs, rules).select("doc_id"),
        [(n,) for n in range(600) if n % 4],
    )


@pytest.mark.parametrize("marks", [[], [(1, 0)], [(1, 1)]])
def test_learns_no_rules_without_both_label_classes(spark, marks):
    assert (
        learn_quality_rules(
            make_documents_df(spark, [(1, make_numbered_words(60))]),
            make_labels_df(spark, marks),
        )
        == []
    )
    assert apply_quality_rules(make_documents_df(spark, []), []).toArrow().num_rows == 0
