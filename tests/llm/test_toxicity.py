"""Tests that a sentence-level model trained on document labels identifies the offending sentences."""

from __future__ import annotations

import random

import numpy as np
import pytest

from emberline.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_labels_df,
    random_prose,
    with_conflicting_columns,
)

# Synthetic test data: nonsense words used as placeholders for insults.
INSULTS = ("grumbix", "zorfling", "quagwort")


def random_toxic_text(rng, insult):
    words = random_prose(rng).split(" ")
    words.insert(rng.randrange(1, len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        (
            random_toxic_text(rng, INSULTS[doc_id % 3])
            if doc_id % 5 == 0
            else random_prose(rng)
        )
        for doc_id in range(400)
    ]
    # Add label noise: a few non-toxic documents are labelled toxic.
    labels = [
        (doc_id, int(doc_id % 5 == 0 or doc_id % 97 == 1)) for doc_id in range(400)
    ]
    return fit_toxicity_model(
        make_documents_df(spark, enumerate(texts)), make_labels_df(spark, labels)
    )


def test_document_score_is_noisy_or_of_sentence_scores(spark):
    fixed_model = ToxicityModel(["bad ", "wor"], np.log([9.0, 81.0]), np.log(1 / 9))
    (row,) = score_toxicity(
        make_documents_df(
            spark, [(1, "Fine badge, 1.5 kg. So BAD!\n\n… «Worse» été? ")]
        ),
        fixed_model,
    ).collect()
    assert row.score == pytest.approx(1 - 0.9 * 0.5 * 0.1)
    assert (
        row.text.encode()[row.offending[-1].start : row.offending[-1].stop].decode()
        == "«Worse» été"
    )
    assert row.offending[-1].score == pytest.approx(0.9)


def test_flags_only_offending_sentence(spark, model):
    rng = random.Random(1)
    texts = [
        *(random_toxic_text(rng, insult.upper()) for insult in INSULTS),
        *(random_prose(rng) for _ in range(200)),
    ]
    rows = (
        score_toxicity(make_documents_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    for row, insult in zip(rows, INSULTS):
        (span,) = row.offending
        sentence = row.text.encode()[span.start : span.stop].decode()
        assert row.score > 0.5 and insult.upper() in sentence and "." not in sentence
    assert all(row.score < 0.5 and not row.offending for row in rows[len(INSULTS) :])


def test_scores_edge_case_rows(spark, model):
    long_text = random_prose(random.Random(2), lines=20_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "?! …"),
        (4, "grumbix"),
        (4, "grumbix"),
        (5, f"{long_text} you—zorfling"),
        (None, "grumbix"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "score", "Offending"
    )
    result = score_toxicity(docs, model).toArrow().sort_by("doc_id")
    assert_extra_columns_preserved(result)
    *blank_scores, original_score, duplicate_score, long_text_score, null_id_score = (
        result["score"].to_pylist()
    )
    assert (
        blank_scores == [0, 0, 0]
        and original_score == duplicate_score == null_id_score > 0.5
        and long_text_score > 0.5
    )
    assert [len(spans) for spans in result["offending"].to_pylist()] == [
        0,
        0,
        0,
        1,
        1,
        1,
        1,
    ]


def test_long_clean_text_is_not_toxic(spark, model):
    assert (
        score_toxicity(
            make_documents_df(
                spark, [(1, random_prose(random.Random(3), lines=20_000))]
            ),
            model,
        )
        .first()
        .score
        < 0.5
    )


@pytest.mark.parametrize("marks", [[], [(1, 0)]])
def test_score_is_near_zero_without_toxic_training_examples(spark, marks):
    docs = make_documents_df(spark, [(1, "grumbix")])
    model = fit_toxicity_model(docs, make_labels_df(spark, marks))
    assert score_toxicity(docs, model).first().score < 0.01
    assert score_toxicity(make_documents_df(spark, []), model).toArrow().num_rows == 0
