"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Each line is good or bad. Its unary logit is linear in the features of the line and its two neighbours, and a transition
penalty applies when adjacent labels differ. Forward-backward gives each line's marginal probability of being good, and
the document score is their length-weighted mean. Only documents are labelled, so line labels are latent and the CRF
is trained on its marginals (Domke, "Learning graphical model parameters with approximate marginal inference", 2013).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_count, size

from emberline.functions.arrays import to_list_array, expand_runs
from emberline.llm.corpus import (
    is_held_out,
    sample_labelled_documents,
    read_documents,
    read_training_labels,
    with_struct_fields,
)
from emberline.llm.descent import minimise_with_adam, sigmoid
from emberline.llm.layout import CHAR_CLASSES, TextLayout
from emberline.llm.texts import (
    TextBlock,
    as_struct,
    is_first_occurrence,
    factorize_pairs,
    per_text,
)

LINE_FEATURES = (
    *CHAR_CLASSES,
    "blank",
    "words",
    "word_length",
    "short_words",
    "reused_words",
    "repeated",
    "finished",
)
GOOD_SCORE_THRESHOLD = 0.3

_REG_PARAM = 0.02
_MIN_PROBABILITY = 1e-4


class LineModel(NamedTuple):
    """CRF parameters. ``weights`` has one row per feature and columns for the previous, current and next line."""

    weights: np.ndarray
    bias: float
    switch_cost: float

    @classmethod
    def from_vector(cls, params: np.ndarray) -> LineModel:
        return cls(params[:-2].reshape(-1, 3), float(params[-2]), float(params[-1]))


class ForwardBackward:
    """Vectorised forward-backward over a batch of binary label chains, in logit space.

    The backward pass is the forward pass over the reversed chains, so both run in a single loop. Step k processes
    the k-th line of every chain that is long enough.
    """

    def __init__(self, lengths: np.ndarray):
        self.lines = int(lengths.sum())
        positions = expand_runs(np.concatenate([lengths, lengths[::-1]]))[1]
        self._steps = np.split(
            np.argsort(positions, kind="stable"), np.cumsum(np.bincount(positions))
        )[1:-1]

    def _folded(self, bidirectional: np.ndarray) -> np.ndarray:
        return bidirectional[: self.lines] + bidirectional[self.lines :][::-1]

    def sweep(self, unary_logits: np.ndarray, switch_cost: float) -> np.ndarray:
        """Return the forward beliefs followed by the reversed backward beliefs. Both include the line's unary logit."""
        beliefs = np.concatenate([unary_logits, unary_logits[::-1]])
        for indices in self._steps:
            previous = beliefs[indices - 1]
            beliefs[indices] += np.logaddexp(previous + switch_cost, 0) - np.logaddexp(
                previous, switch_cost
            )
        return beliefs

    def marginals(self, unary_logits: np.ndarray, beliefs: np.ndarray) -> np.ndarray:
        return sigmoid(self._folded(beliefs) - unary_logits)

    def slopes(
        self, beliefs: np.ndarray, switch_cost: float, grad_logits: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Backpropagate the loss gradient from the marginal logits to the unary logits and ``switch_cost``."""
        p_stay = sigmoid(beliefs + switch_cost)
        p_switch = sigmoid(beliefs - switch_cost)
        grad_beliefs = np.concatenate([grad_logits, grad_logits[::-1]])
        grad_messages = np.zeros(len(beliefs))
        message_derivatives = p_stay - p_switch
        for indices in reversed(self._steps):
            grad_messages[indices - 1] = grad_beliefs[indices]
            grad_beliefs[indices - 1] += (
                grad_beliefs[indices] * message_derivatives[indices - 1]
            )
        return self._folded(grad_beliefs) - grad_logits, float(
            grad_messages @ (p_stay + p_switch - 1)
        )


class LineFeatures:
    """A batch of documents as per-line ``features`` and ``sizes`` in characters, with line ``counts`` per document."""

    def __init__(self, features: np.ndarray, sizes: np.ndarray, counts: np.ndarray):
        self.features = features
        self.sizes = sizes
        self.counts = counts
        self._document, positions = expand_runs(counts)
        self._linked = positions[1:] > 0
        self._share = sizes / np.maximum(self._per_document(sizes), 1)[self._document]
        self._chains = ForwardBackward(counts)

    @classmethod
    def of(cls, texts: TextBlock) -> LineFeatures:
        layout = TextLayout(texts)
        char_class_counts = layout.line_characters()
        sizes = char_class_counts.sum(axis=1)
        word_counts = np.maximum(layout.line_words, 1)
        is_repeated_word = ~is_first_occurrence(
            factorize_pairs(layout.word_line, layout.word_numbers)
        )
        features = [
            np.sqrt(char_class_counts / np.maximum(sizes, 1)[:, None]),
            sizes == 0,
            np.log(word_counts) / 5,
            np.log1p(sizes / word_counts) / 2,
            layout.per_line(layout.short_words()) / word_counts,
            layout.per_line(is_repeated_word) / word_counts,
            layout.repeated_lines(),
            layout.finished_lines(),
        ]
        return cls(np.column_stack(features), sizes, np.bincount(layout.line_text))

    def _per_document(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self._document, values, len(self.counts))

    def _own_log_odds(self, model: LineModel) -> np.ndarray:
        prev_line_terms, unary_logits, next_line_terms = (
            self.features @ model.weights
        ).T
        unary_logits = unary_logits + model.bias
        unary_logits[1:] += prev_line_terms[:-1] * self._linked
        unary_logits[:-1] += next_line_terms[1:] * self._linked
        return unary_logits

    def judged(self, model: LineModel) -> tuple[np.ndarray, np.ndarray]:
        """Return each line's probability of being good and each document's score."""
        unary_logits = self._own_log_odds(model)
        line_probs = self._chains.marginals(
            unary_logits, self._chains.sweep(unary_logits, model.switch_cost)
        )
        return line_probs, np.clip(self._per_document(line_probs * self._share), 0, 1)

    def gradient(self, model: LineModel, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the summed cross-entropy loss between document scores and labels."""
        unary_logits = self._own_log_odds(model)
        beliefs = self._chains.sweep(unary_logits, model.switch_cost)
        line_probs = self._chains.marginals(unary_logits, beliefs)
        scores = self._per_document(line_probs * self._share)
        grad_scores = (1 - labels) / (1 - scores + _MIN_PROBABILITY) - labels / (
            scores + _MIN_PROBABILITY
        )
        grad_logits = (
            grad_scores[self._document] * self._share * line_probs * (1 - line_probs)
        )
        grad_unary, grad_switch_cost = self._chains.slopes(
            beliefs, model.switch_cost, grad_logits
        )
        grad_terms = np.zeros((len(unary_logits), 3))
        grad_terms[:-1, 0], grad_terms[:, 1], grad_terms[1:, 2] = (
            grad_unary[1:] * self._linked,
            grad_unary,
            grad_unary[:-1] * self._linked,
        )
        return np.append(
            self.features.T @ grad_terms, [grad_unary.sum(), grad_switch_cost]
        )


def _extract_line_features(texts: TextBlock) -> pa.Array:
    lines = LineFeatures.of(texts)
    rows = np.column_stack([lines.sizes, lines.features]).astype(np.float32)
    return to_list_array(pa.array(rows.ravel()), lines.counts * rows.shape[1])


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5_000,
    max_lines: int = 200_000,
    steps: int = 120,
) -> LineModel:
    """Fit the CRF to document-level ``labels`` (``doc_id``, ``label``; 1 is good).

    Training uses a sample of at most ``max_documents`` whole documents with at most ``max_lines`` lines in total.
    If there are no usable labels, the model predicts a probability of 0.5 for every line.
    """
    line_count = regexp_count("text", lit("\n")) + 1
    sample = sample_labelled_documents(
        docs, labels, max_documents, line_count, max_lines
    )
    table = (
        sample.select(
            "draw",
            "label",
            per_text(_extract_line_features, "array<float>").alias("rows"),
        )
        .toArrow()
        .sort_by("draw")
    )
    rows = table["rows"].combine_chunks()
    n_columns = len(LINE_FEATURES) + 1
    matrix = rows.flatten().to_numpy().reshape(-1, n_columns).astype(float)
    lines = LineFeatures(
        matrix[:, 1:], matrix[:, 0], rows.value_lengths().to_numpy() // n_columns
    )
    train_labels = table["label"].to_numpy()

    def gradient(params: np.ndarray) -> np.ndarray:
        return (
            lines.gradient(LineModel.from_vector(params), train_labels)
            + _REG_PARAM * params
        )

    return LineModel.from_vector(
        minimise_with_adam(
            gradient, np.zeros(3 * len(LINE_FEATURES) + 2), steps, rate=0.3
        )
    )


def score_lines(docs: DataFrame, model: LineModel) -> DataFrame:
    """Add ``line_scores``, every line's probability of being good, and ``score``, their length-weighted mean.

    Null, empty and blank texts score 0. Rows are scored independently on their full text alone, so IDs may be null
    or duplicated and identical texts get the same score. Empty input returns an empty result.
    """

    def score_batch(texts: TextBlock) -> pa.Array:
        lines = LineFeatures.of(texts)
        line_probs, scores = lines.judged(model)
        return as_struct(
            score=scores,
            line_scores=to_list_array(
                pa.array(line_probs.astype(np.float32)), lines.counts
            ),
        )

    return with_struct_fields(
        docs, per_text(score_batch, "struct<score:double, line_scores:array<float>>")
    )


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's quality score and bad line count, using a CRF trained without the held-out labels."""
    docs = read_documents(spark, tables)
    return score_lines(
        docs, fit_line_model(docs, read_training_labels(spark, tables, "quality"))
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= GOOD_SCORE_THRESHOLD).cast("int").alias("predicted"),
        size("line_scores").alias("n_lines"),
        size(F.filter("line_scores", lambda prob: prob < 0.5)).alias("n_bad_lines"),
    )
