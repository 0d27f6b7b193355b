"""Toxicity classification with multiple-instance learning: a document is toxic if any of its sentences is.

A sentence's log odds are a bias plus the weights of its terms, and a document's score is the noisy-OR of its sentences.
Fitting that score to document labels trains the sentence model, which can then identify the offending sentences.
Weights are non-negative, so adding non-toxic words cannot mask toxic ones.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    log,
    make_valid_utf8,
    octet_length,
    zeroifnull,
)

from emberline.functions.arrays import to_list_array, expand_runs
from emberline.llm.corpus import (
    is_held_out,
    sample_labelled_documents,
    read_documents,
    read_training_labels,
    with_struct_fields,
)
from emberline.llm.descent import minimise_with_adam, sigmoid
from emberline.llm.texts import (
    NEWLINE,
    Spans,
    TextBlock,
    as_struct,
    block_ranges,
    is_first_occurrence,
    is_whitespace,
    factorize_pairs,
    factorize_values,
    per_text,
)

TOXICITY_THRESHOLD = 0.5

# Prefixes of these lengths are used as terms alongside the full word, so weights generalise to inflected forms.
_STEM_LENGTHS = (3, 4, 5, 6, 7)
# Probability of a toxic label that no sentence explains. Keeps label noise from being attributed to non-toxic words.
_LEAK_PROBABILITY = 0.005
_REG_PARAM = 0.1
_INITIAL_BIAS = -5.0
_MIN_ATTRIBUTION = 2.5
_NON_TOXIC_SENTENCES = 1_000_000
_BLOCK_BYTES = 4 << 20

_IS_WORD_BYTE = np.arange(256) >= 0x80
_IS_WORD_BYTE[list((string.ascii_letters + string.digits).encode())] = True


class ToxicityModel(NamedTuple):
    """Sentence model parameters. A term is a lowercase word plus a space, or a word prefix. Unlisted terms have weight 0."""

    terms: list[str]
    weights: np.ndarray
    bias: float


class _Sentences:
    """A text block split into sentences and words. Sentences end at a line end, or at ``.``, ``!`` or ``?`` plus whitespace."""

    def __init__(self, texts: TextBlock):
        data = texts.data
        punct_offsets = np.flatnonzero(
            (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
        )
        sentence_ends = np.union1d(
            punct_offsets[is_whitespace(data[punct_offsets + 1])],
            np.flatnonzero(data == NEWLINE),
        )
        in_word = _IS_WORD_BYTE.take(data)
        # Treat U+2000 to U+2FFF (dashes, quotation marks, invisible spaces and symbols) as word separators.
        in_word[np.flatnonzero(data[:-2] == 0xE2)[:, None] + np.arange(3)] = False
        words = Spans.where(in_word)

        word_counts = words.counts(np.append(0, sentence_ends + 1))
        word_counts = word_counts[word_counts > 0]
        last_word_indices = np.cumsum(word_counts) - 1
        self.spans = Spans(
            words.start[last_word_indices - word_counts + 1],
            words.stop[last_word_indices],
        )
        self.text = self.spans.owners(texts.bounds)
        self.word_sentence = expand_runs(word_counts)[0]
        self.word_numbers, unique_words = factorize_values(texts.cut(words))
        cleaned_words = pc.replace_substring_regex(
            unique_words.view(pa.large_string()), r"[^\pL\pN]+", ""
        )
        self._words = pc.binary_join_element_wise(
            pc.utf8_lower(cleaned_words).cast(pa.string()), "", " "
        )

    def terms(self) -> Iterator[pa.Array]:
        """Yield the distinct words, then their prefixes for each stem length (null where the word is too short)."""
        yield self._words
        lengths = pc.utf8_length(self._words)
        for stem_length in _STEM_LENGTHS:
            yield pc.if_else(
                pc.greater(lengths, stem_length),
                pc.utf8_slice_codeunits(self._words, 0, stem_length),
                None,
            )

    def hits(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and term index of every occurrence of a ``vocabulary`` term, in order."""
        term_indices = np.column_stack(
            [
                pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
                for terms in self.terms()
            ]
        )
        word_indices = np.flatnonzero(
            (term_indices >= 0).any(axis=1)[self.word_numbers]
        )
        term_indices = term_indices[self.word_numbers[word_indices]]
        return (
            self.word_sentence[word_indices[np.nonzero(term_indices >= 0)[0]]],
            term_indices[term_indices >= 0],
        )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's total and toxic document frequencies for each block of labelled texts."""
    for batch in batches:
        for rows in block_ranges(batch["text"], _BLOCK_BYTES):
            sentences = _Sentences(TextBlock.from_arrow(batch["text"][rows]))
            doc_indices, is_toxic = (
                sentences.text[sentences.word_sentence],
                batch["label"][rows].to_numpy() == 1,
            )
            is_first_word = is_first_occurrence(
                factorize_pairs(doc_indices, sentences.word_numbers)
            )
            doc_indices, word_codes = (
                doc_indices[is_first_word],
                sentences.word_numbers[is_first_word],
            )
            for terms in sentences.terms():
                term_codes, unique_terms = factorize_values(terms.fill_null(""))
                is_first_term = is_first_occurrence(
                    factorize_pairs(doc_indices, term_codes[word_codes])
                )
                counts = (
                    np.bincount(
                        term_codes[word_codes[mask]], minlength=len(unique_terms)
                    )
                    for mask in (is_first_term, is_first_term & is_toxic[doc_indices])
                )
                yield pa.record_batch(
                    [unique_terms, *counts], ["term", "documents", "toxic"]
                )


def _select_candidate_terms(sample: DataFrame, max_terms: int) -> list[str]:
    """Return the terms most strongly associated with toxic documents, ranked by log-likelihood ratio."""
    doc_count, toxic_count = sample.agg(count("*"), count_if(col("label") == 1)).first()
    base_rate = (toxic_count + 1) / (doc_count + 2)
    term_counts = (
        sample.select(make_valid_utf8("text").alias("text"), "label")
        .mapInArrow(_count_terms, "term string, documents long, toxic long")
        .groupBy("term")
        .agg(F.sum("documents").alias("documents"), F.sum("toxic").alias("toxic"))
        .where((col("term") != "") & (col("toxic") > base_rate * col("documents")))
    )
    toxic_rate = col("toxic") / col("documents")
    non_toxic_count = col("documents") - col("toxic")
    llr = col("toxic") * log(toxic_rate / base_rate) + zeroifnull(
        non_toxic_count * log((1 - toxic_rate) / (1 - base_rate))
    )
    return [
        row.term
        for row in term_counts.orderBy(llr.desc(), "term").limit(max_terms).collect()
    ]


class _DocumentBags:
    """Labelled documents as bags of sentences with their candidate terms. ``params`` holds the term weights, then the bias."""

    def __init__(self, bags: pa.Table, num_terms: int):
        self.terms = num_terms
        self._toxic = bags["label"].to_numpy() == 1
        hits = bags["hits"].combine_chunks()
        hit_document = hits.value_parent_indices().to_numpy()
        hit_sentence, self._hit_term = (
            field.to_numpy().astype(np.int64) for field in hits.flatten().flatten()
        )
        self._hit_sentence = factorize_pairs(hit_document, hit_sentence)
        self._document = hit_document[is_first_occurrence(self._hit_sentence)]
        # Sentences without a candidate term all have log odds equal to the bias, so only their count is needed.
        self._plain = bags["sentences"].to_numpy() - np.bincount(
            self._document, minlength=len(bags)
        )

    def _judged(self, params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence log odds and each document's hazard, the negative log probability of a non-toxic label."""
        log_odds = params[-1] + np.bincount(
            self._hit_sentence, params[self._hit_term], len(self._document)
        )
        candidate_hazard = np.bincount(
            self._document, np.logaddexp(log_odds, 0), len(self._plain)
        )
        return (
            log_odds,
            _LEAK_PROBABILITY
            + self._plain * np.logaddexp(params[-1], 0)
            + candidate_hazard,
        )

    def _per_term(self, sentence_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._hit_term, sentence_values[self._hit_sentence], self.terms
        )

    def gradient(self, params: np.ndarray, non_toxic_sentences: int = 0) -> np.ndarray:
        """Return the gradient of the regularised loss, with ``non_toxic_sentences`` extra negatives as a pseudo-count."""
        log_odds, hazard = self._judged(params)
        grad_hazard = np.where(self._toxic, -1 / np.expm1(np.minimum(hazard, 50)), 1.0)
        grad_log_odds = grad_hazard[self._document] * sigmoid(log_odds)
        grad_bias = grad_log_odds.sum() + (
            grad_hazard @ self._plain + non_toxic_sentences
        ) * sigmoid(params[-1])
        return np.append(self._per_term(grad_log_odds) + _REG_PARAM, grad_bias)

    def blame(self, params: np.ndarray) -> np.ndarray:
        """Return, for each term, the number of toxic labels attributed to the sentences containing it."""
        log_odds, hazard = self._judged(params)
        return self._per_term(
            (self._toxic / hazard)[self._document] * np.logaddexp(log_odds, 0)
        )


def _fit_noisy_or(bags: _DocumentBags, steps: int) -> tuple[np.ndarray, float]:
    """Fit the weights and bias that maximise the regularised likelihood of the document labels.

    The first pass starts from a relatively high bias, so that even a few examples increase the weights. Terms with
    several toxic labels attributed to them are then refitted, with a bias low enough that length alone does not make a
    document toxic.
    """
    lower_bounds = np.append(np.zeros(bags.terms), -np.inf)
    initial_fit = minimise_with_adam(
        bags.gradient,
        np.append(np.zeros(bags.terms), _INITIAL_BIAS),
        steps,
        rate=0.5,
        lowest=lower_bounds,
    )
    active_mask = np.append(
        (initial_fit[:-1] > 0) & (bags.blame(initial_fit) >= _MIN_ATTRIBUTION), True
    )
    warm_start = (
        initial_fit
        * active_mask
        * max(1, -np.log(_NON_TOXIC_SENTENCES) / min(initial_fit[-1], _INITIAL_BIAS))
    )
    params = minimise_with_adam(
        lambda x: bags.gradient(x, _NON_TOXIC_SENTENCES) * active_mask,
        warm_start,
        steps // 2,
        0.3,
        lower_bounds,
    )
    return params[:-1], float(params[-1])


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_bytes: int = 128 << 20,
    max_terms: int = 2_000,
    steps: int = 300,
) -> ToxicityModel:
    """Fit a sentence-level model to document ``labels`` (``doc_id``, ``label``; 1 is toxic).

    Training uses a sample of at most ``max_documents`` whole documents totalling at most ``max_bytes``, and the
    ``max_terms`` terms most associated with the toxic ones. A term needs three toxic examples to get a weight. If no
    term qualifies, the model classifies nothing as toxic.
    """
    sample = sample_labelled_documents(
        docs, labels, max_documents, octet_length("text"), max_bytes
    )
    vocabulary = pa.array(_select_candidate_terms(sample, max_terms), pa.string())

    def build_bags(texts: TextBlock) -> pa.Array:
        sentences = _Sentences(texts)
        sentence_indices, term_indices = sentences.hits(vocabulary)
        hits = to_list_array(
            as_struct(sentence=sentence_indices, term=term_indices),
            np.bincount(sentences.text[sentence_indices], None, texts.size),
        )
        return as_struct(sentences=sentences.spans.counts(texts.bounds), hits=hits)

    return_type = "struct<sentences:long, hits:array<struct<sentence:int, term:int>>>"
    bags = with_struct_fields(
        sample, per_text(build_bags, return_type, make_valid_utf8("text"), _BLOCK_BYTES)
    ).drop("text")
    weights, bias = _fit_noisy_or(
        _DocumentBags(bags.toArrow().sort_by("draw"), len(vocabulary)), steps
    )
    return ToxicityModel(
        vocabulary.filter(weights > 0).to_pylist(), weights[weights > 0], bias
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add each document's toxicity ``score`` and its ``offending`` sentences.

    ``offending`` lists the sentences that are toxic on their own, each with its ``score`` and the ``start`` and ``stop``
    of its words as zero-based UTF-8 byte offsets. A text without words, including a null or empty one, scores 0. Rows
    are scored independently using only their text, so ids may be null or duplicated and identical texts get the same
    score. Empty input returns an empty result.
    """

    def score_block(texts: TextBlock) -> pa.Array:
        sentences = _Sentences(texts)
        sentence_indices, term_indices = sentences.hits(
            pa.array(model.terms, pa.string())
        )
        log_odds = model.bias + np.bincount(
            sentence_indices, model.weights[term_indices], len(sentences.text)
        )
        probabilities = sigmoid(log_odds)
        is_toxic = probabilities >= TOXICITY_THRESHOLD
        doc_indices = sentences.text[is_toxic]
        start, stop = (
            offsets[is_toxic] - texts.bounds[doc_indices] for offsets in sentences.spans
        )
        return as_struct(
            score=1
            - np.exp(
                -np.bincount(sentences.text, np.logaddexp(log_odds, 0), texts.size)
            ),
            offending=to_list_array(
                as_struct(start=start, stop=stop, score=probabilities[is_toxic]),
                np.bincount(doc_indices, None, texts.size),
            ),
        )

    return_type = "struct<score:double, offending:array<struct<start:long, stop:long, score:double>>>"
    return with_struct_fields(
        docs, per_text(score_block, return_type, make_valid_utf8("text"), _BLOCK_BYTES)
    )


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's toxicity and offending sentences, using a model trained without the held-out labels."""
    docs = read_documents(spark, tables)
    return score_toxicity(
        docs, fit_toxicity_model(docs, read_training_labels(spark, tables, "toxic"))
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "offending",
    )
