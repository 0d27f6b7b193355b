"""An interpretable quality filter: two base rules plus a decision list learned from labelled documents."""

from __future__ import annotations

import logging
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, isnull, lit, when

from emberline.llm.corpus import (
    pack_row,
    sample_labelled_documents,
    read_documents,
    read_training_labels,
)
from emberline.llm.decision_list import Rule, first_matching_rule, learn_rules
from emberline.llm.layout import CHAR_CLASSES, TextLayout
from emberline.llm.texts import (
    TextBlock,
    as_struct,
    is_first_occurrence,
    factorize_pairs,
    per_text,
)

log = logging.getLogger(__name__)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
QUALITY_COLUMNS = (*BASE_COUNTS, "base_failed", "kept", "rejected_by")

# Features available to the rules, each defined as a (numerator, denominator) pair of counts.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "shouts_per_word": ("n_shouts", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "other_character_share": ("n_other_characters", "word_chars"),
    "words_per_line": ("n_words", "n_lines"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "finished_line_share": ("n_finished_lines", "n_lines"),
}
_COUNTS = sorted({count for ratio in RATIOS.values() for count in ratio})


def _in_repeated_windows(word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a repeated trigram. Word IDs must not be shared between texts."""
    trigram_ids = factorize_pairs(
        factorize_pairs(word_ids[:-2], word_ids[1:-1]), word_ids[2:]
    )
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[
        np.flatnonzero(np.bincount(trigram_ids)[trigram_ids] > 1)[:, None]
        + np.arange(3)
    ] = True
    return is_covered


def _compute_text_counts(texts: TextBlock) -> pa.Array:
    layout = TextLayout(texts)
    char_counts = dict(zip(CHAR_CLASSES, layout.line_characters().T))
    word_ids = factorize_pairs(layout.line_text[layout.word_line], layout.word_numbers)
    per_line_counts = {
        "n_words": layout.line_words,
        "word_chars": sum(char_counts.values()),
        "n_symbols": char_counts["symbol"],
        "n_shouts": char_counts["shout"],
        "n_capitals": char_counts["upper"],
        "n_digits": char_counts["digit"],
        "n_other_characters": char_counts["other"],
        "n_repeat_words": layout.per_line(_in_repeated_windows(word_ids)),
        "n_distinct_words": layout.per_line(is_first_occurrence(word_ids)),
        "n_short_words": layout.per_line(layout.short_words()),
        "n_lines": layout.line_words > 0,
        "n_dup_lines": layout.repeated_lines(),
        "n_finished_lines": layout.finished_lines(),
    }
    return as_struct(
        **{
            name: layout.per_text(per_line_counts[name].astype(np.int64))
            for name in _COUNTS
        }
    )


def _counts_column() -> Column:
    return per_text(
        _compute_text_counts, f"struct<{', '.join(f'{name}:long' for name in _COUNTS)}>"
    ).alias("counts")


def _ratio_columns() -> dict[str, Column]:
    counts = col("counts")
    return {
        name: counts[numer] / greatest(counts[denom], lit(1))
        for name, (numer, denom) in RATIOS.items()
    }


def _base_failure_reason() -> Column:
    words = col("counts.n_words")
    repeated = col("counts.n_repeat_words")
    return when(words < MIN_WORDS, "too few words").when(
        100 * repeated > MAX_REPEATED_PERCENT * words, "repetition"
    )


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_documents: int = 20_000
) -> list[Rule]:
    """Learn rules that reject documents labelled 0, training only on documents that pass the base rules.

    ``labels`` has the columns ``doc_id`` and ``label``. Training uses full-text statistics from at most
    ``max_documents`` documents. Returns no rules unless both classes are present.
    """
    examples = (
        sample_labelled_documents(docs, labels, max_documents)
        .select("draw", "label", _counts_column())
        .where(_base_failure_reason().isNull())
        .withColumns(_ratio_columns())
        .drop("counts")
        .toArrow()
        .sort_by("draw")
    )
    rules = learn_rules(
        {name: examples[name].to_numpy() for name in RATIOS},
        examples["label"].to_numpy() == 0,
    )
    for rule_number, rule in enumerate(rules, 1):
        log.info("quality rule %d rejects %s", rule_number, rule)
    return rules


def _judged(docs: DataFrame, row: Column, rules: Sequence[Rule]) -> DataFrame:
    rejected_by = coalesce(
        _base_failure_reason(), first_matching_rule(rules, _ratio_columns())
    )
    return docs.select(row, _counts_column()).withColumn("rejected_by", rejected_by)


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add full-text counts and the ``base_failed``, ``kept`` and ``rejected_by`` columns to each document.

    The base rules reject texts with fewer than 50 words, or with over half of their words in repeated trigrams. Null
    and empty texts have no words and are rejected. Each row is evaluated independently using only its text, so IDs
    may be null or duplicated. Empty input produces an empty result. No shuffle is required.
    """
    return _judged(docs, pack_row(docs.columns, without=QUALITY_COLUMNS), rules).select(
        "row.*",
        *(f"counts.{name}" for name in BASE_COUNTS),
        _base_failure_reason().isNotNull().alias("base_failed"),
        isnull("rejected_by").alias("kept"),
        "rejected_by",
    )


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass ``apply_quality_rules``, with their original columns unchanged."""
    return (
        _judged(docs, pack_row(docs.columns), rules)
        .where(isnull("rejected_by"))
        .select("row.*")
    )


def corpus_quality_rules(spark: SparkSession, tables: str) -> list[Rule]:
    """Learn rules from the corpus's quality labels, excluding the held-out set."""
    return learn_quality_rules(
        read_documents(spark, tables), read_training_labels(spark, tables, "quality")
    )


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's counts, whether it passes the quality rules, and any rule that rejected it."""
    evaluated = apply_quality_rules(
        read_documents(spark, tables), corpus_quality_rules(spark, tables)
    )
    return evaluated.select("doc_id", *QUALITY_COLUMNS)
