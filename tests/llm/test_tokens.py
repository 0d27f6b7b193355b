"""Tests that word-by-word encoding produces the same token ids as the tokenizer."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from emberline.llm import tokens
from emberline.llm.packing import TOKENIZER
from tests.llm.support import column_by_id, random_prose


@pytest.mark.parametrize("splits_otherwise", [False, True])
def test_plain_word_fast_path_matches_tokenizer(few_tables, splits_otherwise):
    tokenizer = Tokenizer.from_file(tokens.get_tokenizer_path(TOKENIZER))
    if splits_otherwise:
        tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    # Synthetic test data: random combinations of letters, diacritics, punctuation, contractions and special tokens.
    rng, fragments = random.Random(0), [
        *"aZsßÀÞÿ×ªİΣ\u0301.,!#&7'",
        "'ll",
        "<|endoftext|>",
    ]
    random_words = [
        "".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(10_000)
    ]
    words = sorted(
        set(
            " ".join(
                [*random_words, *column_by_id(few_tables, "documents", "text").values()]
            )
            .encode()
            .split()
        )
    )
    encoder = tokens._WordEncoder(tokenizer)
    assert bool(encoder._spelling) != splits_otherwise
    first_pass, second_pass = (
        encoder(pa.array(words, pa.large_binary())).to_pylist() for _ in range(2)
    )
    assert first_pass == second_pass == tokens._encode(tokenizer, words)


def test_full_cache_stays_bounded_and_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_CACHED_WORDS", 150)
    tokenizer = Tokenizer.from_file(tokens.get_tokenizer_path(TOKENIZER))
    rng = random.Random(0)
    encoder = tokens._WordEncoder(tokenizer)
    oversized_word = b"x" * 500
    for words in (
        [],
        *(
            sorted({oversized_word, *random_prose(rng).encode().split()})
            for _ in range(6)
        ),
        [],
    ):
        assert encoder(
            pa.array(words, pa.large_binary())
        ).to_pylist() == tokens._encode(tokenizer, words)
    assert len(encoder._words) == len(encoder._ids) == 150
    assert oversized_word not in encoder._words.to_pylist()
