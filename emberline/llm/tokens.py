"""Tokenise documents and split them into pieces that fit in a training sequence."""

from __future__ import annotations

import os
import re
from array import array
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline
from tokenizers import Tokenizer

from emberline.functions.arrays import to_list_array, expand_runs, run_offsets
from emberline.llm.texts import Spans, TextBlock, as_struct, factorize_values, per_text

ID_BYTES = 4

_BLOCK_BYTES = 4 << 20
_CACHED_WORDS = 500_000
_LONGEST_CACHED_WORD = 40
# Latin letters followed by optional trailing punctuation.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!#$%&*,.:;?]*)")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def _encode(tokenizer: Tokenizer, texts: list[bytes]) -> list[bytes]:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    decoded = (text.decode(errors="replace") for text in texts)
    ids: list[bytes] = []
    while batch := list(islice(decoded, 1024)):
        ids += (
            array("I", encoding.ids).tobytes()
            for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        )
    return ids


class _WordEncoder:
    """Word-level encoder that caches common words in two flat arrays of bounded size.

    Normalisation and pre-tokenisation dominate tokenizer runtime, so plain words skip both: they are mapped through a
    character translation table and passed directly to the tokenizer's model. This fast path is disabled if its output
    differs from the full tokenizer's on a set of probe words.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer, self._spelling = tokenizer, {}
        self._words = self._ids = pa.array([], pa.large_binary())
        if tokenizer.normalizer and tokenizer.pre_tokenizer:
            characters = list(filter(_PLAIN_WORD.fullmatch, map(chr, range(256))))
            for character in characters:
                parts = tokenizer.pre_tokenizer.pre_tokenize_str(
                    tokenizer.normalizer.normalize_str(character)
                )
                self._spelling[ord(character)] = "".join(part for part, _ in parts)
            probe_words = [
                template.format(char).encode()
                for char in characters
                for template in ("{0}", "Ab{0}{0}", "{0}b,.")
            ]
            if self._encoded(probe_words) != _encode(tokenizer, probe_words):
                self._spelling = {}

    def _encoded(self, words: list[bytes]) -> list[bytes]:
        char_map = self._spelling
        tokenize = self._tokenizer.model.tokenize
        matches = [
            char_map and _PLAIN_WORD.fullmatch(word.decode(errors="replace"))
            for word in words
        ]
        fallback_ids = iter(
            _encode(
                self._tokenizer,
                [word for word, match in zip(words, matches) if not match],
            )
        )

        def encode_plain_word(parts: tuple[str, ...]) -> bytes:
            return array(
                "I",
                [
                    token.id
                    for part in parts
                    if part
                    for token in tokenize(part.translate(char_map))
                ],
            ).tobytes()

        return [
            encode_plain_word(match.groups()) if match else next(fallback_ids)
            for match in matches
        ]

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        # Common words tend to appear first, so nothing is evicted once the cache is full.
        cacheable_indices = np.flatnonzero(
            pc.binary_length(words).to_numpy() <= _LONGEST_CACHED_WORD
        )
        indices_to_cache = cacheable_indices[: _CACHED_WORDS - len(self._words)]
        if len(indices_to_cache):
            self._words = pa.concat_arrays([self._words, words.take(indices_to_cache)])
            self._ids = pa.concat_arrays([self._ids, ids.take(indices_to_cache)])

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word. ``words`` must not contain duplicates."""
        positions = pc.index_in(self._words, words)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        cached_ids = self._ids.filter(positions.is_valid())
        new_words = words.take(miss_indices)
        new_ids = pa.array(self._encoded(new_words.to_pylist()), pa.large_binary())
        self._remember(new_words, new_ids)
        return pa.concat_arrays([cached_ids, new_ids]).take(
            np.argsort(np.append(hit_indices, miss_indices))
        )


def _tokenize_texts(
    texts: TextBlock, tokenizer: Tokenizer, by_word: _WordEncoder | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the token count of each text."""
    spans = texts.words() if by_word else Spans(texts.bounds[:-1], texts.bounds[1:] - 1)
    codes, uniques = factorize_values(texts.cut(spans))
    encoded = (
        by_word(uniques)
        if by_word
        else pa.array(_encode(tokenizer, uniques.to_pylist()), pa.large_binary())
    )
    _, offsets, data = encoded.take(codes).buffers()
    bounds = (
        np.frombuffer(offsets, np.int64)[np.searchsorted(spans.start, texts.bounds)]
        // ID_BYTES
    )
    return np.frombuffer(data, np.uint32, bounds[-1]), np.diff(bounds)


def _split_into_pieces(
    ids: np.ndarray, token_counts: np.ndarray, capacity: int
) -> pa.Array:
    piece_counts = -(-token_counts // capacity)
    doc_indices, piece_indices = expand_runs(piece_counts)
    starts = piece_indices * capacity
    offsets = np.append(run_offsets(token_counts)[doc_indices] + starts, len(ids))
    buffers = [
        None,
        pa.py_buffer(offsets * ID_BYTES),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    packed_ids = pa.Array.from_buffers(pa.large_binary(), len(piece_indices), buffers)
    return to_list_array(
        as_struct(
            piece=piece_indices, start=starts, length=np.diff(offsets), ids=packed_ids
        ),
        piece_counts,
    )


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Tokenise documents into one row per piece: ``doc_id``, ``piece``, ``start`` offset, ``length`` and ``ids``.

    ``end_id`` is appended to each document's token ids, so a null or empty text yields one piece of length 1. Only
    documents longer than ``capacity`` are split, into full pieces and a remainder. ``ids`` holds little-endian unsigned
    32-bit integers. Each input row is a separate document, even if its id is null or duplicated. Other columns are
    dropped.

    ``by_word`` tokenises each distinct word once, which is many times faster. It produces the same ids only if the
    tokenizer splits on whitespace and discards it.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Python workers reuse their copy of a broadcast variable, so the word cache persists across tasks.
    broadcast_encoders = docs.sparkSession.sparkContext.broadcast(
        (tokenizer, _WordEncoder(tokenizer) if by_word else None)
    )

    def tokenize_block(texts: TextBlock) -> pa.Array:
        ids, token_counts = _tokenize_texts(texts, *broadcast_encoders.value)
        return _split_into_pieces(
            np.insert(ids, np.cumsum(token_counts), end_id), token_counts + 1, capacity
        )

    return_type = "array<struct<piece:int, start:long, length:long, ids:binary>>"
    pieces = docs.select(
        "doc_id",
        per_text(tokenize_block, return_type, col("text"), _BLOCK_BYTES).alias(
            "pieces"
        ),
    )
    return pieces.select("doc_id", inline("pieces"))
