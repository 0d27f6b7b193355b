"""Split texts into segments so that identical windows always fall in segments with the same fingerprint.

A window's anchor is its fixed-length substring with the smallest hash (Schleimer, Wilkerson and Aiken,
"Winnowing", 2003). It depends only on the window's symbols, and adjacent windows usually share it. Symbols
are either bytes or words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from emberline.functions.arrays import to_list_array, expand_runs
from emberline.llm.bwt import SEPARATOR
from emberline.llm.texts import (
    Spans,
    TextBlock,
    as_struct,
    factorize_values,
    mix_hashes,
)

SEGMENTS_SCHEMA = "array<struct<start:int, stop:int, fingerprint:long, recurs:boolean>>"

# Hashes are computed in chunks of this size so that they fit in the CPU cache regardless of text length.
_STRIDE = 1 << 15


class EncodedWords(NamedTuple):
    """Texts encoded as 1-based word ids. ``places`` holds each word's byte span within its original text."""

    texts: TextBlock
    places: Spans
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: TextBlock) -> EncodedWords:
        words = texts.words()
        word_ids, vocabulary = factorize_values(texts.cut(words))
        counts = words.counts(texts.bounds)
        ends = np.cumsum(counts)
        text_offsets = np.repeat(texts.bounds[:-1], counts)
        symbols = np.insert(word_ids + 1, ends, SEPARATOR).astype(
            np.min_scalar_type(len(vocabulary))
        )
        byte_spans = Spans(
            *(
                np.insert(offsets - text_offsets, ends, texts.lengths)
                for offsets in words
            )
        )
        return cls(
            TextBlock(symbols, np.append(0, np.cumsum(counts + 1))),
            byte_spans,
            vocabulary,
        )


def to_byte_ranges(
    text_offsets: np.ndarray, start: np.ndarray, stop: np.ndarray, places: Spans | None
) -> list[np.ndarray]:
    """Convert a block's symbol ranges to byte ranges relative to each text. Pass ``places`` only for word symbols."""
    return (
        [start - text_offsets, stop - text_offsets]
        if places is None
        else [places.start[start], places.stop[stop - 1]]
    )


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` symbols using prefix doubling."""
    width = data.itemsize
    hashed_length = 8 // width if length * width >= 8 else 1
    hashes = np.ndarray(
        len(data) - hashed_length + 1, f"<u{hashed_length * width}", data, strides=width
    ).astype(np.uint64)
    while hashed_length < length:
        step = min(hashed_length, length - hashed_length)
        hashes = mix_hashes(hashes[:-step] + np.uint64(hashed_length)) + hashes[step:]
        hashed_length = hashed_length + step
    return mix_hashes(hashes)


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_anchor_runs(
    data: np.ndarray, window: int, anchor_length: int
) -> list[np.ndarray]:
    """Return the start and hash of each run of windows sharing an anchor, and the windows after which it recurs."""
    data = np.append(data, np.zeros(window, np.uint8))
    chunks = []
    for offset in range(0, len(data) - window, _STRIDE):
        hashes = _substring_hashes(
            data[offset : offset + _STRIDE + window], anchor_length
        )
        anchors = _sliding_minima(hashes, window - anchor_length + 1)
        same_anchor = anchors[1:] == anchors[:-1]
        starts = np.flatnonzero(np.append(offset == 0, ~same_anchor))
        recurrences = np.flatnonzero(
            same_anchor & (hashes[: len(same_anchor)] == anchors[:-1])
        )
        chunks.append((starts + offset, anchors[starts], recurrences + offset))
    return [np.concatenate(parts) for parts in zip(*chunks)]


def segments(
    texts: TextBlock, window: int, anchor_length: int, places: Spans | None = None
) -> pa.Array:
    """Split each text into segments shorter than two windows, with every window in exactly one segment.

    ``recurs`` flags segments whose anchor repeats, a necessary condition for duplicate windows within a segment.
    """
    run_start, run_hash, recurrences = _find_anchor_runs(
        texts.data, window, anchor_length
    )
    windows_end = np.maximum(texts.bounds[1:] - window, texts.bounds[:-1])
    boundaries = np.unique(np.concatenate([run_start, texts.bounds, windows_end]))
    text_index = np.searchsorted(texts.bounds, boundaries[:-1], side="right") - 1
    window_counts = np.diff(boundaries) * (boundaries[:-1] < windows_end[text_index])

    run_index, index_in_run = expand_runs(-(-window_counts // window))
    first_window = boundaries[run_index] + index_in_run * window
    text_index = text_index[run_index]
    last_window = np.minimum(first_window + window, boundaries[run_index + 1]) - 1
    start, stop = to_byte_ranges(
        texts.bounds[text_index], first_window, last_window + window, places
    )
    segment_structs = as_struct(
        start=start,
        stop=stop,
        fingerprint=run_hash[
            np.searchsorted(run_start, first_window, side="right") - 1
        ].view(np.int64),
        recurs=np.searchsorted(recurrences, last_window)
        > np.searchsorted(recurrences, first_window),
    )
    return to_list_array(segment_structs, np.bincount(text_index, minlength=texts.size))


def word_segments(texts: TextBlock, window: int, anchor_length: int) -> pa.Array:
    """Split texts like ``segments``, with both lengths in words. ``start`` and ``stop`` remain byte offsets."""
    encoded, byte_spans, vocabulary = EncodedWords.of(texts)
    # Word ids are local to a block, whereas word hashes are stable across blocks.
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, [b"", *vocabulary.to_pylist()]), np.uint64
    )
    return segments(
        encoded._replace(data=hashes[encoded.data]), window, anchor_length, byte_spans
    )
