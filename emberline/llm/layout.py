"""Extract the words, lines and character classes used to compute quality metrics for a block of texts."""

from __future__ import annotations

import string

import numpy as np

from emberline.llm.texts import (
    TextBlock,
    is_first_occurrence,
    factorize_pairs,
    factorize_values,
)

SYMBOLS = "#*$%&|<>"

_CHAR_CLASS_BYTES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "symbol": SYMBOLS.encode(),
    "pause": b".,;:",
    "shout": b"!?",
    "foreign": bytes(range(0xC0, 0x100)),
}
# Classes of characters within words. A non-ASCII character is counted once as "foreign", by its UTF-8 lead byte.
CHAR_CLASSES = (*_CHAR_CLASS_BYTES, "other")

_BYTE_TO_CHAR_CLASS = np.full(256, CHAR_CLASSES.index("other"), np.uint8)
for _kind, _members in enumerate(_CHAR_CLASS_BYTES.values()):
    _BYTE_TO_CHAR_CLASS[list(_members)] = _kind
_BYTE_TO_CHAR_CLASS[[*string.whitespace.encode(), *range(0x80, 0xC0)]] = len(
    CHAR_CLASSES
)


class TextLayout:
    """A block of texts split into words and lines. ``word_numbers`` holds word ids based on exact matches, not hashes."""

    def __init__(self, texts: TextBlock):
        self.texts = texts
        self.words = texts.words()
        self.lines = texts.lines()
        line_bounds = np.append(self.lines.start, len(texts.data))
        self.line_text = self.lines.owners(texts.bounds)
        self.line_words = self.words.counts(line_bounds)
        self.word_line = self.words.owners(line_bounds)
        self.word_numbers = factorize_values(texts.cut(self.words))[0]

    def per_line(self, word_mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``word_mask`` in each line."""
        return np.bincount(self.word_line[word_mask], minlength=len(self.line_text))

    def per_text(self, line_values: np.ndarray) -> np.ndarray:
        """Sum ``line_values`` for each text. Every text has at least one line."""
        return np.add.reduceat(
            line_values, np.searchsorted(self.line_text, np.arange(self.texts.size))
        )

    def line_characters(self) -> np.ndarray:
        """Count each line's non-whitespace characters by class, in ``CHAR_CLASSES`` order."""
        width = len(CHAR_CLASSES) + 1
        num_lines = len(self.line_text)
        flat_index = np.repeat(
            np.arange(num_lines) * width, self.lines.stop - self.lines.start + 1
        )
        flat_index += _BYTE_TO_CHAR_CLASS.take(self.texts.data)
        return np.bincount(flat_index, minlength=num_lines * width).reshape(
            num_lines, width
        )[:, :-1]

    def repeated_lines(self) -> np.ndarray:
        """Return a mask of non-blank lines that duplicate an earlier line in the same text."""
        line_ids = factorize_pairs(
            self.line_text, factorize_values(self.texts.cut(self.lines))[0]
        )
        return ~is_first_occurrence(line_ids) & (self.line_words > 0)

    def finished_lines(self) -> np.ndarray:
        """Return a mask of lines that end with terminal punctuation or a quotation mark."""
        ends_sentence = np.isin(self.texts.data[self.words.stop - 1], list(b".!?\"'"))
        return (
            self.per_line(ends_sentence & (np.diff(self.word_line, append=-1) != 0)) > 0
        )

    def short_words(self) -> np.ndarray:
        """Return a mask of words of at most three bytes, a proxy for function words in most languages."""
        return self.words.stop - self.words.start <= 3
