"""Sets of word shingles as 64-bit hashes, and their MinHash signatures."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from emberline.functions.arrays import to_list_array, expand_runs, run_offsets
from emberline.llm.texts import (
    TextBlock,
    as_struct,
    is_first_occurrence,
    factorize_values,
    per_text,
    mix_hashes,
)

# Number of bytes stored per MinHash value in a signature.
VALUE_BYTES = 2


def _shingle_hashes(
    texts: TextBlock, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct shingle hashes, and the shingle count per text."""
    words = texts.words()
    lowercased = texts._replace(
        data=np.frombuffer(texts.data.tobytes().lower(), np.uint8)
    )
    word_ids, distinct = factorize_values(lowercased.cut(words))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct.to_pylist()), np.uint64, len(distinct)
    )[word_ids]

    word_counts = words.counts(texts.bounds)
    text_ids, positions = expand_runs(word_counts)
    words_remaining = word_counts[text_ids] - positions
    hashes = np.zeros(len(text_ids), np.uint64)
    for offset in range(shingle_size):
        hashes = mix_hashes(
            hashes + np.roll(word_hashes, -offset) * (words_remaining > offset)
        )
    is_shingle_start = (words_remaining >= shingle_size) | (positions == 0)
    text_ids = text_ids[is_shingle_start]
    hashes = hashes[is_shingle_start]
    distinct = is_first_occurrence(
        factorize_values(hashes + text_ids.astype(np.uint64))[0]
    )
    return hashes[distinct], np.bincount(text_ids[distinct], minlength=texts.size)


def _rows_as_bytes(matrix: np.ndarray) -> pa.Array:
    arrow_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(arrow_type, len(matrix), [None, pa.py_buffer(matrix)])


def shingle_set(shingle_size: int) -> Column:
    """Return the distinct hashes of the ``shingle_size``-word shingles in ``text``, after ASCII lowercasing.

    A text with fewer words produces a single shingle, and a text with no words produces none.
    """

    def compute_shingles(texts: TextBlock) -> pa.Array:
        hashes, counts = _shingle_hashes(texts, shingle_size)
        return to_list_array(pa.array(hashes.view(np.int64)), counts)

    return per_text(compute_shingles, "array<long>")


def minhash_summary(shingle_size: int, num_perm: int, seed: int) -> Column:
    """Summarize the ``shingle_set`` as ``n_shingles``, a 128-bit digest (``node``) and a MinHash ``signature``."""
    multipliers = np.random.default_rng(seed).integers(
        0, 1 << 32, num_perm, np.uint32
    ) | np.uint32(1)

    def compute_summary(texts: TextBlock) -> pa.Array:
        hashes, counts = _shingle_hashes(texts, shingle_size)
        has_words = counts > 0
        starts = run_offsets(counts)[has_words]
        digests = np.zeros((texts.size, 2), "<u8")
        signatures = np.zeros((texts.size, num_perm), f"<u{VALUE_BYTES}")
        digests[has_words] = np.column_stack(
            [np.add.reduceat(part, starts) for part in (hashes, mix_hashes(hashes))]
        )
        hashes32 = (hashes >> np.uint64(32)).astype(np.uint32)
        signatures[has_words] = np.column_stack(
            [np.minimum.reduceat(hashes32 * mult, starts) for mult in multipliers]
        )
        return as_struct(
            n_shingles=counts,
            node=_rows_as_bytes(digests),
            signature=_rows_as_bytes(signatures),
        )

    return per_text(
        compute_summary, "struct<n_shingles:long, node:binary, signature:binary>"
    )
