"""Find repeated substrings in a bounded string collection by merging per-shard Burrows-Wheeler transforms (BWTs).

Suffixes are only sorted within each shard. The merge refines the interleave of the shards' rows by one symbol per
pass (Holt and McMillan, "Merging of multi-string BWTs with applications", 2014). The pass that separates two adjacent
rows gives their longest common prefix (LCP) length (Egidi and Manzini, "Lightweight BWT and LCP merging via the Gap
algorithm", 2017). Each pass visits only rows whose block just split, so long repeats cost no more than short ones.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# String terminator. Other symbols are word ids or byte values plus one, which is safe as valid UTF-8 has no byte 255.
SEPARATOR = 0


def _is_run_start(values: np.ndarray) -> np.ndarray:
    starts = np.empty(len(values), bool)
    starts[:1] = True
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build a shard's suffix array, sorted on at least ``depth`` symbols, using prefix doubling on tied suffixes."""
    size = len(symbols)
    sorted_depth = 8 // symbols.itemsize
    padded = np.append(symbols, np.zeros(8, np.uint8)).astype(
        f">u{symbols.itemsize}", copy=False
    )
    key = np.ndarray(size, ">u8", padded, strides=symbols.itemsize).astype(np.uint64)
    suffixes = np.empty(size, np.int64)
    rank = np.zeros(size + 1, np.int64)
    slots = tied = np.arange(size)
    while len(tied):
        order = np.argsort(key)
        suffixes[slots] = tied = tied[order]
        if sorted_depth >= depth:
            break
        starts = _is_run_start(key[order])
        rank[tied] = np.maximum.accumulate(slots * starts) + 1
        unresolved = np.flatnonzero(~(starts & np.append(starts[1:], True)))
        slots, tied = slots[unresolved], tied[unresolved]
        key = rank[tied] << 32 | rank[np.minimum(tied + sorted_depth, size)]
        sorted_depth *= 2
    return suffixes


def merge_transforms(
    transforms: Sequence[np.ndarray], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge BWTs and return the row interleave and the LCP of each merged row with its predecessor.

    Rows that match on their first ``depth`` symbols, or up to the end of their strings, form a block, within which the
    LCP is reported as ``depth``. The interleave maps each row to the exclusive end of its block in merged order.
    """
    last_column = np.concatenate(transforms)
    size = len(last_column)
    # Per-shard last-to-first (LF) mapping: maps each row to the row of the suffix that is one symbol longer.
    lf_mapping, offset = np.empty(size, np.int64), 0
    for transform in transforms:
        lf_mapping[offset + np.argsort(transform, kind="stable")] = np.arange(
            offset, offset + len(transform)
        )
        offset += len(transform)

    block_end = np.full(size, size)
    start_by_end = np.zeros(size + 1, np.int64)
    lcp = np.full(size + 1, depth)
    rows, source_block = np.arange(size), last_column
    for prefix_length in range(depth):
        # Bucketing the rows that just moved by their preceding symbol gives the order of the extended suffixes.
        prev_symbols = last_column[rows]
        order = np.argsort(prev_symbols, kind="stable")[
            np.count_nonzero(prev_symbols == SEPARATOR) if prefix_length else 0 :
        ]
        if not len(order):
            break
        rows = lf_mapping[rows[order]]
        old_end = block_end[rows]

        # Rows with the same source block split off the front of their current block. The rest keep its end position.
        run_starts = np.flatnonzero(
            _is_run_start(old_end) | _is_run_start(source_block[order])
        )
        sizes = np.append(run_starts[1:], len(rows)) - run_starts
        parent_end = old_end[run_starts]
        start = (
            start_by_end[parent_end]
            + run_starts
            - np.maximum.accumulate(run_starts * _is_run_start(parent_end))
        )
        end = start + sizes
        np.maximum.at(start_by_end, parent_end, end)
        start_by_end[end] = start
        lcp[end[end != parent_end]] = prefix_length

        block_end[rows] = source_block = np.repeat(end, sizes)
        moved = np.flatnonzero(source_block != old_end)
        rows = rows[moved]
        source_block = source_block[moved]
    lcp[0] = 0
    return block_end, lcp[:size]


def find_repeat_starts(
    shards: Sequence[np.ndarray], string_counts: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask over the concatenated shards marking where a repeated substring of ``window`` symbols starts.

    Each shard is a sequence of separator-terminated strings; ``string_counts`` gives each string's occurrence count.
    """
    suffix_arrays = [build_suffix_array(shard, window) for shard in shards]
    interleave, lcp = merge_transforms(
        [shard[order - 1] for shard, order in zip(shards, suffix_arrays)], window
    )

    offsets = np.cumsum([0, *map(len, shards)])
    interval_ids = np.empty(len(lcp), np.int64)
    positions = np.concatenate(
        [order + offset for order, offset in zip(suffix_arrays, offsets)]
    )
    interval_ids[positions] = np.cumsum(lcp < window)[interleave - 1]

    ends = np.flatnonzero(np.concatenate(shards) == SEPARATOR)
    lengths = np.diff(ends, prepend=-1)
    has_full_window = np.repeat(ends, lengths) - np.arange(len(interval_ids)) >= window
    return (
        has_full_window
        & (np.bincount(interval_ids, np.repeat(string_counts, lengths)) > 1)[
            interval_ids
        ]
    )
