"""Text blocks stored as flat byte arrays, for vectorized word and line splitting without a per-row Python loop."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BLOCK_BYTES = 1 << 20
NEWLINE = ord("\n")


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the word separator bytes: space, tab and the ASCII line breaks."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class Spans(NamedTuple):
    """Disjoint byte ranges of a block, in ascending order."""

    start: np.ndarray
    stop: np.ndarray

    @classmethod
    def where(cls, mask: np.ndarray) -> Spans:
        """Return the maximal runs of true values in ``mask``."""
        edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
        return cls(edges[::2], edges[1::2])

    def counts(self, bounds: np.ndarray) -> np.ndarray:
        """Count the spans that start between each pair of consecutive bounds."""
        return np.diff(np.searchsorted(self.start, bounds))

    def owners(self, bounds: np.ndarray) -> np.ndarray:
        """Return the index of the last bound at or before each span's start."""
        return np.repeat(np.arange(len(bounds) - 1), self.counts(bounds))


class TextBlock(NamedTuple):
    """Concatenated texts, each terminated by a newline so that no word or line crosses a text boundary."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, values: pa.Array) -> TextBlock:
        """Build a block from a string or binary array, which must not contain nulls."""
        empty, newline = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
        _, offsets, data = pc.binary_join_element_wise(
            values.cast(pa.large_binary()), empty, newline
        ).buffers()
        bounds = np.frombuffer(offsets, np.int64, len(values) + 1)
        return cls(np.frombuffer(data, np.uint8, bounds[-1]), bounds)

    @property
    def size(self) -> int:
        return len(self.bounds) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds) - 1

    def words(self) -> Spans:
        return Spans.where(~is_whitespace(self.data))

    def lines(self) -> Spans:
        """Return the spans of all lines, including empty ones, without their trailing newlines."""
        stop = np.flatnonzero(self.data == NEWLINE)
        return Spans(np.append(0, stop[:-1] + 1), stop)

    def cut(self, spans: Spans) -> pa.Array:
        """Extract the bytes of each span."""
        offsets = np.append(np.column_stack(spans).ravel(), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        with_gaps = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        return with_gaps.take(np.arange(0, len(with_gaps), 2))


def factorize_values(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode values, returning zero-based codes and the distinct values in order of first appearance."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode each pair of ``factorize_values`` codes as a single code."""
    return factorize_values(left << 32 | right)[0]


def is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the first occurrence of each code produced by ``factorize_values``."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to 64-bit values, for chaining hashes."""
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def block_ranges(values: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Return consecutive row slices of about ``block_bytes`` each. A text is never split, regardless of its size."""
    end_offsets = np.cumsum(pc.binary_length(values).to_numpy() + 1)
    start_rows = np.flatnonzero(
        np.diff(end_offsets // block_bytes, prepend=-1)
    ).tolist()
    return map(slice, start_rows, [*start_rows[1:], len(values)])


def per_text(
    func: Callable[[TextBlock], pa.Array],
    return_type: str,
    text: Column | str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to blocks of texts in an Arrow UDF, producing one ``return_type`` value per text.

    Null text is treated as empty. Results are yielded per block, so a worker never buffers a whole batch's output.
    """
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for row_slice in block_ranges(values, block_bytes):
                yield func(TextBlock.from_arrow(values[row_slice])).cast(arrow_type)
        # The worker is reused across tasks and would otherwise retain the memory that Arrow has freed.
        pa.default_memory_pool().release_unused()

    content = (col(text) if isinstance(text, str) else text).cast("binary")
    # Marked non-deterministic only to stop Spark from evaluating the UDF again for a filter on its result.
    return arrow_udf(process_batches, data_type).asNondeterministic()(
        coalesce(content, lit(b""))
    )


def as_struct(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.RecordBatch.from_pydict(fields).to_struct_array()
