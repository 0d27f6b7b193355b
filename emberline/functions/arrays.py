"""Small numpy and Arrow helpers for the steps that run on record batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def run_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each run begins when runs of these lengths are laid end to end."""
    return np.cumsum(counts) - counts


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of those runs, the run that it belongs to and its place within the run."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - run_offsets(counts)[owner]


def rechunk_batches(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The batches regrouped into tables of ``rows`` rows; the last one may be shorter."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*held, batch])
        while table.num_rows >= rows:
            yield table.slice(0, rows)
            table = table.slice(rows)
        held = table.to_batches() if table.num_rows else []
    if held:
        yield pa.Table.from_batches(held)


class Rings(NamedTuple):
    """A column of geometries as flat arrays."""

    rings_per_shape: np.ndarray
    vertices_per_ring: np.ndarray
    x: np.ndarray
    y: np.ndarray

    @classmethod
    def from_arrow(cls, geometries: pa.Array) -> Rings:
        """A null geometry becomes one without rings."""
        rings = geometries.flatten()
        x, y = rings.flatten().flatten()
        return cls(
            geometries.value_lengths().fill_null(0).to_numpy(),
            rings.value_lengths().to_numpy(),
            x.to_numpy(zero_copy_only=False),
            y.to_numpy(zero_copy_only=False),
        )

    def to_arrow(self, missing: list[bool] | None = None) -> pa.Array:
        """The column again, with null for the geometries marked ``missing``."""
        vertices = pa.StructArray.from_arrays(
            [pa.array(self.x), pa.array(self.y)], names=["x", "y"]
        )
        return to_list_array(
            to_list_array(vertices, self.vertices_per_ring),
            self.rings_per_shape,
            missing,
        )

    def shapes(self) -> Iterator[list[np.ndarray]]:
        """Each geometry as a list of rings, a ring being an array of (x, y) rows."""
        rings = np.split(
            np.column_stack([self.x, self.y]), np.cumsum(self.vertices_per_ring)
        )
        for first, count in zip(
            run_offsets(self.rings_per_shape), self.rings_per_shape
        ):
            yield rings[first : first + count]


def flatten_lists(lists: pa.ChunkedArray) -> np.ndarray:
    """The values of a column of lists, end to end."""
    return pc.list_flatten(lists).to_numpy()


def to_list_array(
    values: pa.Array, counts: np.ndarray, missing: list[bool] | None = None
) -> pa.Array:
    """The values cut into consecutive lists of the given lengths."""
    offsets = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
    return pa.ListArray.from_arrays(
        offsets, values, mask=None if missing is None else pa.array(missing, pa.bool_())
    )
