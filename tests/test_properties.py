"""The array routines that run inside tasks, on inputs that Hypothesis makes up."""

from __future__ import annotations

import io
import math

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from emberline.functions.arrays import rechunk_batches
from emberline.operators.box_tree import BoxSearch, BoxTrees

deterministic_settings = settings(database=None, deadline=None, derandomize=True)

coordinates = st.floats(allow_nan=False, allow_infinity=False)
geometries = st.none() | st.lists(
    st.lists(st.tuples(coordinates, coordinates), max_size=6), min_size=1, max_size=3
)
names = st.none() | st.text(max_size=20).map(lambda text: f"{text}.")
records = st.tuples(
    names,
    st.none() | st.integers(-(2**63), 2**63 - 1),
    st.none() | st.floats(),
    geometries,
)
lattice_points = st.lists(
    st.tuples(st.integers(0, 2), st.integers(-9, 9), st.integers(-9, 9)), max_size=120
)


@deterministic_settings
@given(lattice_points, lattice_points, st.sampled_from([0.5, 1.0, 5.0, 40.0]))
def test_box_searches_equal_comparing_all_pairs(queries, targets, reach):
    def trees(points):
        groups, *position = np.array(points, int).reshape(-1, 3).T
        return BoxTrees(np.array(position, float), groups)

    counts = [
        sum(q[0] == t[0] and math.dist(q, t) <= reach for t in targets) for q in queries
    ]
    shared = sorted({point[0] for point in queries} & {point[0] for point in targets})
    search = BoxSearch(trees(queries), trees(targets), reach)
    assert list(search.summarize()[0]) == counts
    assert list(search.touching()) == [
        any(n for q, n in zip(queries, counts) if q[0] == group) for group in shared
    ]


@deterministic_settings
@given(
    st.lists(st.lists(st.integers(0, 9), max_size=9), max_size=9), st.integers(1, 12)
)
def test_chunks_keep_all_rows_in_order(batches, size):
    given_batches = (
        pa.record_batch({"value": pa.array(batch, pa.int64())}) for batch in batches
    )
    values = [value for batch in batches for value in batch]
    chunks = [
        chunk["value"].to_pylist() for chunk in rechunk_batches(given_batches, size)
    ]
    assert chunks == [
        values[start : start + size] for start in range(0, len(values), size)
    ]
