"""Bounding box trees over one task's points, for searching dense areas without comparing all pairs.

Queries and targets are indexed separately and searched by dual-tree traversal. A pair of boxes that is entirely
inside or outside the search radius is resolved in one step, regardless of how many points it contains.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from emberline.functions.arrays import expand_runs, run_offsets

_LEAF_POINTS = 8
_PAIRS_PER_STEP = 4096


class BoxTrees:
    """One k-d tree per group of points, all built together. Box n is the root of the nth entry of ``self.groups``.

    ``points`` has two rows, x and y. Each box contains the points ``order[start : start + size]``.
    """

    def __init__(self, points: np.ndarray, groups: np.ndarray):
        self.count = len(groups)
        self.order = np.argsort(groups, kind="stable")
        self.groups, start, size = np.unique(
            groups[self.order], return_index=True, return_counts=True
        )
        levels = [(start[:0], size[:0], points[:, :0], points[:, :0])]
        while len(start):
            box, offset = expand_runs(size)
            positions = start[box] + offset
            box_points = points.take(self.order[positions], axis=1)
            low, high = (
                ufunc.reduceat(box_points, run_offsets(size), axis=1)
                for ufunc in (np.minimum, np.maximum)
            )
            levels.append((start, size, low, high))

            is_internal = size > _LEAF_POINTS
            to_sort = np.flatnonzero(is_internal[box])
            box, positions = box[to_sort], positions[to_sort]
            split_axis = np.argmax(high - low, axis=0)[box]
            scaled_coord = (box_points[split_axis, to_sort] - low[split_axis, box]) / (
                2 * (high - low)[split_axis, box] + 1e-300
            )
            self.order[positions] = self.order[positions][
                np.argsort(box + scaled_coord)
            ]
            start, size = start[is_internal], size[is_internal]
            left_size = (size + _LEAF_POINTS) // (2 * _LEAF_POINTS) * _LEAF_POINTS
            start, size = np.ravel([start, start + left_size], "F"), np.ravel(
                [left_size, size - left_size], "F"
            )

        self.start, self.size, self.low, self.high = (
            np.concatenate(parts, axis=-1) for parts in zip(*levels)
        )
        # A leaf is its own only child, so traversal can continue until the other tree also reaches a leaf.
        is_internal = self.size > _LEAF_POINTS
        self.children = 1 + is_internal
        self.first_child = np.where(
            is_internal,
            len(self.groups) + 2 * run_offsets(is_internal),
            np.arange(len(is_internal)),
        )
        self._in_order = points.take(self.order, axis=1)

    def representatives(self) -> np.ndarray:
        """Return the index of one point from each group."""
        return self.order[self.start[: len(self.groups)]]

    def contents(self, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the index, x and y of the leaves' points, one column per leaf. Padding entries have x set to NaN."""
        offset = np.arange(_LEAF_POINTS)[:, None]
        size = self.size[leaves]
        positions = self.start[leaves] + np.minimum(offset, size - 1)
        x, y = self._in_order.take(positions, axis=1)
        return self.order[positions], np.where(offset < size, x, np.nan), y


class _BoxPairs(NamedTuple):
    """Pairs of boxes, each with the index of its root pair and its minimum and maximum possible distance."""

    root: np.ndarray
    query: np.ndarray
    target: np.ndarray
    near: np.ndarray
    far: np.ndarray


class _LeafPairs(NamedTuple):
    """Pairs of leaves, with their point indices. ``distance`` is indexed by target offset, query offset and pair."""

    root: np.ndarray
    query: np.ndarray
    target: np.ndarray
    distance: np.ndarray


def _hypot_in_place(dx: np.ndarray, dy: np.ndarray) -> np.ndarray:
    """Compute Euclidean distances, overwriting both arguments to avoid most of a search's memory traffic."""
    dx *= dx
    dx += np.square(dy, out=dy)
    return np.sqrt(dx, out=dx)


class BoxSearch:
    """Radius searches between the trees paired by ``roots``. By default, trees of the same group are paired."""

    def __init__(
        self,
        queries: BoxTrees,
        targets: BoxTrees,
        reach: float,
        roots: tuple | None = None,
    ):
        self._queries = queries
        self._targets = targets
        self._reach = reach
        self._roots = (
            roots
            or np.intersect1d(
                queries.groups, targets.groups, True, return_indices=True
            )[1:]
        )

    def _walk(
        self, should_descend: Callable[[_BoxPairs], np.ndarray]
    ) -> Iterator[_LeafPairs]:
        """Yield leaf pairs, pruning box pairs that are outside the radius or rejected by ``should_descend``."""
        queries, targets = self._queries, self._targets
        stack = [np.stack([np.arange(len(self._roots[0])), *self._roots])]
        while stack:
            _, query, target = pairs = stack.pop()
            if len(query) > _PAIRS_PER_STEP:
                stack += np.array_split(
                    pairs[:, np.argsort(query)],
                    len(query) // _PAIRS_PER_STEP + 1,
                    axis=1,
                )
                continue
            min_delta = targets.low.take(target, axis=1) - queries.high.take(
                query, axis=1
            )
            max_delta = targets.high.take(target, axis=1) - queries.low.take(
                query, axis=1
            )
            min_dist = _hypot_in_place(
                *np.maximum(np.maximum(min_delta, -max_delta), 0)
            )
            max_dist = _hypot_in_place(*np.maximum(max_delta, -min_delta))
            root, query, target = pairs.compress(
                should_descend(_BoxPairs(*pairs, min_dist, max_dist))
                & (min_dist <= self._reach),
                axis=1,
            )

            child_counts = queries.children[query] * targets.children[target]
            if (is_leaf_pair := child_counts == 1).any():
                query_ids, x, y = queries.contents(query[is_leaf_pair])
                target_ids, target_x, target_y = targets.contents(target[is_leaf_pair])
                yield _LeafPairs(
                    root[is_leaf_pair],
                    query_ids,
                    target_ids,
                    _hypot_in_place(target_x[:, None] - x, target_y[:, None] - y),
                )
            if not is_leaf_pair.all():
                pair, child_idx = expand_runs(child_counts * ~is_leaf_pair)
                query, target = query[pair], target[pair]
                query_child, target_child = np.divmod(
                    child_idx, targets.children[target]
                )
                child_pairs = [
                    root[pair],
                    queries.first_child[query] + query_child,
                    targets.first_child[target] + target_child,
                ]
                stack.append(np.stack(child_pairs))

    def _per_query(self, box_counts: np.ndarray) -> np.ndarray:
        """Sum ``box_counts`` over the boxes that contain each query point."""
        queries = self._queries
        deltas = np.zeros(queries.count + 1, np.int64)
        sums = np.empty(queries.count, np.int64)
        np.add.at(deltas, queries.start, box_counts)
        np.subtract.at(deltas, queries.start + queries.size, box_counts)
        sums[queries.order] = np.cumsum(deltas[:-1])
        return sums

    def count(self, enough: int) -> np.ndarray:
        """Count the targets within the radius of each query, capped at ``enough``."""
        box_counts = np.zeros_like(self._queries.size)
        point_counts = np.zeros(self._queries.count, np.int64)

        def should_descend(boxes: _BoxPairs) -> np.ndarray:
            all_in_range = boxes.far <= self._reach
            np.add.at(
                box_counts, boxes.query, self._targets.size[boxes.target] * all_in_range
            )
            return ~all_in_range & (box_counts[boxes.query] < enough)

        for leaves in self._walk(should_descend):
            np.add.at(
                point_counts,
                leaves.query.ravel(),
                (leaves.distance <= self._reach).sum(axis=0).ravel(),
            )
        return np.minimum(point_counts + self._per_query(box_counts), enough)

    def summarize(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's count of targets in range and their min and max distance (valid only if count > 0)."""
        box_counts = np.zeros_like(self._queries.size)
        point_counts = np.zeros(self._queries.count, np.int64)
        nearest_upper_bound = np.full(len(box_counts), np.inf)
        nearest = np.full(len(point_counts), np.inf)
        farthest_lower_bound = np.zeros(len(box_counts))
        farthest = np.zeros(len(point_counts))

        def should_descend(boxes: _BoxPairs) -> np.ndarray:
            all_in_range = boxes.far <= self._reach
            np.minimum.at(nearest_upper_bound, boxes.query, boxes.far)
            np.maximum.at(farthest_lower_bound, boxes.query, boxes.near * all_in_range)
            can_prune = (
                all_in_range
                & (boxes.near > nearest_upper_bound[boxes.query])
                & (boxes.far < farthest_lower_bound[boxes.query])
            )
            np.add.at(
                box_counts, boxes.query, self._targets.size[boxes.target] * can_prune
            )
            return ~can_prune

        for leaves in self._walk(should_descend):
            query = leaves.query.ravel()
            in_range = leaves.distance <= self._reach
            np.add.at(point_counts, query, in_range.sum(axis=0).ravel())
            np.minimum.at(
                nearest, query, np.fmin.reduce(leaves.distance, initial=np.inf).ravel()
            )
            np.maximum.at(
                farthest,
                query,
                np.fmax.reduce(leaves.distance * in_range, initial=0).ravel(),
            )
        return point_counts + self._per_query(box_counts), nearest, farthest

    def nearest(self, tolerance: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query, target and distance for in-range targets within ``tolerance`` of the nearest distance."""
        upper_bound = np.full(len(self._queries.size), np.inf)
        min_dist = np.full(self._queries.count, np.inf)
        candidates = [(np.empty(0, int), np.empty(0, int), np.empty(0))]

        def should_descend(boxes: _BoxPairs) -> np.ndarray:
            np.minimum.at(upper_bound, boxes.query, boxes.far)
            return boxes.near <= upper_bound[boxes.query] + tolerance

        for _, query, target, distance in self._walk(should_descend):
            np.minimum.at(
                min_dist,
                query.ravel(),
                np.fmin.reduce(distance, initial=np.inf).ravel(),
            )
            target_offset, query_offset, pair = np.nonzero(
                distance <= np.minimum(min_dist[query] + tolerance, self._reach)
            )
            candidates.append(
                (
                    query[query_offset, pair],
                    target[target_offset, pair],
                    distance[target_offset, query_offset, pair],
                )
            )
        query, target, distance = map(np.concatenate, zip(*candidates))
        in_tolerance = distance <= min_dist[query] + tolerance
        return query[in_tolerance], target[in_tolerance], distance[in_tolerance]

    def touching(self) -> np.ndarray:
        """Return whether each root pair has any query and target within the radius of each other."""
        has_match = np.zeros(len(self._roots[0]), bool)

        def should_descend(boxes: _BoxPairs) -> np.ndarray:
            has_match[boxes.root[boxes.far <= self._reach]] = True
            return ~has_match[boxes.root]

        for leaves in self._walk(should_descend):
            has_match[
                leaves.root[(leaves.distance <= self._reach).any(axis=(0, 1))]
            ] = True
        return has_match
