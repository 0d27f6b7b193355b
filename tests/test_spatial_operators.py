"""Tests comparing the spatial operators with brute-force reference implementations."""

from __future__ import annotations

import math
import random
from itertools import combinations, product

import numpy as np
import pytest

from emberline.operators.box_tree import BoxSearch, BoxTrees
from emberline.operators.coverage import compute_covered_area
from emberline.operators.nearest_region import find_nearest_region
from emberline.operators.overlay import overlay
from emberline.operators.proximity import NeighbourSearch
from emberline.operators.topology import is_self_intersecting, find_shared_borders
from emberline.sources.tables import GEOMETRY, create_small_dataframe
from tests.support import (
    assert_same_rows,
    box,
    distance_to_edge,
    classify_point,
    ring,
    collect_rows,
    signed_area,
)

SHAPES = {
    "ell": [ring((0, 0), (0, 10), (4, 10), (4, 4), (10, 4), (10, 0))],
    "neighbour": [box(10, 0, 14, 4)[::-1]],
    "lake with island": [box(-6, -6, -2, -2), box(-8, -8, 0, 0), box(-5, -5, -3, -3)],
    "overlapping diamond": [ring((8, 2), (11, 5), (14, 2), (11, -1))],
    "bow tie": [ring((-8, 2), (-2, 8), (-2, 2), (-8, 8))],
    "open": [box(6, 6, 9, 9)[:-1]],
    "flat": [ring((0, 11), (5, 11), (9, 11))],
    "empty": [],
}


def make_layer_df(spark, shapes):
    return create_small_dataframe(
        spark, shapes.items(), f"geoid string, geometry {GEOMETRY}"
    )


def make_points_df(spark, points):
    return create_small_dataframe(spark, points, "x double, y double")


def make_star_ring(rng, x, y, radius, num_vertices):
    """Return a random concave ring with clockwise winding."""
    angles = [-2 * math.pi * i / num_vertices for i in range(num_vertices)]
    radii = [radius * rng.uniform(0.3, 1) for _ in angles]
    return ring(
        *(
            (x + r * math.cos(angle), y + r * math.sin(angle))
            for r, angle in zip(radii, angles)
        )
    )


def locate_points_brute_force(points, shapes):
    for point in points:
        locations = {
            name: classify_point(point, rings) for name, rings in shapes.items()
        }
        yield *point, sorted(
            name for name in locations if locations[name] == "inside"
        ), "border" in locations.values()


def test_find_nearest_region(spark, either_size):
    rng = random.Random(3)
    shapes = {str(n): [make_star_ring(rng, n, 0, 0.6, 40)] for n in range(4)} | {
        "a": [box(5, 0, 6, 1)],
        "b": [box(6, 0, 7, 1)],
    }
    points = [(rng.uniform(-1, 8), rng.uniform(-1, 1.5)) for _ in range(300)] + [
        (6.0, 1.25),
        (6.0, 0.5),
        (1e99, 0.0),
    ]
    expected = []
    for point in points:
        distances = {
            key: min(distance_to_edge(point, *edge) for edge in zip(r, r[1:]))
            for key, (r,) in shapes.items()
        }
        if (min_distance := min(distances.values())) <= 0.25:
            expected.append(
                (
                    *point,
                    min(
                        key
                        for key in distances
                        if distances[key] <= min_distance + 1e-9
                    ),
                    min_distance,
                )
            )
    assert_same_rows(
        find_nearest_region(
            make_points_df(spark, points),
            make_layer_df(spark, shapes),
            "geoid",
            0.25,
            1e-9,
        ),
        expected,
    )


@pytest.fixture
def crowd(spark, either_size):
    """Return a search and each query's distances to in-range targets. A third of the points form one dense cluster."""
    rng = random.Random(4)

    def generate_points():
        lattice = {
            (rng.randrange(2), rng.randrange(-20, 20) / 2, rng.randrange(-9, 9) / 2)
            for _ in range(400)
        }
        return [
            *lattice,
            *((0, rng.gauss(0, 0.3), rng.gauss(0, 0.3)) for _ in range(200)),
        ]

    queries = {*generate_points(), (5, 0.0, 0.0)}
    targets = {target: n for n, target in enumerate(generate_points())}
    all_distances = {
        query: {
            n: math.dist(query[1:], target[1:])
            for target, n in targets.items()
            if target[0] == query[0]
        }
        for query in queries
    }
    rows = [
        (*point, targets.get(point), point in queries, point in targets)
        for point in queries | targets.keys()
    ]
    points_df = create_small_dataframe(
        spark,
        rows,
        "day int, x double, y double, n int, is_query boolean, is_target boolean",
    )
    neighbours = {
        query: {n: dist for n, dist in distances.items() if dist <= 1}
        for query, distances in all_distances.items()
    }
    return NeighbourSearch(points_df, 1.0, ["day"]), neighbours


def test_neighbour_counts(crowd):
    search, neighbours = crowd
    assert_same_rows(
        search.count(enough=5),
        [(*query, min(len(distances), 5)) for query, distances in neighbours.items()],
    )


def test_neighbour_summaries(crowd):
    search, neighbours = crowd
    expected = [
        (
            *query,
            len(distances),
            min(distances.values(), default=None),
            max(distances.values(), default=None),
        )
        for query, distances in neighbours.items()
    ]
    assert_same_rows(search.summarize(), expected)


def test_nearest_neighbours_with_ties(crowd):
    search, neighbours = crowd
    assert_same_rows(
        search.nearest("n", 1e-9),
        [
            (*q, n, dist)
            for q, distances in neighbours.items()
            for n, dist in distances.items()
            if dist <= min(distances.values()) + 1e-9
        ],
    )


@pytest.mark.parametrize("spread", [0.1, 1.0, 30.0])
def test_deep_box_trees_match_pairwise_distances(spread):
    rng = np.random.default_rng(7)
    queries, targets = (
        rng.normal(0, spread, (2, count)).round(2) for count in (1500, 2000)
    )
    query_groups, target_groups = (rng.geometric(0.6, count) for count in (1500, 2000))
    distances = np.sqrt(((queries[:, :, None] - targets[:, None]) ** 2).sum(axis=0))
    distances = np.ma.masked_array(
        distances, (distances > 1) | (query_groups[:, None] != target_groups)
    )

    search = BoxSearch(
        BoxTrees(queries, query_groups), BoxTrees(targets, target_groups), 1.0
    )
    count, nearest, farthest = search.summarize()
    assert np.array_equal(count, distances.count(axis=1))
    assert np.array_equal(nearest[count > 0], distances.min(axis=1).compressed())
    assert np.array_equal(farthest[count > 0], distances.max(axis=1).compressed())
    assert np.array_equal(search.count(enough=40), np.minimum(count, 40))
    is_nearest = (distances <= distances.min(axis=1, keepdims=True) + 0.005).filled(
        False
    )
    assert sorted(zip(*search.nearest(0.005)[:2])) == list(zip(*np.nonzero(is_nearest)))


def compute_clipped_area(vertices, west, south, east, north):
    """Return the area of a simple ring clipped to a rectangle."""
    for axis, bound, sign in (
        (0, west, 1),
        (0, east, -1),
        (1, south, 1),
        (1, north, -1),
    ):
        clipped = []
        for a, b in zip(map(np.array, vertices), map(np.array, vertices[1:])):
            if sign * (a[axis] - bound) >= 0:
                clipped.append(a)
            if (a[axis] - bound) * (b[axis] - bound) < 0:
                clipped.append(a + (b - a) * (bound - a[axis]) / (b[axis] - a[axis]))
        vertices = clipped + clipped[:1]
    return abs(signed_area(vertices))


def test_overlay_matches_polygon_clipping(spark, either_size):
    def rotate_and_translate(vertices):
        """Apply an area-preserving transform so the rectangles are no longer axis-aligned."""
        return [(-120 + 0.8 * x - 0.6 * y, 35 + 0.6 * x + 0.8 * y) for x, y in vertices]

    rng = random.Random(5)
    fires = {}
    for n in range(25):
        x, y = rng.uniform(-0.5, 2.5), rng.uniform(-0.5, 2.5)
        fires[str(n)] = [
            make_star_ring(rng, x, y, radius, 15)[:: rng.choice([1, -1])]
            for radius in (0.9, 0.2)
        ]
    tiles = {
        f"{x}/{y}": (x, y, x + 1.1, y + 1.1) for x, y in product(range(2), repeat=2)
    }
    expected = []
    for (key, (outer, hole)), (name, tile) in product(fires.items(), tiles.items()):
        area = compute_clipped_area(outer, *tile) - compute_clipped_area(hole, *tile)
        expected.append(
            (key, name, area, area / (abs(signed_area(outer)) - abs(signed_area(hole))))
        )

    fires |= {"flat": [ring((0, 0), (1, 1), (1, 1))], "twice": [box(0, 0, 1, 1)] * 2}
    polygons_df = make_layer_df(
        spark,
        {key: list(map(rotate_and_translate, rings)) for key, rings in fires.items()},
    ).toDF("id", "geometry")
    regions_df = make_layer_df(
        spark,
        {name: [rotate_and_translate(box(*tile))] for name, tile in tiles.items()},
    )
    intersections_df = overlay(polygons_df, "id", regions_df, "geoid").where(
        "share > 1e-7"
    )
    assert_same_rows(intersections_df, [row for row in expected if row[3] > 1e-7])


def test_shared_borders_require_common_edges(spark):
    shapes = {
        "around": [box(0, 0, 4, 4), box(1, 1, 2, 2)[::-1]],
        "city": [box(1, 1, 2, 2)],
        "east": [box(4, 0, 5, 4)],
        "corner": [box(-1, -1, 0, 0)],
        "overlapping": [box(3, 3, 6, 6)],
    }
    assert_same_rows(
        find_shared_borders(make_layer_df(spark, shapes), "geoid"),
        [("around", "city", 4), ("around", "east", 4)],
    )


def test_self_intersection_matches_brute_force(spark):
    def orientation(a, b, c):
        return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])

    def has_crossing_edges(vertices):
        return any(
            orientation(a, b, c) * orientation(a, b, d) < 0
            and orientation(c, d, a) * orientation(c, d, b) < 0
            for (a, b), (c, d) in combinations(zip(vertices, vertices[1:]), 2)
        )

    rng = random.Random(6)
    rings = [
        ring(*((rng.randrange(4), rng.randrange(4)) for _ in range(5)))
        for _ in range(300)
    ]
    rings += [make_star_ring(rng, 0, 0, 1, 200) for _ in range(2)]
    rings[-1][50], rings[-1][52] = rings[-1][52], rings[-1][50]
    result_df = make_layer_df(
        spark, {str(n): [vertices] for n, vertices in enumerate(rings)}
    ).where(is_self_intersecting())
    assert {int(key) for key, _ in collect_rows(result_df)} == {
        n for n, vertices in enumerate(rings) if has_crossing_edges(vertices)
    }


def estimate_covered_area(region, polygons, num_scanlines=20_000):
    """Estimate the covered area using the midpoint rule over horizontal strips from y = -2 to y = 2."""
    y = (np.arange(num_scanlines)[:, None] + 0.5) * 4 / num_scanlines - 2

    def find_crossings(rings):
        x1, y1, x2, y2 = np.array(
            [(*a, *b) for part in rings for a, b in zip(part, part[1:]) if a[1] != b[1]]
        ).T
        x = np.sort(
            np.where((y1 > y) != (y2 > y), x1 + (x2 - x1) * (y - y1) / (y2 - y1), 99)
        )
        return x, np.where(x < 99, np.resize([1, -1], len(x1)), 0)

    (region_x, region_deltas), *polygon_crossings = map(
        find_crossings, [region, *polygons]
    )
    x = np.hstack([region_x, *(x for x, _ in polygon_crossings)])
    deltas = np.hstack(
        [region_deltas * 1000, *(deltas for _, deltas in polygon_crossings)]
    )
    order = np.argsort(x)
    depth = np.cumsum(np.take_along_axis(deltas, order, 1), axis=1)[:, :-1]
    return float(
        (np.diff(np.take_along_axis(x, order, 1)) * (depth > 1000)).sum()
        * 4
        / num_scanlines
    )


@pytest.mark.parametrize("crowd", [3, 100])
def test_covered_area_of_many_overlapping_polygons(spark, crowd):
    rng = random.Random(9)
    regions = {
        "holed": [make_star_ring(rng, 0, 0, 1.9, 40), box(-0.2, -0.2, 0.3, 0.1)[::-1]],
        "east": [make_star_ring(rng, 1, 0, 1, 9)],
    }
    groups = {
        "pile": [
            [make_star_ring(rng, rng.gauss(0, 0.2), rng.gauss(0, 0.2), 0.9, 12)]
            for _ in range(40)
        ],
        None: [
            [make_star_ring(rng, rng.uniform(-1, 1), rng.uniform(-1, 1), 0.4, 7)[::-1]]
            for _ in range(25)
        ],
    }
    polygons_df = create_small_dataframe(
        spark,
        [(name, shape) for name in groups for shape in groups[name]],
        f"name string, geometry {GEOMETRY}",
    )
    actual = {
        row[:2]: row[2]
        for row in collect_rows(
            compute_covered_area(
                polygons_df, "name", make_layer_df(spark, regions), "geoid", crowd
            )
        )
    }
    expected = {
        (key, name): estimate_covered_area(regions[key], groups[name])
        for key in regions
        for name in groups
    }
    assert actual == pytest.approx(expected, rel=2e-5)
