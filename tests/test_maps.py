"""Tests for the invariants of boundary simplification, natural breaks classification and vector tiles."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from emberline.functions.duckdb_sql import DATED_DETECTIONS, TOTAL_FRP
from emberline.maps.counties import simplify_county_boundaries
from emberline.maps.heat import heatmap_pyramid, natural_break_classes
from emberline.maps.tile_format import EXTENT, MARGIN
from emberline.maps.tiles import export_map_tiles
from emberline.sources.tables import read_table
from tests.support import (
    box,
    make_county,
    make_detection,
    distance_to_edge,
    min_sum_squared_error,
    classify_point,
    ring,
    collect_rows,
    run_sql,
    signed_area,
    write_tables,
)
from tests.tiles import decode_tile

TOLERANCE = 0.01


def collect_shapes(counties_df):
    rows = collect_rows(counties_df.select("geoid", "geometry"))
    return {
        geoid: [[(vertex["x"], vertex["y"]) for vertex in part] for part in parts]
        for geoid, parts in rows
    }


def count_douglas_peucker_vertices(line):
    distances = (
        (distance_to_edge(line[n], line[0], line[-1]), n)
        for n in range(1, len(line) - 1)
    )
    max_distance, split_index = max(distances, default=(0, 0))
    if max_distance <= TOLERANCE:
        return 2
    return (
        count_douglas_peucker_vertices(line[: split_index + 1])
        + count_douglas_peucker_vertices(line[split_index:])
        - 1
    )


def check_simplified_ring(original, simplified):
    assert len(simplified) >= 4
    assert simplified[0] == simplified[-1]
    assert signed_area(original) * signed_area(simplified) > 0
    start_index = original.index(simplified[0])
    remaining = iter(original[start_index + 1 :] + original[1 : start_index + 1])
    for start, end in zip(simplified, simplified[1:]):
        while (vertex := next(remaining)) != end:
            assert distance_to_edge(vertex, start, end) <= TOLERANCE


def check_simplified_shapes(spark, tables):
    """Validate every simplified ring and shared edge, and return the (original, simplified) ring pairs."""
    original_shapes = collect_shapes(read_table(spark, tables, "counties"))
    simplified_shapes = collect_shapes(
        simplify_county_boundaries(spark, tables, TOLERANCE)
    )
    pairs = [
        pair
        for geoid in original_shapes
        for pair in zip(original_shapes[geoid], simplified_shapes[geoid], strict=True)
    ]
    retained_endpoints = defaultdict(set)
    for original, simplified in pairs:
        check_simplified_ring(original, simplified)
        retained_vertices = set(simplified)
        for edge in map(frozenset, zip(original, original[1:])):
            retained_endpoints[edge].add(edge & retained_vertices)
    assert all(len(endpoint_sets) == 1 for endpoint_sets in retained_endpoints.values())
    return pairs


def test_simplification_preserves_shared_edges_and_limits_vertex_count(spark, tables):
    pairs = check_simplified_shapes(spark, tables)
    assert sum(len(simplified) for _, simplified in pairs) <= 1.5 * sum(
        count_douglas_peucker_vertices(original) for original, _ in pairs
    )


def test_rings_smaller_than_tolerance_remain_closed_and_keep_orientation(
    spark, tmp_path
):
    tiny_ring = ring(
        *(
            (0.5 + 0.001 * math.cos(-step / 2), 0.5 + 0.001 * math.sin(-step / 2))
            for step in range(12)
        )
    )
    polar_coords = [
        *((step / 2, 1.2) for step in range(30)),
        *((step / 2, 1.0) for step in reversed(range(30))),
    ]
    spirals = [
        ring(
            *(
                (
                    n + r * (1 + t) * math.cos(n - t) / 9999,
                    r * (1 + t) * math.sin(n - t) / 9999,
                )
                for t, r in polar_coords
            )
        )
        for n in range(2, 12)
    ]
    counties = [
        make_county("06001", box(0, 0, 1, 1), tiny_ring[::-1]),
        make_county("06003", tiny_ring),
        make_county("06005", *spirals),
    ]
    check_simplified_shapes(spark, write_tables(tmp_path, counties=counties))


@pytest.mark.parametrize("source", ["tables", "awkward_tables"])
def test_natural_break_classes_are_monotonic_and_near_optimal(spark, request, source):
    cells = (
        natural_break_classes(spark, request.getfixturevalue(source))
        .toPandas()
        .sort_values("total_frp")
    )
    assert cells.map_class.is_monotonic_increasing
    assert set(cells.map_class) == {1, 2, 3, 4, 5}
    assert np.allclose(
        cells.class_mean, cells.groupby("map_class").total_frp.transform("mean")
    )
    assert (
        (cells.total_frp - cells.class_mean) ** 2
    ).sum() <= 1.05 * min_sum_squared_error(cells.total_frp, 5)


def test_heatmap_pyramid_is_partitioned_by_zoom(spark, awkward_tables, tmp_path):
    heatmap_pyramid(spark, awkward_tables, f"{tmp_path}/out", max_zoom=2)
    assert sorted(path.name for path in (tmp_path / "out").glob("zoom=*")) == [
        "zoom=0",
        "zoom=1",
        "zoom=2",
    ]


@pytest.mark.parametrize(
    ("start", "shown"),
    [
        (None, "detections"),
        (date(2022, 1, 1), f"{DATED_DETECTIONS} WHERE year(acq_date) > 2021"),
    ],
)
def test_tiles_include_all_detections_at_every_zoom(
    spark, awkward_tables, start, shown
):
    ((count, total_frp),) = collect_rows(
        run_sql(f"SELECT count(*), {TOTAL_FRP} FROM {shown}", awkward_tables)
    )
    totals = defaultdict(Counter)
    tiles_df = export_map_tiles(spark, awkward_tables, None, 0, 6, start)
    for zoom, tile in collect_rows(tiles_df.select("zoom", "tile")):
        for properties, _ in decode_tile(tile).get("detections", []):
            totals[zoom].update(properties)
    assert totals == dict.fromkeys(
        range(7), {"detections": count, "total_frp": pytest.approx(total_frp)}
    )


def test_tile_geometry_matches_county_geometry(spark, tmp_path):
    shape = [
        box(14, 40, 15, 41),
        ring((0, 30), (2, 45), (12, 44), (9, 31)),
        box(4, 35, 7, 39)[::-1],
    ]
    tables = write_tables(
        tmp_path,
        counties=[make_county("06001", *shape)],
        detections=[make_detection(x=3.0, y=40.0)],
    )
    tiles_df = export_map_tiles(
        spark, tables, f"{tmp_path}/out", min_zoom=6, max_zoom=6
    )
    files = {
        (int(path.parent.name), int(path.stem)): path.read_bytes()
        for path in tmp_path.glob("out/tiles/6/*/*")
    }
    assert files == {
        (x, y): tile
        for x, y, tile in collect_rows(tiles_df.select("tile_x", "tile_y", "tile"))
    }
    assert json.loads((tmp_path / "out/tiles/tiles.json").read_text())["maxzoom"] == 6

    tiles = {tile_coords: decode_tile(tile) for tile_coords, tile in files.items()}
    for x, y in np.random.default_rng(1).uniform((-1, 29), (16, 46), (400, 2)):
        column, row = (
            64 * (x + 180) / 360,
            32 - 32 * math.log(math.tan(math.radians(45 + y / 2))) / math.pi,
        )
        features = tiles.get((int(column), int(row)), {}).get("counties", [])
        classifications = [
            classify_point((column % 1 * EXTENT, row % 1 * EXTENT), rings)
            for _, rings in features
        ]
        assert ("inside" in classifications) == (
            classify_point((x, y), shape) == "inside"
        )
    for properties, rings in (
        feature for tile in tiles.values() for feature in tile["counties"]
    ):
        assert properties == {
            "geoid": "06001",
            "name": "County 06001",
            "total_frp": 1.0,
            "map_class": 1,
        }
        assert signed_area([*rings[0], rings[0][0]]) > 0
        assert all(
            -MARGIN <= value <= EXTENT + MARGIN
            for part in rings
            for vertex in part
            for value in vertex
        )
