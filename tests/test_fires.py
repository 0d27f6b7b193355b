"""Tests for fire events, their daily history and perimeters, using synthetic fires."""

from __future__ import annotations

import random
from datetime import date
from itertools import pairwise, product

import pytest

from emberline.fires import duckdb_sql, events, perimeters, spread
from emberline.fires.fronts import fire_front_history, get_outline_as_of
from emberline.session import ROWS_PER_TASK, settings
from tests.support import (
    assert_same_rows,
    box,
    make_county,
    make_detection,
    get_executed_plan,
    ring,
    collect_rows,
    run_sql,
    write_tables,
)

CELL_SIZE_DEGREES = 1 / events.CELLS_PER_DEGREE


def make_fire_detections(*daily_patterns: str) -> list[dict]:
    """Build detections from one pattern per day of July 2020. Each is a grid row where ``#`` marks a burning cell."""
    return [
        make_detection(
            x=(column + 0.5) * CELL_SIZE_DEGREES,
            y=CELL_SIZE_DEGREES / 2,
            acq_date=f"2020-07-{day:02d}",
        )
        for day, pattern in enumerate(daily_patterns, 1)
        for column, char in enumerate(pattern)
        if char == "#"
    ]


def test_events_link_adjacent_cells_within_two_days(spark, tmp_path):
    tables = write_tables(
        tmp_path,
        detections=make_fire_detections("#..#", "....", ".#..", "....", "....", ".#.."),
    )
    events_df = events.fire_events(spark, tables, f"{tmp_path}/out").selectExpr(
        "day(start_date)", "origin_x", "cells"
    )
    assert_same_rows(events_df, [(1, 0, 2), (1, 3, 1), (6, 1, 1)])
    assert spark.read.parquet(f"{tmp_path}/out").count() == 4


def test_front_history_tracks_merges_and_splits(spark, tmp_path):
    tables = write_tables(
        tmp_path, detections=make_fire_detections(".#.#.", ".###.", "#...#")
    )
    history_df = fire_front_history(spark, tables, f"{tmp_path}/out")
    assert_same_rows(
        history_df.selectExpr(
            "day(acq_date)",
            "new_cells",
            "burned_cells",
            "fronts",
            "ignitions",
            "merges",
            "splits",
        ),
        [(1, 2, 2, 2, 2, 0, 0), (2, 1, 3, 1, 0, 1, 0), (3, 2, 5, 2, 0, 0, 1)],
    )
    lengths_df = history_df.selectExpr(
        "day(acq_date)",
        f"front_length / {CELL_SIZE_DEGREES}D",
        f"outline_length / {CELL_SIZE_DEGREES}D",
    )
    assert_same_rows(lengths_df, [(1, 8, 8), (2, 8, 8), (3, 6, 12)])
    (((hull,),),) = collect_rows(history_df.where("burned_cells = 5").select("hull"))
    assert {(vertex["x"], vertex["y"]) for vertex in hull} == set(
        box(0, 0, 5 * CELL_SIZE_DEGREES, CELL_SIZE_DEGREES)
    )
    (((active_hull,),),) = collect_rows(
        history_df.where("burned_cells = 3").select("active_hull")
    )
    assert {(vertex["x"], vertex["y"]) for vertex in active_hull} == set(
        box(CELL_SIZE_DEGREES, 0, 4 * CELL_SIZE_DEGREES, CELL_SIZE_DEGREES)
    )

    outline_df = spark.read.parquet(f"{tmp_path}/out/outline")
    first_day_df, last_day_df = (
        get_outline_as_of(outline_df, date(2020, 7, day)) for day in (1, 3)
    )
    squares = (
        box(
            column * CELL_SIZE_DEGREES,
            0,
            (column + 1) * CELL_SIZE_DEGREES,
            CELL_SIZE_DEGREES,
        )
        for column in (1, 3)
    )
    expected_edges = [
        (*start, *end, True) for square in squares for start, end in pairwise(square)
    ]
    assert_same_rows(first_day_df.drop(*events.EVENT_KEY), expected_edges)
    assert_same_rows(last_day_df.groupBy("is_active").count(), [(True, 6), (False, 6)])


def test_outlines_and_fronts_match_brute_force_edge_count(
    spark, awkward_tables, tmp_path
):
    events.fire_events(spark, awkward_tables, f"{tmp_path}/events")
    event_key = ["start_date", "origin_x", "origin_y"]
    labelled_df = spark.read.parquet(f"{tmp_path}/events")
    cells = set(
        collect_rows(
            labelled_df.selectExpr(
                *event_key, "acq_date", "floor(x * 128)", "floor(y * 128)"
            )
        )
    )

    def compute_boundary_length(cell_set, burned):
        offsets = ((0, 1), (1, 0), (0, -1), (-1, 0))
        return CELL_SIZE_DEGREES * sum(
            (x + dx, y + dy) not in burned for x, y in cell_set for dx, dy in offsets
        )

    expected = []
    for event_day in {cell[:4] for cell in cells}:
        burned = {
            cell[4:]
            for cell in cells
            if cell[:3] == event_day[:3] and cell[3] <= event_day[3]
        }
        active = {cell[4:] for cell in cells if cell[:4] == event_day}
        lengths = (
            compute_boundary_length(cell_set, burned) for cell_set in (active, burned)
        )
        west_bounds = (
            min(cell_set)[0] * CELL_SIZE_DEGREES for cell_set in (active, burned)
        )
        expected.append((*event_day, len(active), len(burned), *lengths, *west_bounds))
    metrics = ["active_cells", "burned_cells", "front_length", "outline_length"]
    metrics += [f"array_min({hull}[0].x)" for hull in ("active_hull", "hull")]
    assert_same_rows(
        fire_front_history(spark, awkward_tables).selectExpr(
            *event_key, "acq_date", *metrics
        ),
        expected,
    )


@pytest.mark.parametrize("either_size", ["cramped"], indirect=True)
@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (events.fire_events, duckdb_sql.FIRE_EVENTS),
        (spread.density_clusters, duckdb_sql.DENSITY_CLUSTERS),
        (perimeters.perimeter_intensity, duckdb_sql.PERIMETER_INTENSITY),
    ],
    ids=["events", "clusters", "perimeters"],
)
def test_results_match_sql_when_input_exceeds_single_task_limit(
    spark, awkward_tables, either_size, job, statement
):
    assert_same_rows(job(spark, awkward_tables), run_sql(statement, awkward_tables))


def test_perimeter_intensity_preaggregates_by_cell_for_large_inputs(spark, tmp_path):
    rng = random.Random(1)

    def make_random_point():
        return rng.randrange(65) / 64, rng.randrange(65) / 64

    shapes = [
        [ring(*(make_random_point() for _ in range(rng.randrange(3, 7))))]
        for _ in range(40)
    ] + [[box(5, 5, 6, 6)]]
    points = [
        *(make_random_point() for _ in range(6000)),
        *[(0.5, 0.5)] * 3000,
        (5.5, 5.5),
    ]
    tables = write_tables(
        tmp_path,
        fire_perimeters=[
            {
                "perimeter_id": n,
                "geometry": shape,
                "start_date": date(2020, 7, 1 + n % 2),
                "end_date": date(2020, 7, 3),
            }
            for n, shape in enumerate(shapes)
        ],
        detections=[
            make_detection(x=x, y=y, acq_date=f"2020-07-0{1 + n % 4}", frp=n % 7)
            for n, (x, y) in enumerate(points)
        ],
    )
    with settings(spark, {ROWS_PER_TASK: "10000"}):
        totals_df = perimeters.perimeter_intensity(spark, tables)
    assert "is_whole" in get_executed_plan(totals_df)
    assert_same_rows(totals_df, run_sql(duckdb_sql.PERIMETER_INTENSITY, tables))


def test_county_overlay_excludes_invalid_perimeters(spark, tmp_path, reported):
    shapes = [
        [box(0.5, 0.5, 2.5, 1.5)[::-1]],
        [box(1 - 1e-6, 0, 1.5, 1)],
        [ring((0, 0), (1, 1), (1, 0), (0, 1))],
        [box(0, 0, 1, 1)[:-1]],
        None,
    ]
    tables = write_tables(
        tmp_path,
        fire_perimeters=[
            {"perimeter_id": n, "geometry": shape, "end_date": date.min}
            for n, shape in enumerate(shapes)
        ],
        counties=[
            make_county("06001", box(0, 0, 1, 1)),
            make_county("06003", box(1, 0, 2, 2), box(1.5, 0.25, 1.75, 1)[::-1]),
        ],
    )
    assert_same_rows(
        perimeters.perimeter_county_overlay(spark, tables),
        [
            (0, "06001", 0.25, 0.125),
            (0, "06003", 0.875, 0.4375),
            (1, "06003", 0.5, 0.5 / 0.500001),
        ],
    )
    assert reported("Left out") == [(3,)]


def test_burned_area_does_not_double_count_overlapping_perimeters(spark, tmp_path):
    shape_with_hole = [box(0, 0, 3, 2)[::-1], box(0.5, 0.5, 1.5, 1.5)[::-1]]
    overlapping_shapes = [
        [ring((0, 0), (0, 1), (2, 0))],
        [ring((0, 0), (2, 1), (2, 0))],
    ]
    yearly_shapes = [
        (2020, shape_with_hole),
        (2020, shape_with_hole),
        (2020, [box(1, 0.5, 2, 1)]),
        *((2021, shape) for shape in overlapping_shapes),
    ]
    yearly_shapes += [
        (None, [box(-1e6, -1e6, 1e6, 0.25)]),
        (2019, [ring((0, 0), (1, 1), (1, 0), (0, 1))]),
        (2018, [box(7, 7, 8, 8)]),
    ]
    rows = [
        {"perimeter_id": n, "geometry": shape, "start_date": year and date(year, 7, 1)}
        for n, (year, shape) in enumerate(yearly_shapes)
    ]
    counties = [
        make_county("06001", box(0, 0, 2, 2)),
        make_county("06003", box(1.5, 0, 5.5, 1)),
        make_county("06005", box(0, 2, 1, 3)),
    ]
    expected_areas = {
        ("06001", 2020): 3.25,
        ("06001", 2021): 1.5,
        ("06001", None): 0.5,
        ("06003", 2020): 1.5,
    }
    expected_areas |= {("06003", 2021): 0.4375, ("06003", None): 1.0}
    keys = product(("06001", "06003", "06005"), (2018, 2020, 2021, None))
    assert_same_rows(
        perimeters.county_burned_area(
            spark, write_tables(tmp_path, fire_perimeters=rows, counties=counties)
        ),
        [
            (*key, expected_areas.get(key, 0.0), expected_areas.get(key, 0.0) / 4)
            for key in keys
        ],
    )


def test_burned_area_is_empty_without_perimeters(spark, empty_tables):
    assert perimeters.county_burned_area(spark, empty_tables).isEmpty()
