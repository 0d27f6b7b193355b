"""Tests for the data cleaning, date, grid and geometry column expressions."""

from __future__ import annotations

import math
import re
from datetime import date
from itertools import product

import pytest

from emberline.functions import dates, geometry, grid, values
from emberline.session import settings
from emberline.sources.tables import GEOMETRY, create_small_dataframe
from tests.support import assert_same_rows, box, utc_timestamp, ring, collect_rows


def assert_expression_results(spark, data_type, expression, cases):
    input_df = create_small_dataframe(
        spark, enumerate(value for value, _ in cases), f"number int, v {data_type}"
    )
    assert_same_rows(
        input_df.select("number", expression),
        enumerate(expected for _, expected in cases),
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_try_cast_double_returns_null_for_invalid_input(spark, ansi):
    valid_cases = [
        ("12.5", 12.5),
        (" -3 ", -3.0),
        ("1e2", 100.0),
        ("NaN", math.nan),
        ("-Infinity", -math.inf),
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_expression_results(
            spark,
            "string",
            values.try_cast_double("v"),
            [*valid_cases, *((text, None) for text in (None, "", "NA", "1,5"))],
        )


def test_first_item(spark):
    assert_expression_results(
        spark,
        "string",
        values.first_item("v"),
        [("12.3,45.7", "12.3"), ("7", "7"), (",1", ""), (None, None)],
    )


def test_is_finite_and_finite_or_null(spark):
    non_finite = (None, math.nan, math.inf, -math.inf)
    assert_expression_results(
        spark,
        "double",
        values.is_finite("v"),
        [(-1e308, True), *((value, False) for value in non_finite)],
    )
    assert_expression_results(
        spark,
        "double",
        values.finite_or_null("v"),
        [(0.0, 0.0), *((value, None) for value in non_finite)],
    )


def test_valid_date_matches_strict_parser_for_two_character_mutations(spark):
    def parse_strict(text):
        try:
            return (
                date.fromisoformat(text)
                if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text)
                else None
            )
        except ValueError:
            return None

    def mutate(texts):
        return {
            text[:pos] + char + text[pos + 1 :]
            for text in texts
            for pos in range(11)
            for char in (*"039 -+T\n٣", "")
        }

    texts = sorted(mutate(mutate(["2016-02-29"])))
    assert_expression_results(
        spark,
        "string",
        dates.valid_date("v"),
        [(text, parse_strict(text)) for text in texts],
    )


def test_lenient_date(spark):
    jan_5_cases = [
        (text, date(2016, 1, 5))
        for text in ("2016-1-5", " 2016-01-05 ", "2016-01-05T12:00", "2016-01-05 x")
    ]
    other_cases = [
        ("2016", date(2016, 1, 1)),
        ("01/05/2016", None),
        ("2015-02-29", None),
    ]
    assert_expression_results(
        spark, "string", dates.lenient_date("v"), jan_5_cases + other_cases
    )


def test_month_first_date(spark):
    invalid_cases = [
        (text, None)
        for text in (
            "2/29/2016",
            "02/29/2015",
            "02/29-2016",
            "2016-02-29",
            "02/29/2016\n",
        )
    ]
    valid_cases = [(text, date(2016, 2, 29)) for text in ("02/29/2016", "02-29-2016")]
    assert_expression_results(
        spark, "string", dates.month_first_date("v"), valid_cases + invalid_cases
    )


def test_minute_of_day(spark):
    invalid_cases = [
        (text, None) for text in ("2400", "1260", "09:12", "", "00912", "-1", None)
    ]
    assert_expression_results(
        spark,
        "string",
        dates.minute_of_day("v"),
        [("0912", 552), ("912", 552), ("5", 5), *invalid_cases],
    )


def test_utc_date_ignores_session_time_zone(spark):
    cases = [
        (utc_timestamp("2020-01-01 00:00"), date(2020, 1, 1)),
        (utc_timestamp("1969-12-31 23:59"), date(1969, 12, 31)),
    ]
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert_expression_results(spark, "timestamp", dates.utc_date("v"), cases)


@pytest.mark.parametrize(
    "start", [None, "", "2016-01-01", "1/1/2016", "02/30/2016", "01/01/2018"]
)
def test_date_range_rejects_invalid_arguments(start):
    with pytest.raises(ValueError):
        dates.DateRange.parse(start, "12/31/2017")


def test_date_range_bounds_are_inclusive(spark):
    cases = {
        "2015-12-31": False,
        "2016-01-01": True,
        "2016-1-5": False,
        "2017-12-31": True,
        "2018-01-01": False,
    }
    assert_expression_results(
        spark,
        "string",
        dates.DateRange.parse("01/01/2016", "12-31-2017").holds("v"),
        cases.items(),
    )


def test_cell_ids_round_trip_and_preserve_sort_order(spark):
    points = list(
        product([-5, 0, 20000], [-180.0, -0.001, 0.0, 180.0], [-90.0, -0.001, 90.0])
    )
    packed_df = create_small_dataframe(
        spark, points, "day int, x double, y double"
    ).select(grid.cell_id("day", 128).alias("id"))
    unpacked_df = packed_df.orderBy("id").select(
        grid.extract_period("id"), grid.column_of("id"), grid.row_of("id")
    )
    assert collect_rows(unpacked_df) == [
        (day, math.floor(x * 128), math.floor(y * 128)) for day, x, y in points
    ]


def test_cell_id_rejects_excessive_grid_resolution():
    with pytest.raises(ValueError, match="cells per degree"):
        grid.cell_id("day", 10_000)


def test_area_subtracts_holes_and_adds_islands(spark):
    multipolygon = [box(0, 0, 4, 4), box(1, 1, 2, 2)[::-1], box(5, 5, 7, 6)]
    assert_expression_results(
        spark,
        GEOMETRY,
        geometry.area("v"),
        [(multipolygon, 17.0), ([ring((0, 0), (0, 1), (1, 0))], 0.5)],
    )


def test_explode_edges_closes_open_rings(spark):
    triangle = ring((0, 0), (0, 1), (1, 0))
    shapes_df = create_small_dataframe(
        spark,
        [(1, [triangle]), (2, [triangle[:-1], []]), (3, None)],
        f"id int, geometry {GEOMETRY}",
    )
    edges = [(*start, *end) for start, end in zip(triangle, triangle[1:])]
    assert_same_rows(
        geometry.explode_edges(shapes_df, "id"),
        [(key, *edge) for key in (1, 2) for edge in edges],
    )
