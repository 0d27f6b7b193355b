"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import csv
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from fractions import Fraction
from itertools import takewhile
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from emberline.session import settings
from emberline.sources.tables import ATTRIBUTES, GEOMETRY, TABLES

Point = tuple[float, float]
Ring = list[Point]

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    GEOMETRY: pa.list_(pa.list_(pa.struct({"x": pa.float64(), "y": pa.float64()}))),
}


def box(west: float, south: float, east: float, north: float) -> Ring:
    """Return a rectangle as a closed, clockwise ring."""
    return ring((west, south), (west, north), (east, north), (east, south))


def ring(*vertices: Point) -> Ring:
    return [(float(x), float(y)) for x, y in (*vertices, vertices[0])]


def utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_county(geoid: str, *rings: Ring, name: str | None = None) -> dict:
    return {
        "geoid": geoid,
        "name": name or f"County {geoid}",
        "statefp": geoid[:2],
        "geometry": list(rings),
    }


def make_detection(**overrides: Any) -> dict:
    defaults = {
        "x": 0.5,
        "y": 0.5,
        "acq_date": "2020-07-01",
        "frp": 1.0,
        "acq_time": "1200",
        "county": "06001",
    }
    return {**defaults, **dict.fromkeys(ATTRIBUTES, 1.0), **overrides}


def make_raw_detection(**overrides: Any) -> dict:
    defaults = {
        "x": "0.5",
        "y": "0.5",
        "acq_date": "2020-07-01",
        "frp": "1",
        "acq_time": "1200",
        "satellite": "KA",
    }
    delivery = {"delivery_id": 1, "received_at": utc_timestamp("2020-07-02 03:00")}
    return {**defaults, **dict.fromkeys(ATTRIBUTES, "1"), **delivery, **overrides}


def make_revision(
    revision_id: int, op: str, issued: str = "2021-01-01", **overrides: Any
) -> dict:
    return {
        **make_detection(**overrides),
        "revision_id": revision_id,
        "op": op,
        "issued_at": utc_timestamp(issued),
    }


def write_rows(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write rows to a Parquet file using the schema of ``table_name``. Missing fields are written as null."""
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in TABLES[table_name].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(directory: Path, **tables: Iterable[Mapping]) -> str:
    for name, rows in tables.items():
        write_rows(directory / f"{name}.parquet", name, rows)
    return str(directory)


def run_sql(statement: str, tables: str) -> pa.Table:
    """Run a SQL statement in DuckDB against a directory of Parquet tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(tables).glob("*.parquet"):
            if path.stem in (*TABLES, "documents"):
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(statement))


def _sort_key(value: Any) -> tuple:
    if isinstance(value, Mapping):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return 1, tuple(map(_sort_key, value))
    return (0, 0) if value is None else (2, 0) if value != value else (1, value)


def _values_match(a: Any, b: Any) -> bool:
    a, b = (
        list(value.values()) if isinstance(value, Mapping) else value
        for value in (a, b)
    )
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(map(_values_match, a, b))
    if isinstance(a, float) and isinstance(b, int | float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def collect_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return [tuple(row) for row in result]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets, comparing doubles with a tolerance of 1e-9.

    If ``expected`` is an Arrow table, the column names must also match.
    """
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(expected, pa.Table):
        assert actual.column_names == expected.column_names
    sort_columns = sorted(
        range(actual.num_columns), key=lambda i: "double" in str(actual.schema[i].type)
    )
    actual_rows, expected_rows = (
        sorted(
            collect_rows(result),
            key=lambda row: [_sort_key(row[i]) for i in sort_columns],
        )
        for result in (actual, expected)
    )
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if a != b and not _values_match(a, b)
    ]
    assert (
        len(actual_rows) == len(expected_rows) and not mismatches
    ), f"{len(actual_rows)} rows for {len(expected_rows)}; first: {mismatches[:3]}"


def read_csv_lines(directory: Path) -> list[list[str]]:
    """Read all rows from the only CSV file in a directory."""
    (path,) = directory.glob("*.csv")
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""

    def count_shuffle_records(node: Any) -> int:
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_records + sum(
            count_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    return count_shuffle_records(df._jdf.queryExecution().executedPlan())


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every query in the block, including writes, checkpoints and micro-batches.

    The yielded list is populated only after the block exits.
    """
    store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def iter_executions_newest_first() -> Iterator[Any]:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = store.executionsList()
        return (executions.apply(i) for i in reversed(range(executions.size())))

    last_execution_id = next(
        (execution.executionId() for execution in iter_executions_newest_first()), -1
    )
    yield plans
    new_executions = takewhile(
        lambda execution: execution.executionId() > last_execution_id,
        iter_executions_newest_first(),
    )
    plans += (execution.physicalPlanDescription() for execution in new_executions)


def classify_point(point: Point, rings: Iterable[Ring]) -> str:
    """Classify a point as ``inside``, ``border`` or ``outside`` by ray casting against every edge in exact arithmetic."""
    x, y = map(Fraction, point)
    crossings = 0
    for vertices in rings:
        for start, end in zip(vertices, [*vertices[1:], *vertices[:1]]):
            if not min(start[1], end[1]) <= point[1] <= max(start[1], end[1]):
                continue
            x1, y1, x2, y2 = map(Fraction, (*start, *end))
            if (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1) and min(x1, x2) <= x <= max(
                x1, x2
            ):
                return "border"
            crossings += (y1 > y) != (y2 > y) and x < x1 + (x2 - x1) * (y - y1) / (
                y2 - y1
            )
    return "inside" if crossings % 2 else "outside"


def distance_to_edge(point: Point, start: Point, end: Point) -> float:
    offset = complex(*point) - complex(*start)
    edge = complex(*end) - complex(*start)
    return (
        abs(offset - edge * min(max((offset / edge).real, 0), 1))
        if edge
        else abs(offset)
    )


def signed_area(vertices: Sequence[Point]) -> float:
    """Return the signed area of a closed ring, positive if it is oriented counterclockwise."""
    offsets = [(x - vertices[0][0], y - vertices[0][1]) for x, y in vertices]
    return sum(a[0] * b[1] - a[1] * b[0] for a, b in zip(offsets, offsets[1:])) / 2


def min_sum_squared_error(values: Iterable[float], num_classes: int) -> float:
    """Return the minimum within-class sum of squares, using dynamic programming over all class breaks."""
    sorted_values = np.sort(list(values))
    sums, squares = (np.append(0, np.cumsum(sorted_values**power)) for power in (1, 2))
    min_sse = np.append(0, np.full(len(sorted_values), np.inf))
    for _ in range(num_classes):
        for stop in range(len(sorted_values), 0, -1):
            last_class_sse = (
                squares[stop]
                - squares[:stop]
                - (sums[stop] - sums[:stop]) ** 2 / (stop - np.arange(stop))
            )
            min_sse[stop] = (min_sse[:stop] + last_class_sse).min()
    return min_sse[-1]


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using depth-first search."""
    neighbours: dict[Any, set] = {node: set() for node in nodes}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    component_by_node: dict = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_by_node:
                component_by_node[node] = root
                stack.extend(neighbours[node])
    return component_by_node
