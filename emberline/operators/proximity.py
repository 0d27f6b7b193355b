"""Exact fixed-radius neighbour searches over a large set of points.

Points are partitioned into tiles. Each query is assigned to its own tile, each target is replicated to every tile
within the search radius, and one shuffle co-locates them. Skewed tiles are subdivided, and subtiles that are still
skewed are salted on both sides, which bounds the number of points per task. Within a task, bounding-box
trees avoid enumerating the pairs that a join would produce.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from emberline.functions.arrays import rechunk_batches
from emberline.operators.box_tree import BoxSearch, BoxTrees
from emberline.operators.joins import LookupTable, skew_sample_fraction
from emberline.session import rows_per_task, task_count
from emberline.sources.storage import materialize_measuring
from emberline.sources.tables import to_ddl

# Side lengths of a tile and of a skewed tile's subtiles, as multiples of the search radius.
_TILE_SIDE, _SMALL_TILE_SIDE = 16, 2
# Maximum queries and targets per group, as fractions of the rows per task. Queries are far more expensive.
_TASK_ROW_FRACTIONS = {"query": 1 / 16, "target": 1 / 2}
_ROWS_PER_CHUNK = 50_000


class PointBatch(NamedTuple):
    """A batch of a task's rows with their group IDs. Neighbours are searched only within a group."""

    rows: pa.Table
    groups: np.ndarray

    def where(self, mask: np.ndarray) -> PointBatch:
        return PointBatch(self.rows.filter(mask), self.groups[mask])

    def trees(self) -> BoxTrees:
        return BoxTrees(
            np.stack([self.rows["x"].to_numpy(), self.rows["y"].to_numpy()]),
            self.groups,
        )


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[PointBatch]:
    """Rebatch sorted input so that every batch ends on a group boundary."""
    remainder = []
    for chunk in rechunk_batches(batches, _ROWS_PER_CHUNK):
        table = pa.concat_tables([*remainder, chunk])
        key_changed = np.any(
            [pc.not_equal(table[key][1:], table[key][:-1]).to_numpy() for key in keys],
            axis=0,
        )
        group_ids = np.append(0, np.cumsum(key_changed))
        last_group_start = np.searchsorted(group_ids, group_ids[-1])
        if last_group_start:
            yield PointBatch(
                table.slice(0, last_group_start), group_ids[:last_group_start]
            )
        remainder = [table.slice(last_group_start)]
    for table in remainder:
        yield PointBatch(table, np.zeros(table.num_rows, int))


def _assign_tiles(
    points: DataFrame,
    tile_cols: Sequence[str],
    tile_size: float,
    reach: float,
    condition: Column,
) -> DataFrame:
    """Add the two ``tile_cols``. Targets are replicated to tiles within ``reach``, but act as queries only in their own."""
    margin = when(col("is_target"), reach * (1 + 1e-6)).otherwise(0.0)
    for axis, name in zip("xy", tile_cols):
        first_tile, own_tile, last_tile = (
            when(condition, floor((col(axis) + shift) / tile_size)).otherwise(0)
            for shift in (-margin, 0, margin)
        )
        replicated = points.withColumn(name, explode(sequence(first_tile, last_tile)))
        points = replicated.withColumn(
            "is_query", col("is_query") & (col(name) == own_tile)
        )
    return points


def _find_skewed_tiles(points: DataFrame, group_cols: Sequence[str]) -> LookupTable:
    """Return the tiles with too many rows for one task, with their query and target salt counts in ``_parts``.

    Tiles are detected from a small random sample, which affects only the partitioning, never the search result.
    """
    limits = {
        role: math.ceil(rows_per_task(points.sparkSession) * ratio)
        for role, ratio in _TASK_ROW_FRACTIONS.items()
    }
    fraction = skew_sample_fraction(min(limits.values()))
    salt_counts = (
        greatest(ceil(count_if(f"is_{role}") / (fraction * limit)), lit(1)).alias(role)
        for role, limit in limits.items()
    )
    tiles = (
        points.sample(fraction, seed=0)
        .groupBy(*group_cols)
        .agg(struct(*salt_counts).alias("_parts"))
    )
    return LookupTable(tiles.where("_parts.query * _parts.target > 1"))


def _salt_tiles(points: DataFrame) -> DataFrame:
    """Add the salt ``_part``, a cell in the ``_parts`` grid. Queries span a column and targets a row, so pairs occur once."""
    num_cols = "coalesce(_parts.query, 1)"
    num_rows = "coalesce(_parts.target, 1)"
    query_salts = f"sequence(_column, {num_cols} * {num_rows} - 1, {num_cols})"
    target_salts = f"sequence(_row * {num_cols}, (_row + 1) * {num_cols} - 1)"
    salts = f"array_union(if(is_query, {query_salts}, array()), if(is_target, {target_salts}, array()))"
    return (
        points.selectExpr(
            "*",
            f"pmod(hash(x, y), {num_cols}) AS _column",
            f"pmod(hash(y, x), {num_rows}) AS _row",
        )
        .selectExpr("*", f"explode(if(_parts IS NULL, array(0L), {salts})) AS _part")
        .withColumn("is_query", expr(f"is_query AND _part % {num_cols} = _column"))
        .withColumn("is_target", expr(f"is_target AND _part div {num_cols} = _row"))
        .drop("_parts", "_column", "_row")
    )


def _partition_points(
    points: DataFrame, num_points: int, reach: float, on: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Assign points to groups that each fit in a task, and return them with the grouping columns."""
    tile_cols = ["_tile_x", "_tile_y"]
    subtile_cols = ["_small_x", "_small_y"]
    tiled = _assign_tiles(points, tile_cols, _TILE_SIDE * reach, reach, lit(True))
    group_cols = [*on, *tile_cols]
    if (
        num_points <= rows_per_task(points.sparkSession) // 2
        or not (skewed_tiles := _find_skewed_tiles(tiled, group_cols)).count
    ):
        return tiled, group_cols

    tiled = skewed_tiles.join(tiled, group_cols, "left")
    is_skewed = col("_parts").isNotNull()
    tiled = _assign_tiles(
        tiled, subtile_cols, _SMALL_TILE_SIDE * reach, reach, is_skewed
    ).drop("_parts")
    group_cols = [*group_cols, *subtile_cols]
    if not (skewed_tiles := _find_skewed_tiles(tiled, group_cols)).count:
        return tiled, group_cols
    return _salt_tiles(skewed_tiles.join(tiled, group_cols, "left")), [
        *group_cols,
        "_part",
    ]


class NeighbourSearch:
    """Search for the ``is_target`` points within radius ``reach`` of each ``is_query`` point. A point may be both.

    Points have ``x``, ``y`` and the join keys ``on``, which must match for two points to be neighbours. These columns
    must be non-null and together identify each query uniquely. The input is materialized as ``points``.
    """

    def __init__(self, points: DataFrame, reach: float, on: Sequence[str]):
        if not reach > 0:
            raise ValueError(f"the reach must be positive, not {reach}")
        self.points, metrics = materialize_measuring(points, count=F.count("*"))
        self._reach, self._query = reach, [*on, "x", "y"]
        self._rows, self._group = _partition_points(
            self.points, metrics["count"], reach, on
        )
        # A query in a salted tile produces several partial results that must be merged.
        self._is_split = "_part" in self._group

    def apply(
        self, search_fn: Callable[[PointBatch, PointBatch], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``search_fn`` to the queries and targets in each batch of complete groups."""
        group_cols = self._group

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for points in rebatch_by_group(batches, group_cols):
                queries = points.where(points.rows["is_query"].to_numpy())
                targets = points.where(
                    points.rows["is_target"].to_numpy()
                    & np.isin(points.groups, queries.groups)
                )
                yield from search_fn(queries, targets).to_batches()

        # Salted tiles take far longer than their size suggests, so Spark must not coalesce their partitions.
        num_partitions = 4 * task_count(self._rows.sparkSession)
        partitioned = (
            self._rows.repartition(num_partitions, *group_cols)
            if self._is_split
            else self._rows.repartition(*group_cols)
        )
        # Sorting by the hash first distinguishes nearly all groups with a single integer comparison.
        return partitioned.sortWithinPartitions(
            F.hash(*group_cols), *group_cols
        ).mapInArrow(search_partition, schema)

    def _schema(self, *extra_cols: str) -> str:
        return to_ddl(dict(self.points.select(*self._query, *extra_cols).dtypes))

    def count(self, enough: int) -> DataFrame:
        """Return each query with its number of ``neighbours``, capped at ``enough``."""
        reach, query_cols = self._reach, self._query

        def count_neighbours(queries: PointBatch, targets: PointBatch) -> pa.Table:
            counts = BoxSearch(queries.trees(), targets.trees(), reach).count(enough)
            return queries.rows.select(query_cols).append_column(
                "neighbours", pa.array(counts)
            )

        results = self.apply(count_neighbours, f"{self._schema()}, neighbours bigint")
        if not self._is_split:
            return results
        return results.groupBy(*query_cols).agg(
            least(F.sum("neighbours"), lit(enough)).alias("neighbours")
        )

    def summarize(self) -> DataFrame:
        """Return each query with its number of ``neighbours`` and the ``nearest`` and ``farthest`` neighbour distances."""
        reach, query_cols = self._reach, self._query

        def summarize_neighbours(queries: PointBatch, targets: PointBatch) -> pa.Table:
            counts, nearest, farthest = BoxSearch(
                queries.trees(), targets.trees(), reach
            ).summarize()
            return (
                queries.rows.select(query_cols)
                .append_column("neighbours", pa.array(counts))
                .append_column("nearest", pa.array(nearest, mask=counts == 0))
                .append_column("farthest", pa.array(farthest, mask=counts == 0))
            )

        results = self.apply(
            summarize_neighbours,
            f"{self._schema()}, neighbours bigint, nearest double, farthest double",
        )
        if not self._is_split:
            return results
        aggregations = {"neighbours": F.sum, "nearest": F.min, "farthest": F.max}
        return results.groupBy(*query_cols).agg(
            *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
        )

    def nearest(self, target_col: str, tolerance: float) -> DataFrame:
        """Return each query with the ``target_col`` value of its nearest target and the ``distance`` to it.

        Targets within ``tolerance`` of the minimum distance are tied and produce one row each. Queries with no
        target within the search radius are omitted.
        """
        reach, query_cols = self._reach, self._query

        def find_nearest(queries: PointBatch, targets: PointBatch) -> pa.Table:
            query_idx, target_idx, distance = BoxSearch(
                queries.trees(), targets.trees(), reach
            ).nearest(tolerance)
            return (
                queries.rows.select(query_cols)
                .take(query_idx)
                .append_column(target_col, targets.rows[target_col].take(target_idx))
                .append_column("distance", pa.array(distance))
            )

        results = self.apply(
            find_nearest, f"{self._schema(target_col)}, distance double"
        )
        if not self._is_split:
            return results
        min_distance = F.min("distance").over(Window.partitionBy(*query_cols))
        return (
            results.withColumn("_least", min_distance)
            .where(col("distance") <= col("_least") + tolerance)
            .drop("_least")
        )
