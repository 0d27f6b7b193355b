"""Web Mercator vector tiles with a ``counties`` and a ``detections`` layer.

Detections are aggregated into a fixed grid of bins per tile, each encoded as one point with its count and total FRP.
This represents every detection at every zoom level while keeping tile size bounded as the archive grows.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from datetime import date
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    count,
    expr,
    format_string,
    shiftright,
    sort_array,
    struct,
)

from emberline.detections import (
    filter_valid_dates,
    aggregate_detections,
    rollup_aggregates,
)
from emberline.functions import geometry
from emberline.functions.arrays import Rings, expand_runs
from emberline.functions.dates import DateRange
from emberline.maps.counties import classify_county_density
from emberline.maps.heat import MAP_CLASSES
from emberline.maps.tile_format import (
    EXTENT,
    MARGIN,
    encode_tile_geometries,
    encode_point_layer,
    encode_polygon_layer,
)
from emberline.session import task_count
from emberline.sources.files import put_files, write_files
from emberline.sources.storage import (
    mark_complete,
    resolve_output_folder,
    qualify_path,
    require_absent,
    write_parquet,
)
from emberline.sources.tables import read_table

TILE_KEY = ("zoom", "tile_x", "tile_y")
# The properties of each layer's features, with their TileJSON types.
LAYERS = {
    "counties": {
        "geoid": "String",
        "name": "String",
        "total_frp": "Number",
        "map_class": "Number",
    },
    "detections": {"detections": "Number", "total_frp": "Number"},
}
# A tile has 2**6 by 2**6 bins of detections.
BIN_BITS = 6
# Web Mercator latitude limit, at which the projected world is square.
MAX_LATITUDE = 85.0511287798

_STRIP_COLUMNS = 64
_TILES_PER_BATCH = 4096


def _mercator_x_sql(x: str) -> str:
    return f"(({x} + 180) / 360)"


def _mercator_y_sql(y: str) -> str:
    latitude = f"radians(least(greatest({y}, -{MAX_LATITUDE}D), {MAX_LATITUDE}D))"
    return f"(0.5D - asinh(tan({latitude})) / (2 * pi()))"


def _grid_index_sql(position: str, grid_size: str, offset: float = 0.0) -> str:
    return f"int(least(greatest(floor({position} * {grid_size} + {offset!r}D), 0), {grid_size} - 1))"


def _project_ring(ring: np.ndarray, zoom: int) -> np.ndarray:
    """Project a ring to Web Mercator coordinates normalized to the unit square.

    Edges that are straight in longitude/latitude curve in this projection, so they are first densified into
    segments short enough that the error is not visible at this zoom level.
    """
    segment_counts = (
        np.ceil(np.abs(np.diff(ring[:, 1])) * 2 ** (zoom / 2 - 1)).clip(1).astype(int)
    )
    edge, step = expand_runs(segment_counts)
    x, y = np.vstack(
        [
            ring[edge]
            + (ring[edge + 1] - ring[edge]) * (step / segment_counts[edge])[:, None],
            ring[-1:],
        ]
    ).T
    latitude = np.radians(y.clip(-MAX_LATITUDE, MAX_LATITUDE))
    return np.column_stack(
        [(x + 180) / 360, 0.5 - np.arcsinh(np.tan(latitude)) / (2 * np.pi)]
    )


def _order_rings(rings: list[np.ndarray]) -> list[np.ndarray]:
    """Sort projected rings as vector tiles require: each exterior ring followed by its holes.

    A hole is assigned to the smallest exterior ring whose bounding box contains it.
    """
    if len(rings) < 2:
        return rings
    areas = [
        (ring - ring[0])[:-1, 0] @ ring[1:, 1] - (ring - ring[0])[1:, 0] @ ring[:-1, 1]
        for ring in rings
    ]
    bboxes = [np.append(ring.min(axis=0), -ring.max(axis=0)) for ring in rings]
    exteriors = sorted(
        (index for index, area in enumerate(areas) if area > 0), key=areas.__getitem__
    )

    def sort_key(index: int) -> tuple[int, bool]:
        if areas[index] > 0:
            return index, False
        return (
            next(
                (
                    exterior
                    for exterior in exteriors
                    if (bboxes[exterior] <= bboxes[index]).all()
                ),
                index,
            ),
            True,
        )

    return [rings[index] for index in sorted(range(len(rings)), key=sort_key)]


def _rings_to_pixels(rings: list[np.ndarray], zoom: int) -> list[np.ndarray]:
    """Convert a county's rings to pixel coordinates at ``zoom``, deduplicating consecutive vertices in the same pixel."""
    scaled = [
        ring * 2**zoom * EXTENT
        for ring in _order_rings([_project_ring(ring, zoom) for ring in rings])
    ]
    return [
        ring[np.diff(np.rint(ring), axis=0, prepend=-1).any(axis=1)] for ring in scaled
    ]


def _encode_county_layer(features: Column) -> Column:
    """Aggregate a tile's county features (``drawing`` geometry and properties) into one encoded layer."""

    @arrow_udf("binary")
    def encode(tiles: pa.Array) -> pa.Array:
        tile_features = (
            [(feature.pop("drawing"), feature) for feature in tile]
            for tile in tiles.to_pylist()
        )
        return pa.array(
            [encode_polygon_layer("counties", features) for features in tile_features],
            pa.binary(),
        )

    return encode(sort_array(collect_list(features)))


def _encode_detection_layer(features: Column) -> Column:
    """Aggregate a tile's point features (``x``, ``y`` and totals) into one encoded layer."""

    @arrow_udf("binary")
    def encode(tiles: pa.Array) -> pa.Array:
        columns = (
            [field.to_numpy() for field in tile.values.flatten()] for tile in tiles
        )
        layers = (
            encode_point_layer(
                "detections", x, y, dict(zip(LAYERS["detections"], totals))
            )
            for x, y, *totals in columns
        )
        return pa.array(layers, pa.binary())

    return encode(sort_array(collect_list(features)))


def build_county_tiles(
    counties: DataFrame, properties: list[str], min_zoom: int, max_zoom: int
) -> DataFrame:
    """Return the number of visible ``counties`` and the encoded ``county_layer`` for each tile.

    Each county is projected once per zoom level, unless it spans enough tile columns to be split across tasks.
    """

    def tile_range_sql(low: str, high: str) -> str:
        return f"{_grid_index_sql(low, 'pow(2, zoom)', -MARGIN / EXTENT)}, {_grid_index_sql(high, 'pow(2, zoom)', MARGIN / EXTENT)}"

    def encode_strips(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strips = zip(
                Rings.from_arrow(batch["geometry"]).shapes(), batch["strip"].to_pylist()
            )
            encoded_geometries = (
                (row_index, zoom, *tile)
                for row_index, (rings, (zoom, west, east, north, south)) in enumerate(
                    strips
                )
                for tile in encode_tile_geometries(
                    _rings_to_pixels(rings, zoom),
                    range(west, east + 1),
                    range(north, south + 1),
                )
            )
            while chunk := list(islice(encoded_geometries, _TILES_PER_BATCH)):
                row_indices, *columns = zip(*chunk)
                key_arrays = [pa.array(column, pa.int32()) for column in columns[:-1]]
                property_arrays = (
                    batch.select(properties).take(list(row_indices)).columns
                )
                yield pa.record_batch(
                    [*property_arrays, *key_arrays, pa.array(columns[-1])],
                    [*properties, *TILE_KEY, "drawing"],
                )

    strips = (
        counties.withColumns(geometry.bounds())
        .selectExpr("*", f"explode(sequence({min_zoom}, {max_zoom})) AS zoom")
        .selectExpr(
            "*",
            f"array({tile_range_sql(_mercator_x_sql('west'), _mercator_x_sql('east'))}) AS columns",
        )
        .selectExpr(
            "*", f"explode(sequence(columns[0], columns[1], {_STRIP_COLUMNS})) AS first"
        )
        .selectExpr(
            *properties,
            "geometry",
            f"""array(zoom, first, least(first + {_STRIP_COLUMNS - 1}, columns[1]),
                      {tile_range_sql(_mercator_y_sql("north"), _mercator_y_sql("south"))}) AS strip""",
        )
        .repartition(task_count(counties.sparkSession), "geoid", "strip")
    )
    schema = f"{counties.select(*properties).schema.toDDL()}, zoom int, tile_x int, tile_y int, drawing binary"
    layer = _encode_county_layer(struct(*properties, "drawing"))
    return (
        strips.mapInArrow(encode_strips, schema)
        .groupBy(*TILE_KEY)
        .agg(count("*").alias("counties"), layer.alias("county_layer"))
    )


def build_detection_tiles(
    detections: DataFrame, min_zoom: int, max_zoom: int
) -> DataFrame:
    """Return the detection totals, the number of ``points`` and the encoded ``point_layer`` for each tile."""
    max_grid_size = f"{2 ** (max_zoom + BIN_BITS)}L"
    bin_size = EXTENT >> BIN_BITS
    bins = (
        aggregate_detections(
            detections,
            expr(f"{_grid_index_sql(_mercator_x_sql('x'), max_grid_size)} AS bin_x"),
            expr(f"{_grid_index_sql(_mercator_y_sql('y'), max_grid_size)} AS bin_y"),
        )
        .selectExpr("*", f"explode(sequence({min_zoom}, {max_zoom})) AS zoom")
        .groupBy(
            "zoom",
            *(
                expr(f"shiftright(bin_{axis}, {max_zoom} - zoom) AS bin_{axis}")
                for axis in "xy"
            ),
        )
        .agg(*rollup_aggregates())
    )
    bin_centre = (
        expr(f"bin_{axis} % {1 << BIN_BITS} * {bin_size} + {bin_size // 2} AS {axis}")
        for axis in "xy"
    )
    layer = _encode_detection_layer(struct(*bin_centre, *LAYERS["detections"]))
    return (
        bins.withColumns(
            {f"tile_{axis}": shiftright(f"bin_{axis}", BIN_BITS) for axis in "xy"}
        )
        .repartition(task_count(bins.sparkSession), *TILE_KEY)
        .groupBy(*TILE_KEY)
        .agg(
            count("*").alias("points"), layer.alias("point_layer"), *rollup_aggregates()
        )
    )


def _build_tilejson(min_zoom: int, max_zoom: int) -> bytes:
    """Build the TileJSON document that describes the tile URLs and layers to map clients."""
    layers = [{"id": name, "fields": fields} for name, fields in LAYERS.items()]
    zoom_range = {"minzoom": min_zoom, "maxzoom": max_zoom}
    return json.dumps(
        {
            "tilejson": "3.0.0",
            "tiles": ["{z}/{x}/{y}.mvt"],
            **zoom_range,
            "vector_layers": layers,
        }
    ).encode()


def export_map_tiles(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    min_zoom: int = 3,
    max_zoom: int = 7,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Export the classified county map and the detections as vector tiles for a zoomable map.

    Under ``output``, writes the returned DataFrame to ``table``, ready-to-serve tiles to ``tiles/Z/X/Y.mvt`` and their
    metadata to ``tiles/tiles.json``. Includes all detections, even undated ones, unless ``start`` or ``end`` is given.
    """
    if not 0 <= min_zoom <= max_zoom <= 30 - BIN_BITS:
        raise ValueError(
            f"zooms must ascend from 0 to at most {30 - BIN_BITS}, not run from {min_zoom} to {max_zoom}"
        )
    output = resolve_output_folder(spark, output, "tiles")
    require_absent(spark, output)
    detections = read_table(spark, tables, "detections")
    if start or end:
        detections = filter_valid_dates(
            detections, DateRange(start or date.min, end or date.max)
        )
    classified_counties = classify_county_density(
        detections, read_table(spark, tables, "counties"), MAP_CLASSES
    )
    tiles = (
        build_county_tiles(
            classified_counties, list(LAYERS["counties"]), min_zoom, max_zoom
        )
        .join(
            build_detection_tiles(detections, min_zoom, max_zoom),
            list(TILE_KEY),
            "full",
        )
        .selectExpr(
            *TILE_KEY,
            *(
                f"coalesce({name}, 0) AS {name}"
                for name in ("counties", "points", "detections", "total_frp")
            ),
            "concat(coalesce(county_layer, X''), coalesce(point_layer, X'')) AS tile",
        )
    )
    saved_tiles = write_parquet(tiles, f"{output}/table", "zoom")
    write_files(
        saved_tiles, f"{output}/tiles", format_string("%d/%d/%d.mvt", *TILE_KEY), "tile"
    )
    put_files(
        qualify_path(spark, output),
        {"tiles/tiles.json": _build_tilejson(min_zoom, max_zoom)},
    )
    mark_complete(spark, output)
    return saved_tiles
