"""Vector tile encoding, following version 2 of the open Mapbox Vector Tile specification."""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tile coordinates range from 0 to EXTENT. Polygons are clipped with a buffer of MARGIN to avoid visible seams.
EXTENT, MARGIN = 4096, 64
# Geometry types and command ids defined by the specification.
POINT, POLYGON = 1, 3
MOVE_TO, LINE_TO, CLOSE_PATH = 1, 2, 7

Properties = Mapping[str, str | int | float | None]


def _encode_varints(numbers: Iterable[int]) -> bytes:
    packed = bytearray()
    for number in numbers:
        while number > 0x7F:
            packed.append(number & 0x7F | 0x80)
            number >>= 7
        packed.append(number)
    return bytes(packed)


def _encode_varint_field(field: int, number: int) -> bytes:
    return _encode_varints((field << 3, number))


def _encode_bytes_field(field: int, content: bytes) -> bytes:
    return _encode_varints((field << 3 | 2, len(content))) + content


def _zigzag_encode(numbers: np.ndarray | int) -> np.ndarray | int:
    return numbers << 1 ^ numbers >> 63


def _encode_value(value: str | int | float) -> bytes:
    if isinstance(value, str):
        return _encode_bytes_field(1, value.encode())
    if isinstance(value, int):
        return _encode_varint_field(6, _zigzag_encode(value))
    return _encode_varints([3 << 3 | 1]) + struct.pack("<d", value)


def _clip_ring(ring: np.ndarray, axis: int, tile_index: int) -> np.ndarray:
    """Clip a ring to a tile column or row plus its margins (Sutherland-Hodgman), in coordinates local to that strip."""
    ring = ring - np.eye(2)[axis] * tile_index * EXTENT
    for sign, boundary in ((-1, -MARGIN), (1, EXTENT + MARGIN)):
        distance = sign * (ring[:, axis] - boundary)
        if not (distance > 0).any():
            continue
        next_distance = np.roll(distance, -1)
        crosses = (distance > 0) != (next_distance > 0)
        fraction = np.divide(
            distance, distance - next_distance, out=np.zeros(len(ring)), where=crosses
        )
        intersections = ring + fraction[:, None] * (np.roll(ring, -1, axis=0) - ring)
        ring = np.stack([ring, intersections], axis=1)[
            np.column_stack([distance <= 0, crosses])
        ]
    return ring


def _encode_polygon(rings: Iterable[np.ndarray]) -> bytes:
    """Encode rings in tile coordinates as geometry commands. Return empty bytes if all have zero area after snapping."""
    commands, cursor = [], np.zeros((1, 2), int)
    for ring in rings:
        snapped = np.rint(ring).astype(int)
        closed = np.concatenate([snapped, snapped[:1]])
        if closed[:-1, 0] @ closed[1:, 1] == closed[1:, 0] @ closed[:-1, 1]:
            continue
        vertices = snapped[(closed[1:] != snapped).any(axis=1)]
        deltas = (
            _zigzag_encode(np.diff(vertices, axis=0, prepend=cursor)).ravel().tolist()
        )
        commands += [
            MOVE_TO | 1 << 3,
            *deltas[:2],
            LINE_TO | len(vertices) - 1 << 3,
            *deltas[2:],
            CLOSE_PATH | 1 << 3,
        ]
        cursor = vertices[-1:]
    return _encode_varints(commands)


def encode_tile_geometries(
    rings: list[np.ndarray], columns: range, rows: range
) -> Iterator[tuple[int, int, bytes]]:
    """Yield the column, row and encoded geometry of each tile in which the rings are visible.

    ``rings`` must be in pixel coordinates, with each exterior ring before its holes.
    """
    for column in columns:
        column_rings = [_clip_ring(ring, 0, column) for ring in rings]
        for row in rows:
            if geometry := _encode_polygon(
                _clip_ring(ring, 1, row) for ring in column_rings
            ):
                yield column, row, geometry


def _encode_layer(
    name: str, features: Iterable[bytes], keys: Iterable[str], values: Iterable[bytes]
) -> bytes:
    """Encode a single-layer tile. Results can be concatenated to form a multi-layer tile."""
    header = _encode_varint_field(15, 2), _encode_bytes_field(1, name.encode())
    keys = (_encode_bytes_field(3, key.encode()) for key in keys)
    return _encode_bytes_field(
        3,
        b"".join([*header, *features, *keys, *values, _encode_varint_field(5, EXTENT)]),
    )


def encode_polygon_layer(
    name: str, features: Iterable[tuple[bytes, Properties]]
) -> bytes:
    """Encode a polygon layer from (encoded geometry, properties) pairs."""
    keys: dict[str, int] = {}
    values: dict[bytes, int] = {}
    encoded_features = []
    for geometry, properties in features:
        tags = []
        for key, value in properties.items():
            if value is not None:
                tags += [
                    keys.setdefault(key, len(keys)),
                    values.setdefault(_encode_value(value), len(values)),
                ]
        feature = (
            _encode_bytes_field(2, _encode_varints(tags))
            + _encode_varint_field(3, POLYGON)
            + _encode_bytes_field(4, geometry)
        )
        encoded_features.append(_encode_bytes_field(2, feature))
    return _encode_layer(
        name,
        encoded_features,
        keys,
        (_encode_bytes_field(4, value) for value in values),
    )


def _encode_varint_array(numbers: np.ndarray) -> pa.Array:
    groups = numbers.astype(np.int64)[:, None] >> np.arange(0, 63, 7)
    byte_mask = (groups > 0) | (np.arange(9) == 0)
    data = np.where(groups > 0x7F, groups | 0x80, groups).astype(np.uint8)[byte_mask]
    offsets = np.append(0, np.cumsum(byte_mask.sum(axis=1))).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(numbers), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _encode_bytes_field_array(field: int, *contents: pa.Array | bytes) -> pa.Array:
    """Vectorised ``_encode_bytes_field``: encode one field per row from the concatenated ``contents``."""
    content = pc.binary_join_element_wise(*contents, b"")
    length = _encode_varint_array(pc.binary_length(content).to_numpy())
    return pc.binary_join_element_wise(
        _encode_varints([field << 3 | 2]), length, content, b""
    )


def encode_point_layer(
    name: str, x: np.ndarray, y: np.ndarray, properties: Mapping[str, np.ndarray]
) -> bytes:
    """Encode a layer of points in tile coordinates with integer or double properties, vectorised by column."""
    tags, values = [], []
    for key_index, column in enumerate(properties.values()):
        uniques, value_indices = np.unique(column, return_inverse=True)
        tags += [
            _encode_varints([key_index]),
            _encode_varint_array(value_indices + len(values)),
        ]
        if uniques.dtype.kind == "f":
            doubles = (
                pa.array(uniques.astype("<f8")).view(pa.binary(8)).cast(pa.binary())
            )
            values += _encode_bytes_field_array(
                4, _encode_varints([3 << 3 | 1]), doubles
            ).to_pylist()
        else:
            values += _encode_bytes_field_array(
                4,
                _encode_varints([6 << 3]),
                _encode_varint_array(_zigzag_encode(uniques)),
            ).to_pylist()
    geometry = _encode_bytes_field_array(
        4,
        _encode_varints([MOVE_TO | 1 << 3]),
        *(_encode_varint_array(_zigzag_encode(np.int64(coords))) for coords in (x, y)),
    )
    features = _encode_bytes_field_array(
        2, _encode_bytes_field_array(2, *tags), _encode_varint_field(3, POINT), geometry
    )
    return _encode_layer(name, features.to_pylist(), properties, values)
