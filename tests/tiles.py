"""Vector tile decoder implemented from the specification, independently of the library's encoder."""

from __future__ import annotations

import io
import struct
from collections import defaultdict
from collections.abc import Iterator


def _read_varints(stream: io.BytesIO) -> Iterator[int]:
    value = shift = 0
    while byte := stream.read(1):
        value = value | (byte[0] & 127) << shift
        shift = shift + 7
        if byte[0] < 128:
            yield value
            value = shift = 0


def _decode_zigzag(number: int) -> int:
    return (number >> 1) ^ -(number & 1)


def _parse_fields(message: bytes) -> dict[int, list]:
    stream = io.BytesIO(message)
    fields = defaultdict(list)
    for tag in (varints := _read_varints(stream)):
        field, wire_type = divmod(tag, 8)
        fields[field].append(
            next(varints)
            if wire_type == 0
            else stream.read(8 if wire_type == 1 else next(varints))
        )
    return fields


def _decode_value(message: bytes) -> str | float | int:
    ((field, (payload,)),) = _parse_fields(message).items()
    return {
        1: bytes.decode,
        3: lambda data: struct.unpack("<d", data)[0],
        6: _decode_zigzag,
    }[field](payload)


def _decode_geometry(encoded_geometry: bytes) -> list[list[tuple[int, int]]]:
    parts, x, y = [], 0, 0
    for command_integer in (varints := _read_varints(io.BytesIO(encoded_geometry))):
        count, command_id = divmod(command_integer, 8)
        if command_id == 1:
            parts.append([])
        for _ in range(0 if command_id == 7 else count):
            x = x + _decode_zigzag(next(varints))
            y = y + _decode_zigzag(next(varints))
            parts[-1].append((x, y))
    return parts


def decode_tile(tile: bytes) -> dict[str, list[tuple[dict, list]]]:
    """Return each layer's features as (properties, geometry) pairs, where the geometry holds rings or points."""
    layers = defaultdict(list)
    for layer in map(_parse_fields, _parse_fields(tile)[3]):
        assert (layer[15], layer[5]) == ([2], [4096])
        for feature in map(_parse_fields, layer[2]):
            tags = list(_read_varints(io.BytesIO(feature[2][0])))
            properties = {
                layer[3][key].decode(): _decode_value(layer[4][value])
                for key, value in zip(tags[::2], tags[1::2])
            }
            layers[layer[1][0].decode()].append(
                (properties, _decode_geometry(feature[4][0]))
            )
    return dict(layers)
