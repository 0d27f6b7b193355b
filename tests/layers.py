"""Build shapefile bytes directly from the format specification, independently of the library's writer."""

from __future__ import annotations

import io
import struct
import zipfile
from collections.abc import Mapping, Sequence
from itertools import accumulate

FIELD_WIDTH = 40


def _pack_bbox(rings: Sequence[Sequence]) -> bytes:
    xs, ys = zip(*[vertex for ring in rings for vertex in ring] or [(0, 0)])
    return struct.pack("<4d", min(xs), min(ys), max(xs), max(ys))


def _pack_polygon(rings: Sequence[Sequence] | None) -> bytes:
    if rings is None:
        return struct.pack("<i", 0)
    *part_offsets, num_points = accumulate(map(len, rings), initial=0)
    vertices = b"".join(
        struct.pack("<2d", *vertex) for ring in rings for vertex in ring
    )
    parts = struct.pack(f"<{2 + len(rings)}i", len(rings), num_points, *part_offsets)
    return struct.pack("<i", 5) + _pack_bbox(rings) + parts + vertices


def build_layer_files(
    records: Sequence[Mapping],
    encoding: str = "UTF-8",
    fields: Sequence[str] = ("statefp", "geoid", "name"),
) -> dict[str, bytes]:
    """Return a layer's file contents keyed by extension. Records with ``deleted`` set get the DBF deletion flag."""
    shp_body, shx_body = b"", b""
    for record_number, record in enumerate(records, 1):
        content = _pack_polygon(record["geometry"])
        shx_body += struct.pack(">2i", 50 + len(shp_body) // 2, len(content) // 2)
        shp_body += struct.pack(">2i", record_number, len(content) // 2) + content
    common_header = struct.pack("<2i", 1000, 5) + _pack_bbox(
        [ring for record in records for ring in record["geometry"] or []]
    )
    shp, shx = (
        struct.pack(">i20xi", 9994, 50 + len(body) // 2)
        + common_header
        + bytes(32)
        + body
        for body in (shp_body, shx_body)
    )

    dbf = struct.pack(
        "<4BIHH20x",
        3,
        124,
        1,
        1,
        len(records),
        33 + 32 * len(fields),
        1 + FIELD_WIDTH * len(fields),
    )
    dbf += (
        b"".join(
            struct.pack("<11sc4xB15x", name.upper().encode(), b"C", FIELD_WIDTH)
            for name in fields
        )
        + b"\r"
    )
    for record in records:
        dbf += b"*" if record.get("deleted") else b" "
        dbf += b"".join(
            record[name].encode(encoding).ljust(FIELD_WIDTH) for name in fields
        )
    return {"shp": shp, "shx": shx, "dbf": dbf + b"\x1a", "cpg": encoding.encode()}


def zipped(
    members: Mapping[str, bytes],
    stem: str = "layer",
    method: int = zipfile.ZIP_DEFLATED,
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        for suffix, content in members.items():
            archive.writestr(f"{stem}.{suffix}", content)
    return buffer.getvalue()
