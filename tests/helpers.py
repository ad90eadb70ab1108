"""Builders for small hand-made inputs: WKB geometries, layer rows, element rows."""

from __future__ import annotations

import math
import struct

from carta.functions.wkb import EARTH_RADIUS


def to_mercator(lon: float, lat: float) -> tuple[float, float]:
    return EARTH_RADIUS * math.radians(lon), EARTH_RADIUS * math.log(math.tan(math.pi / 4 + math.radians(lat) / 2))


def _pts(coords, mercator):
    out = b""
    for x, y in coords:
        if mercator:
            x, y = to_mercator(x, y)
        out += struct.pack("<dd", x, y)
    return out


def wkb_point(x, y, mercator=True) -> bytes:
    return struct.pack("<BI", 1, 1) + _pts([(x, y)], mercator)


def wkb_line(coords, mercator=True) -> bytes:
    return struct.pack("<BII", 1, 2, len(coords)) + _pts(coords, mercator)


def _ring(coords, mercator):
    coords = list(coords)
    if coords[0] != coords[-1]:
        coords.append(coords[0])
    return struct.pack("<I", len(coords)) + _pts(coords, mercator)


def wkb_polygon(shell, holes=(), mercator=True) -> bytes:
    rings = [shell, *holes]
    return struct.pack("<BII", 1, 3, len(rings)) + b"".join(_ring(r, mercator) for r in rings)


def wkb_multipolygon(polys, mercator=True) -> bytes:
    body = b"".join(wkb_polygon(shell, holes, mercator) for shell, holes in polys)
    return struct.pack("<BII", 1, 6, len(polys)) + body


def wkb_collection(members: list[bytes]) -> bytes:
    return struct.pack("<BII", 1, 7, len(members)) + b"".join(members)


def box(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1)]
