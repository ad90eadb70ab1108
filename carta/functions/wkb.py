"""WKB geometry: decoding into rings of lon/lat vertices, and byte-level rewrites.

Decoding runs as an Arrow UDF on executors: each batch of WKB values is parsed
with ``struct``/NumPy and returned as columnar Arrow arrays, so there is no
per-row Python object on the Spark side.  The decoded form is

    struct<gtype:int, rings: array<struct<part:int, ring:int, dim:int,
                                          xs:array<double>, ys:array<double>>>>

``part`` numbers the members of a multi-geometry or collection, ``ring`` numbers
rings inside a polygon (0 is the outer ring), and ``dim`` is 0 for points, 1 for
lines and 2 for polygon rings.  Layer geometry is stored in spherical Mercator;
``decode_mercator`` returns it in degrees.

``force_collection`` only rewrites WKB headers, so it runs as built-in binary
expressions.
"""

from __future__ import annotations

import math
import struct
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDFs, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EARTH_RADIUS = 6378137.0

RING_TYPE = T.StructType(
    [
        T.StructField("part", T.IntegerType()),
        T.StructField("ring", T.IntegerType()),
        T.StructField("dim", T.IntegerType()),
        T.StructField("xs", T.ArrayType(T.DoubleType())),
        T.StructField("ys", T.ArrayType(T.DoubleType())),
    ]
)
GEOM_TYPE = T.StructType(
    [T.StructField("gtype", T.IntegerType()), T.StructField("rings", T.ArrayType(RING_TYPE))]
)

_DIM_OF_TYPE = {1: 0, 2: 1, 3: 2}


def _header(buf: bytes, off: int) -> tuple[str, int, int, int]:
    order = "<" if buf[off] == 1 else ">"
    (code,) = struct.unpack_from(order + "I", buf, off + 1)
    off += 5
    if code & 0x20000000:  # EWKB with an SRID
        off += 4
    has_z = bool(code & 0x80000000)
    has_m = bool(code & 0x40000000)
    code &= 0x0FFFFFFF
    if code >= 1000:  # ISO WKB: 1000s are Z, 2000s M, 3000s ZM
        has_z = has_z or (code // 1000) in (1, 3)
        has_m = has_m or (code // 1000) in (2, 3)
        code %= 1000
    return order, code, 2 + has_z + has_m, off


def _coords(buf: bytes, off: int, order: str, n: int, nd: int) -> tuple[np.ndarray, int]:
    arr = np.frombuffer(buf, dtype=np.dtype(order + "f8"), count=n * nd, offset=off).reshape(n, nd)[:, :2]
    return arr, off + 8 * n * nd


def parse_wkb(buf: bytes) -> tuple[int, list[tuple[int, int, int, np.ndarray]]]:
    """(geometry type, [(part, ring, dim, coords)]) for one WKB value."""
    rings: list[tuple[int, int, int, np.ndarray]] = []
    next_part = [0]

    def geometry(off: int, part: int | None) -> int:
        order, code, nd, off = _header(buf, off)
        if code in (4, 5, 6, 7):
            (count,) = struct.unpack_from(order + "I", buf, off)
            off += 4
            for _ in range(count):
                off = geometry(off, None)
            return off
        p = next_part[0] if part is None else part
        next_part[0] = p + 1
        if code == 1:
            xy, off = _coords(buf, off, order, 1, nd)
            if not np.isnan(xy).any():
                rings.append((p, 0, 0, xy))
        elif code == 2:
            (n,) = struct.unpack_from(order + "I", buf, off)
            xy, off = _coords(buf, off + 4, order, n, nd)
            rings.append((p, 0, 1, xy))
        elif code == 3:
            (nr,) = struct.unpack_from(order + "I", buf, off)
            off += 4
            for r in range(nr):
                (n,) = struct.unpack_from(order + "I", buf, off)
                xy, off = _coords(buf, off + 4, order, n, nd)
                rings.append((p, r, 2, xy))
        else:
            raise ValueError(f"unsupported WKB geometry type {code}")
        return off

    _, top, _, _ = _header(buf, 0)
    geometry(0, None)
    return top, rings


#: Bytes before the coordinates of a point, a line string and a polygon of one ring, by type code.
_HEAD = np.array([0, 5, 9, 13])


def _bytes_of(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary array, and where each value starts and the last one ends."""
    values = values.cast(pa.large_binary())
    _valid, offsets, data = values.buffers()
    starts = np.frombuffer(offsets, np.int64)[values.offset : values.offset + len(values) + 1]
    return np.frombuffer(data, np.uint8), starts


def _uint32(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    return data[at[:, None] + np.arange(4)].view("<u4")[:, 0]


def _single_ring(values: pa.Array) -> np.ndarray:
    """True for little-endian 2D points, line strings and polygons of one ring, which are decoded together."""
    single = np.zeros(len(values), bool)
    if values.null_count == len(values):
        return single
    data, starts = _bytes_of(values)
    sizes = np.diff(starts)
    rows = np.flatnonzero(sizes >= 21)  # room for one vertex
    at, size = starts[rows], sizes[rows]
    if not len(rows):
        return single
    code, first, second = _uint32(data, at + 1), _uint32(data, at + 5), _uint32(data, at + 9)
    is_point = (code == 1) & (size == 21)
    xy = data[at[is_point][:, None] + np.arange(5, 21)].view("<f8")
    is_point[is_point] = ~np.isnan(xy).any(axis=1)  # an empty point has no vertex
    is_line = (code == 2) & (size == 9 + 16 * first.astype(np.int64))
    is_polygon = (code == 3) & (first == 1) & (size == 13 + 16 * second.astype(np.int64))
    single[rows] = (data[at] == 1) & (is_point | is_line | is_polygon)
    return single


def _decode_batch(values: pa.Array, mercator: bool) -> pa.Array:
    single = _single_ring(values)
    if single.all():
        return _decode_single_rings(values, mercator) if len(values) else _decode_each(values, mercator)
    if not single.any():
        return _decode_each(values, mercator)
    together = _decode_single_rings(values.filter(pa.array(single)), mercator)
    others = _decode_each(values.filter(pa.array(~single)), mercator)
    place = np.argsort(np.argsort(~single, kind="stable"), kind="stable")
    return pa.concat_arrays([together, others]).take(pa.array(place))


def _decode_single_rings(values: pa.Array, mercator: bool) -> pa.Array:
    """Decode values of which :func:`_single_ring` is true, without a loop over them."""
    data, starts = _bytes_of(values)
    code = _uint32(data, starts[:-1] + 1)
    head = _HEAD[code]
    is_coordinate = np.ones(starts[-1] - starts[0], bool)
    for k in range(_HEAD.max()):
        is_coordinate[starts[:-1][head > k] - starts[0] + k] = False
    xy = data[starts[0] : starts[-1]][is_coordinate].view("<f8").reshape(-1, 2)
    ends = np.concatenate([[0], np.cumsum((np.diff(starts) - head) // 16)])
    none = np.zeros(len(values), np.int32)
    return _geometries(code, np.arange(len(values) + 1), none, none, code - 1, ends, xy, none == 0, mercator)


def _decode_each(values: pa.Array, mercator: bool) -> pa.Array:
    gtypes, row_offsets, parts, ring_ids, dims, coord_offsets = [], [0], [], [], [], [0]
    chunks: list[np.ndarray] = []
    valid = []
    for buf in values.to_pylist():
        if buf is None:
            valid.append(False)
            gtypes.append(0)
            row_offsets.append(row_offsets[-1])
            continue
        valid.append(True)
        top, rings = parse_wkb(buf)
        gtypes.append(top)
        for part, ring, dim, xy in rings:
            parts.append(part)
            ring_ids.append(ring)
            dims.append(dim)
            chunks.append(xy)
            coord_offsets.append(coord_offsets[-1] + len(xy))
        row_offsets.append(row_offsets[-1] + len(rings))
    xy = np.concatenate(chunks) if chunks else np.zeros((0, 2))
    return _geometries(gtypes, row_offsets, parts, ring_ids, dims, coord_offsets, xy, valid, mercator)


def _geometries(gtypes, row_offsets, parts, ring_ids, dims, coord_offsets, xy: np.ndarray, valid, mercator: bool) -> pa.Array:
    """The decoded form of a batch, from one entry per value, per ring and per vertex."""
    xs, ys = xy[:, 0].astype(np.float64), xy[:, 1].astype(np.float64)
    if mercator:
        xs = np.degrees(xs / EARTH_RADIUS)
        ys = np.degrees(np.arctan(np.sinh(ys / EARTH_RADIUS)))
    offs = pa.array(coord_offsets, pa.int32())
    ring_struct = pa.StructArray.from_arrays(
        [
            pa.array(parts, pa.int32()),
            pa.array(ring_ids, pa.int32()),
            pa.array(dims, pa.int32()),
            pa.ListArray.from_arrays(offs, pa.array(xs, pa.float64())),
            pa.ListArray.from_arrays(offs, pa.array(ys, pa.float64())),
        ],
        names=["part", "ring", "dim", "xs", "ys"],
    )
    rings_list = pa.ListArray.from_arrays(pa.array(row_offsets, pa.int32()), ring_struct)
    mask = pa.array(~np.asarray(valid, bool))
    return pa.StructArray.from_arrays(
        [pa.array(gtypes, pa.int32()), rings_list], names=["gtype", "rings"], mask=mask
    )


@F.arrow_udf(GEOM_TYPE)
def _decode_lonlat(values: pa.Array) -> pa.Array:
    return _decode_batch(values, mercator=False)


@F.arrow_udf(GEOM_TYPE)
def _decode_mercator(values: pa.Array) -> pa.Array:
    return _decode_batch(values, mercator=True)


def decode_lonlat(col: Column | str) -> Column:
    """Decode WKB already in lon/lat degrees (boundaries)."""
    return _decode_lonlat(F.col(col) if isinstance(col, str) else col)


def decode_mercator(col: Column | str) -> Column:
    """Decode spherical-Mercator WKB (layer geometry) into lon/lat degrees."""
    return _decode_mercator(F.col(col) if isinstance(col, str) else col)


def _byte(b: Column, pos: int) -> Column:
    return F.conv(F.hex(F.substring(b, pos, 1)), 16, 10).cast("long")


def _uint32_le(b: Column, pos: int) -> Column:
    return _byte(b, pos) + _byte(b, pos + 1) * 256 + _byte(b, pos + 2) * 65536 + _byte(b, pos + 3) * 16777216


def force_collection(way: Column) -> tuple[Column, Column]:
    """(WKB geometry collection, member count) for polygon or multipolygon WKB.

    A little-endian multipolygon becomes a collection by changing its type code;
    any other geometry is wrapped as a one-member collection.
    """
    is_le_multi = (F.substring(way, 1, 1) == F.unhex(F.lit("01"))) & (
        F.substring(way, 2, 4) == F.unhex(F.lit("06000000"))
    )
    wrapped = F.concat(F.unhex(F.lit("010700000001000000")), way)
    as_collection = F.concat(F.unhex(F.lit("0107000000")), F.substring(way, 6, 1 << 30))
    geom = F.when(is_le_multi, as_collection).otherwise(wrapped)
    n = F.when(is_le_multi, _uint32_le(way, 6)).otherwise(F.lit(1)).cast("int")
    return geom, n


def multi_line(lines: Column) -> Column:
    """WKB multi-line string of an array of little-endian WKB line strings."""
    size = F.lpad(F.hex(F.size(lines)), 8, "0")
    swapped = F.concat(*(F.substring(size, at, 2) for at in (7, 5, 3, 1)))
    return F.unhex(F.concat(F.lit("0105000000"), swapped, F.array_join(F.transform(lines, F.hex), "")))


def mercator_to_lonlat(x: float, y: float) -> tuple[float, float]:
    return math.degrees(x / EARTH_RADIUS), math.degrees(math.atan(math.sinh(y / EARTH_RADIUS)))


def _encode_batch(kinds: pa.Array, xs: pa.Array, ys: pa.Array) -> pa.Array:
    out = []
    for kind, x, y in zip(kinds.to_pylist(), xs.to_numpy(zero_copy_only=False), ys.to_numpy(zero_copy_only=False)):
        if kind is None or x is None or y is None:
            out.append(None)
            continue
        xy = np.empty((len(x), 2), dtype="<f8")
        xy[:, 0], xy[:, 1] = x, y
        if kind == 1:
            out.append(struct.pack("<BI", 1, 1) + xy[:1].tobytes())
        elif kind == 2:
            out.append(struct.pack("<BII", 1, 2, len(xy)) + xy.tobytes())
        else:
            out.append(struct.pack("<BIII", 1, 3, 1, len(xy)) + xy.tobytes())
    return pa.array(out, pa.binary())


@F.arrow_udf(T.BinaryType())
def _encode(kinds: pa.Array, xs: pa.Array, ys: pa.Array) -> pa.Array:
    return _encode_batch(kinds, xs, ys)


def encode_wkb(kind: Column, xs: Column, ys: Column) -> Column:
    """Little-endian WKB of a point (kind 1), line string (2) or one-ring polygon (3)."""
    return _encode(kind.cast("int"), xs, ys)
