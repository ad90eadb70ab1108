"""Grid-indexed spatial joins between feature layers and boundaries.

Spark has no spatial join, and a theta join on "intersects" would be a nested
loop.  We turn it into equi-joins on grid cells:

**Boundary index.**  Each boundary polygon part is cut by a regular lon/lat grid
of ``cell`` degrees.  A cell that an outline edge passes through is an *edge
cell* and keeps the list of those edges plus the inside/outside status of a
fixed reference point in the cell (computed with one scanline per grid row, a
window over the row's edge crossings).  A cell with no edge that lies inside the
part is an *inside cell*.  Outside cells are not stored.  The index holds only
boundary-sized data, its size is measured before it is broadcast, and no
outline is ever copied onto feature rows: a feature row meets only the few
edges of its own cell.

**Feature side.**  Features are decoded once, cut into segments, and each
segment is exploded into the cells it passes through.  The equi-join on
``(cx, cy)`` pairs it with the index rows of that cell, and built-in
higher-order functions evaluate the exact tests against the cell's edges:

* a vertex is inside a part if the cell is inside, or if the segment from the
  cell's reference point to the vertex crosses the cell's edges an odd number of
  times away from the reference point's status;
* a segment touches the outline if it comes within ``EPS`` of a cell edge,
  and crosses it properly if their interiors cross;
* for polygons, a point just inside each edge midpoint tests for shared
  interior.  Where outlines only seem to touch, edges are cut where the boundary
  meets them and each piece is tested so.  A point inside each boundary part is
  tested against the polygon's own rings, which catches a boundary within it.

Results are aggregated per (feature geometry, boundary) and joined back to the
feature rows on a 96-bit geometry key, so repeated rows keep their
multiplicity and each geometry is tested once per candidate cell.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carta.functions import planar as P
from carta.functions.recent import keep_recent
from carta.functions.wkb import decode_lonlat, decode_mercator

DEFAULT_CELL = 0.25
# Reference point of a cell, as a fraction of the cell from its lower-left
# corner; off-centre so that it does not sit on grid-aligned outlines.
REF_FX = 0.5 + 1.23457e-4
REF_FY = 0.5 + 2.34561e-4
# Extra margin when listing the cells a segment touches, and the offset of the
# interior test point of a polygon edge.
COVER_MARGIN = 2e-7
SAMPLE_OFFSET = 1e-7
# Broadcast the boundary index only below this many rows (about 100 bytes each).
BROADCAST_MAX_EDGES = 2_000_000

def _floor_cell(v: Column, g: float) -> Column:
    return F.floor(v / F.lit(g)).cast("long")


def ring_signed_area(xs: Column, ys: Column) -> Column:
    """Shoelace signed area of a closed ring (positive when counter-clockwise)."""
    n = F.size(xs)
    return (
        F.aggregate(
            F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
            F.lit(0.0),
            lambda acc, i: acc
            + F.when(
                i < n,
                F.get(xs, i - 1) * F.get(ys, i) - F.get(xs, i) * F.get(ys, i - 1),
            ).otherwise(F.lit(0.0)),
        )
        / 2.0
    )


def _closed(arr: Column, other: Column) -> Column:
    open_ring = (F.get(arr, 0) != F.element_at(arr, -1)) | (F.get(other, 0) != F.element_at(other, -1))
    return F.when(open_ring, F.concat(arr, F.array(F.get(arr, 0)))).otherwise(arr)


def polygon_rings(df: DataFrame, key_cols: list[str], decoded: str = "g") -> DataFrame:
    """Closed polygon rings (dim 2) of decoded geometries with their signed area.

    Parts whose outer ring has zero area are dropped (they have no interior);
    the test runs per row, over that row's rings, with no join.
    """
    rings = F.col(f"{decoded}.rings")

    def closed(r):
        xs, ys = r["xs"], r["ys"]
        xs_c, ys_c = _closed(xs, ys), _closed(ys, xs)
        return F.struct(
            r["part"].alias("part"), r["ring"].alias("ring"), xs_c.alias("xs"), ys_c.alias("ys"),
            ring_signed_area(xs_c, ys_c).alias("area"),
        )

    polys = F.transform(F.filter(rings, lambda r: (r["dim"] == 2) & (F.size(r["xs"]) >= 3)), closed)
    staged = df.select(*key_cols, polys.alias("_p"))
    valid = F.transform(F.filter("_p", lambda r: (r["ring"] == 0) & (r["area"] != 0)), lambda r: r["part"])
    kept = F.filter("_p", lambda r: F.array_contains(valid, r["part"]))
    return staged.select(*key_cols, F.inline(kept))


def ring_edges(rings: DataFrame, key_cols: list[str], extra: list[str] | None = None) -> DataFrame:
    """One row per non-degenerate edge of each ring."""
    extra = extra or []
    seg = F.transform(
        F.sequence(F.lit(1), F.size("xs") - 1),
        lambda i: F.struct(
            F.get(F.col("xs"), i - 1).alias("x1"),
            F.get(F.col("ys"), i - 1).alias("y1"),
            F.get(F.col("xs"), i).alias("x2"),
            F.get(F.col("ys"), i).alias("y2"),
            i.alias("i"),
        ),
    )
    edges = rings.select(*key_cols, *extra, F.inline(seg))
    return edges.where((F.col("x1") != F.col("x2")) | (F.col("y1") != F.col("y2")))


def explode_cells(df: DataFrame, g: float, margin: float | Column) -> DataFrame:
    """Add (cx, cy) for every grid cell segment (x1, y1)–(x2, y2) passes within ``margin`` of."""
    m = margin if isinstance(margin, Column) else F.lit(float(margin))
    x1, y1, x2, y2 = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    sx0, sx1 = F.least(x1, x2), F.greatest(x1, x2)
    out = df.withColumn("cx", F.explode(F.sequence(_floor_cell(sx0 - m, g), _floor_cell(sx1 + m, g))))
    # A point of the column may be near a part of the segment that lies up to a margin beside it.
    col_lo = F.greatest(sx0, F.col("cx") * F.lit(g) - m)
    col_hi = F.least(sx1, (F.col("cx") + 1) * F.lit(g) + m)
    vertical = F.abs(x2 - x1) <= F.lit(1e-15)
    slope = (y2 - y1) / F.when(vertical, F.lit(1.0)).otherwise(x2 - x1)
    ya = y1 + (F.least(F.greatest(col_lo, sx0), sx1) - x1) * slope
    yb = y1 + (F.least(F.greatest(col_hi, sx0), sx1) - x1) * slope
    ylo = F.when(vertical, F.least(y1, y2)).otherwise(F.least(ya, yb)) - m
    yhi = F.when(vertical, F.greatest(y1, y2)).otherwise(F.greatest(ya, yb)) + m
    return out.withColumn("cy", F.explode(F.sequence(_floor_cell(ylo, g), _floor_cell(yhi, g))))


@dataclass
class BoundaryIndex:
    """Grid index of boundary parts; ``cells`` is keyed by (cx, cy)."""

    cell: float
    # One row per (cell, outline edge) of edge cells and one row per inside cell:
    # bid, bpart, cx, cy, state, rx, ry, ref_in, ex1, ey1, ex2, ey2
    cells: DataFrame
    reps: DataFrame  # bid, bpart, px, py, cx, cy: one inner point per part
    n_edges: int

    def for_join(self) -> DataFrame:
        """The index, broadcast when its measured size allows it."""
        return F.broadcast(self.cells) if self.n_edges <= BROADCAST_MAX_EDGES else self.cells

    def outlines(self) -> DataFrame:
        """cx, cy, outlines: the outline edges, of whichever boundary, that pass through each edge cell."""
        edge = F.struct(F.col("ex1").alias("x1"), F.col("ey1").alias("y1"), F.col("ex2").alias("x2"), F.col("ey2").alias("y2"))
        return self.cells.where("state = 'edge'").groupBy("cx", "cy").agg(F.collect_set(edge).alias("outlines"))


def build_index(boundaries: DataFrame, geom: str = "the_geom", key: str = "bid", cell: float = DEFAULT_CELL) -> BoundaryIndex:
    """Index boundary geometries (lon/lat WKB) for the spatial joins.

    Boundary tables are small and fixed in size, so the index is cached for
    reuse by every layer of a job and its row count decides on broadcasting.
    """
    g = float(cell)
    decoded = boundaries.select(F.col(key).alias("bid"), decode_lonlat(F.col(geom)).alias("g"))
    rings = polygon_rings(decoded, ["bid"])
    edges = ring_edges(rings, ["bid", "part"]).withColumnRenamed("part", "bpart").cache()

    # One row per (edge cell, edge).
    cell_edges = explode_cells(edges, g, 1e-9).withColumnsRenamed({"x1": "ex1", "y1": "ey1", "x2": "ex2", "y2": "ey2"})
    ref_x = (F.col("cx") + F.lit(REF_FX)) * F.lit(g)
    ref_y = (F.col("cy") + F.lit(REF_FY)) * F.lit(g)

    # Scanline crossings at each grid row's reference height.
    ymin, ymax = F.least("y1", "y2"), F.greatest("y1", "y2")
    rows = edges.withColumn(
        "cy",
        F.explode(
            F.sequence(
                F.ceil(ymin / F.lit(g) - F.lit(REF_FY)).cast("long") - 1,
                F.floor(ymax / F.lit(g) - F.lit(REF_FY)).cast("long") + 1,
            )
        ),
    ).withColumn("ry", ref_y)
    crossings = rows.where((F.col("y1") > F.col("ry")) != (F.col("y2") > F.col("ry"))).select(
        "bid", "bpart", "cy",
        (F.col("x1") + (F.col("ry") - F.col("y1")) * (F.col("x2") - F.col("x1")) / (F.col("y2") - F.col("y1"))).alias("xi"),
    )

    # Reference status of every edge cell: crossings left of its reference point,
    # counted with one window per (part, grid row) over crossings and edge rows.
    marks = crossings.select("bid", "bpart", "cy", F.col("xi").alias("pos"), F.lit(1).alias("is_x"),
                             *[F.lit(None).cast(t).alias(c) for c, t in (("cx", "long"), ("ex1", "double"), ("ey1", "double"),
                                                                         ("ex2", "double"), ("ey2", "double"))])
    cells_marked = cell_edges.select("bid", "bpart", "cy", ref_x.alias("pos"), F.lit(0).alias("is_x"),
                                     "cx", "ex1", "ey1", "ex2", "ey2")
    w = Window.partitionBy("bid", "bpart", "cy").orderBy("pos", F.desc("is_x")).rowsBetween(Window.unboundedPreceding, 0)
    scanned = marks.unionByName(cells_marked).withColumn("n_left", F.sum("is_x").over(w))
    edge_rows = scanned.where(F.col("is_x") == 0).select(
        "bid", "bpart", "cx", "cy", F.lit("edge").alias("state"), ref_x.alias("rx"), ref_y.alias("ry"),
        (F.col("n_left") % 2 == 1).alias("ref_in"), "ex1", "ey1", "ex2", "ey2",
    )

    # Inside cells: reference points between the 1st and 2nd, 3rd and 4th... crossing of a row.
    wx = Window.partitionBy("bid", "bpart", "cy").orderBy("xi")
    spans = (
        crossings.withColumn("k", F.row_number().over(wx))
        .withColumn("xe", F.lead("xi").over(wx))
        .where((F.col("k") % 2 == 1) & F.col("xe").isNotNull())
    )
    first = F.ceil(F.col("xi") / F.lit(g) - F.lit(REF_FX)).cast("long")
    last = F.floor(F.col("xe") / F.lit(g) - F.lit(REF_FX)).cast("long")
    inside = (
        spans.where(last >= first)
        .withColumn("cx", F.explode(F.sequence(first, last)))
        .where((ref_x > F.col("xi")) & (ref_x < F.col("xe")))
        .select("bid", "bpart", "cx", "cy")
        .join(cell_edges.select("bid", "bpart", "cx", "cy"), ["bid", "bpart", "cx", "cy"], "left_anti")
    )
    inside_rows = inside.select(
        "bid", "bpart", "cx", "cy", F.lit("in").alias("state"),
        F.lit(None).cast("double").alias("rx"), F.lit(None).cast("double").alias("ry"), F.lit(True).alias("ref_in"),
        *[F.lit(None).cast("double").alias(c) for c in ("ex1", "ey1", "ex2", "ey2")],
    )
    cells = edge_rows.unionByName(inside_rows).cache()

    reps = (
        _inner_points(rings.where(F.col("ring") == 0))
        .withColumn("cx", _floor_cell(F.col("px"), g))
        .withColumn("cy", _floor_cell(F.col("py"), g))
        .cache()
    )
    n_rows = cells.count()
    edges.unpersist()
    return BoundaryIndex(cell=g, cells=cells, reps=reps, n_edges=int(n_rows))


def _inner_points(rings: DataFrame) -> DataFrame:
    """bid, bpart, px, py: a point just inside the middle of each outer ring's longest edge."""

    def span(values: Column, i: Column) -> Column:
        return F.get(values, i) - F.get(values, i - 1)

    xs, ys = F.col("xs"), F.col("ys")
    edges = F.transform(F.sequence(F.lit(1), F.size(xs) - 1), lambda i: F.struct((span(xs, i) ** 2 + span(ys, i) ** 2).alias("len2"), i.alias("i")))
    longest = rings.withColumn("_e", F.array_max(edges))
    i = F.col("_e.i")
    inward = F.signum("area") * F.lit(SAMPLE_OFFSET) / F.sqrt("_e.len2")
    return longest.select(
        "bid", F.col("part").alias("bpart"),
        ((F.get(xs, i) + F.get(xs, i - 1)) / 2 - span(ys, i) * inward).alias("px"),
        ((F.get(ys, i) + F.get(ys, i - 1)) / 2 + span(xs, i) * inward).alias("py"),
    )


def geometry_key(way: Column) -> list[Column]:
    """A 96-bit key of a WKB value: equal geometries share it, others practically never do."""
    return [F.xxhash64(way).alias("gk1"), F.hash(way).alias("gk2")]


def decode_features(features: DataFrame, way: str = "way", mercator: bool = True) -> DataFrame:
    """gk1, gk2 and the decoded lon/lat geometry ``g`` of each feature row.

    Large inputs keep their scan partitioning (the step is narrow).  An input
    read as fewer partitions than the cluster can run at once (a small table in
    one file) is spread round-robin first, so the geometry work uses every core.
    """
    decode = decode_mercator if mercator else decode_lonlat
    geoms = features.select(way)
    parallelism = features.sparkSession.sparkContext.defaultParallelism
    if geoms.rdd.getNumPartitions() * 2 <= parallelism:
        geoms = geoms.repartition(parallelism)
    return geoms.select(*geometry_key(F.col(way)), decode(F.col(way)).alias("g"))


def feature_segments(decoded: DataFrame) -> DataFrame:
    """Decoded features as segments: gk1, gk2, rid, k, dim, x1, y1, x2, y2, last, left_in.

    One generator over the decoded rings (so the geometry is decoded once).
    ``rid`` tells feature rows apart (repeated rows share a geometry key) and
    ``k`` numbers the segments of a row.
    Points become zero-length segments.  ``last`` marks the final segment of an
    open line (whose end vertex is tested too); ``left_in`` says on which side of
    a polygon ring edge the polygon's interior lies.
    """

    def with_area(r):
        area = F.when(r["dim"] == 2, ring_signed_area(r["xs"], r["ys"])).otherwise(F.lit(0.0))
        return F.struct(r["dim"].alias("dim"), r["ring"].alias("ring"), r["xs"].alias("xs"), r["ys"].alias("ys"),
                        area.alias("area"))

    def ring_segments(r):
        xs, ys, n = r["xs"], r["ys"], F.size(r["xs"])
        left_in = (r["area"] > 0) != (r["ring"] > 0)
        single = F.array(
            F.struct(
                F.lit(0).alias("dim"), F.get(xs, 0).alias("x1"), F.get(ys, 0).alias("y1"),
                F.get(xs, 0).alias("x2"), F.get(ys, 0).alias("y2"),
                F.lit(False).alias("last"), F.lit(True).alias("left_in"),
            )
        )
        many = F.transform(
            F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
            lambda i: F.struct(
                r["dim"].alias("dim"), F.get(xs, i - 1).alias("x1"), F.get(ys, i - 1).alias("y1"),
                F.get(xs, i).alias("x2"), F.get(ys, i).alias("y2"),
                ((r["dim"] == 1) & (i == n - 1)).alias("last"), left_in.alias("left_in"),
            ),
        )
        return F.when(n == 0, F.array()).when((n == 1) | (r["dim"] == 0), single).otherwise(many)

    rings = decoded.select(
        "gk1", "gk2", F.monotonically_increasing_id().alias("rid"), F.transform(F.col("g.rings"), with_area).alias("_r")
    )
    segs = rings.select(
        "gk1", "gk2", "rid", F.posexplode(F.flatten(F.transform(F.col("_r"), ring_segments))).alias("k", "s")
    )
    ends = [_number(F.col(f"s.{c}")).alias(c) for c in ("x1", "y1", "x2", "y2")]
    return segs.select("gk1", "gk2", "rid", "k", "s.dim", *ends, "s.last", "s.left_in")


def with_bbox(decoded: DataFrame) -> DataFrame:
    """Add fx0, fx1, fy0, fy1: the lon/lat box of each decoded geometry."""
    r = F.col("g.rings")
    return (
        decoded.withColumn("fx0", F.array_min(F.transform(r, lambda x: F.array_min(x["xs"]))))
        .withColumn("fx1", F.array_max(F.transform(r, lambda x: F.array_max(x["xs"]))))
        .withColumn("fy0", F.array_min(F.transform(r, lambda x: F.array_min(x["ys"]))))
        .withColumn("fy1", F.array_max(F.transform(r, lambda x: F.array_max(x["ys"]))))
    )


def away_from_outlines_as_points(decoded: DataFrame, index: BoundaryIndex) -> DataFrame:
    """``decoded`` with a single point for each geometry that no outline comes near.

    If a geometry's box lies in one cell and no outline passes through the box, all
    of the box is on the same side of every boundary, so its corner tells for the
    whole geometry.  Most features are short and far from any border; only the others
    need a test of each segment.
    """
    if index.n_edges > BROADCAST_MAX_EDGES:  # the geometries would have to be shuffled
        return decoded
    g, m = index.cell, COVER_MARGIN
    boxed = with_bbox(decoded)
    x0, x1, y0, y1 = F.col("fx0") - m, F.col("fx1") + m, F.col("fy0") - m, F.col("fy1") + m
    placed = boxed.select(
        "gk1", "gk2", "g", "fx0", "fy0", x0.alias("bx0"), x1.alias("bx1"), y0.alias("by0"), y1.alias("by1"),
        _floor_cell(x0, g).alias("cx"), _floor_cell(y0, g).alias("cy"),
        ((x1 - x0 < g) & (y1 - y0 < g) & (_floor_cell(x0, g) == _floor_cell(x1, g)) & (_floor_cell(y0, g) == _floor_cell(y1, g))).alias("one_cell"),
    )
    near = placed.join(F.broadcast(index.outlines()), ["cx", "cy"], "left")
    # An edge misses a box if they are apart along x, along y or across the edge.
    passes = F.expr(
        "exists(outlines, e -> greatest(e.x1, e.x2) >= bx0 AND least(e.x1, e.x2) <= bx1"
        " AND greatest(e.y1, e.y2) >= by0 AND least(e.y1, e.y2) <= by1"
        " AND abs((e.x2 - e.x1) * (by0 + by1 - 2 * e.y1) - (e.y2 - e.y1) * (bx0 + bx1 - 2 * e.x1))"
        " <= abs(e.x2 - e.x1) * (by1 - by0) + abs(e.y2 - e.y1) * (bx1 - bx0))"
    )
    corner = F.struct(F.lit(0).alias("dim"), F.lit(0).alias("ring"), F.array("fx0").alias("xs"), F.array("fy0").alias("ys"))
    whole = F.transform("g.rings", lambda r: F.struct(r["dim"].alias("dim"), r["ring"].alias("ring"), r["xs"].alias("xs"), r["ys"].alias("ys")))
    away = F.col("one_cell") & ~F.coalesce(passes, F.lit(False))
    return near.select("gk1", "gk2", F.struct(F.when(away, F.array(corner)).otherwise(whole).alias("rings")).alias("g"))


def _cell_is(px: str, py: str, g: float) -> str:
    return f"(floor(({px}) / {g!r}) = cx AND floor(({py}) / {g!r}) = cy)"


def _candidates(segments: DataFrame, index: BoundaryIndex, margin) -> DataFrame:
    """(segment, cell, index row) candidates: the only shuffle-free step of a spatial join."""
    joined = explode_cells(segments, index.cell, margin).join(index.for_join(), ["cx", "cy"])
    return joined.withColumns({c: _number(F.col(c)) for c in ("rx", "ry", "ex1", "ey1", "ex2", "ey2")})


def _number(c: Column) -> Column:
    """``c`` without nulls, which only rows of inside cells have, in columns that don't count there.

    Spark generates less code for such numbers.  The JVM compiles no method above 8,000
    bytes, and the tests of points and lines stay below that only without null checks.
    """
    return F.coalesce(c, F.lit(0.0))


def _inside(here: str, crossings: str) -> F.Column:
    """A tested point is inside a part: inside cell, or reference status flipped by odd crossings."""
    return F.col(here) & (F.col("is_in") | (F.col("ref_in") != (F.col(crossings) % 2 == 1)))


def _clamp01(v: Column) -> Column:
    return F.least(F.lit(1.0), F.greatest(F.lit(0.0), v))


def _stage(df: DataFrame, **cols: Column) -> DataFrame:
    """Add columns in their own projection, so later stages share them instead of inlining copies."""
    return df.select("*", *[c.alias(n) for n, c in cols.items()])


def _edge_terms(cand: DataFrame, points: list[tuple[str, str, str]]) -> DataFrame:
    """Shared geometry of each (segment, edge) row, built in stages.

    For the segment a→b and the outline edge e1→e2 of the row it adds the squared
    segment–edge distance ``sd2``, whether they cross properly, and for each
    tested point p (given as (name, x column, y column)) its squared distance to
    the edge ``d2_<name>`` and whether the segment from the cell's reference
    point to p crosses the edge ``c_<name>``.
    """
    x1, y1, x2, y2 = (F.col(c) for c in ("x1", "y1", "x2", "y2"))
    ex1, ey1, ex2, ey2 = (F.col(c) for c in ("ex1", "ey1", "ex2", "ey2"))
    rx, ry = F.col("rx"), F.col("ry")
    df = _stage(cand, is_edge=F.col("state") == "edge", sdx=x2 - x1, sdy=y2 - y1, edx=ex2 - ex1, edy=ey2 - ey1)
    sdx, sdy, edx, edy = (F.col(c) for c in ("sdx", "sdy", "edx", "edy"))
    df = _stage(df, slen2=sdx * sdx + sdy * sdy, elen2=edx * edx + edy * edy)
    slen2, elen2 = F.col("slen2"), F.col("elen2")

    def on_edge_line(px, py):  # orientation of p against the edge's line
        return edx * (py - ey1) - edy * (px - ex1)

    def along_edge(px, py):
        return F.when(elen2 > 0, _clamp01(_number(((px - ex1) * edx + (py - ey1) * edy) / elen2))).otherwise(F.lit(0.0))

    def along_seg(px, py):
        return F.when(slen2 > 0, _clamp01(_number(((px - x1) * sdx + (py - y1) * sdy) / slen2))).otherwise(F.lit(0.0))

    stage = dict(
        o_r=on_edge_line(rx, ry),
        o1=sdx * (ey1 - y1) - sdy * (ex1 - x1),
        o2=sdx * (ey2 - y1) - sdy * (ex2 - x1),
        t1=along_seg(ex1, ey1),
        t2=along_seg(ex2, ey2),
    )
    for name, px, py in points:
        px_, py_ = F.col(px), F.col(py)
        stage[f"o_{name}"] = on_edge_line(px_, py_)
        stage[f"t_{name}"] = along_edge(px_, py_)
        stage[f"r1_{name}"] = (px_ - rx) * (ey1 - ry) - (py_ - ry) * (ex1 - rx)
        stage[f"r2_{name}"] = (px_ - rx) * (ey2 - ry) - (py_ - ry) * (ex2 - rx)
    df = _stage(df, **stage)

    stage = dict(
        d2_e1=(x1 + F.col("t1") * sdx - ex1) ** 2 + (y1 + F.col("t1") * sdy - ey1) ** 2,
        d2_e2=(x1 + F.col("t2") * sdx - ex2) ** 2 + (y1 + F.col("t2") * sdy - ey2) ** 2,
    )
    for name, px, py in points:
        t = F.col(f"t_{name}")
        stage[f"d2_{name}"] = (ex1 + t * edx - F.col(px)) ** 2 + (ey1 + t * edy - F.col(py)) ** 2
        # Half-open parity rule: an edge end on the line r-p counts as below it.
        stage[f"c_{name}"] = (
            F.col("is_edge")
            & ((F.col(f"r1_{name}") > 0) != (F.col(f"r2_{name}") > 0))
            & ((F.col("o_r") > 0) != (F.col(f"o_{name}") > 0))
        ).cast("int")
    df = _stage(df, **stage)
    proper_raw = (F.col("o1") * F.col("o2") < 0) & (F.col("o_a") * F.col("o_b") < 0)
    ends = F.least(F.col("d2_a"), F.col("d2_b"), F.col("d2_e1"), F.col("d2_e2"))
    return _stage(df, proper_raw=proper_raw, ends=ends).withColumn(
        "sd2", F.when(F.col("proper_raw"), F.lit(0.0)).otherwise(F.col("ends"))
    )


def match_features(decoded: DataFrame, index: BoundaryIndex, polygons: bool, interiors: bool = True, points: bool = False) -> DataFrame:
    """Per (gk1, gk2, bid): ``hit`` (geometries intersect) and ``strict`` (interiors meet).

    Every test is a plain column expression over one (segment, cell, edge) row,
    so it runs in generated code.  A first aggregation (partial on the map side)
    gathers the rows of one segment in one cell of one boundary part, where the
    crossing counts give each tested vertex its inside/outside status; a second
    one reduces to (geometry, boundary).  For points and lines ``strict`` means
    "a vertex strictly inside or a proper crossing"; joins use it for polygons.
    Without ``interiors``, ``strict`` may miss polygons that share interior; ``hit`` is exact.
    ``points`` says that the geometries consist of points only.
    """
    g = index.cell
    if not points:
        decoded = away_from_outlines_as_points(decoded, index)
    cand = _candidates(feature_segments(decoded), index, COVER_MARGIN)
    tested = [("a", "x1", "y1"), ("b", "x2", "y2")]
    if polygons:
        length = F.sqrt((F.col("x2") - F.col("x1")) ** 2 + (F.col("y2") - F.col("y1")) ** 2)
        side = F.when(F.col("left_in"), F.lit(SAMPLE_OFFSET)).otherwise(F.lit(-SAMPLE_OFFSET)) / F.when(
            length > 0, length
        ).otherwise(F.lit(1.0))
        cand = _stage(
            cand,
            sx=(F.col("x1") + F.col("x2")) / 2 - (F.col("y2") - F.col("y1")) * side,
            sy=(F.col("y1") + F.col("y2")) / 2 + (F.col("x2") - F.col("x1")) * side,
        )
        tested.append(("s", "sx", "sy"))
    t = _edge_terms(cand, tested)
    is_edge = F.col("is_edge")
    eps2 = F.lit(P.EPS2)
    cols = [
        F.expr(_cell_is("x1", "y1", g)).alias("a_here"),
        F.expr(f"last AND {_cell_is('x2', 'y2', g)}").alias("b_here"),
        F.coalesce(F.col("c_a"), F.lit(0)).alias("ca"),
        F.coalesce(F.col("c_b"), F.lit(0)).alias("cb"),
        F.coalesce(is_edge & (F.col("d2_a") <= eps2), F.lit(False)).alias("na"),
        F.coalesce(is_edge & (F.col("d2_b") <= eps2), F.lit(False)).alias("nb"),
        F.coalesce(is_edge & (F.col("sd2") <= eps2), F.lit(False)).alias("touch"),
        F.coalesce(is_edge & F.col("proper_raw") & (F.col("ends") > eps2), F.lit(False)).alias("proper"),
    ]
    if polygons:
        cols += [
            F.expr(f"dim = 2 AND {_cell_is('sx', 'sy', g)}").alias("s_here"),
            F.coalesce(F.col("c_s"), F.lit(0)).alias("cs"),
            F.coalesce(is_edge & (F.col("d2_s") <= eps2), F.lit(False)).alias("ns"),
        ]
    else:
        cols += [F.lit(False).alias("s_here"), F.lit(0).alias("cs"), F.lit(False).alias("ns")]
    # Inside cells need no crossing counts: all that a feature has in those of one part makes one group.
    place = [F.when(is_edge, F.col(c)).otherwise(F.lit(-1)).alias(c) for c in ("k", "cx", "cy")]
    rows = t.select("gk1", "gk2", "rid", "bid", "bpart", *place, "is_edge", "ref_in", *cols)
    per_cell = rows.groupBy("gk1", "gk2", "rid", "k", "bid", "bpart", "cx", "cy").agg(
        F.max(~F.col("is_edge")).alias("is_in"),
        F.first("ref_in").alias("ref_in"),
        F.max("a_here").alias("a_here"),
        F.max("b_here").alias("b_here"),
        F.max("s_here").alias("s_here"),
        F.sum("ca").alias("ca"),
        F.sum("cb").alias("cb"),
        F.sum("cs").alias("cs"),
        F.max("na").alias("na"),
        F.max("nb").alias("nb"),
        F.max("ns").alias("ns"),
        F.max("touch").alias("touch"),
        F.max("proper").alias("proper"),
    )
    in_a, in_b, in_s = _inside("a_here", "ca"), _inside("b_here", "cb"), _inside("s_here", "cs")
    on_a, on_b, on_s = F.col("a_here") & F.col("na"), F.col("b_here") & F.col("nb"), F.col("s_here") & F.col("ns")
    hit = in_a | on_a | in_b | on_b | F.col("touch")
    strict = (in_a & ~on_a) | (in_b & ~on_b) | F.col("proper") | (in_s & ~on_s)
    flags = per_cell.select(
        "gk1", "gk2", "bid", F.coalesce(hit, F.lit(False)).alias("hit"), F.coalesce(strict, F.lit(False)).alias("strict")
    )
    if polygons:
        flags = flags.unionByName(_boundary_inside_polygons(decoded, index))
    found = flags.groupBy("gk1", "gk2", "bid").agg(F.max("hit").alias("hit"), F.max("strict").alias("strict")).where(
        F.col("hit")
    )
    return _with_edge_pieces(found, decoded, index) if polygons and interiors else found


def _with_edge_pieces(found: DataFrame, decoded: DataFrame, index: BoundaryIndex) -> DataFrame:
    """``found`` with ``strict`` also where an edge runs through the boundary by way of its corners.

    Only pairs without shared interior so far are looked at.  Their edges are cut
    where the outline meets them, and a point just inside each piece is tested.
    """
    found = keep_recent(found)  # one short row for each geometry and boundary that meet
    undecided = found.where(~F.col("strict")).select("gk1", "gk2").distinct()
    segments = feature_segments(decoded.join(undecided, ["gk1", "gk2"], "left_semi"))
    terms = _edge_terms(_candidates(segments, index, COVER_MARGIN), [("a", "x1", "y1"), ("b", "x2", "y2")])
    key, edge = ["gk1", "gk2", "bid"], ["rid", "k", "x1", "y1", "x2", "y2", "left_in"]
    eps2 = F.lit(P.EPS2)
    cut = F.explode(F.array(F.when(F.col("d2_e1") <= eps2, F.col("t1")), F.when(F.col("d2_e2") <= eps2, F.col("t2"))))
    cuts = terms.where((F.col("dim") == 2) & (F.col("state") == "edge") & (F.col("sd2") <= eps2)).select(*key, *edge, cut.alias("cut"))
    cuts = cuts.where((F.col("cut") > 0) & (F.col("cut") < 1)).join(found.where(~F.col("strict")).select(*key), key, "left_semi")
    pieces = cuts.groupBy(*key, *edge).agg(F.sort_array(F.collect_set("cut")).alias("cuts"))  # no more than the outline's corners on one edge
    pieces = pieces.withColumn("cuts", F.concat(F.array(F.lit(0.0)), "cuts", F.array(F.lit(1.0))))
    dx, dy = F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")
    side = F.when(F.col("left_in"), F.lit(SAMPLE_OFFSET)).otherwise(F.lit(-SAMPLE_OFFSET)) / F.sqrt(dx * dx + dy * dy)

    def inner_point(i: Column) -> Column:
        at = (F.get("cuts", i) + F.get("cuts", i - 1)) / 2
        x, y = F.col("x1") + at * dx - dy * side, F.col("y1") + at * dy + dx * side
        return F.struct(F.lit(0).alias("dim"), F.lit(0).alias("ring"), F.array(x).alias("xs"), F.array(y).alias("ys"))

    points = F.transform(F.sequence(F.lit(1), F.size("cuts") - 1), inner_point)
    samples = pieces.select(*key, F.xxhash64(*key).alias("s1"), F.hash(*key).alias("s2"), F.struct(points.alias("rings")).alias("g"))
    inside = match_features(samples.select(F.col("s1").alias("gk1"), F.col("s2").alias("gk2"), "g"), index, polygons=False, points=True).where("strict")
    inside = inside.select(F.col("gk1").alias("s1"), F.col("gk2").alias("s2"), "bid")
    shared = samples.select(*key, "s1", "s2").distinct().join(inside, ["s1", "s2", "bid"], "left_semi").select(*key, F.lit(True).alias("_shared"))
    return found.join(shared, key, "left").select(*key, "hit", (F.col("strict") | F.coalesce("_shared", F.lit(False))).alias("strict"))


def _boundary_inside_polygons(decoded: DataFrame, index: BoundaryIndex) -> DataFrame:
    """Flags for boundary parts whose representative point lies in or on a feature polygon.

    Works on the decoded feature rows directly (no regrouping): each polygon's
    box is exploded to grid cells, met by the broadcast representative points,
    and the point is tested against the polygon's own rings.
    """
    g = index.cell
    polys = with_bbox(
        decoded.select("gk1", "gk2", F.struct(F.filter("g.rings", lambda r: (r["dim"] == 2) & (F.size(r["xs"]) >= 2)).alias("rings")).alias("g"))
    ).where(F.size("g.rings") > 0)
    boxed = polys.withColumn(
        "cx", F.explode(F.sequence(_floor_cell(F.col("fx0"), g), _floor_cell(F.col("fx1"), g)))
    ).withColumn("cy", F.explode(F.sequence(_floor_cell(F.col("fy0"), g), _floor_cell(F.col("fy1"), g))))
    cand = boxed.join(F.broadcast(index.reps), ["cx", "cy"]).where(
        (F.col("px") >= F.col("fx0")) & (F.col("px") <= F.col("fx1")) & (F.col("py") >= F.col("fy0")) & (F.col("py") <= F.col("fy1"))
    )
    edge_args = ("r.xs[i - 1]", "r.ys[i - 1]", "r.xs[i]", "r.ys[i]")
    crossings = (
        "(aggregate(g.rings, 0, (acc, r) -> acc + aggregate(sequence(1, size(r.xs) - 1), 0, (a2, i) -> a2 + IF("
        + P.ray_cross("px", "py", *edge_args)
        + ", 1, 0))) % 2 = 1)"
    )
    on = (
        "exists(g.rings, r -> exists(sequence(1, size(r.xs) - 1), i -> "
        + P.point_seg_dist2("px", "py", *edge_args)
        + f" <= {P.EPS2!r}))"
    )
    return cand.select(
        "gk1", "gk2", "bid", F.expr(f"({crossings} OR {on})").alias("hit"), F.expr(f"({crossings} AND NOT {on})").alias("strict")
    )


def _distance_rows(decoded: DataFrame, index: BoundaryIndex, margin, distance=None) -> DataFrame:
    """Per (gk1, gk2, bid): the smallest segment–edge distance, 0 where a vertex lies in or on the boundary.

    ``distance`` maps the staged terms to a distance column (default: planar degrees).
    """
    g = index.cell
    t = _edge_terms(_candidates(feature_segments(decoded), index, margin), [("a", "x1", "y1"), ("b", "x2", "y2")])
    d = F.sqrt(F.col("sd2")) if distance is None else distance
    rows = t.select(
        "gk1", "gk2", "rid", "k", "bid", "bpart", "cx", "cy", "state", "ref_in",
        F.expr(_cell_is("x1", "y1", g)).alias("a_here"),
        F.coalesce(F.col("c_a"), F.lit(0)).alias("ca"),
        F.when(F.col("state") == "edge", d).alias("d"),
    )
    per_cell = rows.groupBy("gk1", "gk2", "rid", "k", "bid", "bpart", "cx", "cy").agg(
        F.max(F.col("state") == "in").alias("is_in"),
        F.first("ref_in").alias("ref_in"),
        F.first("a_here").alias("a_here"),
        F.sum("ca").alias("ca"),
        F.min("d").alias("d"),
    )
    zero = _inside("a_here", "ca")
    return per_cell.select("gk1", "gk2", "bid", F.when(zero, F.lit(0.0)).otherwise(F.col("d")).alias("d"))


def distance_features(decoded: DataFrame, index: BoundaryIndex, radius: float, polygons: bool) -> DataFrame:
    """Per (gk1, gk2, bid) within ``radius`` degrees: the planar distance (0 when they meet)."""
    rows = _distance_rows(decoded, index, float(radius) + COVER_MARGIN)
    if polygons:
        inside = _boundary_inside_polygons(decoded, index).where("hit").select(
            "gk1", "gk2", "bid", F.lit(0.0).alias("d")
        )
        rows = rows.unionByName(inside)
    out = rows.groupBy("gk1", "gk2", "bid").agg(F.min("d").alias("distance"))
    return out.where(F.col("distance") <= F.lit(float(radius)))


def _sphere_sql(lon: str, lat: str) -> tuple[str, str, str]:
    return (
        f"(cos(radians({lat})) * cos(radians({lon})))",
        f"(cos(radians({lat})) * sin(radians({lon})))",
        f"sin(radians({lat}))",
    )


def _arc_dist_sql(plon: str, plat: str, alon: str, alat: str, blon: str, blat: str) -> str:
    """Angular distance (radians) from point p to the great-circle arc a–b."""
    px, py, pz = _sphere_sql(plon, plat)
    ax, ay, az = _sphere_sql(alon, alat)
    bx, by, bz = _sphere_sql(blon, blat)
    nx, ny, nz = f"({ay}*{bz} - {az}*{by})", f"({az}*{bx} - {ax}*{bz})", f"({ax}*{by} - {ay}*{bx})"
    nlen = f"sqrt({nx}*{nx} + {ny}*{ny} + {nz}*{nz})"
    pn = f"({px}*{nx} + {py}*{ny} + {pz}*{nz})"
    # (a x p) . n and (p x b) . n are both >= 0 when p projects inside the arc.
    apn = f"(({ay}*{pz} - {az}*{py})*{nx} + ({az}*{px} - {ax}*{pz})*{ny} + ({ax}*{py} - {ay}*{px})*{nz})"
    pbn = f"(({py}*{bz} - {pz}*{by})*{nx} + ({pz}*{bx} - {px}*{bz})*{ny} + ({px}*{by} - {py}*{bx})*{nz})"

    def ang(qx, qy, qz):
        cx_ = f"({py}*{qz} - {pz}*{qy})"
        cy_ = f"({pz}*{qx} - {px}*{qz})"
        cz_ = f"({px}*{qy} - {py}*{qx})"
        return f"atan2(sqrt({cx_}*{cx_} + {cy_}*{cy_} + {cz_}*{cz_}), {px}*{qx} + {py}*{qy} + {pz}*{qz})"

    ends = f"least({ang(ax, ay, az)}, {ang(bx, by, bz)})"
    return f"(CASE WHEN {nlen} > 1e-15 AND {apn} >= 0 AND {pbn} >= 0 THEN abs(asin(least(1D, greatest(-1D, {pn} / {nlen})))) ELSE {ends} END)"


def distance_features_metres(decoded: DataFrame, index: BoundaryIndex, radius_m: float, earth_radius: float) -> DataFrame:
    """Per (gk1, gk2, bid) within ``radius_m`` metres on the sphere: the distance in metres."""
    ang = float(radius_m) / float(earth_radius)
    dlat = math.degrees(ang)
    # Longitude degrees per radius grow with latitude; use the segment's worst case.
    maxlat = F.least(F.greatest(F.abs("y1"), F.abs("y2")) + F.lit(dlat), F.lit(89.9))
    margin = F.lit(dlat) / F.cos(F.radians(maxlat)) + F.lit(COVER_MARGIN)
    e = ("ex1", "ey1", "ex2", "ey2")
    pair = F.expr(
        "least("
        + _arc_dist_sql("x1", "y1", *e) + ", "
        + _arc_dist_sql("x2", "y2", *e) + ", "
        + _arc_dist_sql("ex1", "ey1", "x1", "y1", "x2", "y2") + ", "
        + _arc_dist_sql("ex2", "ey2", "x1", "y1", "x2", "y2") + ")"
    )
    touching = F.col("sd2") <= F.lit(P.EPS2)
    metres = F.when(touching, F.lit(0.0)).otherwise(pair) * F.lit(float(earth_radius))
    rows = _distance_rows(decoded, index, margin, metres)
    out = rows.groupBy("gk1", "gk2", "bid").agg(F.min("d").alias("distance"))
    return out.where(F.col("distance") <= F.lit(float(radius_m)))


def box_pairs(decoded: DataFrame, boundaries: DataFrame, cell: float) -> DataFrame:
    """(gk1, gk2, bid) for every feature geometry and boundary whose lon/lat boxes overlap.

    Both boxes are exploded to grid cells; a pair is kept only in the cell
    holding the lower-left corner of the boxes' overlap, so it appears once.
    """
    g = float(cell)
    fbox = (
        with_bbox(decoded)
        .select("gk1", "gk2", "fx0", "fx1", "fy0", "fy1")
        .where(F.col("fx0").isNotNull())
        .dropDuplicates(["gk1", "gk2"])
    )
    bbox = with_bbox(boundaries.select("bid", decode_lonlat(F.col("the_geom")).alias("g"))).select(
        "bid", F.col("fx0").alias("bx0"), F.col("fx1").alias("bx1"), F.col("fy0").alias("by0"), F.col("fy1").alias("by1")
    )

    def cells(df, x0, x1, y0, y1):
        return df.withColumn("cx", F.explode(F.sequence(_floor_cell(F.col(x0), g), _floor_cell(F.col(x1), g)))).withColumn(
            "cy", F.explode(F.sequence(_floor_cell(F.col(y0), g), _floor_cell(F.col(y1), g)))
        )

    pairs = cells(fbox, "fx0", "fx1", "fy0", "fy1").join(
        F.broadcast(cells(bbox, "bx0", "bx1", "by0", "by1")), ["cx", "cy"]
    )
    overlap = (
        (F.col("fx0") <= F.col("bx1")) & (F.col("bx0") <= F.col("fx1")) & (F.col("fy0") <= F.col("by1")) & (F.col("by0") <= F.col("fy1"))
    )
    home = (_floor_cell(F.greatest("fx0", "bx0"), g) == F.col("cx")) & (_floor_cell(F.greatest("fy0", "by0"), g) == F.col("cy"))
    return pairs.where(overlap & home).select("gk1", "gk2", "bid")


def lengths_inside(decoded: DataFrame, index: BoundaryIndex, owners: DataFrame, earth_radius: float) -> DataFrame:
    """Per (gk1, gk2, owner): length on the sphere of the lines' parts inside any of the owner's boundaries.

    ``decoded`` holds each geometry once; ``owners`` (bid, owner) says whose a boundary
    is.  Segments are cut where they meet an outline of the index, whichever boundary it
    belongs to, and the middle of each piece tells on which side of all of them it lies.
    """
    segments = feature_segments(decoded).where("dim = 1")
    segment = ["gk1", "gk2", "k", "x1", "y1", "x2", "y2"]
    terms = _edge_terms(_candidates(segments, index, COVER_MARGIN), [("a", "x1", "y1"), ("b", "x2", "y2")]).where("state = 'edge'")
    # o1 and o2 say how far the edge's ends lie from the segment's line, o_a and o_b the other way round.
    at = F.array(
        F.when(F.col("proper_raw"), F.col("o_a") / (F.col("o_a") - F.col("o_b"))),
        F.when(F.col("d2_e1") <= F.lit(P.EPS2), F.col("t1")), F.when(F.col("d2_e2") <= F.lit(P.EPS2), F.col("t2")),
    )
    cuts = terms.select(*segment, F.explode(at).alias("cut")).where("cut > 0 AND cut < 1")
    cuts = cuts.groupBy(*segment).agg(F.collect_set("cut").alias("cuts"))  # no more than the outlines cross one segment
    whole = segments.select(*segment).join(cuts, segment, "left")
    stops = F.array_sort(F.concat(F.array(F.lit(0.0), F.lit(1.0)), F.coalesce("cuts", F.array().cast("array<double>"))))
    stopped = whole.withColumn("stops", stops)
    pieces = stopped.select(*segment, F.posexplode(F.arrays_zip(F.slice("stops", 1, F.size("stops") - 1).alias("a"), F.slice("stops", 2, F.size("stops") - 1).alias("b"))).alias("p", "s"))

    def place(t: Column) -> tuple[Column, Column]:
        return F.col("x1") + t * (F.col("x2") - F.col("x1")), F.col("y1") + t * (F.col("y2") - F.col("y1"))

    (xa, ya), (xb, yb), (xm, ym) = place(F.col("s.a")), place(F.col("s.b")), place((F.col("s.a") + F.col("s.b")) / 2)
    chord = F.sin(F.radians(yb - ya) / 2) ** 2 + F.cos(F.radians(ya)) * F.cos(F.radians(yb)) * F.sin(F.radians(xb - xa) / 2) ** 2
    length = F.lit(2.0 * earth_radius) * F.asin(F.sqrt(F.least(F.lit(1.0), chord)))
    middle = F.struct(F.array(F.struct(F.lit(0).alias("dim"), F.lit(0).alias("ring"), F.array(xm).alias("xs"), F.array(ym).alias("ys"))).alias("rings"))
    number = ["gk1", "gk2", "k", "p"]
    measured = pieces.select("gk1", "gk2", length.alias("length"), middle.alias("g"), F.xxhash64(*number).alias("s1"), F.hash(*number).alias("s2")).where("length > 0")
    inside = match_features(measured.select(F.col("s1").alias("gk1"), F.col("s2").alias("gk2"), "g"), index, polygons=False, points=True)
    inside = inside.where("strict").join(owners, "bid").select(F.col("gk1").alias("s1"), F.col("gk2").alias("s2"), "owner").distinct()
    return measured.drop("g").join(inside, ["s1", "s2"]).groupBy("gk1", "gk2", "owner").agg(F.sum("length").alias("length"))
