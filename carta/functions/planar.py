"""Planar predicates as Spark SQL expression text, for use inside higher-order functions.

The spatial joins evaluate these over arrays of boundary edges with
``exists``/``aggregate`` lambdas, so they run in the JVM next to the join rather
than in Python.  Each builder takes SQL operands (column names, lambda
variables or literals) and returns an expression string.

Coordinates are lon/lat degrees.  ``EPS`` is the distance under which two
geometries are treated as touching: vertices decoded from Mercator carry
round-off of about 1e-9 degrees.
"""

from __future__ import annotations

EPS = 1e-8
EPS2 = EPS * EPS


def orient(ax, ay, bx, by, cx, cy) -> str:
    """Twice the signed area of triangle a, b, c (positive when c is left of a→b)."""
    return f"((({bx}) - ({ax})) * (({cy}) - ({ay})) - (({by}) - ({ay})) * (({cx}) - ({ax})))"


def point_seg_dist2(px, py, x1, y1, x2, y2) -> str:
    """Squared distance from point p to segment (x1, y1)–(x2, y2)."""
    dx = f"(({x2}) - ({x1}))"
    dy = f"(({y2}) - ({y1}))"
    len2 = f"({dx} * {dx} + {dy} * {dy})"
    t = (
        f"(CASE WHEN {len2} = 0 THEN 0D ELSE "
        f"greatest(0D, least(1D, ((({px}) - ({x1})) * {dx} + (({py}) - ({y1})) * {dy}) / {len2})) END)"
    )
    ex = f"(({x1}) + {t} * {dx} - ({px}))"
    ey = f"(({y1}) + {t} * {dy} - ({py}))"
    return f"({ex} * {ex} + {ey} * {ey})"


def proper_cross(ax, ay, bx, by, cx, cy, dx, dy) -> str:
    """Segments a–b and c–d cross at one interior point of both."""
    o1 = orient(ax, ay, bx, by, cx, cy)
    o2 = orient(ax, ay, bx, by, dx, dy)
    o3 = orient(cx, cy, dx, dy, ax, ay)
    o4 = orient(cx, cy, dx, dy, bx, by)
    return f"(({o1}) * ({o2}) < 0 AND ({o3}) * ({o4}) < 0)"


def seg_seg_dist2(ax, ay, bx, by, cx, cy, dx, dy) -> str:
    """Squared distance between segments a–b and c–d (0 when they cross)."""
    ends = ", ".join(
        [
            point_seg_dist2(ax, ay, cx, cy, dx, dy),
            point_seg_dist2(bx, by, cx, cy, dx, dy),
            point_seg_dist2(cx, cy, ax, ay, bx, by),
            point_seg_dist2(dx, dy, ax, ay, bx, by),
        ]
    )
    return f"(CASE WHEN {proper_cross(ax, ay, bx, by, cx, cy, dx, dy)} THEN 0D ELSE least({ends}) END)"


def crosses_for_parity(rx, ry, px, py, x1, y1, x2, y2) -> str:
    """Segment r→p crosses edge (x1, y1)–(x2, y2), counted so that parity is exact.

    An edge endpoint lying on the line r–p counts as being on its right side,
    so a vertex where the outline only touches the segment adds 0 or 2.
    """
    da = orient(rx, ry, px, py, x1, y1)
    db = orient(rx, ry, px, py, x2, y2)
    o_r = orient(x1, y1, x2, y2, rx, ry)
    o_p = orient(x1, y1, x2, y2, px, py)
    return f"((({da}) > 0) != (({db}) > 0) AND (({o_r}) > 0) != (({o_p}) > 0))"


def ray_cross(px, py, x1, y1, x2, y2) -> str:
    """The ray from p towards +x crosses edge (x1, y1)–(x2, y2) (half-open in y)."""
    return (
        f"((({y1}) > ({py})) != (({y2}) > ({py})) AND "
        f"({px}) < ({x1}) + (({py}) - ({y1})) * (({x2}) - ({x1})) / (({y2}) - ({y1})))"
    )
