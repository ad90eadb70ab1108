"""Extracts: the features of some layers that meet selected boundaries and pass a tag set.

The spatial work is one grid join per layer (see :mod:`carta.operators.spatial`)
against the boundaries that are selected, never a query per boundary.  Batch
extracts carry the extract's stem through the same join, so every layer is
scanned once however many geographies are cut.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carta.functions.tags import filter_tags
from carta.functions.tagsets import TagSet
from carta.operators import spatial as S
from carta.operators.boundaries import select_boundary, select_province
from carta.schema import PLURAL, layer_kind

# Default extract semantics keep the rows as the per-dataset union produces them.
MODES = ("established", "documented")


def boundary_attributes(bounds: DataFrame) -> DataFrame:
    """Boundary columns to attach to matched features, prefixed ``boundary_`` (``bid`` kept)."""
    return bounds.select(
        "bid", *[F.col(c).alias(f"boundary_{c}") for c in bounds.columns if c not in ("bid", "the_geom")]
    )


def with_boundary_ids(bounds: DataFrame) -> DataFrame:
    """Key each boundary row by its geometry: equal outlines share one index entry."""
    return bounds.withColumn("bid", F.xxhash64(F.col("the_geom"), F.lit("boundary")))


_INDEXES: list[tuple[DataFrame, float, S.BoundaryIndex]] = []
#: Indexes kept at once; the oldest goes first.
MOST_INDEXES = 2


def boundary_index(bounds: DataFrame, cell: float = S.DEFAULT_CELL) -> S.BoundaryIndex:
    """Grid index over the distinct geometries of a keyed boundary table.

    Like ``DataFrame.cache()``, an index is reused for a semantically equal
    boundary plan in the same session; call :func:`clear_index_cache` after
    the boundary tables change.
    """
    geoms = bounds.select("bid", "the_geom").dropDuplicates(["bid"])
    for plan, c, index in _INDEXES:
        if c == cell and plan.sparkSession is geoms.sparkSession and plan.sameSemantics(geoms):
            return index
    index = S.build_index(geoms, cell=cell)
    _INDEXES.append((geoms, cell, index))
    while len(_INDEXES) > MOST_INDEXES:
        _release(_INDEXES.pop(0)[2])
    return index


def _release(index: S.BoundaryIndex) -> None:
    index.cells.unpersist()
    index.reps.unpersist()


def clear_index_cache() -> None:
    """Forget (and unpersist) every cached boundary index."""
    for _plan, _cell, index in _INDEXES:
        _release(index)
    _INDEXES.clear()


def _match(features: DataFrame, kind: str, index: S.BoundaryIndex, interior: bool | None = None) -> DataFrame:
    decoded = S.decode_features(features.select("way"))
    polygons = kind == "polygon"
    matches = S.match_features(decoded, index, polygons=polygons, points=kind == "point")
    use_strict = polygons if interior is None else interior
    return matches.where(F.col("strict") if use_strict else F.col("hit")).select("gk1", "gk2", "bid")


def spatial_join(
    features: DataFrame,
    layer: str,
    bounds: DataFrame,
    index: S.BoundaryIndex,
    how: str = "inner",
    interior: bool | None = None,
) -> DataFrame:
    """Feature rows joined to the boundary rows they meet.

    Points and lines match when they share any point with the boundary; polygons
    when their interiors meet (``interior`` overrides).  ``how="inner"`` gives one
    row per (feature row, boundary row); ``how="semi"`` each feature row once.
    ``bounds`` must carry ``bid`` (see :func:`with_boundary_ids`).
    """
    kind = layer_kind(layer)
    matches = _match(features, kind, index, interior)
    if how == "semi":
        keyed = features.select("*", *S.geometry_key(F.col("way")))
        out = keyed.join(matches.select("gk1", "gk2"), ["gk1", "gk2"], "left_semi")
        return out.drop("gk1", "gk2")
    if how != "inner":
        raise ValueError("how must be 'inner' or 'semi'")
    return _with_boundaries(features, matches, bounds).drop("gk1", "gk2")


def _with_boundaries(features: DataFrame, matches: DataFrame, bounds: DataFrame) -> DataFrame:
    """Each feature row, with its geometry key, for each boundary row that its geometry matches."""
    keyed = features.select("*", *S.geometry_key(F.col("way")))
    return keyed.join(matches, ["gk1", "gk2"]).join(F.broadcast(boundary_attributes(bounds)), "bid")


def distance_join(
    features: DataFrame,
    layer: str,
    bounds: DataFrame,
    index: S.BoundaryIndex,
    radius: float,
    unit: str = "degrees",
) -> DataFrame:
    """Feature rows joined to boundary rows within ``radius``, with the distance.

    In degrees (planar lon/lat, as boundaries are stored) points and lines match
    at distance <= radius and polygons at distance < radius (sharing interior
    with the grown boundary).  In metres the distance is great-circle on a
    sphere of mean Earth radius.
    """
    matches = _match_within(features, layer_kind(layer), index, radius, unit)
    return _with_boundaries(features, matches, bounds).drop("gk1", "gk2")


def _match_within(features: DataFrame, kind: str, index: S.BoundaryIndex, radius: float, unit: str = "degrees") -> DataFrame:
    if radius < 0:
        raise ValueError("radius must not be negative")
    decoded = S.decode_features(features.select("way"))
    if unit == "degrees":
        d = S.distance_features(decoded, index, radius, polygons=kind == "polygon")
        if kind == "polygon":
            d = d.where(F.col("distance") < F.lit(float(radius)))
    elif unit == "metres":
        from carta.functions.geometry_sql import MEAN_EARTH_RADIUS

        d = S.distance_features_metres(decoded, index, radius, MEAN_EARTH_RADIUS)
    else:
        raise ValueError("unit must be 'degrees' or 'metres'")
    return d


def index_box(index: S.BoundaryIndex, margin: float = 0.0) -> tuple[float, float, float, float] | None:
    """Lon/lat box around every indexed boundary cell, grown by ``margin`` (four scalars)."""
    r = index.cells.agg(F.min("cx"), F.max("cx"), F.min("cy"), F.max("cy")).first()
    if r[0] is None:
        return None
    g = index.cell
    return (r[0] * g - margin, r[2] * g - margin, (r[1] + 1) * g + margin, (r[3] + 1) * g + margin)


def prune_to_box(df: DataFrame, box: tuple[float, float, float, float] | None) -> DataFrame:
    """Keep rows whose stored box meets ``box`` (a filter Parquet can push down); no-op without box columns."""
    if box is None or not {"xmin", "ymin", "xmax", "ymax"} <= set(df.columns):
        return df
    x0, y0, x1, y1 = box
    return df.where((F.col("xmax") >= x0) & (F.col("xmin") <= x1) & (F.col("ymax") >= y0) & (F.col("ymin") <= y1))


def union_datasets(rows: DataFrame, n_datasets: int) -> DataFrame:
    """With two or more datasets, rows equal in every column but ``dataset`` appear once."""
    if n_datasets >= 2:
        return rows.drop("dataset").distinct()
    return rows.drop("dataset")


def extract(
    layers: dict[str, DataFrame],
    bounds: DataFrame | None,
    level: str,
    name: str | None = None,
    country: str | None = None,
    radius: float = 0.0,
    tagset: TagSet | None = None,
    n_datasets: int = 1,
    mode: str = "established",
    cell: float = S.DEFAULT_CELL,
) -> dict[str, DataFrame]:
    """The extract of each layer: rows keyed by plural layer name.

    ``level`` is 'all' (no spatial test, features with an id), 'region',
    'country' or 'province'.  Each row is a feature row (without ``dataset``);
    with one dataset a feature meeting two selected boundary rows appears twice.
    ``mode='documented'`` gives each feature once and applies the tag set as
    documented.
    """
    out: dict[str, DataFrame] = {}
    if level == "all":
        for layer, df in layers.items():
            rows = filter_tags(df.where(F.col("osm_id").isNotNull()), layer, tagset, mode)
            out[PLURAL[layer_kind(layer)]] = union_datasets(rows, n_datasets)
        return out
    if level == "province":
        selected = select_province(bounds, name, country)
    else:
        selected = select_boundary(bounds, level, name)
    selected = with_boundary_ids(selected)
    index = boundary_index(selected, cell)
    how = "semi" if mode == "documented" else "inner"
    area = index_box(index, radius)
    for layer, df in layers.items():
        kind = layer_kind(layer)
        kept = filter_tags(prune_to_box(df, area), kind, tagset, mode)
        if radius > 0:
            rows = distance_join(kept, kind, selected, index, radius).select(*kept.columns)
            if how == "semi":
                rows = rows.distinct()
        else:
            rows = spatial_join(kept, kind, selected, index, how=how).select(*kept.columns)
        out[PLURAL[kind]] = union_datasets(rows, n_datasets)
    return out


def stack(extracts: dict[str, DataFrame], columns: list[str]) -> DataFrame:
    """Union the per-layer extracts into one table with a ``layer`` column."""
    parts = [df.select(F.lit(layer).alias("layer"), *columns) for layer, df in extracts.items()]
    return reduce(DataFrame.unionByName, parts)


def batch_extract(
    layers: dict[str, DataFrame],
    resolved: DataFrame,
    tagset: TagSet | None = None,
    n_datasets: int = 1,
    cell: float = S.DEFAULT_CELL,
    radius: float = 0.0,
) -> dict[str, DataFrame]:
    """Every geography's extract in one join: rows carry ``stem`` and ``folder``.

    ``resolved`` maps each extract (stem, folder) to the boundary rows it
    selects (see :func:`carta.operators.boundaries.resolve_geographies`), which
    ``radius`` grows by so many degrees.
    """
    keyed = with_boundary_ids(resolved.select("stem", "folder", "the_geom"))
    index = boundary_index(keyed, cell)
    out = {}
    for layer, df in layers.items():
        kind = layer_kind(layer)
        kept = filter_tags(df, kind, tagset)
        matches = _match_within(kept, kind, index, radius) if radius > 0 else _match(kept, kind, index)
        # Most of a row's many columns are carried as one. Floating-point numbers stay apart, as
        # finding equal rows would otherwise take the whole row to pieces for them.
        columns = [(c, t in ("double", "float") or c == "way") for c, t in kept.dtypes if c != "dataset"]
        apart = [c for c, alone in columns if alone]
        features = kept.select(*apart, F.struct(*[c for c, alone in columns if not alone]).alias("_tags"))
        rows = _with_boundaries(features, matches, keyed).select(
            "gk1", "gk2", F.col("boundary_stem").alias("stem"), F.col("boundary_folder").alias("folder"), *apart, "_tags"
        )
        if n_datasets >= 2:  # equal rows have equal geometry, so with its key they are already in one place
            rows = rows.distinct()
        out[PLURAL[kind]] = rows.select("stem", "folder", *[c if alone else F.col("_tags")[c].alias(c) for c, alone in columns])
    return out
