"""Jobs that keep the element mirror current from the change feed.

``sync_mirror`` is the nightly batch job: select files above each dataset's
cursor, apply them, prune orphans where cleanup is due, write the new element
tables, and only then write the new cursor table.  Every run writes a fresh
folder, so a failed run leaves the previous mirror untouched and re-running is
safe.  ``ingest_datasets`` also loads datasets that have no cursor yet.  The smaller jobs expose each step on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carta.functions.geometry_sql import mercator_x, mercator_y
from carta.operators import changes as C
from carta.sinks.mirror import write_mirror, write_table
from carta.sinks.paths import run_dir
from carta.sources.tables import read_table, scan_elements, scan_layers

APPLY_COLUMNS = ["dataset", "type", "id", "version", "lon", "lat", "nodes", "members", "tags"]


def _pending(spark: SparkSession, root: str) -> DataFrame:
    return C.pending_changes(read_table(spark, root, "osm_changes"), read_table(spark, root, "sync_state"))


def pending_changes(spark: SparkSession, root: str) -> DataFrame:
    return _pending(spark, root)


def apply_changes(spark: SparkSession, root: str) -> DataFrame:
    elements = C.unify_elements(*scan_elements(spark, root))
    return C.apply_changes(elements, _pending(spark, root)).select(*APPLY_COLUMNS)


def advance_cursor(spark: SparkSession, root: str, clean_interval: int = C.CLEAN_INTERVAL) -> DataFrame:
    cursor = C.advance_cursor(_pending(spark, root), read_table(spark, root, "sync_state"), clean_interval)
    return cursor.select("dataset", "last_seq", "applied_since_cleanup", "cleanup_due")


def prune_orphan_ways(spark: SparkSession, root: str) -> DataFrame:
    nodes, ways, _ = scan_elements(spark, root)
    return C.prune_orphan_ways(ways, nodes).select("dataset", "id", "version")


def _prune_relations(spark: SparkSession, root: str, typed: bool) -> DataFrame:
    nodes, ways, rels = scan_elements(spark, root)
    kept_ways = C.prune_orphan_ways(ways, nodes)
    return C.prune_orphan_relations(rels, nodes, kept_ways, typed).select("dataset", "id", "version")


def prune_orphan_relations(spark: SparkSession, root: str) -> DataFrame:
    return _prune_relations(spark, root, typed=False)


def prune_orphan_relations_typed(spark: SparkSession, root: str) -> DataFrame:
    return _prune_relations(spark, root, typed=True)


def ingest_datasets(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load datasets that have no cursor yet and catch up on all others; return what was done for each.

    Both happen in one write of a new mirror under ``out`` (default a fresh run folder).
    A snapshot is loaded as it is, so its cursor starts at the newest change file landed.
    """
    folder = out or run_dir(spark, "ingest")
    changes, state = read_table(spark, root, "osm_changes"), read_table(spark, root, "sync_state")
    plan = C.ingest_plan(*scan_elements(spark, root), changes, state)
    plan = spark.read.parquet(write_table(spark, plan, folder, "_ingest_plan", partition_by=None))
    sync_mirror(spark, root, out=folder, loaded=C.first_cursors(plan, changes))
    return plan


def dataset_name(spark: SparkSession, root: str) -> DataFrame:
    """Table prefix of each dataset: '/' and '-' become '_'."""
    datasets = read_table(spark, root, "osm_nodes").select("dataset").distinct()
    return datasets.select("dataset", F.translate("dataset", "/-", "__").alias("prefix"))


def way_area(spark: SparkSession, root: str) -> DataFrame:
    """Mercator shoelace area of closed ways whose every node exists."""
    nodes, ways, _ = scan_elements(spark, root)
    closed = ways.where(
        (F.size("nodes") >= 4) & (F.element_at("nodes", 1) == F.element_at("nodes", -1))
    ).select("dataset", "id", F.size("nodes").alias("n"), F.posexplode("nodes").alias("pos", "node_id"))
    coords = nodes.select(
        "dataset",
        F.col("id").alias("node_id"),
        mercator_x(F.col("lon")).alias("x"),
        mercator_y(F.col("lat")).alias("y"),
    )
    resolved = closed.join(coords, ["dataset", "node_id"], "inner")
    rings = resolved.groupBy("dataset", "id", "n").agg(
        F.count(F.lit(1)).alias("k"), F.array_sort(F.collect_list(F.struct("pos", "x", "y"))).alias("v")
    ).where(F.col("k") == F.col("n"))
    # Shoelace over consecutive vertices (the ring repeats its first vertex at the
    # end), taken relative to the first vertex so large Mercator values do not cancel.
    v, x0, y0 = F.col("v"), F.col("v")[0]["x"], F.col("v")[0]["y"]
    area = F.abs(
        F.aggregate(
            F.sequence(F.lit(1), F.col("n") - 1),
            F.lit(0.0),
            lambda acc, i: acc
            + (v[i - 1]["x"] - x0) * (v[i]["y"] - y0)
            - (v[i]["x"] - x0) * (v[i - 1]["y"] - y0),
        )
    ) / 2.0
    return rings.select("dataset", "id", area.alias("way_area"))


def sync_mirror(
    spark: SparkSession,
    root: str,
    changes_root: str | None = None,
    clean_interval: int = C.CLEAN_INTERVAL,
    out: str | None = None,
    loaded: DataFrame | None = None,
) -> DataFrame:
    """Apply pending change files to the mirror at ``root`` and write a new mirror.

    Returns the new cursor table with ``files_applied`` and ``cleaned``.  The new
    mirror (element tables and ``sync_state``) is written under ``out`` (default
    a fresh run folder); point the next run's ``root`` at it.  Datasets without a
    cursor are copied as they are; ``loaded`` may hold first cursors for them
    (``dataset``, ``last_seq``, ``applied_since_cleanup``).
    """
    changes = read_table(spark, changes_root or root, "osm_changes")
    state = read_table(spark, root, "sync_state")
    pending = C.pending_changes(changes, state)
    cursor = C.advance_cursor(pending, state, clean_interval)
    folder = out or run_dir(spark, "mirror")

    # The cursor is tiny (one row per dataset); persist it first so the element
    # write and the state write agree on which datasets are cleaned.
    report_path = write_table(spark, cursor, folder, "_sync_report", partition_by=None)
    report = spark.read.parquet(report_path)

    elements = C.apply_changes(C.unify_elements(*scan_elements(spark, root)), pending)
    elements = C.prune_orphans(elements, report.where(F.col("cleanup_due")).select("dataset"))
    nodes, ways, rels = C.split_elements(elements)
    for name, df in (("osm_nodes", nodes), ("osm_ways", ways), ("osm_relations", rels)):
        write_table(spark, df, folder, name)

    # Written only after the elements are complete.
    new_state = report.select("dataset", "last_seq", "applied_since_cleanup")
    if loaded is not None:
        new_state = new_state.unionByName(loaded)
    new_state = new_state.withColumn("updated_at", F.current_timestamp())
    write_table(spark, new_state, folder, "sync_state", partition_by=None)
    return report.select(
        "dataset",
        "last_seq",
        "applied_since_cleanup",
        "files_applied",
        F.col("cleanup_due").alias("cleaned"),
    )


def write_mirror_job(spark: SparkSession, root: str, out: str | None = None, boxes: bool = False) -> DataFrame:
    """Persist the six mirror tables partitioned by dataset; rows written per (table, dataset).

    With ``boxes`` the layers also carry lon/lat box columns and are laid out
    spatially, so later single extracts prune files and row groups by box.
    """
    nodes, ways, rels = scan_elements(spark, root)
    layers = scan_layers(spark, root)
    tables = {
        "osm_nodes": nodes,
        "osm_ways": ways,
        "osm_relations": rels,
        "map_points": layers["point"],
        "map_lines": layers["line"],
        "map_polygons": layers["polygon"],
    }
    return write_mirror(spark, tables, out or run_dir(spark, "mirror-copy"), boxes=boxes)


# DuckDB statements of what these jobs return, over views named after the tables.
_PENDING_CTE = """pend AS (
  SELECT c.* FROM osm_changes c JOIN sync_state s ON c.dataset = s.dataset WHERE c.seq > s.last_seq)"""

PENDING_CHANGES_SQL = f"WITH {_PENDING_CTE} SELECT * FROM pend"

ADVANCE_CURSOR_SQL = f"""
WITH {_PENDING_CTE},
agg AS (SELECT dataset, max(seq) AS m, count(DISTINCT seq) AS n FROM pend GROUP BY dataset),
t AS (SELECT s.dataset, coalesce(agg.m, s.last_seq) AS last_seq,
             coalesce(agg.n, 0) + coalesce(s.applied_since_cleanup, 0) AS total
      FROM sync_state s LEFT JOIN agg ON s.dataset = agg.dataset)
SELECT dataset, last_seq, CAST(CASE WHEN total >= 5 THEN 0 ELSE total END AS INTEGER) AS applied_since_cleanup,
       total >= 5 AS cleanup_due
FROM t
"""

APPLY_CHANGES_SQL = f"""
WITH {_PENDING_CTE},
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dataset, type, id ORDER BY seq DESC, version DESC) AS rn
                 FROM pend) WHERE rn = 1),
base AS (
  SELECT dataset, 'node' AS type, id, version, lon, lat, NULL::BIGINT[] AS nodes,
         NULL::STRUCT(type VARCHAR, ref BIGINT, role VARCHAR)[] AS members, tags FROM osm_nodes
  UNION ALL
  SELECT dataset, 'way', id, version, NULL::DOUBLE, NULL::DOUBLE, nodes, NULL, tags FROM osm_ways
  UNION ALL
  SELECT dataset, 'relation', id, version, NULL::DOUBLE, NULL::DOUBLE, NULL, members, tags FROM osm_relations)
SELECT b.* FROM base b
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.dataset = b.dataset AND l.type = b.type AND l.id = b.id)
UNION ALL
SELECT dataset, type, id, version, CASE WHEN type = 'node' THEN lon END, CASE WHEN type = 'node' THEN lat END,
       CASE WHEN type = 'way' THEN nodes END, CASE WHEN type = 'relation' THEN members END, tags
FROM latest WHERE action <> 'delete'
"""

_KEPT_WAYS_CTE = """kept_ways AS (
  SELECT w.dataset, w.id, w.version FROM osm_ways w
  WHERE EXISTS (SELECT 1 FROM (SELECT dataset, unnest(nodes) AS nid FROM osm_ways x WHERE x.id = w.id AND x.dataset = w.dataset) r
                JOIN osm_nodes n ON n.dataset = r.dataset AND n.id = r.nid))"""

PRUNE_ORPHAN_WAYS_SQL = f"WITH {_KEPT_WAYS_CTE} SELECT dataset, id, version FROM kept_ways"

PRUNE_ORPHAN_RELATIONS_SQL = f"""
WITH {_KEPT_WAYS_CTE},
m AS (SELECT dataset, id, unnest(members) AS mem FROM osm_relations),
alive AS (SELECT DISTINCT m.dataset, m.id FROM m
          WHERE EXISTS (SELECT 1 FROM osm_nodes n WHERE n.dataset = m.dataset AND n.id = m.mem.ref)
             OR EXISTS (SELECT 1 FROM kept_ways k WHERE k.dataset = m.dataset AND k.id = m.mem.ref))
SELECT r.dataset, r.id, r.version FROM osm_relations r JOIN alive a ON a.dataset = r.dataset AND a.id = r.id
"""

PRUNE_ORPHAN_RELATIONS_TYPED_SQL = f"""
WITH {_KEPT_WAYS_CTE},
m AS (SELECT dataset, id, unnest(members) AS mem FROM osm_relations),
alive AS (SELECT DISTINCT m.dataset, m.id FROM m
          WHERE (m.mem.type = 'node' AND EXISTS (SELECT 1 FROM osm_nodes n WHERE n.dataset = m.dataset AND n.id = m.mem.ref))
             OR (m.mem.type = 'way' AND EXISTS (SELECT 1 FROM kept_ways k WHERE k.dataset = m.dataset AND k.id = m.mem.ref)))
SELECT r.dataset, r.id, r.version FROM osm_relations r JOIN alive a ON a.dataset = r.dataset AND a.id = r.id
"""

INGEST_DATASETS_SQL = f"""
WITH {_PENDING_CTE},
src AS (SELECT dataset FROM osm_nodes UNION SELECT dataset FROM osm_ways UNION SELECT dataset FROM osm_relations),
n AS (SELECT dataset, count(DISTINCT seq) AS k FROM pend GROUP BY dataset)
SELECT src.dataset, CASE WHEN s.dataset IS NULL THEN 'import' ELSE 'update' END AS action,
       CAST(CASE WHEN s.dataset IS NULL THEN 0 ELSE coalesce(n.k, 0) END AS INTEGER) AS pending_files
FROM src LEFT JOIN sync_state s ON s.dataset = src.dataset LEFT JOIN n ON n.dataset = src.dataset
"""

DATASET_NAME_SQL = "SELECT DISTINCT dataset, translate(dataset, '/-', '__') AS prefix FROM osm_nodes"

WAY_AREA_SQL = """
WITH v AS (
  SELECT w.dataset, w.id, len(w.nodes) AS n, g.pos, g.nid
  FROM osm_ways w, LATERAL (SELECT unnest(range(1, len(w.nodes) + 1)) AS pos, unnest(w.nodes) AS nid) g
  WHERE len(w.nodes) >= 4 AND w.nodes[1] = w.nodes[len(w.nodes)]),
p AS (
  SELECT v.dataset, v.id, v.n, v.pos, 6378137.0 * radians(nd.lon) AS x,
         6378137.0 * ln(tan(pi() / 4 + radians(nd.lat) / 2)) AS y
  FROM v JOIN osm_nodes nd ON nd.dataset = v.dataset AND nd.id = v.nid),
resolved AS (SELECT dataset, id FROM p GROUP BY dataset, id, n HAVING count(*) = n),
o AS (SELECT dataset, id, x AS x0, y AS y0 FROM p WHERE pos = 1),
s AS (
  SELECT a.dataset, a.id, sum((a.x - o.x0) * (b.y - o.y0) - (b.x - o.x0) * (a.y - o.y0)) AS twice
  FROM p a JOIN p b ON a.dataset = b.dataset AND a.id = b.id AND b.pos = a.pos + 1
  JOIN o ON o.dataset = a.dataset AND o.id = a.id
  GROUP BY a.dataset, a.id)
SELECT s.dataset, s.id, abs(twice) / 2 AS way_area FROM s JOIN resolved USING (dataset, id)
"""


def build_points(spark: SparkSession, root: str) -> DataFrame:
    """Point layer built from the node snapshot."""
    from carta.operators.features import build_points as build

    return build(read_table(spark, root, "osm_nodes"))


def build_lines(spark: SparkSession, root: str) -> DataFrame:
    """Line layer built from the way and node snapshots."""
    from carta.operators.features import build_ways

    return build_ways(read_table(spark, root, "osm_ways"), read_table(spark, root, "osm_nodes"))[0]


def build_polygons(spark: SparkSession, root: str) -> DataFrame:
    """Polygon layer (closed area ways) built from the way and node snapshots."""
    from carta.operators.features import build_ways

    return build_ways(read_table(spark, root, "osm_ways"), read_table(spark, root, "osm_nodes"))[1]


def build_multipolygons(spark: SparkSession, root: str) -> DataFrame:
    """Polygon features assembled from multipolygon and boundary relations."""
    from carta.operators.multipolygons import build_multipolygons as build

    nodes, ways, rels = scan_elements(spark, root)
    return build(rels, ways, nodes)[0]


def build_route_lines(spark: SparkSession, root: str) -> DataFrame:
    """Line features assembled from route relations."""
    from carta.operators.multipolygons import build_route_lines as build

    nodes, ways, rels = scan_elements(spark, root)
    return build(rels, ways, nodes)
