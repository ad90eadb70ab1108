"""DuckDB statements of what the relational jobs return, collected by job name.

Each statement runs over views named after the tables (``map_lines``,
``osm_changes`` ...) and states the job's result with its default settings.
The statements live beside the jobs they describe; this module gathers them.
"""
from carta.plans import profile_jobs as P
from carta.plans import spatial_jobs as S
from carta.plans import sync_jobs as Y
from carta.plans import tag_jobs as T

ORACLE_SQL: dict[str, str] = {
    "include_by_presence": T.INCLUDE_BY_PRESENCE_SQL,
    "include_by_value": T.INCLUDE_BY_VALUE_SQL,
    "exclude_by_presence": T.EXCLUDE_BY_PRESENCE_SQL,
    "exclude_by_value": T.EXCLUDE_BY_VALUE_SQL,
    "filter_tags": T.FILTER_TAGS_ROADS_LINES_SQL,
    "filter_tags_documented": T.FILTER_TAGS_ROADS_LINES_DOCUMENTED_SQL,
    "preset_roads": T.PRESET_ROADS_SQL,
    "preset_mainroads": T.PRESET_MAINROADS_SQL,
    "preset_waterways": T.PRESET_WATERWAYS_SQL,
    "preset_boundaries": T.PRESET_BOUNDARIES_SQL,
    "preset_all_domestic_boundaries": T.PRESET_ALL_DOMESTIC_BOUNDARIES_SQL,
    "preset_main_domestic_boundaries": T.PRESET_MAIN_DOMESTIC_BOUNDARIES_SQL,
    "preset_country_borders": T.PRESET_COUNTRY_BORDERS_SQL,
    "preset_boundary_level": T.PRESET_BOUNDARY_LEVEL_4_SQL,
    "has_tag_affirmative": T.HAS_TAG_AFFIRMATIVE_SQL,
    "thin_features": T.THIN_FEATURES_SQL,
    "thin_features_documented": T.THIN_FEATURES_DOCUMENTED_SQL,
    "road_class": T.ROAD_CLASS_SQL,
    "classify_areas": T.CLASSIFY_AREAS_SQL,
    "thematic_layers": T.THEMATIC_LAYERS_SQL,
    "build_roads": T.BUILD_ROADS_SQL,
    "z_order": T.Z_ORDER_SQL,
    "pending_changes": Y.PENDING_CHANGES_SQL,
    "advance_cursor": Y.ADVANCE_CURSOR_SQL,
    "apply_changes": Y.APPLY_CHANGES_SQL,
    "prune_orphan_ways": Y.PRUNE_ORPHAN_WAYS_SQL,
    "prune_orphan_relations": Y.PRUNE_ORPHAN_RELATIONS_SQL,
    "prune_orphan_relations_typed": Y.PRUNE_ORPHAN_RELATIONS_TYPED_SQL,
    "ingest_datasets": Y.INGEST_DATASETS_SQL,
    "dataset_name": Y.DATASET_NAME_SQL,
    "way_area": Y.WAY_AREA_SQL,
    "scan_boundaries": S.SCAN_BOUNDARIES_SQL,
    "select_boundary": S.SELECT_BOUNDARY_SQL,
    "select_province": S.SELECT_PROVINCE_SQL,
    "list_geographies": S.LIST_GEOGRAPHIES_SQL,
    "extract_name": S.EXTRACT_NAME_SQL,
    "unpivot_tags": P.UNPIVOT_TAGS_SQL,
    "distinct_tag_values": P.DISTINCT_TAG_VALUES_SQL,
    "tag_value_counts": P.TAG_VALUE_COUNTS_SQL,
    "tag_catalogue": P.TAG_CATALOGUE_SQL,
    "tag_catalogue_summed": P.TAG_CATALOGUE_SUMMED_SQL,
    "tag_summary": P.TAG_SUMMARY_SQL,
}
