"""Test that every query expressible in SQL exactly matches its DuckDB reference, including edge-case rows."""

import re

import pytest

from graphweft.queries import (
    catalog,
    catalog_sql,
    inference,
    inference_sql,
    logs,
    logs_sql,
    ontology,
    ontology_sql,
    reports,
    reports_sql,
    views,
    views_sql,
)
from tests.support import assert_matches_sql, plan_text, settings

REFERENCE_SQL = {
    reports.lines_containing: reports_sql.MATCHING_LINES,
    reports.preview_rows: reports_sql.PREVIEW_CELLS,
    reports.report_typed_rows: reports_sql.TYPED_REPORTS,
    reports.report_schema_inference: reports_sql.MERGED_SCHEMA,
    reports.reports_excluding_map: reports_sql.REPORTS_OUTSIDE_TUTORIAL,
    reports.alliance_map_standings: reports_sql.MAP_STANDINGS,
    logs.log_record_table: logs_sql.RECORD_TABLE,
    logs.log_record_search: logs_sql.RECORDS_WITH_TIMEOUT,
    logs.log_session_durations: logs_sql.SESSION_DURATIONS,
    logs.log_message_templates: logs_sql.MESSAGE_TEMPLATES,
    views.stored_graph_answers: views_sql.MIXED_ANSWERS,
    views.indexed_date_answers: views_sql.DATE_LIST_ANSWERS,
    views.view_graph_load: views_sql.GRAPH_EDGES,
    views.upsert_vertices: views_sql.VERTICES_BY_LOAD,
    views.rejected_events: views_sql.REJECTED_EVENTS,
    views.visible_objects: views_sql.VISIBLE_OBJECTS,
    views.clear_label: views_sql.VERTICES_WITHOUT_COURSES,
    views.is_hidden: views_sql.IS_HIDDEN,
    views.is_viewed_by_user: views_sql.IS_VIEWED_BY_USER,
    views.viewed_by: views_sql.VIEWED_BY,
    views.count_viewers: views_sql.VIEWER_COUNTS,
    views.count_viewers_by_dates: views_sql.VIEWER_COUNTS_BY_DATES,
    views.count_viewers_week: views_sql.VIEWER_COUNTS_BY_WEEK,
    views.view_edges_on_dates: views_sql.VIEW_EDGES_ON_DATES,
    views.most_viewed_by_dates: views_sql.MOST_VIEWED_BY_DATES,
    views.replay_requests: views_sql.REPLAYED_ANSWERS,
    views.daily_viewers_local: views_sql.DAILY_VIEWERS_IN_BERLIN,
    views.rolling_viewers: views_sql.ROLLING_VIEWERS,
    views.weekly_top_objects: views_sql.WEEKLY_TOP_OBJECTS,
    views.graph_incident_edges: views_sql.JOB_VIEW_EDGES,
    views.graph_neighbors: views_sql.TWO_HOP_COUNTS,
    views.recommend: views_sql.REQUESTED_PAGES,
    views.coview_counts: views_sql.COVIEW_COUNTS,
    views.recommend_all: views_sql.FIRST_PAGES,
    views.recommend_for_users: views_sql.PERSONAL_LISTS,
    views.recommend_refresh: views_sql.PAGE_CHANGES,
    views.recommend_backtest: views_sql.BACKTEST_HIT_RATES,
    views.approx_similar_objects: views_sql.SIMILAR_OBJECTS,
    ontology.rdf_list_members: ontology_sql.LIST_MEMBERS,
    ontology.broken_rdf_lists: ontology_sql.BROKEN_LISTS,
    ontology.owl_restrictions: ontology_sql.RESTRICTIONS,
    ontology.owl_definitions: ontology_sql.UNFOLDED_DEFINITIONS,
    ontology.owl_property_axioms: ontology_sql.PROPERTY_AXIOMS,
    ontology.list_entities: ontology_sql.ENTITIES,
    ontology.search_iri: ontology_sql.MATCHING_IRIS,
    ontology.describe_subject: ontology_sql.DESCRIPTIONS,
    ontology.direct_relatives: ontology_sql.DIRECT_RELATIVES,
    ontology.match_patterns: ontology_sql.PART_PATTERN_SOLUTIONS,
    ontology.redundant_statements: ontology_sql.REDUNDANT_STATEMENTS,
    ontology.subclass_edges: ontology_sql.SUBCLASS_EDGES,
    ontology.class_descendants: ontology_sql.SUBCLASS_CLOSURE,
    ontology.inherit_restrictions: ontology_sql.INHERITED_RESTRICTIONS,
    ontology.disjointness_groups: ontology_sql.GROUP_MEMBERS,
    catalog.classes_with_restriction: catalog_sql.CLASSES_WITH_COMPONENT_RESTRICTION,
    catalog.items_with_direct_category: catalog_sql.ITEMS_WITH_DIRECT_VEGETABLE,
    catalog.items_with_category: catalog_sql.ITEMS_WITH_FISH_OR_VEGETABLE,
    catalog.items_by_component_attribute: catalog_sql.HOT_ITEMS,
    catalog.components_with_attribute: catalog_sql.HOT_COMPONENTS,
    catalog.items_with_min_category: catalog_sql.ITEMS_WITH_TWO_CHEESES,
    catalog.group_by_origin: catalog_sql.ORIGIN_GROUPS,
    catalog.class_property_values: catalog_sql.PROPERTY_VALUES,
    catalog.items_with_component: catalog_sql.ITEMS_BY_COMPONENT,
    catalog.members_by_category: catalog_sql.CATEGORY_MEMBERS,
    catalog.items_without_component: catalog_sql.ITEMS_WITHOUT_FISH,
    catalog.items_per_category: catalog_sql.ITEMS_PER_CATEGORY,
    catalog.component_pairs: catalog_sql.COMPONENT_PAIRS,
    catalog.frequent_component_sets: catalog_sql.FREQUENT_COMPONENT_SETS,
    catalog.item_catalog: catalog_sql.FULL_MENU,
    catalog.item_catalog_restricted: catalog_sql.VEGETARIAN_MENU,
    inference.classify_union: inference_sql.UNION_SUBCLASSES,
    inference.classify_universal: inference_sql.UNIVERSAL_MEMBERS,
    inference.classify_complement: inference_sql.MEATLESS_VERDICTS,
    inference.classify_min_cardinality: inference_sql.CARDINALITY_MEMBERS,
    inference.unsatisfiable_classes: inference_sql.UNSATISFIABLE_CLASSES,
    inference.infer_domain_range: inference_sql.DOMAIN_AND_RANGE_TYPES,
    inference.infer_subproperty: inference_sql.LIFTED_STATEMENTS,
    inference.infer_inverse: inference_sql.REVERSED_FACTS,
    inference.infer_transitive: inference_sql.TRANSITIVE_FACTS,
    inference.functional_conflicts: inference_sql.FUNCTIONAL_CONFLICTS,
    inference.individual_types: inference_sql.INDIVIDUAL_TYPES,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, data_dir, query):
    result = query(spark, data_dir)
    assert_matches_sql(result, data_dir, REFERENCE_SQL[query])
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", plan_text(result)
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = plan_text(views.count_viewers(spark, data_dir))
    assert (
        "EqualTo(request_kind,count_views)" in plan
        and "GreaterThanOrEqual(view_ts,0)" in plan
    )
    assert "received_at" not in plan and "exclude_ids" not in plan
