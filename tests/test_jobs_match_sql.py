"""Check every job that has an exact result against its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from docforge.jobs import (
    audits,
    audits_sql,
    catalog,
    catalog_sql,
    catalog_updates,
    catalog_updates_sql,
    conversion,
    conversion_sql,
    deployment,
    deployment_sql,
    extracts,
    extracts_sql,
    orders,
    orders_sql,
    role_updates,
    role_updates_sql,
    roles,
    roles_sql,
    sizing,
    sizing_sql,
    streams,
    streams_sql,
    taxonomy,
    taxonomy_sql,
    versions,
    versions_sql,
)
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    catalog.export_course_catalog: catalog_sql.PUBLISHED_CATALOG,
    catalog.append_course_documents: catalog_sql.APPENDED_COURSES,
    catalog.keyed_catalog_latest_version: catalog_sql.LATEST_VERSION_DOCUMENTS,
    catalog.course_version_documents: catalog_sql.VERSION_DOCUMENTS,
    catalog.catalog_tag_pages: catalog_sql.TAG_PAGES,
    catalog.quarantine_invalid_courses: catalog_sql.CHECKED_COURSES,
    roles.export_role_hierarchy: roles_sql.ROLE_DOCUMENTS,
    roles.flatten_role_hierarchy: roles_sql.FLATTENED_ROLES,
    roles.sub_category_documents: roles_sql.SUB_CATEGORY_DOCUMENTS,
    roles.role_family_documents: roles_sql.FAMILY_DOCUMENTS,
    roles.role_effective_periods: roles_sql.PATH_TIMELINES,
    roles.role_documents_as_of: roles_sql.ROLE_DOCUMENTS_IN_MID_2024,
    deployment.export_through_connectors: deployment_sql.CONNECTOR_DOCUMENTS,
    deployment.run_exports_from_config: deployment_sql.EXPORT_REPORT,
    orders.export_orders_with_lines: orders_sql.ORDERS_WITH_LINES,
    orders.export_order_hierarchy: orders_sql.ORDER_HIERARCHY,
    orders.customer_order_line_documents: orders_sql.CUSTOMER_DOCUMENTS,
    extracts.extract_source_query: extracts_sql.COURSE_EXTRACT,
    extracts.load_table_views: extracts_sql.VIEW_COUNTS,
    extracts.staged_sql_tag_groups: extracts_sql.TAG_GROUPS,
    conversion.normalize_document_types: conversion_sql.NORMALIZED_COURSE_CHANGES,
    conversion.narrow_whole_decimals: conversion_sql.NARROWED_EVENT_NUMBERS,
    conversion.conform_to_index_mapping: conversion_sql.CONFORMED_PATHS,
    catalog_updates.refresh_catalog_keep_previous: catalog_updates_sql.CURRENT_AND_PREVIOUS_CATALOG,
    catalog_updates.catalog_delta_since_watermark: catalog_updates_sql.CATALOG_DELTA,
    catalog_updates.merge_catalog_changes: catalog_updates_sql.CATALOG_AFTER_CHANGES,
    catalog_updates.catalog_snapshot_diff: catalog_updates_sql.CHANGED_COURSE_IDS,
    catalog_updates.reindex_to_new_mapping: catalog_updates_sql.SLIM_CATALOG,
    role_updates.refresh_roles_after_stop: role_updates_sql.ROLES_BEFORE_AND_AFTER_SWITCH,
    role_updates.upsert_role_documents: role_updates_sql.ROLES_AFTER_CHANGES,
    role_updates.propagate_level_changes: role_updates_sql.ROLES_AFTER_LEVEL_CHANGES,
    role_updates.sync_search_service: role_updates_sql.ACTIONS_BETWEEN_SNAPSHOTS,
    role_updates.role_field_diff: role_updates_sql.CHANGED_PATH_FIELDS,
    role_updates.role_path_history: role_updates_sql.PATH_HISTORY,
    taxonomy.taxonomy_node_documents: taxonomy_sql.TAXONOMY_NODES,
    taxonomy.catalog_facet_counts: taxonomy_sql.FACET_COUNTS,
    taxonomy.related_tags: taxonomy_sql.RELATED_TAGS,
    taxonomy.tag_spelling_variants: taxonomy_sql.SPELLING_VARIANTS,
    audits.rows_lost_by_joins: audits_sql.UNMATCHED_ROWS,
    audits.role_id_collisions: audits_sql.PATH_ID_COLLISIONS,
    audits.course_version_conflicts: audits_sql.VERSION_CONFLICTS,
    audits.role_validity_conflicts: audits_sql.VALIDITY_CONFLICTS,
    sizing.profile_source_columns: sizing_sql.COLUMN_PROFILES,
    sizing.largest_documents: sizing_sql.LARGEST_DOCUMENTS,
    sizing.approx_document_size_quantiles: sizing_sql.SIZE_PERCENTILES,
    sizing.approx_heavy_tag_keys: sizing_sql.HEAVY_TAG_KEYS,
    versions.course_replacement_roots: versions_sql.REPLACEMENT_ROOTS,
    versions.course_version_families: versions_sql.VERSION_FAMILIES,
    streams.stream_catalog_from_tags: streams_sql.TAGGED_CATALOG,
    streams.stream_catalog_changes: streams_sql.CHANGED_CATALOG_SUMMARY,
    streams.stream_role_upserts: streams_sql.UPSERTED_ROLES,
    streams.stream_course_freshness: streams_sql.COURSE_FRESHNESS,
    streams.stream_change_documents: streams_sql.CHANGE_ACTIONS,
    streams.stream_change_volume: streams_sql.HOURLY_CHANGE_VOLUME,
    streams.stream_reindex_bursts: streams_sql.EDITING_SESSIONS,
}


@pytest.fixture(scope="class")
def comparisons(request, spark, data_dir):
    """Run the selected comparisons concurrently, since each mostly waits on Spark query planning."""

    def check_job(job) -> None:
        assert_matches_sql(job(spark, data_dir), REFERENCE_SQL[job], data_dir)

    selected_jobs = {
        item.callspec.params["job"]
        for item in request.session.items
        if item.cls is request.cls
    }
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            job: pool.submit(check_job, job)
            for job in REFERENCE_SQL
            if job in selected_jobs
        }
        pool.shutdown(cancel_futures=True)


class TestJobs:
    @pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
    def test_matches_reference_sql(self, comparisons, job):
        comparisons[job].result()
