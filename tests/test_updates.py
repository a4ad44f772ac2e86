import pytest
from pyspark.sql import functions as F

from docforge.indexes import catalog, roles
from docforge.indexes.catalog import CATALOG, COURSE_ID
from docforge.indexes.roles import PATH_ID, ROLE_TABLES, ROLES, SUB_CATEGORY_ID
from docforge.jobs import catalog_updates, role_updates
from docforge.jobs.audits import reconcile_catalog
from docforge.jobs.catalog_sql import PUBLISHED_CATALOG
from docforge.jobs.catalog_updates_sql import CATALOG_AFTER_CHANGES, CHANGED_COURSE_IDS
from docforge.jobs.common_sql import (
    CHANGED_LEVELS,
    CHANGED_PATHS,
    CHANGED_TAGS,
    catalog_documents,
    role_documents,
)
from docforge.jobs.role_updates_sql import ROLES_AFTER_CHANGES
from docforge.jobs.roles_sql import ROLE_DOCUMENTS
from docforge.operators.changes import state_history
from docforge.operators.compare import compare_documents
from docforge.session import session_settings
from docforge.sinks import layers
from docforge.sinks.deltas import DeltaFeed
from docforge.sinks.documents import Writer
from docforge.sinks.journal import record_changes
from docforge.sinks.snapshots import Target
from docforge.sources.connection import read_table, read_tables
from docforge.sources.schemas import TAG_COLUMN
from tests.support import assert_matches_sql, to_multiset, with_failing_column, make_df

NEWER_FIRST = [
    "changed_at >= TIMESTAMP '2024-11-03 04:15:00Z'",
    "changed_at < TIMESTAMP '2024-11-03 04:15:00Z'",
]


def test_out_of_order_and_replayed_merges_match_full_reload(spark, awkward_dir, root):
    tables = read_tables(spark, awkward_dir, *catalog_updates.TABLES_AND_LOGS)
    target = CATALOG.target(spark, root)
    CATALOG.publish(tables, target)
    for predicate in NEWER_FIRST:
        changes_df = catalog.union_change_logs(tables).filter(predicate)
        catalog.merge_changes(target, tables, changes_df)
        rebuilt_ids_df = (
            target.state()
            .current.documents.read_last_layer()
            .select("trainingObjectId")
        )
        assert set(to_multiset(rebuilt_ids_df)) <= set(
            to_multiset(changes_df.select("training_object_id"))
        )
    assert_matches_sql(target.read(), CATALOG_AFTER_CHANGES, awkward_dir)
    replayed_df = catalog_updates.merge_catalog_changes(spark, awkward_dir, root)
    assert_matches_sql(replayed_df, CATALOG_AFTER_CHANGES, awkward_dir)
    assert target.state().number == 1 + len(NEWER_FIRST)


def test_incremental_merges_match_full_reload_after_document_and_journal_compaction(
    spark, awkward_dir, root
):
    tables = read_tables(spark, awkward_dir, *catalog_updates.TABLES_AND_LOGS)
    target = Target(spark, root, CATALOG.writer, CATALOG.schema, max_updates=1)
    CATALOG.publish(tables, target)
    for predicate in (
        "change_id >= 6",
        "change_id < 2",
        "change_id < 4",
        "change_id < 6",
    ):
        catalog.merge_changes(
            target, tables, catalog.union_change_logs(tables).filter(predicate)
        )
    assert_matches_sql(target.read(), CATALOG_AFTER_CHANGES, awkward_dir)


def test_large_merge_scans_only_partitions_of_affected_courses(
    spark, sample_dir, root, monkeypatch
):
    monkeypatch.setattr(layers, "ROWS_PER_PART", 200)
    tables = read_tables(spark, sample_dir, *catalog_updates.TABLES_AND_LOGS)
    target = CATALOG.target(spark, root)
    catalog_updates.merge_catalog_changes(spark, sample_dir, root)
    source_layer, changes_layer = target.state().current.journal.layers
    assert source_layer.part_bits > changes_layer.part_bits >= 3

    course_id = (
        tables["tag_changes"]
        .groupBy(COURSE_ID)
        .count()
        .orderBy(F.desc("count"))
        .first()[0]
    )
    new_changes_df = spark.range(10**9, 10**9 + 1500).selectExpr(
        "id AS change_id",
        "timestamp_seconds(2 * id) AS changed_at",
        "if(id % 4 = 0, 'delete', 'upsert') AS change_type",
        f"'{course_id}' AS {COURSE_ID}",
        f"'Skill > ' || id % 100 AS {TAG_COLUMN}",
        "TIMESTAMP_NTZ '2030-01-01' AS update_date",
    )
    new_logs = {
        "course_changes": tables["course_changes"].limit(0),
        "tag_changes": new_changes_df,
    }
    scanned_folders = set()
    original_read_documents = layers.read_documents

    def spy_read_documents(spark, folders, *args):
        scanned_folders.update(folders)
        return original_read_documents(spark, folders, *args)

    monkeypatch.setattr(layers, "read_documents", spy_read_documents)
    failing_tables = {
        name: with_failing_column(df, COURSE_ID) for name, df in tables.items()
    }
    catalog.merge_changes(target, failing_tables, catalog.union_change_logs(new_logs))
    for layer in (source_layer, changes_layer):
        (folder,) = (folder for folder in scanned_folders if layer.folder in folder)
        assert "/_part=" in folder
    updated_tables = tables | {
        "tag_changes": tables["tag_changes"].union(new_changes_df)
    }
    assert to_multiset(target.read()) == to_multiset(
        CATALOG.documents(catalog.apply_change_logs(updated_tables))
    )


def test_journal_ignores_replay_of_superseded_change(spark, root):
    schema = (
        "change_id long, changed_at int, change_type string, course string, tag string"
    )
    added = (1, 10, "upsert", "c1", "a")
    deleted = (2, 20, "delete", "c1", "a")
    late = (3, 15, "upsert", "c1", "a")
    untagged = (4, None, "upsert", "c1", None)
    journal = layers.LayeredTable(spark, root, Writer("parquet"), max_updates=8)
    for batch in ([added, added], [deleted], [], [added, late], [added, untagged]):
        journal = record_changes(
            journal, make_df(spark, schema, batch), "course", ["course", "tag"]
        )
    assert [layer.rows for layer in journal.layers] == [1, 1, 0, 0, 2]
    assert to_multiset(journal.read()) == to_multiset([deleted, untagged])


@pytest.mark.parametrize(
    "kept",
    ["true", "false", f"{COURSE_ID} = 'absent'"],
    ids=["all", "none", "none-found"],
)
def test_initial_load_counts_all_tag_rows_and_rerun_is_noop(
    spark, awkward_dir, root, kept
):
    tables = read_tables(spark, awkward_dir, "courses", "course_tags")
    target = CATALOG.target(spark, root)
    tables["course_tags"] = tables["course_tags"].filter(kept)
    assert catalog.load_and_count_tags(tables, target) == tables["course_tags"].count()
    assert (
        catalog.load_and_count_tags(tables, target) is None
        and target.state().number == 1
    )


def test_adding_tags_preserves_merged_changes(spark, awkward_dir, root):
    tables = read_tables(spark, awkward_dir, *catalog_updates.TABLES_AND_LOGS)
    target = CATALOG.target(spark, root)
    catalog_updates.merge_catalog_changes(spark, awkward_dir, root)
    catalog.add_tags(target, tables, tables["course_tags"])
    updated_tables = tables | {
        "course_tags": tables["course_tags"].union(tables["course_tags"])
    }
    assert to_multiset(target.read()) == to_multiset(
        CATALOG.documents(catalog.apply_change_logs(updated_tables))
    )


@pytest.mark.parametrize(
    "as_id",
    [COURSE_ID, f"try_cast(substr({COURSE_ID}, 2) AS int)"],
    ids=["text", "number"],
)
def test_adding_empty_null_key_and_duplicate_tag_batches_matches_full_reload(
    spark, awkward_dir, root, as_id
):
    raw_tables = read_tables(spark, awkward_dir, "courses", "course_tags")
    tables = {
        name: df.withColumn(COURSE_ID, F.expr(as_id)) for name, df in raw_tables.items()
    }
    tags_df = tables["course_tags"]
    target = CATALOG.target(spark, root)
    untagged_tables = tables | {"course_tags": tags_df.limit(0)}
    CATALOG.load_if_new(untagged_tables, target)
    for batch_df in (
        tags_df.limit(0),
        tags_df.filter(F.isnull(COURSE_ID)),
        tags_df.union(tags_df),
    ):
        catalog.add_tags(target, untagged_tables, batch_df)
    assert to_multiset(target.read()) == to_multiset(
        CATALOG.documents(tables | {"course_tags": tags_df.union(tags_df)})
    )


def test_full_reload_discards_previously_merged_changes(spark, awkward_dir, root):
    tables = read_tables(spark, awkward_dir, *catalog_updates.TABLES_AND_LOGS)
    target = CATALOG.target(spark, root)
    catalog_updates.merge_catalog_changes(spark, awkward_dir, root)
    CATALOG.publish(tables, target)
    catalog.merge_changes(
        target,
        tables,
        catalog.union_change_logs(tables).filter("changed_table = 'course_tags'"),
    )
    assert_matches_sql(target.read(), catalog_documents(tags=CHANGED_TAGS), awkward_dir)


def test_rollback_discards_reverted_changes_from_journal(spark, awkward_dir, root):
    tables = read_tables(spark, awkward_dir, *catalog_updates.TABLES_AND_LOGS)
    target = CATALOG.target(spark, root)
    catalog_updates.merge_catalog_changes(spark, awkward_dir, root)
    target.rollback()
    catalog.merge_changes(
        target,
        tables,
        catalog.union_change_logs(tables).filter("changed_table = 'course_tags'"),
    )
    assert_matches_sql(target.read(), catalog_documents(tags=CHANGED_TAGS), awkward_dir)


def test_out_of_order_and_replayed_upserts_match_full_reload(spark, awkward_dir, root):
    tables = read_tables(spark, awkward_dir, *ROLE_TABLES, "role_path_changes")
    target = ROLES.target(spark, root)
    ROLES.publish(tables, target)
    for predicate in NEWER_FIRST:
        roles.upsert_changes(
            target, tables, tables["role_path_changes"].filter(predicate)
        )
    assert_matches_sql(target.read(), ROLES_AFTER_CHANGES, awkward_dir)
    assert_matches_sql(
        role_updates.upsert_role_documents(spark, awkward_dir, root),
        ROLES_AFTER_CHANGES,
        awkward_dir,
    )
    assert target.state().number == 1 + len(NEWER_FIRST)


def test_out_of_order_changes_at_all_hierarchy_levels_match_full_reload(
    spark, awkward_dir, root
):
    tables = read_tables(
        spark, awkward_dir, *ROLE_TABLES, *role_updates.UPPER_LOGS, "role_path_changes"
    )
    target = ROLES.target(spark, root)
    ROLES.publish(tables, target)
    for predicate in NEWER_FIRST:
        roles.propagate_changes(
            target,
            tables
            | {log: tables[log].filter(predicate) for log in role_updates.UPPER_LOGS},
        )
        roles.upsert_changes(
            target, tables, tables["role_path_changes"].filter(predicate)
        )
    commit_number = target.state().number
    replayed_df = role_updates.propagate_level_changes(spark, awkward_dir, root)
    assert_matches_sql(
        replayed_df, role_documents(**CHANGED_LEVELS, paths=CHANGED_PATHS), awkward_dir
    )
    assert target.state().number == commit_number


def test_parent_change_rebuilds_only_child_paths(spark, sample_dir, root):
    tables = read_tables(spark, sample_dir, *ROLE_TABLES, *role_updates.UPPER_LOGS)
    target = ROLES.target(spark, root)
    ROLES.publish(tables, target)
    matched_changes_df = tables["role_sub_category_changes"].join(
        tables["role_paths"], SUB_CATEGORY_ID, "left_semi"
    )
    is_changed = F.col(SUB_CATEGORY_ID) == matched_changes_df.first()[0]
    predicates = {
        "role_category_changes": F.lit(False),
        "role_sub_category_changes": is_changed,
    }
    roles.propagate_changes(
        target,
        tables
        | {log: tables[log].filter(predicate) for log, predicate in predicates.items()},
    )
    child_ids_df = (
        tables["role_paths"].filter(is_changed).select(PATH_ID).dropna().distinct()
    )
    assert (
        target.state().current.documents.layers[-1].replaced_keys
        == child_ids_df.count()
        > 0
    )


@pytest.mark.parametrize(
    ("job", "previous"),
    [
        (catalog_updates.reindex_to_new_mapping, PUBLISHED_CATALOG),
        (role_updates.refresh_roles_after_stop, ROLE_DOCUMENTS),
    ],
    ids=["reindex", "resumed-reload"],
)
def test_initial_snapshot_remains_readable_as_previous(
    spark, awkward_dir, root, job, previous
):
    job(spark, awkward_dir, root)
    assert_matches_sql(Target(spark, root).read_previous(), previous, awkward_dir)


def test_jobs_use_existing_target_without_reading_sources(spark, awkward_dir, root):
    catalog_updates.refresh_catalog_keep_previous(spark, awkward_dir, root)
    diff_df = catalog_updates.catalog_snapshot_diff(spark, "/no/sources", root)
    assert_matches_sql(diff_df, CHANGED_COURSE_IDS, awkward_dir)
    for _ in range(2):
        assert (
            "courseId"
            in catalog_updates.reindex_to_new_mapping(
                spark, "/no/sources", root
            ).columns
        )
    assert len(Target(spark, root).read_previous().columns) == 29


@pytest.mark.parametrize(
    "known",
    ["true", "false", f"{COURSE_ID} IS NULL"],
    ids=["all", "none", "without-id"],
)
def test_updated_documents_are_independent_of_tags_used_for_skew_detection(
    spark, awkward_dir, known
):
    tables = read_tables(spark, awkward_dir, *catalog_updates.TABLES_AND_LOGS)
    export = catalog.build_skew_aware_export(tables["course_tags"].filter(known))
    assert_matches_sql(
        export.documents(catalog.apply_change_logs(tables)),
        CATALOG_AFTER_CHANGES,
        awkward_dir,
    )


def test_reconciliation_flags_only_out_of_sync_source_system(spark, awkward_dir, root):
    tables = read_tables(spark, awkward_dir, "courses", "course_tags")
    CATALOG.publish(
        tables | {"courses": tables["courses"].dropna(subset="source_system")},
        CATALOG.target(spark, root),
    )
    out_of_sync_df = reconcile_catalog(spark, awkward_dir, root).filter("NOT in_sync")
    assert to_multiset(
        out_of_sync_df.select("source_system", "published_documents", "published_tags")
    ) == to_multiset([(None, 0, 0)])


def test_watermark_advances_only_after_successful_non_empty_export(spark, root):
    feed = DeltaFeed(spark, root)
    feed.start_at("2024-01-01T00:00:00Z")
    documents = spark.range(2, 4).selectExpr(
        "id", "concat('2024-0', id, '-01T00:00:00Z') AS updated"
    )
    feed.export(documents.limit(0), "updated")
    with pytest.raises(Exception, match="made to fail"):
        feed.export(with_failing_column(documents, "id"), "updated")
    assert feed.watermark() == "2024-01-01T00:00:00Z"
    assert to_multiset(feed.export(documents, "updated")) == to_multiset(documents)
    feed.start_at("2020-01-01T00:00:00Z")
    assert DeltaFeed(spark, root).watermark() == "2024-03-01T00:00:00Z"


def test_next_delta_starts_from_stored_watermark(spark, sample_dir, root):
    first_delta, second_delta = (
        to_multiset(
            catalog_updates.catalog_delta_since_watermark(
                spark, sample_dir, root
            ).select("lastUpdateDate")
        )
        for _ in range(2)
    )
    assert len(first_delta) > 1 and set(second_delta) == {max(first_delta)}


def test_state_history_is_unchanged_when_hot_keys_are_split_across_tasks(
    spark, sample_dir
):
    changes_df = read_table(spark, sample_dir, "role_path_changes")
    skewed_df = changes_df.withColumn(
        PATH_ID, F.expr(f"if({PATH_ID} % 5 < 3, {PATH_ID} % 5, {PATH_ID})")
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert to_multiset(
            state_history(skewed_df, PATH_ID, busy_above=10)
        ) == to_multiset(state_history(skewed_df, PATH_ID))


def test_comparison_counts_duplicates_only_for_per_document_fields(spark):
    schema = "id string, own int, shared int"
    old = [
        ("same", None, 1),
        ("copied", 1, 1),
        ("retagged", 1, None),
        ("gone", 1, 1),
        (None, 1, 1),
    ]
    new = [
        ("same", None, 1),
        ("copied", 1, 1),
        ("copied", 1, 1),
        ("retagged", 1, 2),
        ("new", 1, 1),
    ]
    old = make_df(spark, schema, old)
    new = make_df(spark, schema, new)
    diff_df = compare_documents(old, new, "id", {"a": ["own"]}, {"b": ["shared"]})
    assert to_multiset(diff_df) == to_multiset(
        [
            ("copied", "changed", True, False),
            ("retagged", "changed", False, True),
            ("gone", "removed", None, None),
            ("new", "added", None, None),
        ]
    )
