import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from docforge.errors import FieldError, SourceError
from docforge.indexes.catalog import CATALOG
from docforge.indexes.roles import FAMILY_ID, PATH_ID, ROLES, SUB_CATEGORY_ID
from docforge.jobs.catalog import (
    append_course_documents,
    export_course_catalog,
    quarantine_invalid_courses,
)
from docforge.jobs.extracts import SOURCE_TABLES
from docforge.jobs.roles_sql import FLATTENED_ROLES
from docforge.sinks.snapshots import Target
from docforge.sources.connection import Connection, read_table, read_tables
from tests.support import to_multiset, run_sql, read_stored_documents


@pytest.fixture
def frames(spark, awkward_dir):
    return read_tables(spark, awkward_dir, *SOURCE_TABLES)


@pytest.mark.parametrize(
    ("export", "fields"), [(CATALOG, 29), (ROLES, 21)], ids=["catalog", "roles"]
)
def test_writes_complete_documents_in_bounded_batches(
    spark, sample_dir, root, export, fields
):
    outcome = export.run(Connection(location=sample_dir), export.target(spark, root))
    batches = read_stored_documents(root)
    assert outcome.status == "published"
    assert outcome.documents == sum(map(len, batches)) > 1000 >= max(map(len, batches))
    assert {len(document) for batch in batches for document in batch} == {fields}


@pytest.mark.parametrize("export", [CATALOG, ROLES], ids=["catalog", "roles"])
def test_uppercase_columns_decimal_ids_and_ltz_timestamps_produce_same_documents(
    frames, export
):
    def to_warehouse_schema(df):
        type_map = {"bigint": "decimal(38, 0)", "timestamp_ntz": "timestamp"}
        casts = [
            f"CAST({name} AS {type_map.get(dtype, dtype)}) AS {name.upper()}"
            for name, dtype in df.dtypes
        ]
        return df.selectExpr(*casts)

    warehouse_frames = {view: to_warehouse_schema(df) for view, df in frames.items()}
    assert to_multiset(export.documents(warehouse_frames)) == to_multiset(
        export.documents(frames)
    )


def test_rerun_replaces_catalog(spark, awkward_dir, root):
    first_run = to_multiset(export_course_catalog(spark, awkward_dir, root))
    assert (
        to_multiset(export_course_catalog(spark, awkward_dir, root))
        == first_run
        == to_multiset(Target(spark, root).read_previous())
    )


@pytest.mark.parametrize("emptied", ["courses", "course_tags"])
def test_catalog_export_is_skipped_when_source_is_empty(spark, frames, root, emptied):
    outcome = CATALOG.publish(
        frames | {emptied: frames[emptied].limit(0)}, CATALOG.target(spark, root)
    )
    assert (outcome.status, outcome.empty_views) == ("skipped", (emptied,))
    assert not Path(root).exists()


@pytest.mark.parametrize(
    ("table", "kept"),
    [
        ("role_sub_categories", "false"),
        ("role_paths", "false"),
        ("role_paths", f"{PATH_ID} IS NULL"),
    ],
)
def test_roles_export_is_skipped_when_sources_produce_no_documents(
    spark, frames, root, table, kept
):
    outcome = ROLES.publish(
        frames | {table: frames[table].filter(kept)}, ROLES.target(spark, root)
    )
    assert outcome.status == "skipped"
    assert (outcome.rows_without_id > 0) == (table == "role_paths")
    assert not Path(root).exists()


def test_empty_categories_do_not_block_roles_export(spark, frames, root):
    frames["role_categories"] = frames["role_categories"].limit(0)
    assert ROLES.publish(frames, ROLES.target(spark, root)).status == "published"


def test_outcome_counts_rows_dropped_for_missing_id(spark, frames, awkward_dir, root):
    null_id_count = run_sql(FLATTENED_ROLES, awkward_dir)["jobRolePathId"].null_count
    assert (
        ROLES.publish(frames, ROLES.target(spark, root)).rows_without_id
        == null_id_count
        > 0
    )


def test_family_id_overflow_fails_only_for_published_rows(spark, frames, root):
    def with_overflowing_family_id(condition: str):
        family_id = F.expr(
            f"if({condition}, CAST(1e30 AS DECIMAL(38, 0)), {FAMILY_ID})"
        )
        return frames | {
            "role_paths": frames["role_paths"].withColumn(FAMILY_ID, family_id)
        }

    target = ROLES.target(spark, root)
    ROLES.publish(
        with_overflowing_family_id(f"{PATH_ID} IS NULL OR {SUB_CATEGORY_ID} IS NULL"),
        target,
    )
    with pytest.raises(Exception, match="jobRolePathFamilyId does not fit 64 bits"):
        ROLES.publish(with_overflowing_family_id("true"), target)
    assert target.state().number == 1


def test_mapping_mismatch_fails_before_writing(spark, frames, root):
    mismatched_export = replace(CATALOG, index=ROLES.index)
    with pytest.raises(FieldError, match="extra field trainingTitle"):
        mismatched_export.publish(frames, mismatched_export.target(spark, root))
    assert not Path(root).exists()


def test_source_error_names_unreadable_table(spark, awkward_dir, tmp_path, root):
    shutil.copy(f"{awkward_dir}/courses.parquet", tmp_path)
    with pytest.raises(SourceError, match="'course_tags'"):
        export_course_catalog(spark, str(tmp_path), root)
    assert not Path(root).exists()


def test_appended_documents_contain_all_course_fields(spark, awkward_dir, root):
    row_count = append_course_documents(spark, awkward_dir, root).count()
    assert [
        len(document) for batch in read_stored_documents(root) for document in batch
    ] == [27] * row_count


def test_every_course_is_accepted_or_quarantined_unchanged(spark, awkward_dir, root):
    report_df = quarantine_invalid_courses(spark, awkward_dir, root)
    accepted_df, quarantined_df = (
        Target(spark, f"{root}/{name}").read() for name in ("accepted", "quarantined")
    )
    assert (accepted_df.count(), len(accepted_df.columns)) == (
        report_df.filter("status = 'accepted'").count(),
        27,
    )
    assert to_multiset(
        quarantined_df.select("training_object_id", "update_date", "reasons")
    ) == to_multiset(report_df.filter("status = 'quarantined'").drop("status"))
    assert to_multiset(quarantined_df.drop("reasons")) < to_multiset(
        read_table(spark, awkward_dir, "courses")
    )
