"""The job-role index: one document per role path, with its sub-category and category."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from docforge.operators.changes import (
    apply_changes,
    apply_latest_changes,
    upserted_rows,
)
from docforge.operators.frames import Frames, empty_frame, union_with_label
from docforge.operators.joins import semi_join, drop_null_keys
from docforge.plans.config import BUNDLED_EXPORTS, Config
from docforge.sinks.journal import record_changes
from docforge.sinks.layers import LayeredTable
from docforge.sinks.snapshots import Target
from docforge.sources.schemas import SCHEMAS
from docforge.storage import materialize

ROLES = Config(BUNDLED_EXPORTS).export("roles")
ROLE_TABLES = tuple(source.view for source in ROLES.sources)

CATEGORY_ID = "job_role_category_id"
SUB_CATEGORY_ID = "job_role_sub_category_id"
PATH_ID = "job_role_path_id"
FAMILY_ID = "job_role_path_family_id"

# Maps each source table to its change log and the key column that identifies a changed row.
CHANGE_LOGS = {
    "role_categories": ("role_category_changes", CATEGORY_ID),
    "role_sub_categories": ("role_sub_category_changes", SUB_CATEGORY_ID),
    "role_paths": ("role_path_changes", PATH_ID),
}
UPPER_LEVELS = ("role_categories", "role_sub_categories")

# Document field names for the role_paths columns, matched by position.
PATH_FIELDS = (
    "jobRolePathId",
    "jobRolePathName",
    "jobRolePathDesc",
    "jobRoleSubCategoryId",
    "jrpFromDate",
    "jrpToDate",
    "jrpActiveInactiveFlag",
    "jobRolePathFamilyId",
    "jobRolePathFamilyName",
)


def apply_change_logs(frames: Frames) -> dict[str, DataFrame]:
    """Return the role tables with any change logs present in ``frames`` applied."""
    logs = {
        table: (frames[log], key)
        for table, (log, key) in CHANGE_LOGS.items()
        if log in frames
    }
    return {
        **frames,
        **{
            table: apply_changes(frames[table], *log_and_key)
            for table, log_and_key in logs.items()
        },
    }


def upsert_changes(
    target: Target, frames: Frames, changes: DataFrame, run_id: str | None = None
) -> None:
    """Upsert or delete the stored documents for the paths in ``changes``.

    Each change contains the full path row, so ``frames`` only needs the category and sub-category tables.
    The result matches a full reload, regardless of how the changes are batched or ordered.
    """

    def upsert(
        documents: LayeredTable, journal: LayeredTable
    ) -> tuple[LayeredTable, LayeredTable]:
        new_journal = _record_changes(journal, {"role_paths": changes})
        if not new_journal.layers[-1].rows:
            return documents, journal
        latest_changes = new_journal.read_last_layer()
        parent_tables = {table: frames[table] for table in UPPER_LEVELS}
        parent_tables = (
            _apply_journal(parent_tables, journal) if journal.layers else parent_tables
        )
        rebuilt = _rebuild(
            {**parent_tables, "role_paths": upserted_rows(latest_changes)}
        )
        return (
            documents.replace_keys(
                latest_changes.selectExpr(f"{PATH_ID} AS jobRolePathId"), rebuilt
            ),
            new_journal,
        )

    target.update(upsert, run_id)


def propagate_changes(
    target: Target, frames: Frames, run_id: str | None = None
) -> None:
    """Apply the category and sub-category change logs in ``frames`` to documents loaded from its tables.

    Only paths with a row under a changed sub-category or category are rebuilt, each from all of its rows. The
    result matches a full reload, regardless of how changes across the three levels are batched or ordered.
    """

    def propagate(
        documents: LayeredTable, journal: LayeredTable
    ) -> tuple[LayeredTable, LayeredTable]:
        new_journal = _record_changes(
            journal, {table: frames[CHANGE_LOGS[table][0]] for table in UPPER_LEVELS}
        )
        if not new_journal.layers[-1].rows:
            return documents, journal
        latest_changes = new_journal.read_last_layer()
        categories, sub_categories = (
            latest_changes.filter(f"changed_table = '{table}'")
            for table in UPPER_LEVELS
        )
        tables = _apply_journal(
            {table: frames[table] for table in CHANGE_LOGS}, new_journal
        )
        child_sub_categories = semi_join(
            tables["role_sub_categories"], categories, CATEGORY_ID
        )
        parent_ids = sub_categories.select(SUB_CATEGORY_ID).union(
            child_sub_categories.select(SUB_CATEGORY_ID)
        )
        path_ids = drop_null_keys(
            semi_join(tables["role_paths"], parent_ids, SUB_CATEGORY_ID), PATH_ID
        ).select(PATH_ID)
        path_ids = materialize(path_ids.distinct())
        rebuilt = _rebuild(
            {**tables, "role_paths": semi_join(tables["role_paths"], path_ids, PATH_ID)}
        )
        return (
            documents.replace_keys(path_ids.toDF("jobRolePathId"), rebuilt),
            new_journal,
        )

    target.update(propagate, run_id)


def _rebuild(selection: Frames) -> DataFrame:
    return ROLES.finish(ROLES.shape.build_selection(selection))


def _record_changes(journal: LayeredTable, logs: Frames) -> LayeredTable:
    """Record ``logs`` in the journal. All hierarchy levels share it, so its schema includes the columns of each."""
    changes_by_table = {}
    for table, (log, key) in CHANGE_LOGS.items():
        changes = (
            logs[table]
            if table in logs
            else empty_frame(journal.spark, StructType.fromDDL(SCHEMAS[log]))
        )
        changes_by_table[table] = drop_null_keys(changes, key).selectExpr(
            "*", f"{key} AS changed_id"
        )
    entity_key = ["changed_id", "changed_table"]
    return record_changes(
        journal,
        union_with_label("changed_table", changes_by_table),
        entity_key,
        entity_key,
    )


def _apply_journal(tables: Frames, journal: LayeredTable) -> dict[str, DataFrame]:
    changes = journal.read()
    return {
        table: apply_latest_changes(
            df, changes.filter(f"changed_table = '{table}'"), CHANGE_LOGS[table][1]
        )
        for table, df in tables.items()
    }
