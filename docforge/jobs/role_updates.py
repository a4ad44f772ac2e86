"""Jobs that update the role index from the change logs and report on change history.

If the target is new, a job first runs an initial load from the role tables.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from docforge.indexes import roles
from docforge.indexes.roles import PATH_ID, ROLE_TABLES, ROLES, SUB_CATEGORY_ID
from docforge.operators.batching import BatchLimits
from docforge.operators.changes import (
    changed_fields,
    get_latest_changes,
    state_history,
    upserted_rows,
)
from docforge.operators.frames import union_with_label
from docforge.operators.keys import MissingIdPolicy, deduplicate_documents
from docforge.sinks.bulk import REQUEST_LIMITS, parse_requests
from docforge.sinks.documents import Writer
from docforge.sinks.loads import store_delta
from docforge.sinks.search import SearchService, send_requests
from docforge.sinks.snapshots import Target
from docforge.sources.connection import read_table, read_tables
from docforge.storage import new_folder_path

UPPER_LOGS = ("role_category_changes", "role_sub_category_changes")


def upsert_role_documents(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Apply upserts and deletes from the change log to the stored role documents, leaving other paths unchanged."""
    tables = read_tables(spark, data_dir, *ROLE_TABLES, "role_path_changes")
    target = ROLES.target(spark, target_dir)
    ROLES.load_if_new(tables, target)
    roles.upsert_changes(target, tables, tables["role_path_changes"])
    return target.read()


def propagate_level_changes(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Apply category and sub-category changes to the stored role documents, rebuilding only the affected paths."""
    tables = read_tables(spark, data_dir, *ROLE_TABLES, *UPPER_LOGS)
    target = ROLES.target(spark, target_dir)
    ROLES.load_if_new(tables, target)
    roles.propagate_changes(target, tables)
    return target.read()


def sync_search_service(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    service: SearchService | None = None,
    limits: BatchLimits = REQUEST_LIMITS,
) -> DataFrame:
    """Diff the previous and current snapshots and return the minimal set of index and delete actions.

    A new target is seeded with snapshots of the roles before and after applying all three change logs. The actions
    are written as bulk requests to a new folder under ``<target>/syncs``, sent to ``service`` if given, and read back.
    """
    target = ROLES.target(spark, target_dir)
    id_field = ROLES.shape.id_field
    if target.is_new():
        tables = read_tables(
            spark, data_dir, *ROLE_TABLES, *UPPER_LOGS, "role_path_changes"
        )
        for snapshot_tables in (tables, roles.apply_change_logs(tables)):
            target.publish(ROLES.documents(snapshot_tables), allow_empty=True)
    sync_dir = f"{target.root}/syncs/{uuid.uuid4().hex}"
    requests = store_delta(
        target.read_previous(), target.read(), id_field, sync_dir, limits
    )
    if service:
        send_requests(requests, service, ROLES.name)
    return parse_requests(requests, ROLES.schema, id_field)


def refresh_roles_after_stop(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Reload the roles in two phases, stage and commit, and return the rows visible to readers after each.

    The commit phase uses only the target path, simulating a restart after a run was interrupted between phases.
    """
    tables = read_tables(spark, data_dir, *ROLE_TABLES, "role_path_changes")
    target = ROLES.target(spark, target_dir)
    if target.is_new():
        ROLES.publish(tables, target)
    if not target.staged_runs():
        ROLES.stage(roles.apply_change_logs(tables), target)
    before_restart = target.read()

    resumed_target = ROLES.target(spark, target.root)
    resumed_target.resume()
    stages = union_with_label(
        "stage",
        {"while_stopped": before_restart, "after_restart": resumed_target.read()},
    )
    return stages.select(
        "stage",
        "jobRolePathId",
        "jobRoleSubCategoryId",
        "jobRolePathName",
        "jobRoleCategoryId",
    )


def role_field_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a field-level diff of the paths that exist both before and after applying the change log."""
    old = deduplicate_documents(
        read_table(spark, data_dir, "role_paths"),
        PATH_ID,
        [SUB_CATEGORY_ID],
        MissingIdPolicy.DROP,
    )
    new = upserted_rows(
        get_latest_changes(read_table(spark, data_dir, "role_path_changes"), PATH_ID)
    )
    return changed_fields(old, new, PATH_ID)


def role_path_history(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish an SCD Type 2 history table with every version of each role path and its validity period."""
    target = Target(
        spark, target_dir or new_folder_path(spark, "role-history"), Writer("parquet")
    )
    target.publish(
        state_history(read_table(spark, data_dir, "role_path_changes"), PATH_ID),
        allow_empty=True,
    )
    return target.read().select(
        "change_id",
        PATH_ID,
        "job_role_path_name",
        SUB_CATEGORY_ID,
        "valid_from",
        "valid_to",
        "is_current",
    )
