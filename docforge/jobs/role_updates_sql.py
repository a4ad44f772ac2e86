"""DuckDB reference queries for the jobs in ``role_updates``."""

from docforge.jobs.common_sql import (
    CHANGED_LEVELS,
    CHANGED_PATHS,
    deduplicate_by_key,
    iso,
    role_documents,
    upserted_rows,
)

ROLES_AFTER_CHANGES = role_documents(paths=CHANGED_PATHS)

ROLES_AFTER_LEVEL_CHANGES = role_documents(**CHANGED_LEVELS)

ACTIONS_BETWEEN_SNAPSHOTS = f"""
    WITH earlier AS ({role_documents()}), later AS ({role_documents(**CHANGED_LEVELS, paths=CHANGED_PATHS)})
    SELECT 'index' AS action, * FROM (FROM later EXCEPT FROM earlier)
    UNION ALL BY NAME
    SELECT 'delete' AS action, jobRolePathId FROM earlier ANTI JOIN later USING (jobRolePathId)
    WHERE EXISTS (SELECT 1 FROM later)"""

ROLES_BEFORE_AND_AFTER_SWITCH = f"""
    WITH earlier AS ({role_documents()}), later AS ({ROLES_AFTER_CHANGES})
    SELECT stage, jobRolePathId, jobRoleSubCategoryId, jobRolePathName, jobRoleCategoryId
    FROM (SELECT 'while_stopped' AS stage, * FROM earlier
          UNION ALL SELECT 'after_restart', * FROM later
          UNION ALL SELECT 'after_restart', * FROM earlier WHERE NOT EXISTS (SELECT 1 FROM later))"""


def _field_values(paths: str) -> str:
    return f"""(
        SELECT * FROM (
            SELECT job_role_path_id, COLUMNS(* EXCLUDE (job_role_path_id, from_date, to_date))::VARCHAR,
                   {iso("from_date")} AS from_date, {iso("to_date")} AS to_date
            FROM {paths})
        UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (job_role_path_id)))))"""


CHANGED_PATH_FIELDS = f"""
    SELECT job_role_path_id, field, earlier.value AS old_value, later.value AS new_value
    FROM {_field_values(deduplicate_by_key("role_paths", "job_role_path_id", "job_role_sub_category_id"))} earlier
    JOIN {_field_values(upserted_rows("role_path_changes", "job_role_path_id"))} later USING (job_role_path_id, field)
    WHERE earlier.value IS DISTINCT FROM later.value"""

PATH_HISTORY = """
    SELECT change_id, job_role_path_id, job_role_path_name, job_role_sub_category_id, changed_at AS valid_from,
           lead(changed_at) OVER (PARTITION BY job_role_path_id ORDER BY changed_at, change_id) AS valid_to,
           valid_to IS NULL AS is_current
    FROM (SELECT DISTINCT * FROM role_path_changes WHERE job_role_path_id IS NOT NULL)
    QUALIFY change_type <> 'delete'"""
