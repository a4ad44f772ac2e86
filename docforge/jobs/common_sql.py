"""SQL fragments shared by the DuckDB reference queries.

The queries define each job's expected output, favoring simplicity over scalability. They import nothing from
the jobs so that they remain an independent check.
"""

from docforge.sources.schemas import TAG_COLUMN, TAG_FIELD


def iso(expr: str) -> str:
    return f"strftime({expr}, '%Y-%m-%dT%H:%M:%SZ')"


def iso_instant(expr: str) -> str:
    return iso(f"make_timestamp(epoch_us({expr}))")


def levels(tag_path: str) -> str:
    return f"[trim(piece, ' ') FOR piece IN string_split({tag_path}, '>') IF trim(piece, ' ') <> '']"


def latest_changes(change_log: str, *key_cols: str) -> str:
    return f"""(
        SELECT * FROM {change_log} WHERE {" AND ".join(f"{col} IS NOT NULL" for col in key_cols)}
        QUALIFY row_number() OVER (PARTITION BY {", ".join(key_cols)} ORDER BY changed_at DESC, change_id DESC) = 1)"""


def upserted_rows(change_log: str, *key_cols: str) -> str:
    return f"""(
        SELECT * EXCLUDE (change_id, changed_at, change_type)
        FROM {latest_changes(change_log, *key_cols)} WHERE change_type <> 'delete')"""


def apply_changes(table: str, change_log: str, *key_cols: str) -> str:
    join_condition = " AND ".join(f"log.{col} = original.{col}" for col in key_cols)
    return f"""(
        SELECT * FROM {table} original WHERE NOT EXISTS (SELECT 1 FROM {change_log} log WHERE {join_condition})
        UNION ALL SELECT * FROM {upserted_rows(change_log, *key_cols)})"""


CHANGED_COURSES = apply_changes("courses", "course_changes", "training_object_id")
CHANGED_TAGS = apply_changes(
    "course_tags", "tag_changes", "training_object_id", TAG_COLUMN
)
CHANGED_LEVELS = {
    "categories": apply_changes(
        "role_categories", "role_category_changes", "job_role_category_id"
    ),
    "sub_categories": apply_changes(
        "role_sub_categories", "role_sub_category_changes", "job_role_sub_category_id"
    ),
}
CHANGED_PATHS = apply_changes("role_paths", "role_path_changes", "job_role_path_id")

SOURCE_TABLES = (
    "courses",
    "course_tags",
    "role_categories",
    "role_sub_categories",
    "role_paths",
)

COURSE_FIELDS = f"""
    training_object_id AS trainingObjectId, training_type AS trainingType,
    active_inactive_flag AS activeInactiveFlag, try_cast(event_number AS BIGINT) AS eventNumber,
    training_title AS trainingTitle, training_hours::DOUBLE AS trainingHours,
    training_price::DOUBLE AS trainingPrice, training_provider AS trainingProvider,
    firm_or_local AS firmOrLocal, delivery_method AS deliveryMethod,
    course_owner_firmwide_learning AS courseOwnerFirmwideLearning,
    course_owner_local_office AS courseOwnerLocalOffice, klp_framework AS klpFramework,
    course_priority AS coursePriority, course_level AS courseLevel, target_audience AS targetAudience,
    training_description1 AS trainingDescription1, training_description2 AS trainingDescription2,
    source_system AS sourceSystem, training_availability AS trainingAvailability,
    source_deeplink AS sourceDeeplink, marketing_description AS marketingDescription,
    {iso("creation_date")} AS createDate, {iso("update_date")} AS updateDate,
    is_latest_training_version AS isLatestTrainingVersion,
    register_and_launch_deeplink AS registerAndLaunchDeeplink,
    training_version_relationship AS trainingVersionRelationship"""


def tag_groups(tags: str) -> str:
    return f"""(
        SELECT training_object_id AS tagged_id, max(update_date) AS newest_tag,
               list({{'{TAG_FIELD}': {TAG_COLUMN}}} ORDER BY {TAG_COLUMN} NULLS FIRST)
                   AS trainingTaxonomies
        FROM {tags} GROUP BY training_object_id)"""


def catalog_documents(courses: str = "courses", tags: str = "course_tags") -> str:
    last_update_expr = (
        "max(greatest(update_date, newest_tag)) OVER (PARTITION BY training_object_id)"
    )
    return f"""
        SELECT {COURSE_FIELDS}, trainingTaxonomies, {iso(last_update_expr)} AS lastUpdateDate
        FROM {courses} course LEFT JOIN {tag_groups(tags)} ON training_object_id = tagged_id"""


def both_have_rows(first_table: str, second_table: str) -> str:
    return f"(EXISTS (SELECT 1 FROM {first_table}) AND EXISTS (SELECT 1 FROM {second_table}))"


def catalog_summary(courses: str = "courses", tags: str = "course_tags") -> str:
    return f"""
        SELECT trainingObjectId, trainingTitle, coalesce(len(trainingTaxonomies), 0) AS tag_count, lastUpdateDate
        FROM ({catalog_documents(courses, tags)})"""


def joined_roles(
    categories: str = "role_categories",
    sub_categories: str = "role_sub_categories",
    paths: str = "role_paths",
) -> str:
    return f"""{sub_categories} s
        LEFT JOIN {categories} c ON c.job_role_category_id = s.job_role_category_id
        LEFT JOIN {paths} p ON p.job_role_sub_category_id = s.job_role_sub_category_id"""


def flat_roles(**tables: str) -> str:
    """Build a subquery that flattens the role hierarchy, leaving the family ID as a decimal."""
    return f"""(
        SELECT c.job_role_category_id AS jobRoleCategoryId, job_role_category_name AS jobRoleCategoryName,
               job_role_category_desc AS jobRoleCategoryDesc, job_role_category_code AS jobRoleCategoryCode,
               {iso("c.from_date")} AS jrcFromDate, {iso("c.to_date")} AS jrcToDate,
               c.active_inactive_flag AS jrcActiveInactiveFlag,
               job_role_sub_category_name AS jobRoleSubCategoryName,
               job_role_sub_category_desc AS jobRoleSubCategoryDesc,
               s.job_role_sub_category_id AS jobRoleSubCategoryId,
               {iso("s.from_date")} AS jrscFromDate, {iso("s.to_date")} AS jrscToDate,
               s.active_inactive_flag AS jrscActiveInactiveFlag,
               job_role_path_id AS jobRolePathId, job_role_path_name AS jobRolePathName,
               job_role_path_desc AS jobRolePathDesc,
               {iso("p.from_date")} AS jrpFromDate, {iso("p.to_date")} AS jrpToDate,
               p.active_inactive_flag AS jrpActiveInactiveFlag,
               job_role_path_family_id AS jobRolePathFamilyId, job_role_path_family_name AS jobRolePathFamilyName
        FROM {joined_roles(**tables)})"""


def deduplicate_by_key(table: str, key: str, *sort_exprs: str) -> str:
    """Keep the first row per non-null key, ordered by ``sort_exprs`` and then all columns, descending, nulls last."""
    order_by = ", ".join(
        f"{expr} DESC NULLS LAST" for expr in (*sort_exprs, "COLUMNS(*)")
    )
    return f"(SELECT DISTINCT ON ({key}) * FROM {table} WHERE {key} IS NOT NULL ORDER BY {order_by})"


def cast_family_id(table: str) -> str:
    return f"SELECT * REPLACE (jobRolePathFamilyId::BIGINT AS jobRolePathFamilyId) FROM {table}"


def role_documents(**tables: str) -> str:
    return cast_family_id(
        deduplicate_by_key(
            flat_roles(**tables), "jobRolePathId", "jobRoleSubCategoryId"
        )
    )
