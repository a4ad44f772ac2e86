"""DuckDB reference queries for the jobs in ``roles``."""

from docforge.jobs.common_sql import (
    flat_roles,
    iso,
    joined_roles,
    role_documents,
    cast_family_id,
)

ROLE_DOCUMENTS = role_documents()

FLATTENED_ROLES = cast_family_id(flat_roles())


def _valid_in_mid_2024(table: str) -> str:
    day = "DATE '2024-06-30'"
    return f"(SELECT * FROM {table} WHERE {day} BETWEEN coalesce(from_date, {day}) AND coalesce(to_date, {day}))"


ROLE_DOCUMENTS_IN_MID_2024 = role_documents(
    categories=_valid_in_mid_2024("role_categories"),
    sub_categories=_valid_in_mid_2024("role_sub_categories"),
    paths=_valid_in_mid_2024("role_paths"),
)

SUB_CATEGORY_DOCUMENTS = f"""
    WITH nested AS (
        SELECT job_role_sub_category_id,
               list(struct_pack(jobRolePathId := job_role_path_id, jobRolePathName := job_role_path_name,
                                jrpFromDate := {iso("from_date")}, jrpToDate := {iso("to_date")})
                    ORDER BY job_role_path_id NULLS FIRST, job_role_path_name NULLS FIRST,
                             from_date NULLS FIRST, to_date NULLS FIRST) AS paths
        FROM role_paths GROUP BY ALL)
    SELECT job_role_sub_category_id AS jobRoleSubCategoryId, job_role_sub_category_name AS jobRoleSubCategoryName,
           c.job_role_category_id AS jobRoleCategoryId, job_role_category_name AS jobRoleCategoryName, paths
    FROM role_sub_categories s
    LEFT JOIN role_categories c ON c.job_role_category_id = s.job_role_category_id
    LEFT JOIN nested USING (job_role_sub_category_id)"""

FAMILY_DOCUMENTS = """
    WITH paths AS (SELECT *, job_role_path_family_id AS family FROM role_paths)
    SELECT family::VARCHAR AS jobRolePathFamilyId,
           (SELECT job_role_path_family_name FROM paths
            WHERE family = f.family AND job_role_path_family_name IS NOT NULL
            GROUP BY job_role_path_family_name ORDER BY count(*) DESC, job_role_path_family_name LIMIT 1)
               AS jobRolePathFamilyName,
           (SELECT list_sort(list(DISTINCT job_role_path_id)) FROM paths
            WHERE family = f.family AND job_role_path_id IS NOT NULL) AS pathIds,
           (SELECT list_sort(list(DISTINCT job_role_category_id))
            FROM paths JOIN role_sub_categories USING (job_role_sub_category_id)
                       JOIN role_categories USING (job_role_category_id)
            WHERE family = f.family) AS categoryIds
    FROM (SELECT DISTINCT family FROM paths WHERE family IS NOT NULL) f"""


def _valid_on_day(row: str) -> str:
    return f"day BETWEEN coalesce({row}.from_date, DATE '0001-01-01') AND coalesce({row}.to_date, DATE '9999-12-31')"


def _validity_boundaries(row: str) -> str:
    return f"coalesce({row}.from_date, DATE '0001-01-01'), coalesce({row}.to_date, DATE '9999-12-31') + 1"


PATH_TIMELINES = f"""
    WITH days AS (
        SELECT DISTINCT job_role_path_id AS path, unnest([{", ".join(map(_validity_boundaries, "psc"))}]) AS day
        FROM {joined_roles()}),
    placed AS (
        SELECT path, day, (SELECT max(s.job_role_sub_category_id) FROM {joined_roles()}
                           WHERE job_role_path_id = path AND {_valid_on_day("p")} AND {_valid_on_day("s")}) AS sub_category
        FROM days),
    states AS (
        SELECT *, (SELECT max(job_role_category_id)
                   FROM role_sub_categories s JOIN role_categories c USING (job_role_category_id)
                   WHERE job_role_sub_category_id = sub_category AND {_valid_on_day("s")} AND {_valid_on_day("c")}) AS category
        FROM placed),
    changes AS (
        SELECT * FROM states
        QUALIFY [sub_category, category] IS DISTINCT FROM
                lag([sub_category, category]) OVER (PARTITION BY path ORDER BY day))
    SELECT path AS jobRolePathId, {iso("day")} AS validFrom,
           {iso("lead(day) OVER (PARTITION BY path ORDER BY day) - 1")} AS validTo,
           sub_category AS jobRoleSubCategoryId, category AS jobRoleCategoryId
    FROM changes QUALIFY sub_category IS NOT NULL"""
