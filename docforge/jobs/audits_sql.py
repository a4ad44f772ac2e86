"""DuckDB reference queries for the jobs in ``audits``."""

from docforge.jobs.common_sql import joined_roles

UNMATCHED_ROWS = " UNION ALL ".join(
    f"""
    SELECT '{finding}' AS finding, {key}::VARCHAR AS key_value, count(*) AS row_count
    FROM {table} ANTI JOIN {other_table} USING ({key}) GROUP BY {key}"""
    for finding, table, other_table, key in [
        ("tag_without_course", "course_tags", "courses", "training_object_id"),
        ("course_without_tag", "courses", "course_tags", "training_object_id"),
        (
            "category_without_sub_category",
            "role_categories",
            "role_sub_categories",
            "job_role_category_id",
        ),
        (
            "sub_category_without_category",
            "role_sub_categories",
            "role_categories",
            "job_role_category_id",
        ),
        (
            "path_without_sub_category",
            "role_paths",
            "role_sub_categories",
            "job_role_sub_category_id",
        ),
        (
            "sub_category_without_path",
            "role_sub_categories",
            "role_paths",
            "job_role_sub_category_id",
        ),
    ]
)

PATH_ID_COLLISIONS = f"""
    SELECT job_role_path_id, count(*) AS flat_rows, count(DISTINCT (s, c, p)) AS distinct_rows,
           count(DISTINCT s.job_role_sub_category_id) AS sub_categories
    FROM {joined_roles()}
    GROUP BY job_role_path_id HAVING job_role_path_id IS NULL OR count(*) > 1"""

VERSION_CONFLICTS = """
    WITH totals AS (
        SELECT training_object_id, count(*) AS versions, count(*) FILTER (is_latest_training_version) AS flagged,
               max(updated) > max(updated) FILTER (is_latest_training_version) AS has_newer
        FROM (SELECT DISTINCT *, coalesce(update_date, '-infinity') AS updated FROM courses)
        WHERE training_object_id IS NOT NULL GROUP BY ALL)
    SELECT training_object_id,
           CASE flagged WHEN 0 THEN 'no_latest' WHEN 1 THEN 'outdated_latest' ELSE 'several_latest' END AS problem,
           versions, flagged
    FROM totals WHERE flagged <> 1 OR has_newer"""

_DAYS = "coalesce(from_date, DATE '0001-01-01') AS first_day, coalesce(to_date, DATE '9999-12-31') AS last_day"

VALIDITY_CONFLICTS = f"""
    WITH periods AS (
        SELECT DISTINCT job_role_path_id, job_role_sub_category_id, from_date, to_date, {_DAYS}
        FROM role_paths WHERE job_role_path_id IS NOT NULL),
    sound AS (SELECT * FROM periods WHERE first_day <= last_day),
    parents AS (SELECT job_role_sub_category_id AS id, {_DAYS} FROM role_sub_categories)
    SELECT * EXCLUDE (first_day, last_day) FROM (
        SELECT *, 'reversed' AS problem FROM periods WHERE first_day > last_day
        UNION ALL
        SELECT *, 'overlap' FROM sound p
        WHERE (SELECT count(*) FROM sound q WHERE q.job_role_path_id = p.job_role_path_id
                                              AND q.first_day <= p.last_day AND p.first_day <= q.last_day) > 1
        UNION ALL
        SELECT *, 'outside_parent' FROM sound p
        WHERE job_role_sub_category_id IN (SELECT id FROM parents)
          AND NOT EXISTS (SELECT 1 FROM parents q WHERE q.id = p.job_role_sub_category_id
                                                    AND q.first_day <= p.first_day AND p.last_day <= q.last_day))"""
