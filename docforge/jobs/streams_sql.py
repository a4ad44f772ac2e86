"""DuckDB reference queries for the final output of the jobs in ``streams``."""

from docforge.jobs.common_sql import (
    CHANGED_COURSES,
    CHANGED_TAGS,
    COURSE_FIELDS,
    catalog_documents,
    catalog_summary,
    iso,
    iso_instant,
    role_documents,
    upserted_rows,
)

TAGGED_CATALOG = catalog_documents()

CHANGED_CATALOG_SUMMARY = catalog_summary(CHANGED_COURSES, CHANGED_TAGS)

UPSERTED_ROLES = role_documents(
    paths=upserted_rows("role_path_changes", "job_role_path_id")
)

CHANGE_ACTIONS = f"""
    SELECT DISTINCT change_id, if(change_type = 'delete', 'delete', 'index') AS action,
           {iso_instant("changed_at")} AS changedAt, {COURSE_FIELDS}
    FROM course_changes"""

COURSE_FRESHNESS = f"""
    SELECT training_object_id AS trainingObjectId, {iso("course_time")} AS courseUpdateDate,
           {iso("tag_time")} AS tagUpdateDate, {iso("greatest(course_time, tag_time)")} AS lastUpdateDate
    FROM (SELECT training_object_id, max(update_date) AS course_time FROM courses GROUP BY ALL)
    LEFT JOIN (SELECT training_object_id, max(update_date) AS tag_time FROM course_tags GROUP BY ALL)
        USING (training_object_id)
    WHERE training_object_id IS NOT NULL"""

HOURLY_CHANGE_VOLUME = " UNION ALL ".join(
    f"""
    SELECT '{log}' AS change_log, time_bucket(INTERVAL 1 HOUR, changed_at) AS hour_start,
           count(DISTINCT change_id) AS changes, count(DISTINCT change_id) FILTER (change_type = 'delete') AS deletes
    FROM {log} GROUP BY hour_start"""
    for log in ("course_changes", "tag_changes", "role_path_changes")
)

EDITING_SESSIONS = """
    WITH changes AS (
        SELECT 'course' AS kind, change_id, training_object_id, changed_at FROM course_changes
        UNION SELECT 'tag', change_id, training_object_id, changed_at FROM tag_changes),
    paused AS (
        SELECT *, epoch_us(changed_at) - lag(epoch_us(changed_at))
                      OVER (PARTITION BY training_object_id ORDER BY changed_at) AS pause
        FROM changes WHERE training_object_id IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (pause > 600000000)
                      OVER (PARTITION BY training_object_id ORDER BY changed_at) AS burst
        FROM paused)
    SELECT training_object_id, min(changed_at) AS first_change, max(changed_at) AS last_change,
           count(*) FILTER (kind = 'course') AS course_change_count, count(*) FILTER (kind = 'tag') AS tag_change_count
    FROM numbered GROUP BY training_object_id, burst"""
