"""DuckDB reference queries for the ``catalog_updates`` jobs."""

from docforge.jobs.common_sql import (
    CHANGED_COURSES,
    CHANGED_TAGS,
    both_have_rows,
    catalog_documents,
    catalog_summary,
)
from docforge.sources.schemas import TAG_COLUMN

_FIRST_PUBLISHES = both_have_rows("courses", "course_tags")
_RELOAD_PUBLISHES = both_have_rows(CHANGED_COURSES, CHANGED_TAGS)

CURRENT_AND_PREVIOUS_CATALOG = f"""
    SELECT 'current' AS snapshot, * FROM ({catalog_summary(CHANGED_COURSES, CHANGED_TAGS)}) WHERE {_RELOAD_PUBLISHES}
    UNION ALL
    SELECT if({_RELOAD_PUBLISHES}, 'previous', 'current'), * FROM ({catalog_summary()}) WHERE {_FIRST_PUBLISHES}"""

CATALOG_AFTER_CHANGES = catalog_documents(CHANGED_COURSES, CHANGED_TAGS)

CATALOG_DELTA = f"SELECT * FROM ({catalog_documents()}) WHERE lastUpdateDate >= '2024-12-01T00:00:00Z'"


def _course_contents_sql(documents_sql: str) -> str:
    return f"""
        SELECT trainingObjectId, list(fields ORDER BY fields) AS fields,
               first(trainingTaxonomies) AS tags, first(lastUpdateDate) AS newest
        FROM (SELECT *, struct_pack(*COLUMNS(* EXCLUDE (trainingTaxonomies, lastUpdateDate))) AS fields
              FROM ({documents_sql}))
        WHERE trainingObjectId IS NOT NULL GROUP BY trainingObjectId"""


CHANGED_COURSE_IDS = f"""
    WITH earlier AS ({_course_contents_sql(catalog_documents())}), later AS ({_course_contents_sql(CATALOG_AFTER_CHANGES)})
    SELECT trainingObjectId, 'changed' AS change, earlier.fields IS DISTINCT FROM later.fields AS fields_changed,
           earlier.tags IS DISTINCT FROM later.tags AS tags_changed,
           earlier.newest IS DISTINCT FROM later.newest AS time_changed
    FROM earlier JOIN later USING (trainingObjectId) WHERE fields_changed OR tags_changed OR time_changed
    UNION ALL
    SELECT trainingObjectId, 'added', NULL, NULL, NULL FROM later ANTI JOIN earlier USING (trainingObjectId)
    UNION ALL
    SELECT trainingObjectId, 'removed', NULL, NULL, NULL FROM earlier ANTI JOIN later USING (trainingObjectId)"""

SLIM_CATALOG = f"""
    WITH tags AS (
        SELECT training_object_id, max(update_date) AS newest_tag,
               list_sort(list_distinct(list({TAG_COLUMN}))) AS tag_paths
        FROM course_tags GROUP BY ALL)
    SELECT training_object_id AS courseId, training_title AS title, creation_date AS createDate,
           coalesce(tag_paths, []) AS tags,
           floor(epoch(max(greatest(update_date, newest_tag)) OVER (PARTITION BY training_object_id)))::BIGINT
               AS lastUpdateEpoch
    FROM courses LEFT JOIN tags USING (training_object_id) WHERE {_FIRST_PUBLISHES}"""
