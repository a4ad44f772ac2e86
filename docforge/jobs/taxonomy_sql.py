"""DuckDB reference queries for the jobs in ``taxonomy``."""

from docforge.jobs.common_sql import levels
from docforge.sources.schemas import TAG_COLUMN, TAG_FIELD

_TAG_ASSIGNMENTS = f"""
    SELECT DISTINCT training_object_id AS id, {TAG_COLUMN} AS tag_path
    FROM course_tags SEMI JOIN courses USING (training_object_id) WHERE {TAG_COLUMN} IS NOT NULL"""

TAXONOMY_NODES = f"""
    WITH split AS (SELECT id, {levels("tag_path")} AS levels FROM ({_TAG_ASSIGNMENTS})),
    steps AS (SELECT *, unnest(generate_series(1, len(levels)))::INTEGER AS depth FROM split)
    SELECT array_to_string(levels[:depth], ' > ') AS node,
           CASE WHEN depth > 1 THEN array_to_string(levels[:depth - 1], ' > ') END AS parent, depth,
           count(DISTINCT id) FILTER (depth = len(levels)) AS direct_courses, count(DISTINCT id) AS total_courses
    FROM steps GROUP BY ALL"""

FACET_COUNTS = f"""
    WITH facets (facet, value) AS (
        SELECT 'trainingType', training_type FROM courses
        UNION ALL SELECT 'deliveryMethod', delivery_method FROM courses
        UNION ALL SELECT 'courseLevel', course_level FROM courses
        UNION ALL SELECT 'trainingProvider', training_provider FROM courses
        UNION ALL SELECT '{TAG_FIELD}', tag_path FROM courses JOIN ({_TAG_ASSIGNMENTS}) ON id = training_object_id)
    SELECT facet, value, count(*) AS documents FROM facets WHERE value IS NOT NULL GROUP BY ALL"""

RELATED_TAGS = f"""
    WITH assigned AS ({_TAG_ASSIGNMENTS}),
    pairs AS (
        SELECT a.tag_path AS tag, b.tag_path AS related_tag, count(*) AS shared_courses
        FROM assigned a JOIN assigned b ON a.id = b.id AND a.tag_path <> b.tag_path GROUP BY ALL)
    SELECT tag, (row_number() OVER (PARTITION BY tag ORDER BY shared_courses DESC, related_tag))::INTEGER AS position,
           related_tag, shared_courses
    FROM pairs QUALIFY position <= 5"""

SPELLING_VARIANTS = f"""
    WITH spellings AS (
        SELECT {TAG_COLUMN} AS spelling, count(*) AS row_count FROM course_tags GROUP BY ALL),
    forms AS (SELECT *, lower(array_to_string({levels("spelling")}, ' > ')) AS folded FROM spellings)
    SELECT spelling, folded, row_count,
           first_value(spelling) OVER (PARTITION BY folded ORDER BY row_count DESC, spelling) AS preferred
    FROM forms WHERE folded <> '' QUALIFY count(*) OVER (PARTITION BY folded) > 1"""
