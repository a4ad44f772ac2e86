"""DuckDB reference queries for the ``catalog`` jobs."""

from docforge.jobs.common_sql import (
    COURSE_FIELDS,
    both_have_rows,
    catalog_documents,
    deduplicate_by_key,
    iso,
    tag_groups,
)
from docforge.sources.schemas import TAG_COLUMN, TAG_FIELD

PUBLISHED_CATALOG = f"SELECT * FROM ({catalog_documents()}) WHERE {both_have_rows('courses', 'course_tags')}"

LATEST_VERSION_DOCUMENTS = f"""
    SELECT {COURSE_FIELDS}, trainingTaxonomies, {iso("greatest(newest_version, newest_tag)")} AS lastUpdateDate
    FROM {deduplicate_by_key("courses", "training_object_id", "is_latest_training_version IS TRUE", "update_date")}
    JOIN (SELECT training_object_id, max(update_date) AS newest_version FROM courses GROUP BY ALL)
        USING (training_object_id)
    LEFT JOIN {tag_groups("course_tags")} ON training_object_id = tagged_id"""

VERSION_DOCUMENTS = f"""
    WITH version_rows AS (SELECT {COURSE_FIELDS} FROM courses),
    versions AS (
        SELECT trainingObjectId,
               list(struct_pack(updateDate, trainingTitle, eventNumber, trainingPrice, createDate)
                    ORDER BY updateDate NULLS FIRST, trainingTitle NULLS FIRST, eventNumber NULLS FIRST,
                             trainingPrice NULLS FIRST, createDate NULLS FIRST) AS versions
        FROM version_rows WHERE trainingObjectId IS NOT NULL GROUP BY ALL),
    tag_rows AS (
        SELECT training_object_id AS trainingObjectId, {TAG_COLUMN} AS {TAG_FIELD},
               {iso("max(update_date)")} AS updateDate
        FROM course_tags WHERE {TAG_COLUMN} IS NOT NULL GROUP BY ALL),
    tags AS (
        SELECT trainingObjectId, list(struct_pack({TAG_FIELD}, updateDate) ORDER BY {TAG_FIELD}) AS tags
        FROM tag_rows GROUP BY ALL)
    SELECT * FROM versions LEFT JOIN tags USING (trainingObjectId)"""

TAG_PAGES = f"""
    SELECT tagged_id AS trainingObjectId, page, trainingTaxonomies[page * 500 - 499 : page * 500] AS trainingTaxonomies
    FROM (SELECT *, unnest(generate_series(1, (len(trainingTaxonomies) + 499) // 500)) AS page
          FROM {tag_groups("course_tags")} WHERE tagged_id IN (SELECT training_object_id FROM courses))"""

APPENDED_COURSES = f"""
    SELECT trainingObjectId, trainingTitle, trainingPrice, updateDate
    FROM (SELECT {COURSE_FIELDS} FROM courses
          UNION ALL
          SELECT {COURSE_FIELDS} FROM (SELECT DISTINCT * FROM course_changes WHERE change_type <> 'delete'))"""

CHECKED_COURSES = """
    WITH checked AS (
        SELECT training_object_id, update_date, [reason FOR reason IN [
            CASE WHEN coalesce(trim(training_object_id, ' '), '') = '' THEN 'missing_id' END,
            CASE WHEN event_number IS NOT NULL AND try_cast(event_number AS BIGINT) IS NULL
                 THEN 'number_overflow' END,
            CASE WHEN longest > 32766 THEN 'text_too_long' END] IF reason IS NOT NULL] AS reasons
        FROM (SELECT *, greatest(UNPACK(strlen(COLUMNS(*)::VARCHAR))) AS longest FROM courses))
    SELECT training_object_id, update_date, if(len(reasons) = 0, 'accepted', 'quarantined') AS status, reasons
    FROM checked"""
