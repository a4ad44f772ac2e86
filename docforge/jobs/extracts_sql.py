"""DuckDB reference queries for the ``extracts`` jobs."""

from docforge.jobs.common_sql import SOURCE_TABLES, iso, tag_groups

COURSE_EXTRACT = "SELECT training_object_id, training_title, event_number, training_price, update_date FROM courses"

VIEW_COUNTS = " UNION ALL ".join(f"""
    SELECT '{table}' AS view_name,
           (SELECT list(name ORDER BY cid) FROM pragma_table_info('{table}')) AS column_names,
           count(*) AS row_count, count(*) > 0 AS has_rows
    FROM {table}""" for table in SOURCE_TABLES)

TAG_GROUPS = f"""
    SELECT tagged_id AS trainingObjectId, trainingTaxonomies, {iso("newest_tag")} AS updateDate
    FROM {tag_groups("course_tags")}"""
