"""DuckDB reference queries for the ``deployment`` jobs."""

from docforge.jobs.catalog_sql import PUBLISHED_CATALOG
from docforge.jobs.roles_sql import ROLE_DOCUMENTS

EXPORT_REPORT = """
    WITH targets (target, documents, fields) AS (
        SELECT 'catalog', count(*), 29 FROM courses WHERE EXISTS (SELECT 1 FROM course_tags)
        UNION ALL
        SELECT 'roles', count(DISTINCT job_role_path_id), 21
        FROM role_paths SEMI JOIN role_sub_categories USING (job_role_sub_category_id))
    SELECT target, 'qa' AS environment, if(documents > 0, 'published', 'skipped') AS status, documents, fields
    FROM targets"""

CONNECTOR_DOCUMENTS = f"""
    SELECT 'catalog' AS target, trainingObjectId AS source_id, trainingTitle AS title,
           coalesce(len(trainingTaxonomies), 0) AS tag_count, NULL::VARCHAR AS document_id,
           1000 AS max_batch_documents, NULL::BIGINT AS max_batch_bytes, 29 AS fields
    FROM ({PUBLISHED_CATALOG})
    UNION ALL
    SELECT 'roles', jobRolePathId::VARCHAR, jobRolePathName, NULL, jobRolePathId::VARCHAR, 1000, 5242880, 21
    FROM ({ROLE_DOCUMENTS})"""
