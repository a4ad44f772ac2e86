"""DuckDB reference queries for the values that the jobs in ``sizing`` compute or estimate."""

from docforge.jobs.common_sql import SOURCE_TABLES
from docforge.sources.schemas import TAG_COLUMN

_COLUMNS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, name AS column_name, type FROM pragma_table_info('{table}')"
    for table in SOURCE_TABLES
)
_CELLS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, column_name, value, 1 AS cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {table}) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))"""
    for table in SOURCE_TABLES
)
_CELLS_BY_COLUMN = f"({_COLUMNS}) LEFT JOIN ({_CELLS}) USING (table_name, column_name)"

COLUMN_PROFILES = f"""
    SELECT table_name, column_name, count(cell) AS row_count, count(cell) - count(value) AS null_count,
           CASE WHEN type = 'VARCHAR' THEN count(*) FILTER (trim(value, ' ') = '') END AS empty_count,
           CASE WHEN type = 'VARCHAR' THEN max(strlen(value)) END AS max_bytes,
           CASE WHEN type IN ('INTEGER', 'BIGINT') OR type LIKE 'DECIMAL(%,0)' THEN
               max(CASE WHEN try_cast(value AS INTEGER) IS NOT NULL THEN 32
                        WHEN try_cast(value AS BIGINT) IS NOT NULL THEN 64
                        WHEN value IS NOT NULL THEN 128 END) END AS bits_needed
    FROM {_CELLS_BY_COLUMN} GROUP BY table_name, column_name, type"""

EXACT_CARDINALITIES = f"""
    SELECT table_name, column_name, count(value) AS filled, count(DISTINCT value) AS distinct_values
    FROM {_CELLS_BY_COLUMN} WHERE type = 'VARCHAR' GROUP BY ALL"""

_NON_TEXT_COLUMNS = "event_number, training_hours, training_price, creation_date, update_date, is_latest_training_version"

DOCUMENT_SIZES = f"""
    SELECT training_object_id, source_system, coalesce(tags, 0) AS tag_count, coalesce(bytes, 0)::BIGINT AS tag_bytes,
           own_bytes + tag_bytes AS total_bytes
    FROM (SELECT *, strlen(concat(*COLUMNS(* EXCLUDE ({_NON_TEXT_COLUMNS})))) AS own_bytes FROM courses)
    LEFT JOIN (SELECT training_object_id, count(*) AS tags, sum(strlen({TAG_COLUMN})) AS bytes
               FROM course_tags GROUP BY ALL) USING (training_object_id)"""

LARGEST_DOCUMENTS = f"""
    SELECT (row_number() OVER (ORDER BY total_bytes DESC, training_object_id NULLS LAST))::INTEGER AS position,
           training_object_id AS trainingObjectId, total_bytes, tag_bytes, tag_count
    FROM ({DOCUMENT_SIZES}) QUALIFY position <= 100"""

SIZE_PERCENTILES = f"""
    WITH sizes AS (
        SELECT source_system, list(total_bytes ORDER BY total_bytes) AS ascending, unnest([50, 90, 99]) AS percentile
        FROM ({DOCUMENT_SIZES}) GROUP BY source_system)
    SELECT source_system, percentile, len(ascending) AS documents,
           ascending[ceil(len(ascending) * percentile / 100)::BIGINT] AS size_bytes
    FROM sizes"""

HEAVY_TAG_KEYS = f"""
    SELECT field, value, count(*) AS estimated_rows
    FROM course_tags UNPIVOT INCLUDE NULLS (value FOR field IN (training_object_id, {TAG_COLUMN}))
    GROUP BY ALL HAVING 200 * count(*) >= (SELECT count(*) FROM course_tags)"""
