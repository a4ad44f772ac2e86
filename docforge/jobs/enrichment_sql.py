"""DuckDB reference queries for the ``enrichment`` jobs, excluding model-generated columns."""

from docforge.jobs.common_sql import levels
from docforge.sources.schemas import TAG_COLUMN

_HELD_OUT = "coalesce(min(creation_date) >= DATE '2024-01-01', false) AS held_out"

KNOWN_SUBJECTS = f"""
    WITH split AS (SELECT training_object_id, {levels(TAG_COLUMN)} AS levels FROM course_tags),
    subjects AS (
        SELECT training_object_id, levels[2] AS known_subject FROM split
        WHERE levels[1] = 'Subject' AND len(levels) > 1 GROUP BY training_object_id, levels[2]
        QUALIFY row_number() OVER (PARTITION BY training_object_id ORDER BY count(*) DESC, levels[2]) = 1)
    SELECT training_object_id, known_subject, {_HELD_OUT}
    FROM courses LEFT JOIN subjects USING (training_object_id) WHERE training_object_id IS NOT NULL GROUP BY ALL"""

KNOWN_HOURS = f"""
    SELECT training_object_id, (max(training_hours) FILTER (training_hours > 0))::DOUBLE AS known_hours, {_HELD_OUT}
    FROM courses WHERE training_object_id IS NOT NULL GROUP BY ALL"""
