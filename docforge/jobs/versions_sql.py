"""DuckDB reference queries for the jobs in ``versions``."""

_IDS_AND_LINKS = """
    ids AS (
        SELECT training_object_id AS id, max(update_date) AS updated
        FROM courses WHERE training_object_id IS NOT NULL GROUP BY ALL),
    links AS (
        SELECT DISTINCT training_object_id AS id, training_version_relationship AS replaces
        FROM courses WHERE replaces <> training_object_id AND replaces IN (SELECT id FROM ids))"""

REPLACEMENT_ROOTS = f"""
    WITH RECURSIVE {_IDS_AND_LINKS},
    chosen AS (SELECT id, min(replaces) AS replaces FROM ids LEFT JOIN links USING (id) GROUP BY id),
    descent (id, root_id, depth) AS (
        SELECT id, id, 0 FROM chosen WHERE replaces IS NULL
        UNION ALL SELECT chosen.id, root_id, depth + 1 FROM chosen JOIN descent ON replaces = descent.id)
    SELECT id AS training_object_id, replaces, root_id, depth, root_id IS NULL AS cyclic
    FROM chosen LEFT JOIN descent USING (id)"""

VERSION_FAMILIES = f"""
    WITH RECURSIVE {_IDS_AND_LINKS},
    neighbours (a, b) AS (SELECT id, replaces FROM links UNION SELECT replaces, id FROM links),
    reach (id, other) AS (SELECT id, id FROM ids UNION SELECT id, b FROM reach JOIN neighbours ON other = a)
    SELECT reach.id AS training_object_id, min(other) AS family_id, count(*) AS family_size,
           first(other ORDER BY updated DESC NULLS LAST, other) AS newest_id
    FROM reach JOIN ids ON other = ids.id GROUP BY reach.id"""
