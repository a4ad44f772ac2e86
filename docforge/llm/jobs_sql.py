"""DuckDB reference queries for the jobs in ``jobs`` that can be expressed as a single SQL statement."""

from string import ascii_lowercase, ascii_uppercase

_TEXT = "coalesce(text, '')"
_LOWERED = f"translate({_TEXT}, '{ascii_uppercase}', '{ascii_lowercase}')"
_WORD = r"[^\x20\x09-\x0D]+"


def _runs(max_words: int) -> str:
    """Build a subquery for the n-gram of up to ``max_words`` words starting at each row of ``words``."""
    window_spec = f"PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {max_words - 1} FOLLOWING"
    return f"""(
        SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS run, count(*) OVER ahead AS n
        FROM words WINDOW ahead AS ({window_spec}))"""


def _words(text_sql: str) -> str:
    return f"""
        SELECT doc_id, unnest(own) AS word, generate_subscripts(own, 1) AS place
        FROM (SELECT doc_id, regexp_extract_all({text_sql}, '{_WORD}') AS own FROM documents)"""


EXACT_DUPLICATE_GROUPS = f"""
    SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
           doc_id = max(doc_id) OVER same AS kept, sha256({_LOWERED}) AS text_sha256
    FROM documents WINDOW same AS (PARTITION BY {_LOWERED})"""

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE words AS ({_words(_LOWERED)}),
    shingles AS (SELECT DISTINCT doc_id, run FROM {_runs(5)} WHERE n = 5 OR place = 1),
    sizes AS (SELECT doc_id, count(run) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
    pairs AS (
        SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS common
        FROM shingles a JOIN shingles b USING (run) GROUP BY ALL),
    links AS MATERIALIZED (
        SELECT a, b FROM pairs JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * common >= 75 * (x.size + y.size - common)),
    reached AS (SELECT doc_id, doc_id AS other FROM sizes UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
    SELECT doc_id, size AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
    FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, size"""

WORDS_AFTER_REMOVING_REPEATS = f"""
    WITH words AS ({_words(_TEXT)}),
    windows AS (SELECT doc_id, place, n = 50 AND min(doc_id) OVER (PARTITION BY run) < doc_id AS seen FROM {_runs(50)}),
    judged AS (
        SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
        FROM words JOIN windows USING (doc_id, place))
    SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
    FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""
