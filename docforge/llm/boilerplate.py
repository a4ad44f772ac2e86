"""Remove boilerplate lines that repeat across a site's pages, using only built-in Spark functions.

Line frequency is computed per host, so a sentence that is a footer on one site is kept on another site that
uses it once. Counts are computed on line hashes with partial aggregation before the shuffle, which tolerates
any skew across hosts. The page text itself is shuffled only once, by page.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docforge.llm.corpus import column, text_or_empty
from docforge.operators.joins import lookup_join
from docforge.storage import materialize

# HTML elements that start a new line.
BLOCK_ELEMENTS = (
    "address|article|aside|blockquote|br|dd|div|dl|dt|figcaption|footer|form|h[1-6]|header|hr|li|main|nav|ol|"
    "option|p|pre|section|table|td|th|title|tr|ul"
)
LINE_BREAKS = rf"</?(?i:{BLOCK_ELEMENTS})(?:[\s/][^<>]*+)?>"
NON_TEXT_MARKUP = (
    r"<(?is:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)|[a-z/!?][^<>]*+>)"
)
# Common HTML entities. The ampersand must come last to avoid double decoding.
ENTITIES = {
    "&nbsp;": " ",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&copy;": "©",
    "&middot;": "·",
    "&amp;": "&",
}
HOST = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*[^/?#:\s.])"
WHITESPACE_CHARS = " \t\r\f\v"

# Rows with the same id but a different URL or text are treated as separate pages.
PAGE_KEY = ["page_id", "version"]


def extract_visible_text(html: Column) -> Column:
    """Strip tags, scripts, styles and comments from HTML, putting each block element on its own line."""
    text = F.regexp_replace(
        F.regexp_replace(html, LINE_BREAKS, "\n"), NON_TEXT_MARKUP, ""
    )
    for entity, character in ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def extract_host(url: Column) -> Column:
    """Return the lowercase host without user info, port or trailing dot, or null if the URL has no host."""
    return F.nullif(F.regexp_extract(F.lower(url), HOST, 1), F.lit(""))


def drop_boilerplate(
    pages: DataFrame,
    max_ratio: float = 0.01,
    min_pages: int = 3,
    is_html: bool = False,
    id_col: str = "page_id",
    url_col: str = "url",
    text_col: str = "text",
) -> DataFrame:
    """Remove boilerplate and return ``page_id``, ``host``, ``n_lines``, ``n_dropped`` and ``text`` for each row.

    A line is dropped if it appears on more than ``max_ratio`` of its host's pages and on at least ``min_pages``
    of them. The minimum protects small sites, where every line exceeds the ratio. A line exactly at the ratio is
    kept. Lines are trimmed for comparison, and blank lines are neither counted nor kept.

    Each page counts once, regardless of repeated lines or duplicate rows. Null or empty text counts as a page
    with no lines. No boilerplate is removed from pages without a host, and rows with a null id are dropped.
    """
    valid_pages = pages.filter(column(id_col).isNotNull()).select(
        column(id_col).alias("page_id"),
        F.xxhash64(text_or_empty(url_col), text_or_empty(text_col)).alias("version"),
        extract_host(text_or_empty(url_col)).alias("host"),
        text_or_empty(text_col).alias("text"),
    )
    text = extract_visible_text(F.col("text")) if is_html else F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: _trim_whitespace(line) != "")
    line_hashes = F.transform(lines, lambda line: F.xxhash64(_trim_whitespace(line)))
    hashed = materialize(
        valid_pages.select(*PAGE_KEY, "host", line_hashes.alias("lines")).distinct()
    )

    host_totals = hashed.groupBy("host").agg(F.count("*").alias("host_pages"))
    counts = (
        hashed.select("host", F.explode(F.array_distinct("lines")).alias("line"))
        .groupBy("host", "line")
        .count()
    )
    stats = lookup_join(
        counts.filter(F.col("count") >= min_pages), host_totals, "host", "inner"
    )
    boilerplate = materialize(
        stats.filter(F.col("count") / F.col("host_pages") > max_ratio).select(
            "host", "line"
        )
    )

    page_lines = hashed.select(
        *PAGE_KEY, "host", F.posexplode("lines").alias("number", "line")
    )
    dropped = lookup_join(
        page_lines, boilerplate, ["line", "host"], "left_semi"
    ).groupBy(*PAGE_KEY)
    joined = valid_pages.join(
        dropped.agg(F.collect_list("number").alias("dropped")), PAGE_KEY, "left"
    )
    joined = joined.select(
        "page_id",
        "host",
        lines.alias("lines"),
        F.expr("coalesce(dropped, array()) AS dropped"),
    )
    kept_indices_sql = (
        "array_except(transform(lines, (line, number) -> number), dropped)"
    )
    return joined.selectExpr(
        "page_id",
        "host",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(dropped)) AS n_dropped",
        f"array_join(transform({kept_indices_sql}, number -> lines[number]), '\\n') AS text",
    )


def _trim_whitespace(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITESPACE_CHARS))
