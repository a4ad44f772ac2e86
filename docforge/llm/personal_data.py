"""Rule-based PII detection, extended by pattern bootstrapping. Uses only built-in Spark functions.

Regex rules detect email addresses, IP addresses, card numbers and phone numbers, which serve as seeds. The words
around each seed and each other identifier-like token form context patterns, such as ``call me _``, and patterns and
values form a bipartite graph. Each iteration scores a pattern by the fraction of its values that are known to be
of one kind, then labels the values of high-confidence patterns (Agichtein and Gravano, "Snowball", 2000). For
example, a phone number in a local format is detected because it appears in the same contexts as known phone numbers.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docforge.llm.corpus import hint_shuffle_hash, select_texts
from docforge.operators.joins import lookup_join
from docforge.storage import materialize, materialize_with_metric

CANDIDATE = "candidate"

# Regex for each kind of PII. The lookbehinds and possessive quantifiers do not change the matches, but they keep
# matching linear and avoid stack overflows on very long runs of letters or digits.
PII_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    CANDIDATE: r"(?<![\p{L}0-9_@./+-])[\p{L}./+-]*+[0-9_@][\p{L}0-9_@./+-]*+",
}
RULE_KINDS = [kind for kind in PII_PATTERNS if kind != CANDIDATE]
# Every match contains one of these characters, so texts without any can be skipped.
PREFILTER_PATTERN = "[0-9_@]"
MIN_CANDIDATE_CHARS = 6
CONTEXT_CHARS = 48

# Seed context patterns for kinds that have no regex rule: the keywords that precede such a value.
CONTEXT_CUES = {
    "secret": (
        "password _",
        "password is _",
        "passwd _",
        "secret _",
        "token _",
        "api key _",
        "access key _",
    ),
    "account": ("iban _", "account number _"),
    "government_id": ("ssn _", "security number _", "passport number _", "tax id _"),
}

# Includes the text hash, so rows with the same id but different text get separate spans.
DOCUMENT_KEY = ["doc_id", "version"]


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for bootstrapping additional PII values from the rule matches.

    Attributes:
        iterations: Maximum number of rounds of scoring and applying patterns. Stops early if one finds nothing new.
        min_confidence: Minimum score for a pattern to be accepted.
        doubt: Smoothing pseudo-count of unlabelled values per pattern, so a few seeds cannot give a high score.
        min_share: Minimum fraction of a value's mentions that a single accepted pattern must cover. Prevents a
            common term from being labelled as an identifier because it matches such a pattern once.
        cues: Context patterns that are accepted from the start, keyed by the kind they indicate.
    """

    iterations: int = 3
    min_confidence: float = 0.8
    doubt: float = 2.0
    min_share: float = 0.25
    cues: Mapping[str, Sequence[str]] = field(default_factory=CONTEXT_CUES.copy)


def find_personal_data(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Detect PII and return ``doc_id``, ``text`` and ``spans``, sorted by position, for each row.

    A span has ``start`` and ``end`` in code points (end exclusive), a ``kind``, a ``confidence`` and the
    ``iteration`` that found it, which is 0 for rule matches. Each rule takes the leftmost non-overlapping matches
    of its regex and drops those that fail validation. Bootstrapped spans never overlap rule matches, and those
    found in the same contexts as a rule's values get kinds such as ``phone_like``.

    Null or empty texts have no spans. Duplicate rows get the same spans and count once as evidence. Ties between
    kinds resolve to the last one alphabetically, and rows with a null id are dropped.
    """
    corpus = select_texts(docs, id_col, text_col).withColumn(
        "version", F.xxhash64("text")
    )
    mentions = materialize(_extract_mentions(corpus))
    rule_matches = mentions.filter(F.col("kind") != CANDIDATE).selectExpr(
        "*", "1D AS confidence", "0 AS iteration"
    )
    candidates = mentions.filter(F.col("kind") == CANDIDATE).drop("kind")
    matches = rule_matches.unionByName(
        lookup_join(candidates, _bootstrap_values(mentions, config), "value", "inner")
    )
    span = F.struct("start", "end", "kind", "confidence", "iteration")
    spans = hint_shuffle_hash(
        matches.groupBy(*DOCUMENT_KEY).agg(
            F.sort_array(F.collect_list(span)).alias("spans")
        )
    )
    return corpus.join(spans, DOCUMENT_KEY, "left").selectExpr(
        "doc_id", "text", "coalesce(spans, array()) AS spans"
    )


def redact(detections: DataFrame) -> DataFrame:
    """Replace each span from ``find_personal_data`` with a placeholder such as ``[EMAIL]``.

    Returns ``doc_id`` and ``text``. Overlapping spans are merged and use the first span's placeholder. Texts
    without spans are unchanged.
    """
    text, spans = F.col("text"), F.col("spans")

    def make_state(output: Column, offset: Column) -> Column:
        return F.struct(output.alias("written"), offset.cast("int").alias("reached"))

    def redact_span(acc: Column, span: Column) -> Column:
        gap = F.substr(
            text, acc["reached"] + 1, (span["start"] - acc["reached"]).cast("int")
        )
        chunk = F.when(
            span["start"] >= acc["reached"],
            F.format_string("%s[%s]", gap, F.upper(span["kind"])),
        )
        return make_state(
            F.concat_ws("", acc["written"], chunk),
            F.greatest(acc["reached"], span["end"]),
        )

    def append_tail(acc: Column) -> Column:
        return F.concat(acc["written"], F.substr(text, acc["reached"] + 1))

    return detections.select(
        "doc_id",
        F.aggregate(
            spans, make_state(F.lit(""), F.lit(0)), redact_span, append_tail
        ).alias("text"),
    )


def _extract_mentions(corpus: DataFrame) -> DataFrame:
    """Extract valid rule matches and non-overlapping candidates, with their offsets and context ``patterns``."""

    def extract_matches(kind: str, regex: str) -> Column:
        values = F.regexp_extract_all("text", F.lit(regex), 0)
        return F.struct(
            F.lit(kind).alias("kind"),
            values.alias("found"),
            F.split("text", regex).alias("gaps"),
        )

    scanned = corpus.filter(F.col("text").rlike(PREFILTER_PATTERN))
    scanned = scanned.select(
        *DOCUMENT_KEY,
        F.inline(F.array(*map(extract_matches, PII_PATTERNS, PII_PATTERNS.values()))),
    )
    matches = scanned.select(
        "*", F.posexplode("found").alias("number", "value")
    ).selectExpr(
        *DOCUMENT_KEY,
        "kind",
        "number",
        "value",
        "length(gaps[number]) AS skipped",
        _context_sql(
            "right", "get(gaps, number - 1)", "get(found, number - 1)", "gaps[number]"
        )
        + " AS before",
        _context_sql(
            "left",
            "gaps[number + 1]",
            "get(found, number + 1)",
            "get(gaps, number + 2)",
        )
        + " AS after",
    )
    # Matches and the gaps between them cover the whole text, so a running sum of their lengths gives the offsets.
    end_offset = F.sum(F.expr("skipped + length(value)")).over(
        Window.partitionBy(*DOCUMENT_KEY, "kind").orderBy("number")
    )
    spans = (
        matches.repartition(*DOCUMENT_KEY)
        .distinct()
        .withColumn("start", end_offset - F.length("value"))
    )
    spans = spans.withColumn(
        "value",
        F.expr(f"if(kind = '{CANDIDATE}', trim(TRAILING './+-' FROM value), value)"),
    )
    valid = spans.filter(_is_valid(F.col("kind"), F.col("value"))).withColumn(
        "end", F.expr("start + length(value)")
    )
    return _drop_overlapping_candidates(valid).select(
        *DOCUMENT_KEY,
        "kind",
        "start",
        "end",
        F.lower("value").alias("value"),
        _context_patterns().alias("patterns"),
    )


def _context_sql(side: str, *parts: str) -> str:
    """Build SQL for the ``left`` or ``right`` ``CONTEXT_CHARS`` characters of the joined parts, skipping nulls."""
    truncated_parts = ", ".join(f"{side}({part}, {CONTEXT_CHARS})" for part in parts)
    return f"{side}(concat_ws('', {truncated_parts}), {CONTEXT_CHARS})"


def _is_valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    is_ipv4 = F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )
    return (
        F.when(kind == "ip", is_ipv4)
        .when(kind == "card", F.length(digits).between(13, 19) & _passes_luhn(digits))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .when(kind == CANDIDATE, F.length(value) >= MIN_CANDIDATE_CHARS)
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    reversed_digits = F.regexp_extract_all(F.reverse(digits), F.lit("."), 0)
    weighted = F.transform(
        reversed_digits, lambda digit, index: digit.cast("int") * (1 + index % 2)
    )
    return (
        F.aggregate(
            weighted, F.lit(0), lambda acc, n: acc + F.when(n > 9, n - 9).otherwise(n)
        )
        % 10
        == 0
    )


def _drop_overlapping_candidates(mentions: DataFrame) -> DataFrame:
    is_rule_match = F.col("kind") != CANDIDATE
    doc_window = Window.partitionBy(*DOCUMENT_KEY)
    prev_rule_end = F.max(F.when(is_rule_match, F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_rule_start = F.min(F.when(is_rule_match, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps = F.coalesce(
        (prev_rule_end > F.col("start")) | (next_rule_start < F.col("end")),
        F.lit(False),
    )
    return mentions.withColumn("stays", is_rule_match | ~overlaps).filter("stays")


def _context_patterns() -> Column:
    """Build context patterns, ignoring punctuation: one word before, two before, one on each side, and two after."""
    before = F.reverse(F.regexp_extract_all(F.lower("before"), F.lit(r"\p{L}+"), 0))
    after = F.regexp_extract_all(F.lower("after"), F.lit(r"\p{L}+"), 0)
    return F.array_compact(
        F.array(
            F.concat(F.get(before, 0), F.lit(" _")),
            F.concat(F.get(before, 1), F.lit(" "), F.get(before, 0), F.lit(" _")),
            F.concat(F.get(before, 0), F.lit(" _ "), F.get(after, 0)),
            F.concat(F.lit("_ "), F.get(after, 0), F.lit(" "), F.get(after, 1)),
        )
    )


def _build_pattern_value_graph(mentions: DataFrame) -> DataFrame:
    """Return one edge per ``pattern`` and ``value``, with the ``share`` of the value's mentions that it covers."""
    edges = (
        mentions.select("value", F.explode("patterns").alias("pattern"))
        .groupBy("pattern", "value")
        .count()
    )
    totals = mentions.groupBy("value").agg(F.count("*").alias("mentions"))
    return lookup_join(edges, totals, "value").selectExpr(
        "pattern", "value", "count / mentions AS share"
    )


def _bootstrap_values(mentions: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return each seed and bootstrapped ``value`` with its ``kind``, ``confidence`` and ``iteration``."""
    edges = materialize(_build_pattern_value_graph(mentions))
    seeds = (
        mentions.filter(F.col("kind") != CANDIDATE)
        .groupBy("value")
        .agg(F.expr("max(kind) || '_like' AS kind"))
    )
    known_values = seeds.selectExpr("*", "1D AS confidence", "1 AS iteration")
    for iteration in range(1, config.iterations + 1):
        labelled_edges = materialize(lookup_join(edges, known_values, "value"))
        candidates = labelled_edges.filter(
            f"kind IS NULL AND share >= {config.min_share}"
        ).select("pattern", "value")
        votes = lookup_join(
            candidates, _high_confidence_patterns(labelled_edges, config), "pattern"
        )
        votes = votes.select(
            "value", F.coalesce(_vote_from_cues(config.cues), "vote").alias("vote")
        ).dropna()
        best_votes = votes.groupBy("value").agg(F.max("vote").alias("vote"))
        new_values = best_votes.selectExpr(
            "value", "vote.kind", "vote.confidence", f"{iteration} AS iteration"
        )
        new_values, new_count = materialize_with_metric(new_values, F.count("*"))
        if not new_count:
            break
        known_values = known_values.union(new_values)
    return known_values


def _high_confidence_patterns(
    labelled_edges: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return each high-confidence ``pattern`` with a ``vote`` struct of its confidence and best-supported kind."""
    # Decimal addition is order-independent, so scores do not depend on how the rows are partitioned.
    support = (
        F.sum(F.col("confidence").cast("decimal(10, 9)"))
        .cast("double")
        .alias("support")
    )
    by_kind = labelled_edges.groupBy("pattern", "kind").agg(
        support, F.count("*").alias("degree")
    )
    scored = by_kind.groupBy("pattern").agg(
        (F.max("support") / (F.sum("degree") + config.doubt)).alias("confidence"),
        F.expr("max(struct(support, kind)).kind AS kind"),
    )
    accepted = scored.filter(F.col("confidence") >= config.min_confidence)
    return accepted.selectExpr("pattern", "struct(confidence, kind) AS vote")


def _vote_from_cues(cues: Mapping[str, Sequence[str]]) -> Column:
    vote = F.lit(None).cast("struct<confidence: double, kind: string>")
    for kind, patterns in cues.items():
        cue_vote = F.struct(F.lit(1.0).alias("confidence"), F.lit(kind).alias("kind"))
        vote = F.when(F.col("pattern").isin(*patterns), cue_vote).otherwise(vote)
    return vote
