"""Detect benchmark contamination in documents with SimHash, using only built-in Spark functions.

1. Slide a window over each document for every benchmark item length, in words. Prune windows that overlap the
   benchmark too little to reach the threshold. This loses no matches and eliminates nearly all of the work.
2. Compute 64-bit SimHash fingerprints of the weighted shingles of windows and items (Charikar, 2002).
3. Split fingerprints into blocks. Two fingerprints within the Hamming radius nearly agree in at least one block,
   so joining on the items' blocks and their bit-flip variants finds every such pair (Norouzi et al., 2012).
4. Verify each candidate pair with the exact weighted Jaccard similarity of its shingle sets.

Words are case-insensitive runs of letters and digits. Shingles are weighted by character length, because long
words tend to be rare and because this keeps each result independent of the rest of the corpus.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docforge.llm.corpus import select_texts, exclude_documents
from docforge.operators.frames import union_all
from docforge.operators.joins import lookup_join
from docforge.storage import materialize, materialize_with_metric

FINGERPRINT_BITS = 64
# Approximate limit on benchmark shingles per broadcast. Larger benchmarks need extra passes over the corpus.
MAX_BROADCAST_SHINGLES = 4_000_000


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching document windows against benchmark items.

    Attributes:
        shingle_words: Words per shingle. Shorter items are not evidence of a leak and never match.
        min_similarity: Minimum weighted Jaccard similarity for a match.
        radius: Maximum Hamming distance between fingerprints. At a similarity of 0.75 the distance averages
            11 bits, with a standard deviation of 3. For an exact copy it is 0.
        blocks: Number of blocks per fingerprint, at least three. Affects performance only.
    """

    shingle_words: int = 5
    min_similarity: float = 0.75
    radius: int = 19
    blocks: int = 5

    def __post_init__(self):
        if not 0 < self.min_similarity <= 1 or not 3 <= self.blocks <= FINGERPRINT_BITS:
            raise ValueError(
                "min_similarity must lie above 0 and not above 1, and blocks between 3 and 64"
            )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``similarity`` and ``first_word`` for each document and leaked item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. ``similarity`` and the zero-based ``first_word``
    describe the most similar window, with ties broken by earliest position. A document shorter than an item is
    treated as a single window. Null and empty texts never match, rows with a null id are ignored, and matches
    from rows with the same id are aggregated together.
    """
    width = config.shingle_words
    items = select_texts(benchmark, "item_id", "text").select(
        F.col("doc_id").alias("item_id"), _words().alias("words")
    )
    items = items.withColumn("size", F.size("words")).filter(F.col("size") >= width)
    items = materialize(with_fingerprints(items, width))
    corpus = select_texts(docs, id_col, text_col)
    windows = materialize(
        with_fingerprints(_candidate_windows(corpus, items, config), width)
    )

    fingerprint_pairs = find_pairs_within_radius(
        windows, items, config.radius, config.blocks
    )
    item_words = items.selectExpr(
        "size", "fingerprint AS item_fingerprint", "item_id", "words AS item_words"
    )
    candidates = lookup_join(
        windows, fingerprint_pairs, ["fingerprint", "size"], "inner"
    )
    candidates = lookup_join(
        candidates, item_words, ["item_fingerprint", "size"], "inner"
    )
    similarity = _weighted_jaccard(
        _shingles("words", width), _shingles("item_words", width)
    )
    scored = candidates.select(
        "doc_id", "item_id", "start", similarity.alias("similarity")
    )
    best = scored.groupBy("doc_id", "item_id").agg(
        F.expr("max(struct(similarity, -start AS earliness)) AS best")
    )
    leaks = best.selectExpr(
        "doc_id", "item_id", "best.similarity", "-best.earliness AS first_word"
    )
    return leaks.filter(F.col("similarity") >= config.min_similarity)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks``, leaving the remaining rows unchanged."""
    return exclude_documents(
        docs, materialize(find_leaks(docs, benchmark, config, id_col, text_col)), id_col
    )


def with_fingerprints(df: DataFrame, width: int) -> DataFrame:
    """Deduplicate rows and add a SimHash ``fingerprint`` of the ``words`` column."""
    shingle_hashes = df.withColumn(
        "shingle", F.explode(_shingles("words", width))
    ).selectExpr(*df.columns, "xxhash64(shingle) AS bits", "length(shingle) AS weight")
    majority_bits = (
        f"shiftleft(bigint(2 * sum((shiftright(bits, {bit}) & 1) * weight) > sum(weight)), {bit})"
        for bit in range(FINGERPRINT_BITS)
    )
    return shingle_hashes.groupBy(*df.columns).agg(
        F.expr(" | ".join(majority_bits)).alias("fingerprint")
    )


def find_pairs_within_radius(
    windows: DataFrame, items: DataFrame, radius: int, num_blocks: int
) -> DataFrame:
    """Find ``fingerprint`` and ``item_fingerprint`` pairs of equal ``size`` within Hamming distance ``radius``."""
    bounds = [FINGERPRINT_BITS * block // num_blocks for block in range(num_blocks + 1)]
    widths = [high - low for low, high in zip(bounds, bounds[1:])]
    blocks = F.array(
        *(
            F.shiftright("fingerprint", low).bitwiseAND(2**bits - 1)
            for low, bits in zip(bounds, widths)
        )
    )

    def explode_blocks(df: DataFrame) -> DataFrame:
        return (
            df.select("size", "fingerprint")
            .distinct()
            .select("*", F.posexplode(blocks).alias("block", "value"))
        )

    flip_masks = F.lit(
        [
            mask
            for mask in range(2 ** max(widths))
            if mask.bit_count() <= radius // num_blocks
        ]
    )
    variants = explode_blocks(items).withColumn("flip", F.explode(flip_masks))
    index = variants.selectExpr(
        "value ^ flip AS value", "block", "size", "fingerprint AS item_fingerprint"
    )
    candidates = lookup_join(
        explode_blocks(windows), index, ["value", "block", "size"], "inner"
    )
    matches = candidates.filter(
        f"bit_count(fingerprint ^ item_fingerprint) <= {radius}"
    )
    return matches.select("size", "fingerprint", "item_fingerprint").distinct()


def _words() -> Column:
    """Tokenize ``text`` into uppercase words. Unlike lowercasing, this makes the German sharp s match "SS"."""
    return F.regexp_extract_all(F.upper("text"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _shingles(words_col: str, width: int) -> Column:
    shingle_sql = f"array_join(slice({words_col}, i, {width}), ' ')"
    all_shingles_sql = (
        f"transform(sequence(1, size({words_col}) - {width - 1}), i -> {shingle_sql})"
    )
    return F.expr(
        f"if(size({words_col}) >= {width}, array_distinct({all_shingles_sql}), array())"
    )


def _weighted_jaccard(left: Column, right: Column) -> Column:
    def sum_weights(shingles: Column) -> Column:
        return F.aggregate(
            shingles,
            F.lit(0).cast("long"),
            lambda acc, shingle: acc + F.length(shingle),
        )

    return sum_weights(F.array_intersect(left, right)) / sum_weights(
        F.array_union(left, right)
    )


def _each_shingle(df: DataFrame, width: int, *passthrough_cols: str) -> DataFrame:
    """Explode ``words`` into one row per shingle, with its start ``position``, ``shingle`` hash and ``weight``."""
    positions_sql = (
        f"if(size(words) >= {width}, sequence(0, size(words) - {width}), NULL)"
    )
    word_exprs = [f"words[position + {offset}]" for offset in range(width)]
    return df.withColumn("position", F.explode(F.expr(positions_sql))).selectExpr(
        *passthrough_cols,
        "position",
        f"xxhash64({', '.join(word_exprs)}) AS shingle",
        f"length(concat_ws(' ', {', '.join(word_exprs)})) AS weight",
    )


def _candidate_windows(
    corpus: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``start`` and ``words`` for windows with enough benchmark overlap to match.

    Windows are grouped into chunks of ``size`` consecutive start positions. The task that finds a benchmark
    shingle in a chunk also slices out the chunk's words, which avoids shuffling full documents.
    """
    width = config.shingle_words
    matches = union_all(
        _find_shingle_matches(corpus, batch, width)
        for batch in _benchmark_shingles(items, width)
    )
    chunks = matches.groupBy("doc_id", "size", "offset", "words").agg(
        F.expr("collect_set(struct(position - offset AS place, weight)) AS hits"),
        F.expr("min(item_weight) AS needed"),
    )
    overlap = f"aggregate(hits, 0L, (total, h) -> total + if(h.place BETWEEN s AND s + size - {width}, h.weight, 0))"
    meets_threshold = f"s -> {overlap} / needed >= {float(config.min_similarity)}D"
    relative_starts = F.expr(
        f"filter(sequence(0, greatest(size(words) - size, 0)), {meets_threshold})"
    )
    # Repartition by document so that fingerprinting the windows needs no additional shuffle.
    windows = chunks.repartition("doc_id").withColumn(
        "step", F.explode(relative_starts)
    )
    return windows.selectExpr(
        "doc_id",
        "size",
        "offset + step AS start",
        "slice(words, step + 1, size) AS words",
    )


def _benchmark_shingles(items: DataFrame, width: int) -> list[DataFrame]:
    """Return the minimum item weight per shingle and item size, in batches small enough to broadcast."""
    weighted_items = items.withColumn(
        "item_weight", F.length(F.array_join(_shingles("words", width), ""))
    )
    shingles = _each_shingle(weighted_items, width, "size", "item_weight").groupBy(
        "shingle", "size", "weight"
    )
    shingles, count = materialize_with_metric(
        shingles.agg(F.min("item_weight").alias("item_weight")), F.count("*")
    )
    num_batches = count // MAX_BROADCAST_SHINGLES + 1
    return [
        F.broadcast(shingles.filter(F.pmod("shingle", F.lit(num_batches)) == i))
        for i in range(num_batches)
    ]


def _find_shingle_matches(
    corpus: DataFrame, item_shingles: DataFrame, width: int
) -> DataFrame:
    """Find ``item_shingles`` in the corpus, with the ``offset`` and ``words`` of each chunk containing a match."""
    doc_shingles = _each_shingle(
        corpus.select("doc_id", _words().alias("words")), width, "doc_id", "words"
    )
    first = f"greatest(position + {width} - size, 0)"
    last = "least(position, greatest(size(words) - size, 0))"
    offsets = F.expr(f"sequence({first} - {first} % size, {last}, size)")
    matches = (
        doc_shingles.drop("weight")
        .join(item_shingles, "shingle")
        .withColumn("offset", F.explode(offsets))
    )
    return matches.withColumn("words", F.expr("slice(words, offset + 1, 2 * size - 1)"))
