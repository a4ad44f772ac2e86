"""Substring deduplication: remove long passages that occur in an earlier document, using one FM-index per shard.

Searching every shard for every document would take quadratic time, so the data is sharded by content. A window's
anchor is its minimizer, the smallest hash of its word n-grams (Roberts et al., "minimizers", 2004). Adjacent
windows with the same anchor form a piece, and the anchor is the piece's shard key. Identical windows have the
same anchor, so they are always assigned to the same shard.

Each shard indexes its distinct pieces, queries them against the index by backward search, and returns the
intervals whose matching statistics reach the window length, along with the first document that contains them.

Frequent passages do not skew the shards. Pieces whose anchor occurs in only one document are not indexed,
identical pieces are searched once for all their documents, and the pieces of a hot (``crowded``) anchor are split
again into single windows, which distributes them across all shards.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docforge.llm.corpus import hint_shuffle_hash, select_texts
from docforge.llm.fm_index import FMIndex
from docforge.llm.words import (
    SECOND_BASE,
    SpanHashes,
    Words,
    map_texts,
    expand_ranges,
    run_starts,
    segment_sums,
)
from docforge.operators.joins import lookup_join
from docforge.storage import materialize, materialize_with_metric

# Each text has a composite key: (id, text hash) for a document, or (anchor, hash of its words) for a piece.
# Texts and pieces also have `first` and `last`, the minimum and maximum id of the documents that contain them.
TEXT_KEY = ["id", "version"]
PIECE_KEY = ["anchor", "digest"]


@dataclass(frozen=True)
class RepeatedPassages:
    """Finds each sequence of ``window`` words that also occurs in a document with a smaller id.

    The other attributes affect only performance.

    Attributes:
        window: Minimum length of a passage to remove, in words.
        anchor_words: Anchor length in words. Shorter anchors give fewer pieces but more chance collisions.
        shard_words: Approximate number of words per index.
        crowd: Skew threshold. An anchor with more distinct pieces than this is treated as a hot key.
    """

    window: int = 50
    anchor_words: int = 8
    shard_words: int = 200_000
    crowd: int = 4096

    def __post_init__(self):
        if not 1 <= self.anchor_words <= self.window:
            raise ValueError(
                "an anchor has at least one word and at most as many as a window"
            )

    def remove(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Remove duplicate passages and return ``doc_id``, ``n_words``, ``n_removed`` and ``text`` for each row.

        Words are split on ASCII whitespace and compared without normalisation; ``text`` is the remaining words
        joined by spaces. Windows are matched against the original input, so the first document keeps a passage
        even if it contains it twice. Null texts have no words. Rows with the same id are not deduplicated against
        each other, and rows with a null id are dropped.
        """
        corpus = select_texts(docs, id_col, text_col).selectExpr(
            "doc_id AS id", "xxhash64(text) AS version", "text"
        )
        repeats = self._repeats(corpus.selectExpr("*", "id AS first", "id AS last"))
        spans = materialize(
            repeats.groupBy(*TEXT_KEY).agg(
                F.collect_list(F.struct("start", "length")).alias("spans")
            )
        )
        docs_with_spans = corpus.join(hint_shuffle_hash(spans), TEXT_KEY, "left")
        docs_with_spans = docs_with_spans.selectExpr(
            "id", "text", "coalesce(spans, array()) AS spans"
        )
        return map_texts(
            docs_with_spans,
            _remove_spans,
            "doc_id long, n_words long, n_removed long, text string",
        )

    def _repeats(self, corpus: DataFrame) -> DataFrame:
        """Return ``start``, ``length`` and ``source`` for each run of duplicate windows in a text.

        ``source`` is the first document that contains the run, and is always less than the text's ``last``.
        """
        schema = "id long, version long, first long, last long, start int, length int, anchor long, digest long"
        spans = materialize(map_texts(corpus, self._cut, schema))
        anchors = spans.groupBy("anchor").agg(
            F.expr("min(first) < max(last) AS shared")
        )
        spans = materialize(
            lookup_join(
                spans,
                materialize(anchors.filter("shared").drop("shared")),
                "anchor",
                "left_semi",
            )
        )

        metrics = F.expr(
            "struct(coalesce(sum(if(crowded, 0, length)), 0), count_if(crowded))"
        )
        pieces, (n_words, n_hot_pieces) = materialize_with_metric(
            self._distinct_pieces(corpus, spans), metrics
        )
        shard_id = F.pmod("anchor", F.lit(n_words // self.shard_words + 1)).alias(
            "shard"
        )
        shards = (
            pieces.filter("NOT crowded")
            .select(shard_id, *PIECE_KEY, "first", "last", "text")
            .groupBy("shard")
        )
        hits = shards.applyInArrow(
            lambda table: self._search(table),
            "anchor long, digest long, offset int, length int, source long",
        )
        if n_hot_pieces:
            hot_pieces = pieces.filter("crowded").withColumnsRenamed(
                dict(zip(PIECE_KEY, TEXT_KEY))
            )
            hits = hits.union(
                replace(self, anchor_words=self.window)._repeats(
                    hot_pieces.drop("crowded", "length")
                )
            )
        matches = lookup_join(
            spans.drop("length"), materialize(hits), PIECE_KEY, "inner"
        ).filter("source < last")
        return matches.selectExpr(
            *TEXT_KEY, "start + offset AS start", "length", "source"
        )

    def _distinct_pieces(self, corpus: DataFrame, spans: DataFrame) -> DataFrame:
        """Deduplicate the pieces and extract each one's ``text`` from its first occurrence."""
        pieces = spans.groupBy(*PIECE_KEY, "length").agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.min(F.struct(*TEXT_KEY, "start")).alias("place"),
        )
        can_split = F.lit(self.anchor_words < self.window)
        anchor_skew = pieces.groupBy("anchor").agg(
            ((F.count("*") > self.crowd) & can_split).alias("crowded")
        )
        pieces = lookup_join(pieces, anchor_skew.filter("crowded"), "anchor").fillna(
            False, "crowded"
        )
        piece = F.struct(
            "place.start", "length", *PIECE_KEY, "first", "last", "crowded"
        )
        text_spans = materialize(
            pieces.groupBy("place.id", "place.version").agg(
                F.collect_list(piece).alias("spans")
            )
        )
        schema = "length int, anchor long, digest long, first long, last long, crowded boolean, text string"
        return map_texts(
            corpus.join(hint_shuffle_hash(text_spans), TEXT_KEY).select(
                "text", "spans"
            ),
            _extract_span_texts,
            schema,
        )

    def _cut(self, batch: pa.RecordBatch) -> dict:
        words = Words.of(batch["text"])
        hashes = words.hashes()
        ngrams_per_window = self.window - self.anchor_words + 1
        ngram_hashes = SpanHashes(hashes).of(
            np.arange(len(hashes) - self.anchor_words + 1), self.anchor_words
        )
        counts = np.maximum(words.counts - self.window + 1, 0)
        windows = expand_ranges(words.bounds[:-1], counts)
        row_ids = np.repeat(np.arange(len(counts)), counts)
        anchors = _sliding_minima(ngram_hashes, ngrams_per_window)[windows]

        # Cap the run length, since a text that keeps repeating its anchor would otherwise give one unbounded piece.
        runs = np.union1d(run_starts(anchors), run_starts(row_ids))
        n_pieces = -(-np.diff(runs, append=len(windows)) // ngrams_per_window)
        first_idx = np.repeat(runs, n_pieces) + ngrams_per_window * expand_ranges(
            np.zeros_like(runs), n_pieces
        )
        starts = windows[first_idx]
        lengths = np.diff(first_idx, append=len(windows)) + self.window - 1
        return {
            **{
                name: batch[name].take(row_ids[first_idx])
                for name in (*TEXT_KEY, "first", "last")
            },
            "start": (starts - words.bounds[row_ids[first_idx]]).astype(np.int32),
            "length": lengths.astype(np.int32),
            "anchor": anchors[first_idx].view(np.int64),
            "digest": SpanHashes(hashes, SECOND_BASE)
            .of(starts, lengths)
            .view(np.int64),
        }

    def _search(self, shard: pa.Table) -> pa.Table:
        words = Words.of(shard["text"].combine_chunks())
        index = FMIndex(
            words.codes, words.bounds, shard["first"].to_numpy(), self.window
        )
        lengths, sources = index.matching_statistics(
            words.codes, words.bounds, shard["last"].to_numpy()
        )
        windows = np.flatnonzero(lengths >= self.window)
        row_ids, sources = (
            np.repeat(np.arange(len(shard)), words.counts)[windows],
            sources[windows],
        )
        boundaries = [
            run_starts(values)
            for values in (row_ids, sources, windows - np.arange(len(windows)))
        ]
        first_idx = np.unique(np.concatenate(boundaries))
        return pa.table(
            {
                **{name: shard[name].take(row_ids[first_idx]) for name in PIECE_KEY},
                "offset": (
                    windows[first_idx] - words.bounds[row_ids[first_idx]]
                ).astype(np.int32),
                "length": (
                    np.diff(first_idx, append=len(windows)) + self.window - 1
                ).astype(np.int32),
                "source": sources[first_idx],
            }
        )


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _locate_spans(batch: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray]:
    """Tokenize a batch and return its words with the batch-level start offsets and lengths of its ``spans``."""
    words = Words.of(batch["text"])
    spans = batch["spans"].flatten()
    text_starts = np.repeat(
        words.bounds[:-1], batch["spans"].value_lengths().to_numpy()
    )
    return (
        words,
        text_starts + spans.field("start").to_numpy(),
        spans.field("length").to_numpy(),
    )


def _extract_span_texts(batch: pa.RecordBatch) -> dict:
    words, starts, lengths = _locate_spans(batch)
    spans = batch["spans"].flatten()
    metadata = {
        name: spans.field(name)
        for name in ("length", *PIECE_KEY, "first", "last", "crowded")
    }
    return {**metadata, "text": words.joined(expand_ranges(starts, lengths), lengths)}


def _remove_spans(batch: pa.RecordBatch) -> dict:
    words, starts, lengths = _locate_spans(batch)
    size = len(words.codes) + 1
    keep_mask = (
        np.cumsum(
            np.bincount(starts, minlength=size)
            - np.bincount(starts + lengths, minlength=size)
        )[:-1]
        == 0
    )
    n_remaining = segment_sums(keep_mask, words.bounds)
    return {
        "doc_id": batch["id"],
        "n_words": words.counts,
        "n_removed": words.counts - n_remaining,
        "text": words.joined(np.flatnonzero(keep_mask), n_remaining),
    }
