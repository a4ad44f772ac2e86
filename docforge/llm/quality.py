"""Text quality scoring with regularised quadratic discriminant analysis (Friedman, 1989).

Each text is reduced to a few features, transformed to be roughly normal. Good and bad texts are each modelled by a
Gaussian whose covariance is shrunk towards the pooled covariance and towards a diagonal matrix. The score is the
posterior probability derived from the difference between the two Mahalanobis log-densities.

Fitting needs only each class's count, sums and sums of products. Spark aggregates these over all labelled rows,
so no sampling is needed. The Cholesky factors are computed once and serialised with the model.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docforge.llm.corpus import column, select_texts
from docforge.llm.words import FIRST_BASE, Words, map_texts, run_starts
from docforge.shipping import ship_library

STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    "symbol_share",
    "letterless_word_share",
    "capital_word_share",
    "numeric_word_share",
    "sentence_end_share",
    "doubled_word_share",
    "repeated_word_share",
    "repeated_triple_share",
    "top_word_share",
)
# Keeps the covariance matrix invertible when a feature is constant.
MIN_VARIANCE = 1e-6


def document_statistics(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``doc_id`` and the ``statistics`` feature vector, in ``STATISTICS`` order, for each row.

    Sizes are log-transformed and ratios use the arcsine square root transform. All are zero for null or empty text.
    """

    def extract_features(batch: pa.RecordBatch) -> dict:
        matrix = _compute_batch_statistics(batch["text"])
        vectors = pa.FixedSizeListArray.from_arrays(matrix.ravel(), len(STATISTICS))
        return {
            "doc_id": batch["doc_id"],
            "statistics": vectors.cast(pa.list_(pa.float64())),
        }

    return map_texts(
        select_texts(docs, id_col, text_col),
        extract_features,
        "doc_id long, statistics array<double>",
    )


@dataclass(frozen=True, eq=False)
class Gaussian:
    """A class-conditional Gaussian: its mean, inverse Cholesky factor of the covariance, and log-density constant."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    constant: float

    @classmethod
    def of(cls, prior: float, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(factor.diagonal()).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        return (
            self.constant
            - np.square((features - self.mean) @ self.inverse_factor.T).sum(axis=1) / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """A binary quality classifier with one Gaussian for bad texts (label 0) and one for good texts (label 1)."""

    bad: Gaussian
    good: Gaussian

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        label_col: str = "quality",
        pooling: float = 0.1,
        shrinkage: float = 0.05,
    ) -> "QualityModel":
        """Fit on all rows that have ``statistics`` and a label of 0 or 1. Other labels and nulls are ignored.

        Each class's covariance is shrunk towards the pooled covariance by ``pooling``, then towards the variances
        of all rows by ``shrinkage``. Duplicate rows each count. If either label is missing, every text gets the
        same score: the fraction of good rows with add-one smoothing, which is 0.5 for empty input.
        """
        moments = _compute_moments(labelled_df, label_col)
        counts = moments[:, 0, 0]
        priors = (counts + 1) / (counts.sum() + 2)
        if not counts.all():
            return cls(
                *(
                    Gaussian.of(
                        prior, np.zeros(len(STATISTICS)), np.eye(len(STATISTICS))
                    )
                    for prior in priors
                )
            )
        means, covariances = zip(*map(_mean_and_covariance, moments))
        pooled = np.average(covariances, axis=0, weights=counts)
        variances = np.diag(_mean_and_covariance(moments.sum(axis=0))[1].diagonal())
        variance_floor = MIN_VARIANCE * np.eye(len(STATISTICS))
        shrunk = [
            (1 - shrinkage) * ((1 - pooling) * covariance + pooling * pooled)
            + shrinkage * variances
            + variance_floor
            for covariance in covariances
        ]
        return cls(*map(Gaussian.of, priors, means, shrunk))

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add a ``score`` column, the probability of label 1, to the output of ``document_statistics``."""

        @F.arrow_udf("double")
        def posterior(statistics: pa.Array) -> pa.Array:
            features = _to_feature_matrix(statistics)
            log_odds = self.good.log_density(features) - self.bad.log_density(features)
            return pa.array(((1 + np.tanh(log_odds / 2)) / 2).round(9))

        ship_library(features_df.sparkSession)
        return features_df.withColumn("score", posterior("statistics"))


def _to_feature_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))


def _compute_moments(labelled_df: DataFrame, label_col: str) -> np.ndarray:
    """Sum ``outer(x, x)`` per label, where ``x`` is a row's feature vector with a 1 prepended."""
    size = len(STATISTICS) + 1

    def compute_partial_sums(batches):
        sums = np.zeros((2, size, size))
        for batch in batches:
            features = np.insert(_to_feature_matrix(batch["statistics"]), 0, 1, axis=1)
            for label in (0, 1):
                class_features = features[batch["label"].to_numpy() == label]
                sums[label] += class_features.T @ class_features
        yield pa.RecordBatch.from_pydict(
            {"cell": np.arange(sums.size), "total": sums.ravel()}
        )

    ship_library(labelled_df.sparkSession)
    df = labelled_df.filter(
        column(label_col).isin(0, 1) & F.col("statistics").isNotNull()
    )
    df = df.select(column(label_col).cast("int").alias("label"), "statistics")
    moments = np.zeros((2, size, size))
    for cell, total in (
        df.mapInArrow(compute_partial_sums, "cell long, total double")
        .groupBy("cell")
        .sum("total")
        .collect()
    ):
        moments.flat[cell] = total
    return moments


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)


def _compute_batch_statistics(texts: pa.Array) -> np.ndarray:
    words = Words.of(texts)
    vocabulary = words.vocabulary
    word_counts = words.counts

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return words.totals(vocab_values.to_numpy(zero_copy_only=False))

    lengths = pc.utf8_length(vocabulary)
    char_counts = sum_per_text(lengths)
    non_symbol_counts = sum_per_text(
        pc.utf8_length(pc.replace_substring_regex(vocabulary, r"[^\pL\pM\pN.,'-]+", ""))
    )
    line_counts = pc.count_substring(texts, "\n").to_numpy() + 1
    sizes = [
        word_counts,
        char_counts / np.maximum(word_counts, 1),
        word_counts / line_counts,
    ]
    feature_counts = [
        word_counts - sum_per_text(pc.match_substring_regex(vocabulary, r"\pL")),
        sum_per_text(pc.and_(pc.utf8_is_upper(vocabulary), pc.greater(lengths, 2))),
        sum_per_text(pc.match_substring_regex(vocabulary, r"[0-9]")),
        sum_per_text(pc.match_substring_regex(vocabulary, r"[.!?]$")),
        *_repetition_features(words),
    ]
    ratios = [
        (char_counts - non_symbol_counts) / (char_counts + 1),
        *(n / (word_counts + 1) for n in feature_counts),
    ]
    return np.column_stack([*np.log1p(sizes), *np.arcsin(np.sqrt(ratios))])


def _repetition_features(words: Words) -> list[np.ndarray]:
    """Count adjacent duplicate words and repeats of words, of trigrams and of the most frequent word, per text."""
    n_texts = len(words.counts)
    row_ids = np.repeat(np.arange(n_texts), words.counts)
    codes = words.codes.astype(np.uint64)
    hash_bits = 63 - n_texts.bit_length()

    def count_repeats(
        group_ids: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = np.sort(
            group_ids << hash_bits
            | (values * np.uint64(FIRST_BASE) >> (64 - hash_bits)).astype(np.int64)
        )
        starts = run_starts(keys)
        return keys[starts] >> hash_bits, np.diff(starts, append=len(keys)) - 1

    adjacent_duplicate_rows = row_ids[1:][
        (codes[1:] == codes[:-1]) & (row_ids[1:] == row_ids[:-1])
    ]
    in_same_text = row_ids[2:] == row_ids[:-2]
    trigrams = (codes[:-2] << 42 ^ codes[1:-1] << 21 ^ codes[2:])[in_same_text]
    word_repeats = count_repeats(row_ids, codes)
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, *word_repeats)
    return [
        np.bincount(adjacent_duplicate_rows, minlength=n_texts),
        np.bincount(*word_repeats, minlength=n_texts),
        np.bincount(
            *count_repeats(row_ids[2:][in_same_text], trigrams), minlength=n_texts
        ),
        max_repeats,
    ]
