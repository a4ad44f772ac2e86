"""Language identification from averaged embeddings of hashed subwords (Joulin et al., "Bag of Tricks", 2017).

Each text is represented by the mean embedding of the character n-grams in its words and classified by a linear
softmax layer. The model is trained with stochastic gradient descent on a bounded sample prepared by the
executors. Part of the sample is held out to calibrate the scores as probabilities, with lower confidence for
short texts, so that a single threshold rejects low-confidence predictions at any text length.
"""

import zlib
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docforge.llm.corpus import column, text_or_empty, select_texts
from docforge.llm.words import (
    FIRST_BASE,
    Words,
    lengths_to_offsets,
    map_texts,
    segment_sums,
    text_slices,
)
from docforge.shipping import ship_library

UNDETERMINED = "und"
MIN_SCORE = 0.6
PREDICTION_SCHEMA = "struct<language: string, score: double, rejected: boolean>"
MAX_LANGUAGES = 4096
SUBWORD_CHARS = range(2, 6)
# Number of subwords per training example, sampled evenly across its text.
SUBWORD_SAMPLES = 128
MAX_EXCERPT_WORDS = 8
CALIBRATION_SHARE = 5


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters for the language classifier.

    Attributes:
        max_rows: Maximum number of labelled training rows, split evenly across languages. Each row uses about
            a kilobyte of memory during training.
        bucket_bits: Subwords are hashed into ``2 ** bucket_bits`` embeddings.
        dimensions: Embedding size.
        steps: Number of gradient descent steps, each on a batch of ``batch_size`` examples.
        learning_rate: Initial learning rate for the embeddings. It decays linearly to zero.
        seed: Random seed for weight initialisation and batch sampling.
    """

    max_rows: int = 20_000
    bucket_bits: int = 17
    dimensions: int = 16
    steps: int = 2000
    batch_size: int = 16
    learning_rate: float = 8.0
    seed: int = 0


@dataclass(frozen=True, eq=False)
class Subwords:
    """Hashed n-grams for a batch of texts. Vocabulary entry ``i`` maps to ``buckets[bounds[i]:bounds[i + 1]]``."""

    words: Words
    buckets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, batch: pa.Array, bucket_bits: int) -> "Subwords":
        words = Words.of(batch)
        letters = pc.replace_substring_regex(words.vocabulary, r"^\PL+|[^\pL\pM]+", "")
        lowercased = pc.utf8_lower(letters).dictionary_encode()
        words = Words(
            lowercased.dictionary,
            lowercased.indices.to_numpy().astype(np.intp)[words.codes],
            words.bounds,
        )

        delimited = [
            f"<{word}>" if word else ""
            for word in words.vocabulary.to_numpy(zero_copy_only=False)
        ]
        lengths = np.fromiter(map(len, delimited), np.int64, len(delimited))
        offsets = lengths_to_offsets(lengths)
        characters = np.frombuffer(
            ("".join(delimited) + " " * SUBWORD_CHARS.stop).encode("utf-32-le"),
            np.uint32,
        )
        hashes = np.zeros(offsets[-1], np.uint64)
        buckets = []
        for size in range(1, SUBWORD_CHARS.stop):
            hashes = (hashes + characters[size - 1 :][: len(hashes)]) * np.uint64(
                FIRST_BASE
            )
            if size in SUBWORD_CHARS:
                buckets.append((hashes >> (64 - bucket_bits)).astype(np.intp))
        remaining_chars = np.repeat(offsets[1:], lengths) - np.arange(offsets[-1])
        within_word = remaining_chars[:, None] >= np.array(SUBWORD_CHARS)
        counts = segment_sums(within_word.ravel(), offsets * len(SUBWORD_CHARS))
        return cls(
            words, np.stack(buckets, axis=1)[within_word], lengths_to_offsets(counts)
        )

    def counts(self) -> np.ndarray:
        """Return the subword count of each text, which is zero only for texts without letters."""
        return self.words.totals(np.diff(self.bounds))

    def sums(self, table: np.ndarray) -> np.ndarray:
        """Sum the columns of ``table`` (one per hash bucket) over each text's subwords."""
        return np.stack(
            [
                self.words.totals(segment_sums(row[self.buckets], self.bounds))
                for row in table
            ],
            axis=1,
        )

    def draw(
        self, codes: np.ndarray, rng: np.random.Generator
    ) -> tuple[np.ndarray, int]:
        """Return ``SUBWORD_SAMPLES`` random subwords from a word sequence, and its total subword count."""
        offsets = lengths_to_offsets(self.bounds[codes + 1] - self.bounds[codes])
        positions = (
            np.arange(SUBWORD_SAMPLES) * offsets[-1]
            + rng.integers(offsets[-1], size=SUBWORD_SAMPLES)
        ) // SUBWORD_SAMPLES
        word_idx = np.searchsorted(offsets, positions, side="right") - 1
        return self.buckets[
            self.bounds[codes[word_idx]] + positions - offsets[word_idx]
        ].astype(np.int32), int(offsets[-1])


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A fitted classifier. Logits are multiplied by ``sharpness * n / (n + half_evidence)`` for ``n`` subwords."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    half_evidence: float = 1.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        config: TrainingConfig = TrainingConfig(),
        text_col: str = "text",
        label_col: str = "lang",
    ) -> "LanguageModel":
        """Train on rows with a label and at least one letter. If there are none, the model has no languages.

        Sampling depends only on the texts, not on row order or partitioning, and duplicates count once.
        """
        examples = _sample_training_examples(
            docs, config, text_col, label_col
        ).toArrow()
        languages, labels = np.unique(
            np.array(examples["label"].to_pylist(), object), return_inverse=True
        )
        if not len(labels):
            return cls(
                (), np.zeros((0, config.dimensions)), np.zeros((config.dimensions, 0))
            )
        features = (
            pc.list_flatten(examples["features"])
            .to_numpy()
            .reshape(-1, SUBWORD_SAMPLES)
        )
        subword_counts = pc.list_flatten(examples["evidence"]).to_numpy()
        holdout = np.zeros(len(labels), bool)
        for language in range(len(languages)):
            holdout[
                np.flatnonzero(labels == language)[
                    CALIBRATION_SHARE - 1 :: CALIBRATION_SHARE
                ]
            ] = True
        labels = np.repeat(labels, 2)
        holdout = np.repeat(holdout, 2)
        model = cls(
            tuple(languages),
            *_run_gradient_descent(
                features[~holdout], labels[~holdout], len(languages), config
            ),
        )
        return (
            model._calibrated(
                features[holdout], subword_counts[holdout], labels[holdout]
            )
            if holdout.any()
            else model
        )

    def predict(
        self,
        docs: DataFrame,
        min_score: float = MIN_SCORE,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Return each row's ``doc_id``, most likely ``language``, probability ``score`` and ``rejected`` flag.

        A text is rejected if its score is below ``min_score``. Null texts and texts without letters are labelled
        ``und`` with score 0 and rejected. A model with no languages labels every text ``und`` but only rejects
        those without letters. Ties are broken by language name, and rows with a null id are dropped.
        """
        prediction = self._verdict(docs.sparkSession, F.col("text"), min_score)
        return (
            select_texts(docs, id_col, text_col)
            .withColumn("verdict", prediction)
            .select("doc_id", "verdict.*")
        )

    def accepted(
        self,
        docs: DataFrame,
        min_score: float = MIN_SCORE,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Filter ``docs`` to the rows that ``predict`` neither rejects nor drops, without a shuffle."""
        prediction = self._verdict(
            docs.sparkSession, text_or_empty(text_col), min_score
        )
        return docs.filter(column(id_col).isNotNull() & ~prediction["rejected"])

    def _verdict(self, spark: SparkSession, text: Column, min_score: float) -> Column:
        if not self.languages:
            return F.struct(
                F.lit(UNDETERMINED), F.lit(0.0), ~text.rlike(r"\p{L}")
            ).cast(PREDICTION_SCHEMA)

        # Averaging and the output layer are both linear, so average in whichever space has fewer dimensions.
        table, output = self.embeddings, self.output
        if len(self.languages) < len(output):
            table, output = table @ output, np.eye(len(self.languages))
        broadcast_table = spark.sparkContext.broadcast(
            np.ascontiguousarray(table.T, np.float64)
        )
        names = np.array([*self.languages, UNDETERMINED], object)
        bucket_bits = len(table).bit_length() - 1
        calibration = self.sharpness, self.half_evidence

        def predict_batch(batch: pa.Array) -> pa.Array:
            subwords = Subwords.of(batch, bucket_bits)
            counts = subwords.counts()
            logits = (
                subwords.sums(broadcast_table.value)
                / np.maximum(counts, 1)[:, None]
                @ output
            )
            probabilities = _chances(logits, counts, *calibration)
            scores = np.where(counts > 0, probabilities.max(axis=1).round(9), 0.0)
            languages = pa.array(
                names[np.where(counts > 0, probabilities.argmax(axis=1), -1)],
                pa.string(),
            )
            rejected = (scores < min_score) | (counts == 0)
            return pa.StructArray.from_arrays(
                [languages, scores, rejected], ["language", "score", "rejected"]
            )

        @F.arrow_udf(PREDICTION_SCHEMA)
        def predict_udf(batch: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [predict_batch(batch[part]) for part in text_slices(batch)]
            )

        ship_library(spark)
        return predict_udf(text)

    def _calibrated(
        self, features: np.ndarray, subword_counts: np.ndarray, labels: np.ndarray
    ) -> "LanguageModel":
        """Minimise log loss, smoothing labels as in Platt scaling to avoid overconfidence on small samples."""
        logits = (
            sum(self.embeddings[buckets] for buckets in features.T)
            / SUBWORD_SAMPLES
            @ self.output
        )
        smoothing = 1 / (len(labels) + 2)

        def log_loss(calibration: tuple[float, float]) -> float:
            neg_log_probs = -np.log(
                _chances(logits, subword_counts, *calibration) + 1e-300
            )
            return (1 - smoothing) * neg_log_probs[
                np.arange(len(labels)), labels
            ].mean() + smoothing * neg_log_probs.mean()

        sharpness, half_evidence = min(
            product(np.geomspace(0.25, 16, 19), np.geomspace(1, 256, 9)), key=log_loss
        )
        return replace(
            self, sharpness=float(sharpness), half_evidence=float(half_evidence)
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _chances(
    logits: np.ndarray,
    subword_counts: np.ndarray,
    sharpness: float,
    half_evidence: float,
) -> np.ndarray:
    return _softmax(
        logits
        * (sharpness * subword_counts / (subword_counts + half_evidence))[:, None]
    )


def _sample_training_examples(
    docs: DataFrame, config: TrainingConfig, text_col: str, label_col: str
) -> DataFrame:
    """Sample up to ``max_rows`` rows, each with two examples: the full text and a short excerpt."""
    labelled = docs.select(
        column(label_col).cast("string").alias("label"),
        text_or_empty(text_col).alias("text"),
    )
    labelled = labelled.filter("label IS NOT NULL")
    counts = dict(labelled.groupBy("label").count().take(MAX_LANGUAGES + 1))
    if len(counts) > min(MAX_LANGUAGES, config.max_rows):
        raise ValueError(
            f"cannot learn more than {min(MAX_LANGUAGES, config.max_rows)} languages"
        )
    sample_rates = {
        label: config.max_rows / len(counts) / count for label, count in counts.items()
    }
    rate_map = F.create_map(
        *(F.lit(part) for entry in sample_rates.items() for part in entry)
    ).cast("map<string, double>")
    candidates = labelled.withColumn(
        "draw",
        F.shiftrightunsigned(F.xxhash64("text"), 11) / 2**53 / rate_map[F.col("label")],
    )

    def extract_features(batch: pa.RecordBatch) -> dict:
        subwords = Subwords.of(batch["text"], config.bucket_bits)
        words = subwords.words
        has_letters = np.diff(subwords.bounds) > 0
        valid_rows = np.flatnonzero(subwords.counts())
        features = []
        subword_counts = []
        for row in valid_rows:
            rng = np.random.default_rng(zlib.crc32(batch["text"][row].as_buffer()))
            codes = words.codes[words.bounds[row] : words.bounds[row + 1]]
            codes = codes[has_letters[codes]]
            excerpt = codes[rng.integers(len(codes)) :][
                : 1 + rng.integers(MAX_EXCERPT_WORDS)
            ]
            buckets, sizes = zip(subwords.draw(codes, rng), subwords.draw(excerpt, rng))
            features.append(np.concatenate(buckets))
            subword_counts.append(sizes)
        return {
            "draw": batch["draw"].take(valid_rows),
            "label": batch["label"].take(valid_rows),
            "features": pa.array(features, pa.list_(pa.int32())),
            "evidence": pa.array(subword_counts, pa.list_(pa.int64())),
        }

    schema = "draw double, label string, features array<int>, evidence array<long>"
    examples = map_texts(
        candidates.filter("draw < 1"), extract_features, schema
    ).dropDuplicates(["draw", "label"])
    return examples.orderBy("draw", "label").limit(config.max_rows)


def _run_gradient_descent(
    features: np.ndarray, labels: np.ndarray, num_languages: int, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Train and return the embeddings and output layer. Unseen subwords keep a zero embedding."""
    rng = np.random.default_rng(config.seed)
    dimensions = config.dimensions
    embeddings = np.zeros((1 << config.bucket_bits, dimensions), np.float32)
    output = rng.normal(0, dimensions**-0.5, (dimensions, num_languages)).astype(
        np.float32
    )
    for step in range(config.steps):
        learning_rate = config.learning_rate * (1 - step / config.steps)
        batch = rng.integers(len(labels), size=config.batch_size)
        mean_embeddings = embeddings.take(features[batch], axis=0).mean(axis=1)
        errors = _softmax(mean_embeddings @ output)
        errors[np.arange(len(batch)), labels[batch]] -= 1
        updates = np.repeat(
            errors @ output.T * (-learning_rate / SUBWORD_SAMPLES),
            SUBWORD_SAMPLES,
            axis=0,
        )
        flat_indices = features[batch].reshape(-1, 1).astype(
            np.intp
        ) * dimensions + np.arange(dimensions)
        np.add.at(embeddings.reshape(-1), flat_indices.ravel(), updates.ravel())
        output -= mean_embeddings.T @ errors * (learning_rate / SUBWORD_SAMPLES)
    return embeddings, output
