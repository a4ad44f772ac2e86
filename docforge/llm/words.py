"""Dictionary-encoded word arrays for operators that process Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from docforge.shipping import ship_library

# Approximate bytes of text that a task processes at a time, regardless of Spark's batch size.
SLICE_BYTES = 2 << 20

# Odd multipliers for polynomial hashes. The two bases give independent hashes of the same words.
FIRST_BASE = 0x9E3779B97F4A7C15
SECOND_BASE = 0xD6E8FEB86659FD93


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``func``, which returns the output columns, to slices of whole rows with a bounded amount of ``text``."""

    def map_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                yield pa.RecordBatch.from_pydict(func(batch[row_slice]))

    ship_library(df.sparkSession)
    return df.mapInArrow(map_slices, schema)


def text_slices(texts: pa.Array) -> list[slice]:
    """Return slices of about ``SLICE_BYTES`` each, without splitting any text."""
    starts = run_starts(np.cumsum(pc.binary_length(texts).to_numpy()) // SLICE_BYTES)
    return list(map(slice, starts, [*starts[1:], len(texts)]))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of contiguous segments to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indexes of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or zero if it is empty."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every output bit depends on every input bit."""
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)


@dataclass(frozen=True, eq=False)
class Words:
    """A batch of texts, tokenized on ASCII whitespace and dictionary-encoded.

    Attributes:
        vocabulary: The distinct words. Per-word values are computed once for each entry.
        codes: The words of all texts in order, as indexes into the vocabulary.
        bounds: Offsets into ``codes``. Text ``i`` is ``codes[bounds[i]:bounds[i + 1]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.intp)
        # Leading or trailing whitespace produces an empty token.
        empty_idx = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
        offsets = lengths_to_offsets(tokens.value_lengths().to_numpy())
        return cls(
            encoded.dictionary,
            np.delete(codes, empty_idx),
            offsets - np.searchsorted(empty_idx, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def totals(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum ``vocab_values``, which has one value per vocabulary entry, over the words of each text."""
        return segment_sums(vocab_values[self.codes], self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word of each text. Hashes are deterministic across tasks."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return pd.util.hash_array(vocab_bytes, categorize=False)[self.codes]

    def joined(self, positions: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join the words at ``positions`` with single spaces into texts of ``lengths`` words each."""
        tokens = pa.LargeListArray.from_arrays(
            lengths_to_offsets(lengths), self.vocabulary.take(self.codes[positions])
        )
        return pc.binary_join(tokens, pa.scalar(" ", self.vocabulary.type))


class SpanHashes:
    """Polynomial rolling hash modulo 2**64. Uses prefix sums to hash any span of words in constant time."""

    def __init__(self, word_hashes: np.ndarray, base: int = FIRST_BASE):
        n_words = len(word_hashes)
        self._sums = np.zeros(n_words + 1, np.uint64)
        np.cumsum(
            word_hashes * np.full(n_words, base, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._inverse_powers = np.full(
            n_words + 1, pow(base, -1, 2**64), np.uint64
        ).cumprod()

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return mix_hashes(
            (self._sums[starts + lengths] - self._sums[starts])
            * self._inverse_powers[starts]
        )
