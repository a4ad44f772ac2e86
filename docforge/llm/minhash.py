"""b-bit MinHash signatures (Li and König, 2010) and bucket keys for finding all pairs of close signatures."""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from docforge.llm.words import (
    FIRST_BASE,
    SpanHashes,
    Words,
    lengths_to_offsets,
    expand_ranges,
    run_starts,
    mix_hashes,
)


@dataclass(frozen=True)
class MinHash:
    """Builds signatures of ``chunks * chunk_symbols`` symbols, each the lowest ``bits`` bits of one minimum hash.

    Signatures are compared by Hamming distance, the number of symbols in which they differ. If it is at most
    ``max_distance``, then by the pigeonhole principle some chunk has at most ``chunk_errors`` mismatches. Each
    combination of mismatch positions in a chunk gives one key, built from the remaining symbols, so two such
    signatures always share a key.

    The defaults give 160 symbols, 160 keys and a maximum distance of 63. The probability of exceeding that
    distance is 2e-5 for sets with a Jaccard similarity of exactly 0.75, and below 1e-8 at 0.8.
    """

    shingle_words: int = 5
    chunks: int = 32
    chunk_symbols: int = 5
    chunk_errors: int = 1
    bits: int = 16
    seed: int = 0

    def __post_init__(self):
        if not 1 <= self.bits <= 16 or not 0 <= self.chunk_errors < self.chunk_symbols:
            raise ValueError(
                "a symbol has 1 to 16 bits, and a chunk has more symbols than errors"
            )

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def max_distance(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

        A text with fewer than ``shingle_words`` words yields one shingle, and a text without words yields none.
        """
        words = Words.of(pc.ascii_lower(texts))
        widths = np.minimum(words.counts, self.shingle_words)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        shingles = SpanHashes(words.hashes()).of(
            expand_ranges(words.bounds[:-1], counts), np.repeat(widths, counts)
        )
        offsets = lengths_to_offsets(counts)
        sorted_shingles = (
            np.sort(shingles[start:stop]) for start, stop in zip(offsets, offsets[1:])
        )
        return [hashes[run_starts(hashes)] for hashes in sorted_shingles]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature row per shingle set. An empty set gets an all-zero placeholder."""
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        shingles = np.concatenate(sets).astype(np.uint32)
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        hash_seeds = np.arange(1, self.symbols + 1, dtype=np.uint64) + np.uint64(
            self.seed * self.symbols
        )
        permuted = np.empty_like(shingles)
        min_hashes = [
            np.minimum.reduceat(np.multiply(shingles, multiplier, out=permuted), starts)
            for multiplier in mix_hashes(hash_seeds).astype(np.uint32) | 1
        ]
        signatures = np.zeros((len(sets), self.symbols), "<u2")
        signatures[sizes > 0] = np.transpose(min_hashes) & (2**self.bits - 1)
        return signatures

    def unpack(self, signatures: pa.Array) -> np.ndarray:
        """Decode a binary signature column into rows of symbols."""
        return np.frombuffer(
            b"".join(signatures.to_numpy(zero_copy_only=False)), "<u2"
        ).reshape(-1, self.symbols)

    def are_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of signatures has a Hamming distance of at most ``max_distance``."""
        return (left != right).sum(axis=1) <= self.max_distance

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row of 64-bit keys per signature. Each hashes some of a chunk's symbols and their positions."""
        subsets = np.array(
            list(
                combinations(
                    range(self.chunk_symbols), self.chunk_symbols - self.chunk_errors
                )
            )
        )
        positions = np.concatenate(
            [subsets + start for start in range(0, self.symbols, self.chunk_symbols)]
        )
        hashes = mix_hashes(np.arange(1, len(positions) + 1, dtype=np.uint64))
        for symbol_indices in positions.T:
            hashes = (hashes + signatures[:, symbol_indices]) * np.uint64(FIRST_BASE)
        return mix_hashes(hashes).view(np.int64)
