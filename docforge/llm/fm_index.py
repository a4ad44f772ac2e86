"""An FM-index over one shard of word sequences (Ferragina and Manzini, 2000).

The search is vectorized across all sequences in a shard, so each step is a single array operation.
"""

import numpy as np

SEPARATOR = 0
NO_OWNER = np.iinfo(np.int64).max


class BitVector:
    """A packed bit vector that answers rank queries using a cumulative popcount per 64-bit word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 16 - len(packed) % 8)).view("<u8")
        self._through = np.cumsum(np.bitwise_count(self._words), dtype=np.int64)
        self.zeros = len(bits) - int(self._through[-1])

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        return self._through[word_idx] - np.bitwise_count(
            self._words[word_idx] >> (positions & 63).view(np.uint64)
        )


class WaveletTree:
    """A wavelet tree with one bit vector per level, using only as many bits per symbol as the alphabet needs.

    Uses the wavelet matrix layout of Claude and Navarro (2012). Levels are partitioned on the least significant
    bit first, so the leaves end up sorted by symbol.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(max(int(symbols.max()).bit_length(), 1)):
            is_set = symbols & (1 << bit) != 0
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_position(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Compute the LF mapping: the count of all smaller symbols plus equal symbols before each position."""
        for bit, level in enumerate(self._levels):
            ones = level.rank(positions)
            zeros = positions - ones
            positions = zeros + (symbols >> bit & 1) * (level.zeros + ones - zeros)
        return positions


class RangeMinTree:
    """A tree of pairwise minima for range minimum queries."""

    def __init__(self, values: np.ndarray):
        self._levels = [values]
        while len(values) > 1:
            values = np.minimum(values[:-1:2], values[1::2])
            self._levels.append(values)

    def of(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the minimum of each range ``[low, high)``, or ``NO_OWNER`` if the range is empty."""
        minima = np.full(len(low), NO_OWNER)
        pending = np.arange(len(low))
        for level in self._levels:
            active = np.flatnonzero(low < high)
            if not len(active):
                break
            pending = pending[active]
            low = low[active]
            high = high[active]
            minima[pending] = np.minimum(
                minima[pending], np.minimum(level[low], level[high - 1])
            )
            low, high = (low + 1) >> 1, high >> 1
        return minima


class FMIndex:
    """An index that finds substrings of up to ``depth`` symbols and the smallest owner id among their sequences.

    Sequence ``i`` is ``symbols[offsets[i]:offsets[i + 1]]`` and has owner id ``owners[i]``. Symbols are
    non-negative integers. The index stores the Burrows-Wheeler transform as a wavelet tree and does not retain
    the original sequences or their suffix array.
    """

    def __init__(
        self, symbols: np.ndarray, offsets: np.ndarray, owners: np.ndarray, depth: int
    ):
        text = np.insert(symbols + 1, offsets[1:], SEPARATOR)
        suffix_array, lcp = _build_suffix_array(text, depth)
        self._depth = depth
        self._size = len(text)
        self._alphabet = text.max()
        self._transform = WaveletTree(text[suffix_array - 1].astype(np.int32))
        self._first_owners = RangeMinTree(
            np.repeat(owners, np.diff(offsets) + 1)[suffix_array]
        )
        self._common = np.concatenate([[-1], lcp, [-1]]).astype(
            np.min_scalar_type(-depth - 1)
        )
        self._wider = np.stack(
            [_nearest_smaller(self._common, -1), _nearest_smaller(self._common, 1)]
        )

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, owner_limit: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest match length and that match's smallest owner id for each position of each query.

        Only sequences with an owner id below the query's ``owner_limit`` are considered, and lengths are capped
        at ``depth``. Uses backward search: each step extends the match left by one symbol or, on failure,
        truncates it from the right until its suffix array interval widens (Ohlebusch, Gog and Kügel, 2010).
        """
        lengths = np.zeros(len(symbols), np.int32)
        match_owners = np.full(len(symbols), NO_OWNER)
        non_empty = np.diff(offsets) > 0
        start = offsets[:-1][non_empty]
        position = offsets[1:][non_empty] - 1
        owner_limit = owner_limit[non_empty]
        length = np.zeros(len(start), np.int64)
        interval = np.tile([[0], [self._size]], len(start))
        while len(position):
            symbol = symbols[position] + 1
            extended = self._transform.sorted_position(symbol, interval)
            min_owner = self._first_owners.of(*extended)
            matched = (min_owner < owner_limit) & (symbol <= self._alphabet)
            should_advance = matched | (length == 0)
            interval = np.where(matched, extended, interval)
            length = length + matched
            lengths[position[matched]], match_owners[position[matched]] = (
                length[matched],
                min_owner[matched],
            )

            # Truncate matches that failed to extend or reached the maximum depth. The boundary with the larger
            # longest common prefix (LCP) identifies the parent interval, which holds the next shorter match.
            boundary_lcp = self._common[interval]
            parent_length = boundary_lcp.max(axis=0)
            should_widen = ~should_advance | (parent_length == self._depth - 1)
            boundary = np.where(boundary_lcp[0] >= boundary_lcp[1], *interval)
            interval = np.where(
                should_widen, self._wider.take(boundary, axis=1), interval
            )
            length = np.where(
                should_widen, parent_length, np.minimum(length, self._depth - 1)
            )

            position = position - should_advance
            active = np.flatnonzero(position >= start)
            start = start[active]
            position = position[active]
            owner_limit = owner_limit[active]
            length = length[active]
            interval = interval.take(active, axis=1)
        return lengths, match_owners


def _build_suffix_array(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Build a suffix array by prefix doubling, sorted on at least the first ``depth`` symbols.

    Also returns the longest common prefix (LCP) length of each suffix and its successor, capped at ``depth``.
    """
    size, ranks, levels = len(text), text + 1, {}
    for width in (1 << level for level in range(depth.bit_length())):
        levels[width] = np.pad(ranks.astype(np.int32), (0, 2 * depth))
        keys = ranks << 31 | levels[width][width : width + size]
        suffix_array = np.argsort(keys)
        keys = keys[suffix_array]
        ranks = np.ones(size, np.int64)
        ranks[suffix_array[1:]] = np.cumsum(keys[1:] != keys[:-1]) + 1
    lcp = np.zeros(size - 1, np.int64)
    for width, level in reversed(levels.items()):
        lcp += width * (level[suffix_array[:-1] + lcp] == level[suffix_array[1:] + lcp])
    return suffix_array, np.minimum(lcp, depth)


def _nearest_smaller(values: np.ndarray, direction: int) -> np.ndarray:
    """Return the index of each interior element's nearest smaller value in ``direction``.

    The first and last elements must be sentinels that hold the minimum value.
    """
    pending = np.arange(1, len(values) - 1)
    nearest = np.concatenate([[0], pending + direction, [len(values) - 1]])
    while len(pending := pending.compress(values[nearest[pending]] >= values[pending])):
        nearest[pending] = nearest[nearest[pending]]
    return nearest.astype(np.int32)
