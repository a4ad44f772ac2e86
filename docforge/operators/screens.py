"""Bloom filter pre-filtering, which separates rows that cannot match a join before any shuffle.

The filter is a table of 64-bit words, where each join key sets a few bits in one word. It has at most
``2 ** WORD_BITS`` rows regardless of the number of keys, so it can always be broadcast. With many millions of
keys the false positive rate rises, which costs time but does not affect the result.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docforge.functions.names import quoted
from docforge.operators.joins import Key, key_columns

WORD_BITS = 20
BITS_PER_KEY = 4


class BloomFilterSplit(NamedTuple):
    """Rows whose key might match (``possible``) and rows whose key definitely does not (``ruled_out``)."""

    possible: DataFrame
    ruled_out: DataFrame


def split_by_bloom_filter(df: DataFrame, keys: DataFrame, on: Key) -> BloomFilterSplit:
    """Split ``df`` by whether each row's key might be in ``keys``. Rows with the same key, including null, stay together.

    Values of different types or with a collation can be equal yet hash differently, so no rows are ruled out for them.
    """
    key_names = list(map(quoted, key_columns(on)))
    columns = list(map(quoted, df.columns))
    left_types, right_types = (
        [dtype for _, dtype in side.selectExpr(*key_names).dtypes]
        for side in (df, keys)
    )
    if left_types != right_types or any("collate" in dtype for dtype in left_types):
        return BloomFilterSplit(df, df.limit(0))
    bloom_filter = (
        keys.selectExpr(*_bloom_position_exprs(key_names))
        .groupBy("_word")
        .agg(F.expr("bit_or(_bits) AS _set"))
    )
    joined = df.selectExpr("*", *_bloom_position_exprs(key_names)).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    might_match = F.expr("coalesce(_set, 0) & _bits = _bits")
    return BloomFilterSplit(
        *(
            joined.filter(condition).selectExpr(*columns)
            for condition in (might_match, ~might_match)
        )
    )


def _bloom_position_exprs(key_names: Sequence[str]) -> list[str]:
    """Return SQL expressions for a key's word index (``_word``) and its bitmask in that word (``_bits``)."""
    key_hash = f"xxhash64({', '.join(key_names)})"
    bitmasks = [
        f"shiftleft(1L, int(shiftright({key_hash}, {WORD_BITS + 6 * i}) & 63))"
        for i in range(BITS_PER_KEY)
    ]
    return [
        f"{key_hash} & {2**WORD_BITS - 1} AS _word",
        f"{' | '.join(bitmasks)} AS _bits",
    ]
