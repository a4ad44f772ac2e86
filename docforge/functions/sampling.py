"""Deterministic hash-based sampling by key."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_sampled(key: Column, fraction: float, seed: int) -> Column:
    """Return true for approximately ``fraction`` of the non-null keys.

    The result depends only on the key and the seed, so related tables are sampled consistently without a join.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    normalized_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / 2**53
    return key.isNotNull() & (normalized_hash < fraction)
