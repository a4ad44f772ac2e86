"""Skew-tolerant joins against lookup tables.

Adaptive query execution (AQE) splits a skewed join partition only if both inputs come directly from a shuffle
and no downstream operator relies on the join's partitioning. An adjacent aggregation or join on the same key
prevents this: Spark reuses the partitioning and sends all rows of a hot key to one task. Each join here
therefore adds a redundant join key that encodes only whether the key is null. This does not affect the
result, but gives the join its own partitioning, which AQE can split.

These joins use no broadcast hints. Spark broadcasts only below its size threshold.
"""

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docforge.functions.names import quoted

Key = str | Sequence[str]


def key_columns(key: Key) -> list[str]:
    """Normalize a single or composite key to a list of column names."""
    return [key] if isinstance(key, str) else list(key)


def drop_null_keys(df: DataFrame, key: Key) -> DataFrame:
    """Drop rows with a null in any ``key`` column."""
    return df.filter(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in key_columns(key))
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Key,
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join the non-key columns of ``lookup_df`` onto ``df``, preserving column order.

    Null keys never match unless ``match_nulls`` enables null-safe equality.
    """
    key_aliases = {
        name: f"_lookup_{index}" for index, name in enumerate(key_columns(on))
    }
    equality_op = "<=>" if match_nulls else "="
    marker = zlib.crc32(repr((how, lookup_df.columns)).encode())
    left_keys = list(map(quoted, key_aliases))
    right_keys = list(key_aliases.values())
    conditions = [
        f"{left_key} {equality_op} {right_key}"
        for left_key, right_key in zip(left_keys, right_keys)
    ]
    conditions.append(
        f"if({left_keys[0]} IS NULL, 0, {marker}) = if({right_keys[0]} IS NULL, 0, {marker})"
    )
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), F.expr(" AND ".join(conditions)), how
    ).drop(*right_keys)


def semi_join(
    df: DataFrame, keys_df: DataFrame, on: Key, match_nulls: bool = False
) -> DataFrame:
    """Return the rows of ``df`` whose key is in ``keys_df`` (left semi join)."""
    return lookup_join(df, _distinct_keys(keys_df, on), on, "left_semi", match_nulls)


def unmatched(
    df: DataFrame, keys_df: DataFrame, on: Key, match_nulls: bool = False
) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``keys_df`` (left anti join)."""
    return lookup_join(df, _distinct_keys(keys_df, on), on, "left_anti", match_nulls)


def _distinct_keys(df: DataFrame, key: Key) -> DataFrame:
    return df.selectExpr(*map(quoted, key_columns(key))).distinct()
