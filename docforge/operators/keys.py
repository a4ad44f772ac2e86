"""Per-key deduplication, mode and top-N selection.

Spark applies a ``row_number`` limit in each task before the shuffle and again after it, so only a few
rows are shuffled even for a hot key.
"""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docforge.functions.names import quoted
from docforge.operators.joins import Key, key_columns, drop_null_keys


class MissingIdPolicy(str, Enum):
    """How to handle documents with a null ID."""

    ERROR = "error"
    DROP = "drop"


def deduplicate_by_key(
    df: DataFrame, key: Key, order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per key, sorting descending by the ``order_by`` SQL expressions and then all columns.

    Nulls sort last and strings compare by code point, so the result does not depend on input order.
    """
    partition_sql = ", ".join(map(quoted, key_columns(key)))
    order_sql = ", ".join(
        f"{expr} DESC NULLS LAST" for expr in (*order_by, *map(quoted, df.columns))
    )
    ranked = df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {partition_sql} ORDER BY {order_sql}) AS _rank",
    )
    return ranked.filter("_rank = 1").drop("_rank")


def deduplicate_documents(
    documents: DataFrame,
    id_field: str,
    order_by: Sequence[str] = (),
    on_missing_id: MissingIdPolicy = MissingIdPolicy.ERROR,
) -> DataFrame:
    """Keep one document per ID, so that the indexed result does not depend on write order."""
    if MissingIdPolicy(on_missing_id) is MissingIdPolicy.DROP:
        return deduplicate_by_key(
            drop_null_keys(documents, id_field), id_field, order_by
        )
    validated_id = F.coalesce(id_field, F.raise_error(f"a document has no {id_field}"))
    return deduplicate_by_key(
        documents.withColumn(id_field, validated_id), id_field, order_by
    )


def mode_per_key(df: DataFrame, key: Key, column: str) -> DataFrame:
    """Return the most frequent non-null value of ``column`` per key, or null if none. Ties go to the smallest value."""
    counts = df.groupBy(*key_columns(key), column).agg(F.count(column).alias("_rows"))
    mode = F.min(F.struct(-F.col("_rows"), column))[column]
    return counts.groupBy(*key_columns(key)).agg(mode.alias(column))


def top_n_per_key(
    df: DataFrame, key: Key, order_by: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key sorted by ``order_by``, with a 1-based row number in ``position``."""
    position = F.row_number().over(
        Window.partitionBy(*key_columns(key)).orderBy(*order_by)
    )
    return df.withColumn("position", position).filter(F.col("position") <= n)
