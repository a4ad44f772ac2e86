"""Corpus helpers shared by all operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docforge.functions.names import quoted


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any special characters."""
    return F.col(quoted(name))


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(column(name).cast("string"), F.lit(""))


def select_texts(
    docs: DataFrame, id_col: str, text_col: str, *extras: Column
) -> DataFrame:
    """Select ``doc_id``, ``text`` and any extra columns from rows with a non-null id."""
    valid_docs = docs.filter(column(id_col).isNotNull())
    return valid_docs.select(
        column(id_col).cast("long").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
        *extras
    )


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to a narrow per-document table that will be joined to the texts.

    The table grows with the corpus, so it must not be broadcast. Hashing each partition avoids sorting the texts.
    """
    return df.hint("shuffle_hash")


def exclude_documents(
    docs: DataFrame, excluded_docs: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose id is non-null and not a ``doc_id`` in ``excluded_docs``."""
    ids = hint_shuffle_hash(excluded_docs.select(F.col("doc_id").alias(id_col)))
    return (
        docs.filter(column(id_col).isNotNull())
        .join(ids, id_col, "left_anti")
        .select(*map(column, docs.columns))
    )


def fold(doc_id: Column, num_folds: int) -> Column:
    """Assign each id a deterministic fold in ``[0, num_folds)`` for train/holdout splits."""
    return F.crc32(doc_id.cast("string")) % num_folds


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
