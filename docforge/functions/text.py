"""Text size and tokenization helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from docforge.functions.names import quoted

MARKUP = r"</?[a-zA-Z][^<>]*>|&#?\w+;"
WORD = r"[\p{L}\p{M}\p{N}]+"


def text_columns(schema: StructType) -> list[str]:
    """Return the names of the top-level string columns."""
    return [field.name for field in schema if isinstance(field.dataType, StringType)]


def _text_size_exprs(schema: StructType) -> list[str]:
    return [
        f"bigint(coalesce(octet_length({quoted(name)}), 0))"
        for name in text_columns(schema)
    ]


def total_text_size(schema: StructType) -> Column:
    """Return the total size of a row's string columns in UTF-8 bytes. Nulls count as 0."""
    return F.expr(" + ".join(["0L", *_text_size_exprs(schema)]))


def longest_text_size(schema: StructType) -> Column:
    """Return the size of a row's longest string column in UTF-8 bytes."""
    return F.expr(f"array_max(array({', '.join(['0L', *_text_size_exprs(schema)])}))")


def is_blank(text: Column) -> Column:
    """Check whether text is empty or contains only spaces. Null input returns null."""
    return F.trim(text) == ""


def distinct_words(*texts: Column | str) -> Column:
    """Tokenize texts in any script into distinct lowercase words, after stripping HTML tags and entities."""
    plain_text = F.lower(F.regexp_replace(F.concat_ws(" ", *texts), MARKUP, " "))
    return F.array_distinct(F.regexp_extract_all(plain_text, F.lit(WORD), 0))
