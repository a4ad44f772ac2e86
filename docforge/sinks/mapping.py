"""Convert search index mappings from their JSON form to Spark schemas."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from docforge.errors import ConfigError, FieldError

# Spark type for each index field type. Timestamps are represented as strings.
FIELD_TYPES = {
    "keyword": StringType(),
    "text": StringType(),
    "date": StringType(),
    "boolean": BooleanType(),
    "byte": ByteType(),
    "short": ShortType(),
    "integer": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "binary": BinaryType(),
}

# Date formats with no time component.
DAY_FORMATS = ("date", "strict_date", "yyyy-MM-dd")

# The index setting that limits nested objects per document, and the search service's default for it.
NESTED_LIMIT_SETTING = "index.mapping.nested_objects.limit"
DEFAULT_NESTED_LIMIT = 10_000


def mapping_schema(index_definition: Mapping[str, Any]) -> StructType:
    """Return the document schema for an index definition, preserving field order.

    A ``nested`` field becomes an array of structs. Index mappings do not distinguish scalars from arrays, so any
    other array field must be marked with ``"meta": {"list": "true"}``.
    """
    try:
        return _object_type(index_definition["mappings"], "")
    except (KeyError, TypeError, AttributeError) as error:
        raise ConfigError(
            f"not an index definition with mappings and properties: {error!r}"
        ) from error


def with_nested_objects_limit(
    documents: DataFrame, index_definition: Mapping[str, Any]
) -> Mapping[str, Any]:
    """Return the index definition with a nested object limit high enough for every document.

    A single rejected document would fail the whole load. An explicitly configured limit is never increased:
    exceeding it raises ``FieldError`` before anything is sent.
    """
    counts = _nested_counts(index_definition["mappings"], F.struct("*"))
    max_count = (documents.agg(F.max(sum(counts))).first()[0] or 0) if counts else 0
    settings = index_definition.get("settings", {})
    if max_count <= int(settings.get(NESTED_LIMIT_SETTING, DEFAULT_NESTED_LIMIT)):
        return index_definition
    if NESTED_LIMIT_SETTING in settings:
        raise FieldError(
            f"a document has {max_count} nested objects, which is more than {NESTED_LIMIT_SETTING} allows"
        )
    return {
        **index_definition,
        "settings": {**settings, NESTED_LIMIT_SETTING: max_count},
    }


def _nested_counts(definition: Mapping[str, Any], struct_col: Column) -> list[Column]:
    """Return expressions that count the nested objects in a struct's fields, at any depth."""
    counts = []
    for name, field in definition.get("properties", {}).items():
        if _is_list(field) and "properties" in field:
            counts.append(_count_nested_in_array(field, struct_col[name]))
        else:
            counts += _nested_counts(field, struct_col[name])
    return counts


def _count_nested_in_array(field: Mapping[str, Any], array_col: Column) -> Column:
    increment = int(field.get("type") == "nested")
    total = F.aggregate(
        array_col,
        F.lit(0),
        lambda acc, x: sum(_nested_counts(field, x), acc + increment),
    )
    return F.coalesce(total, F.lit(0))


def _is_list(definition: Mapping[str, Any]) -> bool:
    return (
        definition.get("type") == "nested"
        or definition.get("meta", {}).get("list") == "true"
    )


def _object_type(definition: Mapping[str, Any], prefix: str) -> StructType:
    properties = definition["properties"].items()
    return StructType(
        [
            StructField(name, _field_type(field, prefix + name))
            for name, field in properties
        ]
    )


def _field_type(definition: Mapping[str, Any], path: str) -> DataType:
    mapping_type = definition.get("type", "object")
    if mapping_type in ("object", "nested"):
        spark_type = _object_type(definition, f"{path}.")
    elif mapping_type == "date" and definition.get("format") in DAY_FORMATS:
        spark_type = DateType()
    elif mapping_type in FIELD_TYPES:
        spark_type = FIELD_TYPES[mapping_type]
    else:
        raise ConfigError(f"field {path} has the unsupported type {mapping_type!r}")
    return ArrayType(spark_type) if _is_list(definition) else spark_type
