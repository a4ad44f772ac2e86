"""Rename columns to document field names and conform them to an index schema."""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    ShortType,
    StringType,
    StructType,
)

from docforge.errors import FieldError
from docforge.functions.names import quoted
from docforge.operators.normalize import TIME_CONVERSIONS, Conversion, as_text

FieldNames = Sequence[str] | Mapping[str, str]

# Lossless widening conversions for each numeric type.
WIDER_TYPES = {
    ByteType: (ShortType, IntegerType, LongType, FloatType, DoubleType),
    ShortType: (IntegerType, LongType, FloatType, DoubleType),
    IntegerType: (LongType, DoubleType),
    FloatType: (DoubleType,),
}
TYPES_WITH_TEXT_FORM = (IntegralType, DecimalType, BooleanType, *TIME_CONVERSIONS)


def rename_columns(df: DataFrame, names: FieldNames) -> DataFrame:
    """Rename all columns by position, or a subset using an old-to-new mapping.

    Raises ``FieldError`` for a list of the wrong length, an unknown column or a duplicate output name,
    any of which would silently mislabel fields.
    """
    if isinstance(names, Mapping):
        if unknown := [name for name in names if name not in df.columns]:
            raise FieldError(f"cannot rename unknown columns {unknown}")
        names = [names.get(name, name) for name in df.columns]
    if len(names) != len(df.columns):
        raise FieldError(
            f"{len(names)} field names for {len(df.columns)} columns {df.columns}"
        )
    if duplicates := _find_duplicate_names(names):
        raise FieldError(f"field names occur twice: {duplicates}")
    return df.toDF(*names)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast the fields of ``df`` to ``schema``, matching by exact name at every nesting level.

    Only lossless conversions are applied. Missing, extra and incompatible fields are all reported
    in a single ``FieldError`` before any data is read.
    """
    errors: list[str] = []
    conversions = _build_field_conversions(df.schema, schema, "", errors)
    if errors:
        raise FieldError("documents do not match the mapping: " + "; ".join(errors))
    if df.schema.simpleString() == schema.simpleString():
        return df
    return df.select(
        *[
            convert(F.col(quoted(name))).alias(name)
            for name, convert in conversions.items()
        ]
    )


def _find_duplicate_names(names: Sequence[str]) -> list[str]:
    counts = Counter(name.lower() for name in names)
    return sorted({name for name in names if counts[name.lower()] > 1})


def _build_field_conversions(
    source: StructType, target: StructType, prefix: str, errors: list[str]
) -> dict[str, Conversion]:
    errors += [
        f"missing field {prefix}{name}"
        for name in target.names
        if name not in source.names
    ]
    errors += [
        f"extra field {prefix}{name}"
        for name in source.names
        if name not in target.names
    ]
    errors += [
        f"repeated field {prefix}{name}" for name in _find_duplicate_names(source.names)
    ]
    return {
        field.name: _build_conversion(
            source[field.name].dataType, field.dataType, prefix + field.name, errors
        )
        for field in target
        if field.name in source.names
    }


def _build_conversion(
    source: DataType, target: DataType, path: str, errors: list[str]
) -> Conversion:
    if source.simpleString() == target.simpleString():
        return lambda value: value
    if isinstance(source, StructType) and isinstance(target, StructType):
        conversions = _build_field_conversions(source, target, f"{path}.", errors)
        return lambda value: F.when(
            value.isNotNull(),
            F.struct(
                *[
                    convert(value[name]).alias(name)
                    for name, convert in conversions.items()
                ]
            ),
        )
    if isinstance(source, ArrayType) and isinstance(target, ArrayType):
        convert_element = _build_conversion(
            source.elementType, target.elementType, path, errors
        )
        return lambda value: F.transform(value, convert_element)
    if isinstance(target, StringType) and isinstance(source, TYPES_WITH_TEXT_FORM):
        return lambda value: as_text(value, source)
    if not isinstance(target, WIDER_TYPES.get(type(source), ())):
        errors.append(
            f"field {path} is {source.simpleString()} and cannot become {target.simpleString()}"
        )
    return lambda value: value.cast(target)
