"""Conversion of warehouse data types to search document types."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from docforge.functions.names import quoted
from docforge.functions.numbers import OverflowPolicy, narrow_integer
from docforge.functions.times import iso_date, iso_instant, iso_zoneless

Conversion = Callable[[Column], Column]

TIME_CONVERSIONS: dict[type, Conversion] = {
    DateType: iso_date,
    TimestampNTZType: iso_zoneless,
    TimestampType: iso_instant,
}


def normalize_types(
    df: DataFrame,
    on_overflow: OverflowPolicy = OverflowPolicy.ERROR,
    integer_bits: int = 64,
) -> DataFrame:
    """Recursively convert timestamps, dates and decimals, preserving field names and order.

    Timestamps and dates become UTC strings. Decimals of scale 0 become integers of ``integer_bits`` bits and
    other decimals become doubles, based on the declared type rather than the value. The conversion is idempotent.
    """

    def build_converter(data_type: DataType, path: str) -> Conversion | None:
        match data_type:
            case DecimalType(scale=0):
                return lambda column: narrow_integer(
                    column, integer_bits, on_overflow, path
                )
            case DecimalType():
                return lambda column: column.cast("double")
            case ArrayType() if convert_element := build_converter(
                data_type.elementType, path
            ):
                return lambda column: F.transform(column, convert_element)
            case MapType() if convert_value := build_converter(
                data_type.valueType, path
            ):
                return lambda column: F.transform_values(
                    column, lambda _, value: convert_value(value)
                )
            case StructType() if field_converters := build_field_converters(
                data_type, f"{path}."
            ):
                return lambda column: _convert_fields(column, field_converters)
        return TIME_CONVERSIONS.get(type(data_type))

    def build_field_converters(
        schema: StructType, prefix: str = ""
    ) -> dict[str, Conversion]:
        converters = {
            field.name: build_converter(field.dataType, prefix + field.name)
            for field in schema
        }
        return {name: convert for name, convert in converters.items() if convert}

    converted = {
        name: convert(F.col(quoted(name)))
        for name, convert in build_field_converters(df.schema).items()
    }
    return df.withColumns(converted) if converted else df


def _convert_fields(struct: Column, converters: dict[str, Conversion]) -> Column:
    converted = struct
    for name, convert in converters.items():
        converted = converted.withField(quoted(name), convert(struct[name]))
    return converted


def as_text(value: Column, data_type: DataType) -> Column:
    """Format a scalar as a document string, with timestamps in UTC and numbers in plain notation."""
    convert = TIME_CONVERSIONS.get(type(data_type))
    return convert(value) if convert else value.cast("string")
