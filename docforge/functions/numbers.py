"""Convert decimals to the integer and double types that a search index supports."""

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = {32: "int", 64: "bigint"}


class OverflowPolicy(str, Enum):
    """How to handle an integer that overflows its target type. Values never wrap around."""

    ERROR = "error"
    NULL = "null"


def fits_integer(number: Column, bits: int) -> Column:
    """Check whether an integral value fits a signed integer of ``bits`` bits. Null input returns null."""
    return number.between(-(2 ** (bits - 1)), 2 ** (bits - 1) - 1)


def narrow_integer(
    number: Column,
    bits: int = 64,
    on_overflow: OverflowPolicy = OverflowPolicy.ERROR,
    label: str = "value",
) -> Column:
    """Cast an integral value to a 32- or 64-bit integer, independently of the session's ANSI mode.

    ``label`` identifies the field in the overflow error message.
    """
    if bits not in INTEGER_TYPES:
        raise ValueError(f"bits must be one of {sorted(INTEGER_TYPES)}, not {bits}")
    narrowed = F.when(fits_integer(number, bits), number.cast(INTEGER_TYPES[bits]))
    if OverflowPolicy(on_overflow) is OverflowPolicy.NULL:
        return narrowed
    message = F.concat(
        F.lit(f"{label} does not fit {bits} bits: "), number.cast("string")
    )
    return narrowed.when(number.isNotNull(), F.raise_error(message))


def bits_needed(number: Column) -> Column:
    """Return the smallest bit width (32, 64 or 128) that fits an integral value. Null input returns null."""
    return (
        F.when(fits_integer(number, 32), 32)
        .when(fits_integer(number, 64), 64)
        .when(number.isNotNull(), 128)
    )
