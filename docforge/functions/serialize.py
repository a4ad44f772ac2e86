"""Serialize rows to JSON."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from docforge.functions.names import quoted

EXPLICIT_NULLS = {"ignoreNullFields": "false"}

# to_json truncates timestamps to milliseconds by default.
_FULL_PRECISION = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def to_struct(columns: Sequence[str]) -> Column:
    """Combine the given columns into a struct."""
    return F.expr(f"struct({', '.join(map(quoted, columns))})")


def json_document(columns: Sequence[str]) -> Column:
    """Serialize the given columns as a single-line JSON object with explicit nulls."""
    return F.to_json(to_struct(columns), EXPLICIT_NULLS)


def null_fields(columns: Sequence[str]) -> Column:
    """Return an array of the names of the columns that are null, in the given order."""
    return F.array_compact(
        F.array(*[F.when(F.isnull(quoted(name)), name) for name in columns])
    )


def fingerprint(columns: Sequence[str]) -> Column:
    """Hash the given columns to a 32-byte SHA-256 digest, so wide rows can be compared without shuffling them."""
    return F.unhex(
        F.sha2(F.to_json(to_struct(columns), EXPLICIT_NULLS | _FULL_PRECISION), 256)
    )
