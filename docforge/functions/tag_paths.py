"""Parse and normalize tag paths: a tag type followed by its hierarchy levels, e.g. ``Subject > Finance > Tax``."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def tag_levels(tag_path: Column) -> Column:
    """Split a tag path on ``>``, trimming each level and dropping empty ones."""
    return F.array_remove(
        F.transform(F.split(tag_path, ">"), lambda level: F.trim(level)), ""
    )


def join_levels(levels: Column) -> Column:
    """Join levels into a tag path with the standard separator."""
    return F.array_join(levels, " > ")


def normalize_tag(tag_path: Column) -> Column:
    """Normalize a tag path to lowercase with standard spacing around separators."""
    return F.lower(join_levels(tag_levels(tag_path)))
