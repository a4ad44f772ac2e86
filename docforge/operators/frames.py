"""Helpers for creating and unioning DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# DataFrames keyed by table or view name.
Frames = Mapping[str, DataFrame]


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets Spark evaluate it without launching any tasks."""
    return spark.createDataFrame([], schema).limit(0)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def union_with_label(label_column: str, frames: Frames) -> DataFrame:
    """Union DataFrames, prepending ``label_column`` with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*") for name, df in frames.items()
    )
