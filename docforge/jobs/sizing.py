"""Jobs that profile the source tables to help choose mappings and batch limits before a load."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docforge.indexes.catalog import COURSE_ID, document_sizes
from docforge.jobs.extracts import SOURCE_TABLES
from docforge.operators.frames import union_with_label
from docforge.operators.profile import (
    estimate_cardinalities,
    find_heavy_hitters,
    profile_columns,
    size_percentiles,
)
from docforge.sources.connection import read_table, read_tables
from docforge.sources.schemas import TAG_COLUMN


def profile_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column: null count, blank count, maximum string length and required integer width."""
    tables = read_tables(spark, data_dir, *SOURCE_TABLES)
    return union_with_label(
        "table_name", {name: profile_columns(df) for name, df in tables.items()}
    )


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every string column to identify candidate facet fields."""
    tables = read_tables(spark, data_dir, *SOURCE_TABLES)
    return union_with_label(
        "table_name", {name: estimate_cardinalities(df) for name, df in tables.items()}
    )


def largest_documents(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Return the largest catalog documents, which are the most likely to exceed a request size limit."""
    sizes = document_sizes(read_tables(spark, data_dir, "courses", "course_tags"))
    sort_order = [F.desc("total_bytes"), F.asc_nulls_last(COURSE_ID)]
    largest = sizes.orderBy(*sort_order).limit(count)
    # The limit runs as a top-N per task, and this unpartitioned window receives at most ``count`` rows.
    position = F.row_number().over(Window.orderBy(*sort_order)).alias("position")
    return largest.select(
        position,
        F.col(COURSE_ID).alias("trainingObjectId"),
        "total_bytes",
        "tag_bytes",
        "tag_count",
    )


def approx_document_size_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate document size percentiles per source system."""
    sizes = document_sizes(read_tables(spark, data_dir, "courses", "course_tags"))
    quantiles = size_percentiles(sizes, "source_system", "total_bytes", percentiles)
    return quantiles.toDF("source_system", "percentile", "documents", "size_bytes")


def approx_heavy_tag_keys(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find heavy-hitter course ids and tags in the tag table, an early sign of oversized arrays."""
    heavy_hitters = find_heavy_hitters(
        read_table(spark, data_dir, "course_tags"), [COURSE_ID, TAG_COLUMN], share
    )
    return heavy_hitters.withColumnRenamed("rows", "estimated_rows")
