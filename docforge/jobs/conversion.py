"""Jobs that convert warehouse rows to index-compatible types, field names and JSON."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docforge.functions.numbers import OverflowPolicy, narrow_integer
from docforge.functions.serialize import json_document, null_fields
from docforge.indexes.catalog import COURSE_ID, course_documents
from docforge.indexes.roles import PATH_FIELDS
from docforge.operators.fields import conform_to_schema, rename_columns
from docforge.operators.normalize import normalize_types
from docforge.plans.config import BUNDLED_PREFIX, read_json
from docforge.sinks.documents import Writer
from docforge.sinks.mapping import mapping_schema
from docforge.sources.connection import read_table
from docforge.storage import new_folder_path

PATH_MAPPING = f"{BUNDLED_PREFIX}mappings/role_paths.json"


def normalize_document_types(
    spark: SparkSession, data_dir: str, table: str = "course_changes"
) -> DataFrame:
    """Convert every timestamp, date and decimal column of a table to a type supported by the search index."""
    return normalize_types(read_table(spark, data_dir, table), OverflowPolicy.NULL)


def narrow_whole_decimals(
    spark: SparkSession,
    data_dir: str,
    on_overflow: OverflowPolicy = OverflowPolicy.NULL,
) -> DataFrame:
    """Cast each event number to 32-bit and 64-bit integers, and report which type it overflows, if any."""
    df = read_table(spark, data_dir, "courses").select(COURSE_ID, "event_number")
    for col_name, bits in {"as_int": 32, "as_bigint": 64}.items():
        df = df.withColumn(
            col_name,
            narrow_integer(F.col("event_number"), bits, on_overflow, "event_number"),
        )
    overflow_expr = """CASE WHEN event_number IS NULL OR as_int IS NOT NULL THEN 'none'
                       WHEN as_bigint IS NOT NULL THEN 'over_32' ELSE 'over_64' END"""
    return df.withColumn("overflow", F.expr(overflow_expr))


def conform_to_index_mapping(
    spark: SparkSession, data_dir: str, mapping: str = PATH_MAPPING
) -> DataFrame:
    """Rename the role path columns and conform them to the field order and types of a mapping file."""
    paths_df = rename_columns(read_table(spark, data_dir, "role_paths"), PATH_FIELDS)
    return conform_to_schema(paths_df, mapping_schema(read_json(mapping, spark)))


def catalog_json_documents(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write the course rows as JSON Lines, and return each line with the names of its null fields."""
    documents_df = course_documents(read_table(spark, data_dir, "courses"))
    json_df = documents_df.select(
        "trainingObjectId",
        json_document(documents_df.columns).alias("document"),
        null_fields(documents_df.columns).alias("null_fields"),
    )
    Writer("text", "errorifexists").save(
        json_df.select("document"), target_dir or new_folder_path(spark, "course-lines")
    )
    return json_df
