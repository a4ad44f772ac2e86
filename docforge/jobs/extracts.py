"""Jobs that extract warehouse data using source queries, full table reads and SQL steps."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from docforge.indexes.roles import ROLE_TABLES
from docforge.operators.normalize import normalize_types
from docforge.sources.connection import Connection
from docforge.sources.schemas import TAG_FIELD
from docforge.sources.views import (
    Source,
    SqlStep,
    summarize_views,
    naming_failures,
    open_views,
    run_sql_steps,
)
from docforge.storage import materialize

SOURCE_TABLES = ("courses", "course_tags", *ROLE_TABLES)

COURSE_EXTRACT = Source(
    "course_extract",
    query="SELECT training_object_id, training_title, event_number, training_price, update_date FROM {courses}",
)

# The second step pre-aggregates identical tags into counts before grouping by course, to avoid shuffling duplicates.
TAG_GROUP_STEPS = (
    SqlStep(
        "tag_groups",
        f"SELECT * FROM course_tags AS tags (trainingObjectId, {TAG_FIELD}, updateDate)",
    ),
    SqlStep(
        "tag_groups",
        f"""
        SELECT trainingObjectId,
               flatten(transform(sort_array(collect_list(struct(tag, copies))),
                                 run -> array_repeat(run.tag, int(run.copies)))) AS trainingTaxonomies,
               max(newest) AS updateDate
        FROM (SELECT trainingObjectId, struct({TAG_FIELD}) AS tag,
                     count(*) AS copies, max(updateDate) AS newest
              FROM tag_groups
              GROUP BY trainingObjectId, {TAG_FIELD})
        GROUP BY trainingObjectId
        """,
    ),
)


def extract_source_query(
    spark: SparkSession,
    data_dir: str,
    source: Source = COURSE_EXTRACT,
    format: str = "parquet",
    pushdown: bool = False,
    options: Mapping[str, str] | None = None,
    no_pushdown_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Extract course columns with a source query, preserving the source types. Pushdown is off by default.

    The query runs once, eagerly. Its materialized result is registered as the source's temp view for downstream SQL.
    """
    source_df = source.read(
        spark,
        Connection(
            format, data_dir, options or {}, pushdown, no_pushdown_options or {}
        ),
    )
    with naming_failures(source.view):
        extract_df = materialize(source_df)
    extract_df.createOrReplaceTempView(source.view)
    return extract_df


def load_table_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the five source tables as views, caching the tags, and return their columns and row counts."""
    sources = [Source(table, cache=table == "course_tags") for table in SOURCE_TABLES]
    with open_views(spark, Connection(location=data_dir), sources) as views:
        return materialize(summarize_views(views))


def staged_sql_tag_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tags into one array per course ID in two SQL steps. The second step replaces its input view."""
    with open_views(spark, Connection(location=data_dir), [Source("course_tags")]):
        run_sql_steps(spark, TAG_GROUP_STEPS)
        tag_groups_df = normalize_types(spark.table("tag_groups"))
        tag_groups_df.createOrReplaceTempView("tag_groups")
        return tag_groups_df
