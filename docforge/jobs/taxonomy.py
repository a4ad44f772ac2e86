"""Tag analysis jobs: taxonomy tree, facet counts, related tags and spelling variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docforge.functions.tag_paths import normalize_tag, join_levels, tag_levels
from docforge.indexes.catalog import CATALOG, COURSE_ID
from docforge.operators.cooccurrence import top_cooccurring_items
from docforge.operators.joins import lookup_join, semi_join, drop_null_keys
from docforge.sources.connection import read_table, read_tables
from docforge.sources.schemas import TAG_COLUMN, TAG_FIELD
from docforge.storage import materialize

FLAT_FACETS = ["trainingType", "deliveryMethod", "courseLevel", "trainingProvider"]


def _distinct_course_tags(tags: DataFrame) -> DataFrame:
    """Return distinct non-null (course, tag) pairs. Call this before joining to avoid shuffling duplicates."""
    return (
        drop_null_keys(tags, [COURSE_ID, TAG_COLUMN])
        .select(COURSE_ID, TAG_COLUMN)
        .distinct()
    )


def taxonomy_node_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand tag paths into a tree, with direct and subtree course counts for every node."""
    tables = read_tables(spark, data_dir, "courses", "course_tags")
    course_tags = semi_join(
        _distinct_course_tags(tables["course_tags"]), tables["courses"], COURSE_ID
    )
    levels = course_tags.select(
        COURSE_ID, tag_levels(F.col(TAG_COLUMN)).alias("levels")
    )
    # With an inner explode, Spark would push down a non-empty filter and split every raw tag row as well.
    exploded = levels.selectExpr(
        "*", "posexplode_outer(levels) AS (above, name)"
    ).filter("name IS NOT NULL")
    path_nodes = exploded.select(
        COURSE_ID,
        F.nullif(join_levels(F.expr("slice(levels, 1, above)")), F.lit("")).alias(
            "parent"
        ),
        "name",
        F.expr("above + 1 AS depth"),
        F.expr("above + 1 = size(levels) AS ends_here"),
    )
    node_key = ["parent", "name", "depth"]
    node_courses = path_nodes.groupBy(*node_key, COURSE_ID).agg(
        F.expr("max(ends_here) AS ends_here")
    )
    counts = node_courses.groupBy(*node_key).agg(
        F.expr("count_if(ends_here) AS direct_courses"),
        F.expr("count(*) AS total_courses"),
    )
    node_path = join_levels(F.array("parent", "name")).alias("node")
    return counts.select(
        node_path, "parent", "depth", "direct_courses", "total_courses"
    )


def catalog_facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected document count for each facet value in the course index."""
    tables = read_tables(spark, data_dir, "courses", "course_tags")
    flat = (
        CATALOG.shape.parent.rows(tables)
        .unpivot([], FLAT_FACETS, "facet", "value")
        .selectExpr("*", "1L AS count")
    )
    version_counts = tables["courses"].groupBy(COURSE_ID).count()
    course_tags = lookup_join(
        _distinct_course_tags(tables["course_tags"]), version_counts, COURSE_ID, "inner"
    )
    facet_values = flat.union(course_tags.select(F.lit(TAG_FIELD), TAG_COLUMN, "count"))
    return (
        drop_null_keys(facet_values, "value")
        .groupBy("facet", "value")
        .agg(F.sum("count").alias("documents"))
    )


def related_tags(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the top co-occurring tags for each tag, ranked by number of shared courses."""
    tables = read_tables(spark, data_dir, "courses", "course_tags")
    course_tags = semi_join(
        _distinct_course_tags(tables["course_tags"]), tables["courses"], COURSE_ID
    )
    return top_cooccurring_items(course_tags, count).toDF(
        "tag", "position", "related_tag", "shared_courses"
    )


def tag_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case and whitespace variants that split a tag across facet values, and its most frequent spelling."""
    tags = drop_null_keys(read_table(spark, data_dir, "course_tags"), TAG_COLUMN)
    counts = tags.groupBy(F.col(TAG_COLUMN).alias("spelling")).agg(
        F.count("*").alias("row_count")
    )
    spellings = materialize(
        counts.select(
            "spelling", normalize_tag(F.col("spelling")).alias("folded"), "row_count"
        )
    )
    preferred = F.expr("min(struct(-row_count, spelling)).spelling AS preferred")
    groups = spellings.groupBy("folded").agg(preferred, F.count("*").alias("spellings"))
    return lookup_join(
        spellings,
        groups.filter("spellings > 1 AND folded <> ''").drop("spellings"),
        "folded",
        "inner",
    )
