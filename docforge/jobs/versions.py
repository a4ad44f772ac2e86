"""Jobs that resolve course version lineage from replacement links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docforge.indexes.catalog import COURSE_ID
from docforge.operators.graph import connected_components, resolve_roots
from docforge.operators.joins import lookup_join, semi_join, drop_null_keys
from docforge.sources.connection import read_table


def replacement_links(courses: DataFrame) -> DataFrame:
    """Return (course id, ``replaces``) edges, excluding self-references and references to missing courses."""
    edges = courses.selectExpr(COURSE_ID, "training_version_relationship AS replaces")
    return semi_join(
        edges.filter(f"replaces <> {COURSE_ID}"),
        courses.selectExpr(f"{COURSE_ID} AS replaces"),
        "replaces",
    )


def course_replacement_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each course to the root of its replacement chain and flag courses whose chain has a cycle."""
    courses = drop_null_keys(read_table(spark, data_dir, "courses"), COURSE_ID)
    edges = replacement_links(courses).groupBy(COURSE_ID).agg(F.min("replaces"))
    roots = resolve_roots(edges).toDF(COURSE_ID, "replaces", "root", "steps")
    return (
        courses.select(COURSE_ID)
        .distinct()
        .join(roots, COURSE_ID, "left")
        .selectExpr(
            COURSE_ID,
            "replaces",
            f"if(replaces IS NULL, {COURSE_ID}, root) AS root_id",
            "if(replaces IS NULL, 0, int(steps)) AS depth",
            "replaces IS NOT NULL AND root IS NULL AS cyclic",
        )
    )


def course_version_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group courses into families by connected component, so search can collapse each family to its newest course."""
    courses = drop_null_keys(read_table(spark, data_dir, "courses"), COURSE_ID)
    components = connected_components(replacement_links(courses)).toDF(
        COURSE_ID, "family_id"
    )
    updated = courses.groupBy(COURSE_ID).agg(F.max("update_date").alias("updated"))
    members = updated.join(components, COURSE_ID, "left").withColumn(
        "family_id", F.coalesce("family_id", COURSE_ID)
    )

    age_expr = (
        "timestampdiff(MICROSECOND, updated, TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    )
    newest_id = F.expr(
        f"min(struct(updated IS NULL, {age_expr}, {COURSE_ID})).{COURSE_ID} AS newest_id"
    )
    families = members.groupBy("family_id").agg(
        F.count("*").alias("family_size"), newest_id
    )
    return lookup_join(members.drop("updated"), families, "family_id")
