"""Jobs that build course catalog documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docforge.functions.numbers import fits_integer
from docforge.functions.sampling import is_sampled
from docforge.functions.text import is_blank, longest_text_size
from docforge.indexes.catalog import (
    CATALOG,
    COURSE_ID,
    course_documents,
    latest_versions,
)
from docforge.operators.changes import upserted_rows
from docforge.operators.fields import rename_columns
from docforge.operators.joins import semi_join, drop_null_keys
from docforge.operators.nesting import (
    Children,
    LastUpdate,
    attach_children,
    nest_children,
    nest_in_pages,
)
from docforge.sinks.documents import Writer, read_documents
from docforge.sinks.snapshots import Target
from docforge.sources.connection import Connection, read_table, read_tables
from docforge.sources.schemas import TAG_FIELD
from docforge.storage import new_folder_path

# Maximum size of a single term in the search index.
MAX_FIELD_BYTES = 32_766


def export_course_catalog(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish one document per course row, with its tags and last-update time, and return the current snapshot."""
    target = CATALOG.target(spark, target_dir)
    CATALOG.run(Connection(location=data_dir), target)
    return target.read()


def keyed_catalog_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one catalog document per course from its latest version, so the course ID is a unique key."""
    tables = read_tables(spark, data_dir, "courses", "course_tags")
    latest_df = latest_versions(tables["courses"], newestVersion=F.max("update_date"))
    courses_df = rename_columns(
        latest_df, [*CATALOG.shape.parent.fields, "newestVersion"]
    )
    tags = CATALOG.shape.children(tables)
    last_update = LastUpdate("newestVersion", "lastUpdateDate")
    documents_df = attach_children(
        courses_df, "trainingObjectId", tags, last_update, unique=True
    )
    return CATALOG.convert(documents_df.drop("newestVersion"))


def course_version_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one document per course with two arrays: all versions, and distinct tags with their latest update time."""
    tables = read_tables(spark, data_dir, "courses", "course_tags")
    key = "trainingObjectId"
    version_fields = [
        "updateDate",
        "trainingTitle",
        "eventNumber",
        "trainingPrice",
        "createDate",
    ]
    versions_df = nest_children(
        Children(course_documents(tables["courses"]), key, version_fields, "versions")
    )

    tags_df = drop_null_keys(CATALOG.shape.child.rows(tables), TAG_FIELD)
    latest_tags_df = CATALOG.convert(
        tags_df.groupBy(key, TAG_FIELD).agg(F.max("updateDate").alias("updateDate"))
    )
    nested_tags_df = nest_children(
        Children(latest_tags_df, key, [TAG_FIELD, "updateDate"], "tags", repeats=False)
    )
    return drop_null_keys(versions_df, key).join(nested_tags_df, key, "left")


def catalog_tag_pages(
    spark: SparkSession, data_dir: str, page_size: int = 500
) -> DataFrame:
    """Paginate each course's tag array, for indexes where the largest courses do not fit in one document."""
    tables = read_tables(spark, data_dir, "courses", "course_tags")
    shape = CATALOG.shape
    return nest_in_pages(
        shape.parent.rows(tables), shape.parent.key, shape.children(tables), page_size
    )


def append_course_documents(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    writer: Writer = CATALOG.writer,
) -> DataFrame:
    """Append the courses, followed by every change log upsert, to a target without document IDs."""
    tables = read_tables(spark, data_dir, "courses", "course_changes")
    upserts_df = upserted_rows(tables["course_changes"].dropDuplicates(["change_id"]))
    batches = [course_documents(tables["courses"]), course_documents(upserts_df)]
    output_dir = target_dir or new_folder_path(spark, "course-loads")
    for batch_df in batches:
        writer.save(batch_df, output_dir)
    stored_df = read_documents(spark, [output_dir], batches[0].schema, writer.format)
    return stored_df.select(
        "trainingObjectId", "trainingTitle", "trainingPrice", "updateDate"
    )


def quarantine_invalid_courses(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    max_field_bytes: int = MAX_FIELD_BYTES,
) -> DataFrame:
    """Publish indexable courses, quarantine the rest with failure reasons, and return each row's status."""
    courses_df = read_table(spark, data_dir, "courses")
    failure_conditions = {
        "missing_id": F.isnull(COURSE_ID) | is_blank(F.col(COURSE_ID)),
        "number_overflow": ~fits_integer(F.col("event_number"), 64),
        "text_too_long": longest_text_size(courses_df.schema) > max_field_bytes,
    }
    reasons = F.array(
        *[
            F.when(condition, reason).otherwise("")
            for reason, condition in failure_conditions.items()
        ]
    )
    validated_df = courses_df.withColumn("reasons", F.array_remove(reasons, ""))

    output_dir = target_dir or new_folder_path(spark, "checked-courses")
    documents_df = course_documents(
        validated_df.filter("size(reasons) = 0").drop("reasons")
    )
    quarantine = Target(spark, f"{output_dir}/quarantined", Writer("parquet"))
    quarantine.publish(validated_df.filter("size(reasons) > 0"), allow_empty=True)
    Target(spark, f"{output_dir}/accepted", CATALOG.writer).publish(
        documents_df, allow_empty=True
    )

    # Derive the accepted rows by subtracting the quarantined ones to avoid rescanning the text columns.
    invalid_df = quarantine.read().select(COURSE_ID, "update_date", "reasons")
    valid_df = courses_df.select(COURSE_ID, "update_date").exceptAll(
        invalid_df.drop("reasons")
    )
    status = "if(size(reasons) = 0, 'accepted', 'quarantined') AS status"
    return invalid_df.union(valid_df.selectExpr("*", "array()")).selectExpr(
        COURSE_ID, "update_date", status, "reasons"
    )


def sample_catalog_for_testing(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Write a deterministic sample of courses, with all their versions and tags, as source tables for tests."""
    sample_conn = Connection(location=target_dir or new_folder_path(spark, "sample"))
    courses_df, tags_df = (
        read_table(spark, data_dir, table).filter(
            is_sampled(F.col(COURSE_ID), fraction, seed)
        )
        for table in ("courses", "course_tags")
    )
    courses_df.write.parquet(sample_conn.address("courses"))
    courses_df = sample_conn.read_table(spark, "courses")
    semi_join(tags_df, courses_df, COURSE_ID).write.parquet(
        sample_conn.address("course_tags")
    )

    course_counts_df = courses_df.groupBy(COURSE_ID).agg(
        F.count("*").alias("course_rows")
    )
    tag_counts_df = (
        sample_conn.read_table(spark, "course_tags")
        .groupBy(COURSE_ID)
        .agg(F.count("*").alias("tag_rows"))
    )
    return course_counts_df.join(tag_counts_df, COURSE_ID, "left").fillna(0)
