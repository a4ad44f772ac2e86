"""Jobs that update a published catalog: full reloads, merges, incremental exports and migrations.

If a job's target is new, it first publishes an initial catalog from the source tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docforge.functions.times import date_from_iso, epoch_seconds_from_iso
from docforge.indexes import catalog
from docforge.indexes.catalog import CATALOG
from docforge.operators.frames import union_with_label
from docforge.plans.config import BUNDLED_PREFIX, read_json
from docforge.sinks.deltas import DeltaFeed
from docforge.sinks.mapping import mapping_schema
from docforge.sinks.snapshots import Target
from docforge.sources.connection import Connection, read_tables
from docforge.sources.schemas import TAG_FIELD
from docforge.storage import new_folder_path

TABLES_AND_LOGS = ("courses", "course_tags", "course_changes", "tag_changes")
SLIM_MAPPING = f"{BUNDLED_PREFIX}mappings/slim_catalog.json"


def refresh_catalog_keep_previous(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Reload the catalog with the change logs applied, and summarize the current and previous snapshots."""
    tables = read_tables(spark, data_dir, *TABLES_AND_LOGS)
    target = CATALOG.target(spark, target_dir)
    if target.is_new():
        CATALOG.publish(tables, target)
    CATALOG.publish(catalog.apply_change_logs(tables), target)
    snapshots = {"current": target.read(), "previous": target.read_previous()}
    return union_with_label(
        "snapshot", {name: catalog.summarize(df) for name, df in snapshots.items()}
    )


def merge_catalog_changes(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Merge the change logs into the stored catalog, rebuilding only the affected courses."""
    tables = read_tables(spark, data_dir, *TABLES_AND_LOGS)
    target = CATALOG.target(spark, target_dir)
    CATALOG.load_if_new(tables, target)
    catalog.merge_changes(target, tables, catalog.union_change_logs(tables))
    return target.read()


def catalog_delta_since_watermark(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    first_watermark: str = "2024-12-01T00:00:00Z",
) -> DataFrame:
    """Export the documents that changed at or after the stored watermark, then advance the watermark."""
    feed = DeltaFeed(
        spark, target_dir or new_folder_path(spark, "catalog-deltas"), CATALOG.writer
    )
    feed.start_at(first_watermark)
    tables = read_tables(spark, data_dir, "courses", "course_tags")
    return feed.export(
        catalog.documents_changed_since(tables, feed.watermark()), "lastUpdateDate"
    )


def catalog_snapshot_diff(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Return the courses whose documents differ between the previous and current snapshots.

    For a new target, compares the catalog before and after applying the change logs.
    """
    target = CATALOG.target(spark, target_dir)
    if target.is_new():
        tables = read_tables(spark, data_dir, *TABLES_AND_LOGS)
        export = catalog.build_skew_aware_export(tables["course_tags"])
        for snapshot_tables in (tables, catalog.apply_change_logs(tables)):
            target.publish(export.documents(snapshot_tables), allow_empty=True)
    return catalog.compare(target.read_previous(), target.read())


def reindex_to_new_mapping(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Migrate the catalog to the slim mapping using only its published documents, and publish the new snapshot."""
    live_target = CATALOG.target(spark, target_dir)
    if live_target.is_new():
        CATALOG.run(Connection(location=data_dir), live_target)
    schema = mapping_schema(read_json(SLIM_MAPPING))
    migrated_target = Target(spark, live_target.root, CATALOG.writer, schema)
    if (published_df := migrated_target.read()).columns != schema.names:
        migrated_target.publish(slim_documents(published_df), allow_empty=True)
    return migrated_target.read()


def slim_documents(documents_df: DataFrame) -> DataFrame:
    """Convert catalog documents to the slim schema: a typed date, a flat array of distinct tags and an epoch time."""
    tag_paths_expr = f"array_distinct(array_compact(trainingTaxonomies.{TAG_FIELD}))"
    return documents_df.select(
        F.col("trainingObjectId").alias("courseId"),
        F.col("trainingTitle").alias("title"),
        date_from_iso(F.col("createDate")).alias("createDate"),
        F.expr(f"coalesce(sort_array({tag_paths_expr}), array())").alias("tags"),
        epoch_seconds_from_iso(F.col("lastUpdateDate")).alias("lastUpdateEpoch"),
    )
