"""Backfills that run the streaming jobs over stored tables.

Each job replays its tables in micro-batches, waits for the query to terminate and returns the stored output.
Rerunning with the same ``target_dir`` resumes from the checkpoint and processes only newly added files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from docforge.errors import PublishError
from docforge.indexes.catalog import CATALOG, COURSE_ID, summarize
from docforge.indexes.roles import ROLES
from docforge.operators.frames import empty_frame
from docforge.sinks.documents import Writer, read_documents
from docforge.sinks.snapshots import Target
from docforge.sources.connection import read_table, read_tables
from docforge.storage import new_folder_path
from docforge.streaming import activity, documents
from docforge.streaming.delivery import is_batch_run, upsert_batches
from docforge.streaming.sources import replay_table, replay_tables

UNTAGGED_LOAD = "before-any-tag"


def stream_catalog_from_tags(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Keep the published catalog up to date as tag assignments stream in.

    The stream starts from untagged courses. It rejects a catalog published by another job, because those documents
    would lose tags until the stream caught up. Use ``stream_tag_updates`` to add tags to such a catalog.
    """
    target = CATALOG.target(spark, target_dir)
    current = target.state().current
    if (
        current
        and current.run_id != UNTAGGED_LOAD
        and not is_batch_run(target, current.run_id)
    ):
        raise PublishError(
            f"the catalog in {target.root} was not published by this stream; use a new target"
        )
    tags = replay_table(spark, data_dir, "course_tags", target.root)
    untagged = {
        "courses": read_table(spark, data_dir, "courses"),
        "course_tags": empty_frame(spark, tags.schema),
    }
    CATALOG.load_if_new(untagged, target, UNTAGGED_LOAD)
    documents.stream_tag_updates(untagged, tags, target).awaitTermination()
    return target.read()


def stream_catalog_changes(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Apply course and tag change streams, including deletes, to the published catalog and return its summary."""
    tables = read_tables(spark, data_dir, "courses", "course_tags")
    target = CATALOG.target(spark, target_dir)
    logs = replay_tables(spark, data_dir, target.root, "course_changes", "tag_changes")
    documents.follow_catalog_changes(tables, logs, target).awaitTermination()
    return summarize(target.read())


def stream_role_upserts(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Upsert role documents from a stream of path changes, enriching each with its sub-category and category."""
    tables = read_tables(spark, data_dir, "role_categories", "role_sub_categories")
    target = ROLES.target(spark, target_dir)
    changes = replay_table(spark, data_dir, "role_path_changes", target.root)
    documents.stream_role_changes(tables, changes, target).awaitTermination()
    return target.read()


def stream_change_documents(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write each course change exactly once as an index or delete action, deduplicating redeliveries."""
    root = target_dir or new_folder_path(spark, "course-actions")
    actions = documents.build_change_actions(
        replay_table(spark, data_dir, "course_changes", root)
    )
    documents.append_actions(actions, root).awaitTermination()
    return read_documents(spark, [f"{root}/actions"], actions.schema)


def stream_course_freshness(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Track each course's latest update time across the course and tag streams."""
    root = target_dir or new_folder_path(spark, "course-freshness")
    streams = replay_tables(spark, data_dir, root, "courses", "course_tags")
    freshness = activity.course_freshness(streams["courses"], streams["course_tags"])
    return _read_final_totals(freshness, root, ["trainingObjectId"])


def stream_change_volume(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Count hourly changes and deletes in all three change logs to monitor indexing load and detect mass deletes."""
    root = target_dir or new_folder_path(spark, "change-volume")
    logs = replay_tables(
        spark, data_dir, root, "course_changes", "tag_changes", "role_path_changes"
    )
    return _read_final_totals(
        activity.hourly_change_volume(logs), root, ["change_log", "hour_start"]
    )


def stream_reindex_bursts(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    gap_minutes: int = 10,
) -> DataFrame:
    """Sessionize course and tag changes so that a course is reindexed once per editing session."""
    root = target_dir or new_folder_path(spark, "editing-bursts")
    logs = replay_tables(spark, data_dir, root, "course_changes", "tag_changes")
    windows = activity.aggregate_activity_windows(
        logs["course_changes"], logs["tag_changes"], gap_minutes
    )
    return activity.editing_bursts(
        _read_final_totals(windows, root, [COURSE_ID, "slot_start"]), gap_minutes
    )


def _read_final_totals(
    aggregates: DataFrame, root: str, key_columns: Sequence[str]
) -> DataFrame:
    target = Target(aggregates.sparkSession, root, Writer("parquet"), aggregates.schema)
    upsert_batches(aggregates, target, key_columns).awaitTermination()
    return target.read()
