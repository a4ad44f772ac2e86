"""Streaming jobs that keep search documents up to date."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docforge.functions.serialize import EXPLICIT_NULLS
from docforge.indexes import catalog, roles
from docforge.indexes.catalog import CATALOG
from docforge.operators.changes import IS_DELETE
from docforge.operators.fields import rename_columns
from docforge.operators.frames import Frames
from docforge.sinks.snapshots import Target
from docforge.streaming.delivery import apply_batches, deduplicate_changes, start


def stream_tag_updates(
    frames: Frames, tags: DataFrame, target: Target, interval: str | None = None
) -> StreamingQuery:
    """Publish the initial catalog from ``frames`` if the target is new, then add streamed ``tags`` to it."""
    CATALOG.load_if_new(frames, target)
    return apply_batches(
        tags, target, partial(catalog.add_tags, target, frames), interval
    )


def follow_catalog_changes(
    frames: Frames, logs: Frames, target: Target, interval: str | None = None
) -> StreamingQuery:
    """Publish the initial catalog from ``frames``, then merge both streaming change ``logs`` into it."""
    tag_row_count = catalog.load_and_count_tags(frames, target)
    merge_batch = partial(catalog.merge_changes, target, frames, tag_rows=tag_row_count)
    return apply_batches(catalog.union_change_logs(logs), target, merge_batch, interval)


def stream_role_changes(
    frames: Frames, changes: DataFrame, target: Target, interval: str | None = None
) -> StreamingQuery:
    """Upsert and delete role documents from a stream of path changes, looking up hierarchy levels in ``frames``."""
    return apply_batches(
        changes, target, partial(roles.upsert_changes, target, frames), interval
    )


def build_change_actions(course_changes: DataFrame) -> DataFrame:
    """Deduplicate course changes and map each to an ``index`` or ``delete`` action with its document fields."""
    fields = CATALOG.shape.parent.fields
    deduplicated_df = deduplicate_changes(course_changes)
    renamed_df = rename_columns(
        deduplicated_df, ["change_id", "changedAt", "change_type", *fields]
    )
    action = F.expr(f"if({IS_DELETE}, 'delete', 'index')")
    return CATALOG.convert(
        renamed_df.withColumn("action", action).selectExpr(
            "change_id", "action", "changedAt", *fields
        )
    )


def append_actions(
    actions: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Append actions as JSON to ``<root>/actions``. Spark readers see only the files of committed micro-batches."""
    writer = actions.writeStream.format("json").options(
        path=f"{root}/actions", **EXPLICIT_NULLS
    )
    return start(actions.sparkSession, writer, root, interval)
