"""The course catalog: one document per course row, with the course's tags and last-update time."""

import datetime
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docforge.functions.text import total_text_size
from docforge.operators.changes import apply_changes, apply_latest_changes
from docforge.operators.compare import compare_documents
from docforge.operators.frames import Frames, union_with_label, union_all
from docforge.operators.joins import lookup_join, semi_join, drop_null_keys
from docforge.operators.keys import deduplicate_by_key
from docforge.plans.config import BUNDLED_EXPORTS, Config
from docforge.plans.export import Export
from docforge.sinks.journal import record_changes
from docforge.sinks.layers import KeyList, LayeredTable
from docforge.sinks.snapshots import Target
from docforge.sources.schemas import CHANGE_HEADER, TAG_COLUMN

CATALOG = Config(BUNDLED_EXPORTS).export("catalog")

COURSE_ID = "training_object_id"
VERSION_PREFERENCE = ("is_latest_training_version IS TRUE", "update_date")

# Maps each source table to its change log and the key columns that identify a changed row.
CHANGE_LOGS = {
    "courses": ("course_changes", [COURSE_ID]),
    "course_tags": ("tag_changes", [COURSE_ID, TAG_COLUMN]),
}

# Distinguishes seeded source rows from change records in the journal, where changes never overwrite source rows.
IS_SOURCE_ROW = "is_source_row"


def build_skew_aware_export(tags: DataFrame) -> Export:
    """Return the catalog export with its hot keys: courses with enough ``tags`` to justify counting duplicates.

    It remains valid after applying any change log: a change leaves at most one row per tag, so it adds no duplicates.
    """
    return replace(
        CATALOG, shape=CATALOG.shape.with_frequent_keys_of({"course_tags": tags})
    )


def load_and_count_tags(frames: Frames, target: Target) -> int | None:
    """Run the initial load if the target is new. Return the tag row count if hot key detection scanned the tags."""
    if not (target.is_new() and CATALOG.shape.repeated_children):
        CATALOG.load_if_new(frames, target)
        return None
    metrics = Observation()
    build_skew_aware_export(
        frames["course_tags"].observe(metrics, F.count("*").alias("rows"))
    ).load_if_new(frames, target)
    return metrics.get["rows"]


def course_documents(courses: DataFrame) -> DataFrame:
    """Convert course rows to documents with only the course fields, without tags."""
    return CATALOG.convert(CATALOG.shape.parent.rows({"courses": courses}))


def summarize(documents: DataFrame) -> DataFrame:
    """Select each document's id, title, tag count and last-update time, for quick comparison of snapshots."""
    tag_count = "bigint(coalesce(array_size(trainingTaxonomies), 0)) AS tag_count"
    return documents.selectExpr(
        "trainingObjectId", "trainingTitle", tag_count, "lastUpdateDate"
    )


def latest_versions(courses: DataFrame, **aggregations: Column) -> DataFrame:
    """Deduplicate by course id, ranking by latest flag, then update date. ``aggregations`` cover all versions."""
    latest = deduplicate_by_key(
        drop_null_keys(courses, COURSE_ID), COURSE_ID, VERSION_PREFERENCE
    )
    if not aggregations:
        return latest
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    return latest.join(courses.groupBy(COURSE_ID).agg(*agg_exprs), COURSE_ID, "left")


def apply_change_logs(frames: Frames) -> dict[str, DataFrame]:
    """Return both source tables with the change logs in ``frames`` applied."""
    return {
        table: apply_changes(frames[table], frames[log], key)
        for table, (log, key) in CHANGE_LOGS.items()
    }


def filter_by_course_ids(
    frames: Frames, course_ids: DataFrame, match_nulls: bool = False
) -> dict[str, DataFrame]:
    """Filter both source tables to the courses in ``course_ids``."""
    return {
        table: semi_join(frames[table], course_ids, COURSE_ID, match_nulls)
        for table in CHANGE_LOGS
    }


def documents_changed_since(frames: Frames, watermark: str) -> DataFrame:
    """Build the complete documents whose ``lastUpdateDate`` is at or after ``watermark``.

    The time filter is pushed down to the sources, so only matching courses are built.
    """
    since = datetime.datetime.strptime(watermark, "%Y-%m-%dT%H:%M:%SZ").isoformat()

    def get_updated_ids(table: str) -> DataFrame:
        start = F.lit(f"{since}Z").cast(frames[table].schema["update_date"].dataType)
        return frames[table].filter(F.col("update_date") >= start).select(COURSE_ID)

    changed_ids = get_updated_ids("courses").union(
        drop_null_keys(get_updated_ids("course_tags"), COURSE_ID)
    )
    return CATALOG.finish(
        CATALOG.shape.build_selection(
            filter_by_course_ids(frames, changed_ids, match_nulls=True)
        )
    )


def persist_course_ids(documents: LayeredTable, df: DataFrame) -> KeyList:
    """Persist the distinct course ids in ``df`` for reuse across the steps that replace their documents."""
    return documents.list_keys(
        df.selectExpr(f"{COURSE_ID} AS trainingObjectId").distinct()
    )


def replace_courses(
    documents: LayeredTable, key_list: KeyList, frames: Frames
) -> LayeredTable:
    """Replace the stored documents of the courses in ``key_list`` with documents rebuilt from ``frames``."""
    course_ids = _to_source_ids(key_list, frames["courses"].schema).toDF(
        "trainingObjectId"
    )
    return documents.replace_keys(
        key_list, CATALOG.finish(CATALOG.shape.build_selection(frames, only=course_ids))
    )


def _to_source_ids(key_list: KeyList, schema: StructType) -> DataFrame:
    """Rename and cast the document ids in ``key_list`` to match the course id column of the source ``schema``."""
    return key_list.keys.select(
        F.col("trainingObjectId").cast(schema[COURSE_ID].dataType).alias(COURSE_ID)
    )


def add_tags(
    target: Target, frames: Frames, tags: DataFrame, run_id: str | None = None
) -> None:
    """Add tag rows to a catalog that was loaded from ``frames``.

    The rows are appended to the journal, and each affected course is rebuilt from all of its journal entries.
    """

    def append_tags(
        documents: LayeredTable, journal: LayeredTable
    ) -> tuple[LayeredTable, LayeredTable]:
        new_entries = _source_rows(
            {"courses": frames["courses"].limit(0), "course_tags": tags}
        )
        journal = _seed_journal(journal, frames, documents).append(new_entries)
        affected_ids = persist_course_ids(documents, journal.read_last_layer())
        entries = journal.read_covering(_to_source_ids(affected_ids, journal.schema))
        latest_changes = (
            entries.filter(f"NOT {IS_SOURCE_ROW}") if journal.key else entries.limit(0)
        )
        return (
            replace_courses(
                documents,
                affected_ids,
                _current_tables(entries, latest_changes, frames),
            ),
            journal,
        )

    target.update(append_tags, run_id)


def union_change_logs(logs: Frames) -> DataFrame:
    """Union both change logs into one batch or streaming DataFrame, labeled by a ``changed_table`` column."""
    changes_by_table = {
        table: drop_null_keys(logs[log], key)
        for table, (log, key) in CHANGE_LOGS.items()
    }
    return union_with_label("changed_table", changes_by_table)


def merge_changes(
    target: Target,
    frames: Frames,
    changes: DataFrame,
    run_id: str | None = None,
    tag_rows: int | None = None,
) -> None:
    """Merge the output of ``union_change_logs`` into a catalog that was loaded from ``frames``.

    Only affected courses are rebuilt, from their source rows and all changes recorded for them so far.
    The result matches a full reload, regardless of how the changes are batched or ordered.
    Pass ``tag_rows``, the tag row count in ``frames``, to avoid a count on the first update.
    """

    def merge(
        documents: LayeredTable, journal: LayeredTable
    ) -> tuple[LayeredTable, LayeredTable]:
        new_entries = changes.withColumn(IS_SOURCE_ROW, F.lit(False))
        entity_key = [COURSE_ID, IS_SOURCE_ROW]
        key = [*entity_key, "changed_table", TAG_COLUMN]
        new_journal = record_changes(
            _seed_journal(journal, frames, documents, tag_rows),
            new_entries,
            entity_key,
            key,
        )
        if not new_journal.layers[-1].rows:
            return documents, journal
        latest_changes = new_journal.read_last_layer()
        affected_ids = persist_course_ids(documents, latest_changes)
        entries = new_journal.read_covering(
            _to_source_ids(affected_ids, new_journal.schema), replaced_too=True
        )
        return (
            replace_courses(
                documents,
                affected_ids,
                _current_tables(entries, latest_changes, frames),
            ),
            new_journal,
        )

    target.update(merge, run_id)


def _seed_journal(
    journal: LayeredTable,
    frames: Frames,
    documents: LayeredTable,
    tag_rows: int | None = None,
) -> LayeredTable:
    """Seed the journal with the source rows, clustered by course id, on the first update after a load.

    Later updates read only the parts of the journal that contain their courses, and never rescan the sources.
    """
    if journal.layers:
        return journal
    if tag_rows is None:
        tag_rows = frames["course_tags"].count()
    # The load wrote one document per course row, so reuse its row count.
    expected_rows = sum(layer.rows for layer in documents.layers) + tag_rows
    return journal.clustered_by(COURSE_ID).append(_source_rows(frames), expected_rows)


def _source_rows(frames: Frames) -> DataFrame:
    """Convert both source tables to the journal schema, dropping null course ids, which no change can match."""
    df = union_with_label(
        "changed_table",
        {table: drop_null_keys(frames[table], COURSE_ID) for table in CHANGE_LOGS},
    )
    null_header = {
        field.name: F.lit(None).cast(field.dataType)
        for field in StructType.fromDDL(CHANGE_HEADER)
    }
    return df.withColumns({**null_header, IS_SOURCE_ROW: F.lit(True)})


def _current_tables(
    entries: DataFrame, latest_changes: DataFrame, frames: Frames
) -> dict[str, DataFrame]:
    """Apply ``latest_changes`` to the source rows in the journal ``entries``, using the columns of ``frames``."""
    tables = {}
    for table, (_, key) in CHANGE_LOGS.items():
        table_filter = F.col("changed_table") == table
        source_df = entries.filter(table_filter & F.col(IS_SOURCE_ROW)).select(
            *frames[table].columns
        )
        tables[table] = apply_latest_changes(
            source_df, latest_changes.filter(table_filter), key
        )
    return tables


def document_sizes(frames: Frames) -> DataFrame:
    """Return the id, ``source_system``, ``tag_count`` and text size (``total_bytes``) of each course row.

    ``tag_bytes`` is the tags' share of the total. No documents are built, so sizes are shuffled instead of text.
    """
    tag_aggs = [
        F.count("*").alias("tag_count"),
        F.sum(F.octet_length(TAG_COLUMN)).alias("tag_bytes"),
    ]
    tag_stats = frames["course_tags"].groupBy(COURSE_ID).agg(*tag_aggs)
    course_bytes = total_text_size(frames["courses"].schema).alias("own_bytes")
    sizes = lookup_join(
        frames["courses"].select(COURSE_ID, "source_system", course_bytes),
        tag_stats,
        COURSE_ID,
    )
    return (
        sizes.fillna(0)
        .withColumn("total_bytes", F.expr("own_bytes + tag_bytes"))
        .drop("own_bytes")
    )


def compare(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the courses that differ between two catalogs, flagging changes to fields, tags and last-update time."""
    shared_fields = {
        "tags_changed": ["trainingTaxonomies"],
        "time_changed": ["lastUpdateDate"],
    }
    return compare_documents(
        old,
        new,
        "trainingObjectId",
        {"fields_changed": CATALOG.shape.parent.fields},
        shared_fields,
    )


def reconcile(documents: DataFrame, frames: Frames) -> DataFrame:
    """Reconcile row and tag counts between the sources and the published ``documents``, per source system."""
    sources = document_sizes(frames).selectExpr(
        "source_system", "1 AS source_rows", "tag_count AS source_tags"
    )
    published = documents.selectExpr(
        "sourceSystem AS source_system",
        "1 AS published_documents",
        "array_size(trainingTaxonomies) AS published_tags",
    )
    count_columns = (
        "source_rows",
        "published_documents",
        "source_tags",
        "published_tags",
    )
    sum_exprs = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns
    ]
    totals = union_all([sources, published]).groupBy("source_system").agg(*sum_exprs)
    return totals.withColumn(
        "in_sync",
        F.expr("source_rows = published_documents AND source_tags = published_tags"),
    )
