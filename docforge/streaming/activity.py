"""Running aggregates that track source freshness and change volume.

Each function accepts streaming or batch DataFrames. Rows are partially aggregated on the map side, so a
course with very many changes (a hot key) does not overload the task that holds its state.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docforge.indexes.catalog import COURSE_ID
from docforge.operators.changes import CHANGE_COLUMNS, IS_DELETE
from docforge.operators.frames import Frames, union_with_label
from docforge.operators.joins import drop_null_keys
from docforge.operators.normalize import normalize_types
from docforge.streaming.delivery import deduplicate_changes


def course_freshness(courses: DataFrame, tags: DataFrame) -> DataFrame:
    """Return the latest course, tag and overall update times per course, omitting tags until their course arrives."""
    updates = {
        "course": courses.select(COURSE_ID, "update_date"),
        "tag": tags.select(COURSE_ID, "update_date"),
    }
    max_date_exprs = [
        F.expr(f"max(if(kind = '{kind}', update_date, NULL)) AS {kind}UpdateDate")
        for kind in updates
    ]
    by_course = drop_null_keys(union_with_label("kind", updates), COURSE_ID).groupBy(
        COURSE_ID
    )
    freshness_df = by_course.agg(
        F.expr("max(kind = 'course') AS is_course"), *max_date_exprs
    ).filter("is_course")
    return normalize_types(
        freshness_df.selectExpr(
            f"{COURSE_ID} AS trainingObjectId",
            "courseUpdateDate",
            "tagUpdateDate",
            "greatest(courseUpdateDate, tagUpdateDate) AS lastUpdateDate",
        )
    )


def hourly_change_volume(logs: Frames) -> DataFrame:
    """Count the distinct ``changes``, and the ``deletes`` among them, per change log and UTC hour."""
    changes = union_with_label(
        "change_log", {name: log.select(*CHANGE_COLUMNS) for name, log in logs.items()}
    )
    deduplicated_df = deduplicate_changes(changes, ["change_log"])
    by_hour = deduplicated_df.groupBy("change_log", F.window("changed_at", "1 hour"))
    counts_df = by_hour.agg(
        F.expr("count(*) AS changes"), F.expr(f"count_if({IS_DELETE}) AS deletes")
    )
    return counts_df.selectExpr(
        "change_log", "window.start AS hour_start", "changes", "deletes"
    )


def aggregate_activity_windows(
    course_changes: DataFrame, tag_changes: DataFrame, gap_minutes: int
) -> DataFrame:
    """Aggregate each course's changes into tumbling windows of ``gap_minutes``.

    No gap within a window is long enough to end a session, so ``editing_bursts`` needs only these aggregates.
    Unlike session windows, tumbling windows never merge, so a late change updates exactly one stored row.
    """
    logs = {"course": course_changes, "tag": tag_changes}
    changes = union_with_label(
        "kind",
        {
            kind: log.select(COURSE_ID, "change_id", "changed_at")
            for kind, log in logs.items()
        },
    )
    deduplicated_df = deduplicate_changes(drop_null_keys(changes, COURSE_ID), ["kind"])
    activity_df = deduplicated_df.groupBy(
        COURSE_ID, F.window("changed_at", f"{gap_minutes} minutes")
    ).agg(
        F.expr("min(changed_at) AS first_change"),
        F.expr("max(changed_at) AS last_change"),
        *[F.expr(f"count_if(kind = '{kind}') AS {kind}_change_count") for kind in logs],
    )
    return activity_df.withColumn("slot_start", F.col("window.start")).drop("window")


def editing_bursts(activity_df: DataFrame, gap_minutes: int) -> DataFrame:
    """Sessionize stored ``aggregate_activity_windows`` output. A gap over ``gap_minutes`` starts a new session."""
    course_window = Window.partitionBy(COURSE_ID).orderBy("slot_start")
    gap_micros = F.unix_micros("first_change") - F.unix_micros(
        F.lag("last_change").over(course_window)
    )
    flagged_df = activity_df.withColumn("opens", gap_micros > gap_minutes * 60_000_000)
    numbered_df = flagged_df.withColumn(
        "burst", F.count_if("opens").over(course_window)
    )
    sessions_df = numbered_df.groupBy(COURSE_ID, "burst").agg(
        F.expr("min(first_change) AS first_change"),
        F.expr("max(last_change) AS last_change"),
        F.expr("sum(course_change_count) AS course_change_count"),
        F.expr("sum(tag_change_count) AS tag_change_count"),
    )
    return sessions_df.drop("burst")
