"""Data quality audits for source rows that the exports drop, pad, overwrite or have not yet published."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docforge.functions.serialize import fingerprint
from docforge.indexes.catalog import CATALOG, COURSE_ID, reconcile
from docforge.indexes.roles import (
    CATEGORY_ID,
    PATH_ID,
    ROLE_TABLES,
    ROLES,
    SUB_CATEGORY_ID,
)
from docforge.jobs.extracts import SOURCE_TABLES
from docforge.operators.frames import Frames, union_with_label, union_all
from docforge.operators.joins import drop_null_keys
from docforge.operators.periods import (
    find_overlapping_periods,
    find_reversed_periods,
    find_uncovered_periods,
)
from docforge.sources.connection import read_table, read_tables
from docforge.storage import materialize

# For each join key in the exports, maps a finding label to the table whose unmatched rows it reports.
JOINS = {
    COURSE_ID: {"tag_without_course": "course_tags", "course_without_tag": "courses"},
    CATEGORY_ID: {
        "category_without_sub_category": "role_categories",
        "sub_category_without_category": "role_sub_categories",
    },
    SUB_CATEGORY_ID: {
        "path_without_sub_category": "role_paths",
        "sub_category_without_path": "role_sub_categories",
    },
}


def reconcile_catalog(spark: SparkSession, data_dir: str, target_dir: str) -> DataFrame:
    """Reconcile a published catalog with its sources by control totals to find out-of-sync source systems."""
    return reconcile(
        CATALOG.target(spark, target_dir).read(),
        read_tables(spark, data_dir, "courses", "course_tags"),
    )


def rows_lost_by_joins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that the exports drop or pad because of an unmatched join key, per finding and key."""
    frames = read_tables(spark, data_dir, *SOURCE_TABLES)
    return union_all(
        _find_unmatched_keys(frames, key, findings) for key, findings in JOINS.items()
    )


def _find_unmatched_keys(
    frames: Frames, key: str, findings: dict[str, str]
) -> DataFrame:
    """Find unmatched join keys in both tables, using a single aggregation instead of a join."""
    keys = union_with_label(
        "finding",
        {finding: frames[table].select(key) for finding, table in findings.items()},
    )
    counts = keys.groupBy(key).agg(
        *[F.expr(f"count_if(finding = '{name}') AS {name}") for name in findings]
    )
    unmatched = counts.filter(F.isnull(key) | (F.least(*findings) == 0))
    unpivoted = unmatched.unpivot(key, list(findings), "finding", "row_count").filter(
        "row_count > 0"
    )
    return unpivoted.selectExpr("finding", f"string({key}) AS key_value", "row_count")


def role_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate path ids whose flattened rows would overwrite each other, and rows with a null id."""
    counts = ROLES.shape.hierarchy.count_flattened(
        read_tables(spark, data_dir, *ROLE_TABLES)
    )
    path_counts = counts.groupBy(F.col("key").alias(PATH_ID)).agg(
        F.expr("sum(flat_rows) AS flat_rows"),
        F.expr("sum(distinct_rows) AS distinct_rows"),
        F.expr("count(DISTINCT parent_key) AS sub_categories"),
    )
    return path_counts.filter(f"{PATH_ID} IS NULL OR flat_rows > 1")


def course_version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find courses whose latest-version flag is set on no version, multiple versions, or an outdated version."""
    courses = drop_null_keys(read_table(spark, data_dir, "courses"), COURSE_ID)
    is_flagged = F.expr("is_latest_training_version IS TRUE AS is_flagged")
    versions = courses.select(
        COURSE_ID, "update_date", is_flagged, fingerprint(courses.columns)
    ).distinct()
    version_stats = versions.groupBy(COURSE_ID).agg(
        F.expr("count(*) AS versions"),
        F.expr("count_if(is_flagged) AS flagged"),
        F.expr(
            "max(update_date) <=> max(if(is_flagged, update_date, NULL)) AS newest_is_flagged"
        ),
    )
    problem = """CASE WHEN flagged = 0 THEN 'no_latest' WHEN flagged > 1 THEN 'several_latest'
                      WHEN NOT newest_is_flagged THEN 'outdated_latest' END AS problem"""
    return version_stats.selectExpr(COURSE_ID, problem, "versions", "flagged").filter(
        "problem IS NOT NULL"
    )


def role_validity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find path validity periods that are reversed, overlap, or extend outside their sub-category's period."""
    frames = read_tables(spark, data_dir, "role_sub_categories", "role_paths")
    paths = drop_null_keys(frames["role_paths"], PATH_ID)
    periods = materialize(
        paths.select(PATH_ID, SUB_CATEGORY_ID, "from_date", "to_date").distinct()
    )
    conflicts = {
        "reversed": find_reversed_periods(periods),
        "overlap": find_overlapping_periods(periods, PATH_ID),
        "outside_parent": find_uncovered_periods(
            periods, frames["role_sub_categories"], SUB_CATEGORY_ID
        ),
    }
    return union_with_label("problem", conflicts).select(*periods.columns, "problem")
