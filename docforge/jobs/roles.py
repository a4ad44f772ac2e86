"""Jobs that build job-role documents."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docforge.indexes.roles import (
    CATEGORY_ID,
    FAMILY_ID,
    PATH_FIELDS,
    PATH_ID,
    ROLE_TABLES,
    ROLES,
    SUB_CATEGORY_ID,
)
from docforge.operators.batching import BatchLimits
from docforge.operators.fields import rename_columns
from docforge.operators.hierarchy import Hierarchy
from docforge.operators.joins import lookup_join, semi_join, drop_null_keys
from docforge.operators.keys import mode_per_key
from docforge.operators.nesting import Children, attach_children
from docforge.operators.periods import filter_valid_on
from docforge.operators.timelines import build_timeline
from docforge.sinks.bulk import (
    build_index_entries,
    list_entries,
    pack_requests,
    store_requests,
)
from docforge.sources.connection import Connection, read_tables
from docforge.storage import new_folder_path


def export_role_hierarchy(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish one document per role path, with its sub-category and category, and return the published snapshot."""
    target = ROLES.target(spark, target_dir)
    ROLES.run(Connection(location=data_dir), target)
    return target.read()


def flatten_role_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the three role levels without deduplicating by path, keeping null-padded and duplicate rows."""
    return ROLES.convert(
        ROLES.shape.hierarchy.flatten(read_tables(spark, data_dir, *ROLE_TABLES))
    )


def role_documents_as_of(
    spark: SparkSession, data_dir: str, day: str = "2024-06-30"
) -> DataFrame:
    """Build point-in-time role documents from the rows of each level that were valid on ``day``."""
    tables = read_tables(spark, data_dir, *ROLE_TABLES)
    as_of_date = datetime.date.fromisoformat(day)
    return ROLES.documents(
        {name: filter_valid_on(df, as_of_date) for name, df in tables.items()}
    )


def role_effective_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective periods of each path's sub-category and category, for filtering roles by date."""
    tables = read_tables(spark, data_dir, *ROLE_TABLES)
    categories = build_timeline(tables["role_categories"], CATEGORY_ID)
    sub_categories = build_timeline(
        tables["role_sub_categories"], SUB_CATEGORY_ID, categories, needs_parent=False
    )
    paths = build_timeline(tables["role_paths"], PATH_ID, sub_categories)
    periods = ROLES.convert(
        paths.select(PATH_ID, "from_date", "to_date", SUB_CATEGORY_ID, CATEGORY_ID)
    )
    return periods.toDF(
        "jobRolePathId",
        "validFrom",
        "validTo",
        "jobRoleSubCategoryId",
        "jobRoleCategoryId",
    )


def role_bulk_batches(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    limits: BatchLimits = ROLES.writer.limits,
) -> DataFrame:
    """Write the role documents as bulk requests within ``limits`` and return each document's batch assignment."""
    output_dir = target_dir or new_folder_path(spark, "role-requests")
    documents = ROLES.documents(read_tables(spark, data_dir, *ROLE_TABLES))
    entries = build_index_entries(
        documents,
        ROLES.shape.id_field,
        listed=["jobRolePathId", "jobRoleSubCategoryId"],
    )
    return list_entries(store_requests(pack_requests(entries, limits), output_dir))


def sub_category_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a browse document for each sub-category, with its category and a nested array of its paths."""
    tables = read_tables(spark, data_dir, *ROLE_TABLES)
    join_key = "jobRoleSubCategoryId"
    parent_levels = Hierarchy(
        ROLES.shape.hierarchy.levels[:-1], anchor="role_sub_categories"
    )
    parents = parent_levels.flatten(tables).select(
        join_key, "jobRoleSubCategoryName", "jobRoleCategoryId", "jobRoleCategoryName"
    )
    fields = ["jobRolePathId", "jobRolePathName", "jrpFromDate", "jrpToDate"]
    paths = ROLES.convert(
        rename_columns(tables["role_paths"], PATH_FIELDS).select(join_key, *fields)
    )
    return attach_children(
        parents, join_key, Children(paths, join_key, fields, "paths")
    )


def role_family_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one document per path family, with its most frequent name, path ids and category ids."""
    tables = read_tables(spark, data_dir, *ROLE_TABLES)
    paths = drop_null_keys(tables["role_paths"], FAMILY_ID)
    links = (
        tables["role_sub_categories"].select(SUB_CATEGORY_ID, CATEGORY_ID).distinct()
    )
    valid_links = semi_join(links, tables["role_categories"], CATEGORY_ID)
    categories = lookup_join(
        paths.select(FAMILY_ID, SUB_CATEGORY_ID).distinct(),
        valid_links,
        SUB_CATEGORY_ID,
        "inner",
    )

    def collect_per_family(df: DataFrame, column: str) -> DataFrame:
        grouped = drop_null_keys(df, column).groupBy(FAMILY_ID)
        return grouped.agg(F.sort_array(F.collect_set(column)).alias(column))

    families = mode_per_key(paths, FAMILY_ID, "job_role_path_family_name")
    families = families.join(collect_per_family(paths, PATH_ID), FAMILY_ID, "left")
    families = families.join(
        collect_per_family(categories, CATEGORY_ID), FAMILY_ID, "left"
    )
    with_string_id = families.withColumn(FAMILY_ID, F.col(FAMILY_ID).cast("string"))
    return rename_columns(
        with_string_id,
        ["jobRolePathFamilyId", "jobRolePathFamilyName", "pathIds", "categoryIds"],
    )
