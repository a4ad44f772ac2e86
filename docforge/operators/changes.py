"""Change data capture (CDC): apply change logs, diff fields and build state history.

A change log has ``change_id``, ``changed_at`` and ``change_type`` followed by the table's columns. Changes
may arrive late or more than once; rows with the same ``change_id`` are duplicates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docforge.functions.names import quoted
from docforge.functions.serialize import to_struct
from docforge.operators.joins import (
    Key,
    key_columns,
    lookup_join,
    semi_join,
    unmatched,
    drop_null_keys,
)
from docforge.operators.keys import deduplicate_by_key
from docforge.operators.normalize import as_text
from docforge.operators.screens import split_by_bloom_filter
from docforge.storage import materialize, materialize_with_metric

CHANGE_COLUMNS = ("change_id", "changed_at", "change_type")
CHANGE_ORDER = ("changed_at", "change_id")
IS_DELETE = "change_type = 'delete'"


def get_latest_changes(change_log: DataFrame, key: Key) -> DataFrame:
    """Return the latest change per key. Changes with a null key column identify no row and are ignored."""
    return deduplicate_by_key(drop_null_keys(change_log, key), key, CHANGE_ORDER)


def upserted_rows(changes: DataFrame) -> DataFrame:
    """Return all non-delete changes without the change metadata columns."""
    return changes.filter(f"NOT {IS_DELETE}").drop(*CHANGE_COLUMNS)


def apply_latest_changes(df: DataFrame, changes: DataFrame, key: Key) -> DataFrame:
    """Apply one change per key: a delete removes the key's rows, and any other change is an upsert."""
    return unmatched(df, changes, key).unionByName(
        upserted_rows(changes).selectExpr(*map(quoted, df.columns))
    )


def apply_changes(df: DataFrame, change_log: DataFrame, key: Key) -> DataFrame:
    """Apply a full change log to a table. Rows ruled out by a Bloom filter on the log's keys skip the shuffle."""
    candidates, unchanged = split_by_bloom_filter(df, change_log, key)
    return unchanged.unionByName(
        apply_latest_changes(candidates, get_latest_changes(change_log, key), key)
    )


def changed_fields(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return each changed ``field`` with its old and new values as strings. Both inputs must have unique keys."""
    fields = [field for field in old.schema if field.name != key]
    values = F.array(
        *[as_text(F.col(quoted(field.name)), field.dataType) for field in fields]
    )
    joined = old.select(key, values.alias("old_value")).join(
        new.select(key, values.alias("new_value")), key
    )
    with_field_names = joined.withColumn(
        "field", F.lit([field.name for field in fields])
    )
    exploded = with_field_names.select(
        key, F.inline(F.arrays_zip("field", "old_value", "new_value"))
    )
    return exploded.filter("NOT old_value <=> new_value")


def state_history(
    change_log: DataFrame, key: Key, busy_above: int = 10_000
) -> DataFrame:
    """Build an SCD Type 2 history for each key, with ``valid_from``, ``valid_to`` and ``is_current``.

    A version is valid until the key's next change of any type, so a delete closes it without opening another.
    Hot keys, those with more than ``busy_above`` changes, are sorted across multiple tasks.
    """
    keys = key_columns(key)
    valid_log = drop_null_keys(change_log, key)
    changes = valid_log.dropDuplicates([*keys, "change_id"])
    hot_keys = valid_log.groupBy(*keys).count().filter(F.col("count") > busy_above)
    hot_keys, hot_key_count = materialize_with_metric(hot_keys, F.count("*"))
    intervals = unmatched(changes, hot_keys, keys).withColumn(
        "valid_to", _next_change_time(keys)
    )
    if hot_key_count:
        intervals = intervals.unionByName(
            _add_next_change_time_by_slice(semi_join(changes, hot_keys, keys), keys)
        )
    states = (
        intervals.filter(f"NOT {IS_DELETE}")
        .withColumnRenamed("changed_at", "valid_from")
        .drop("change_type")
    )
    return states.withColumn("is_current", F.isnull("valid_to"))


def _next_change_time(partition_columns: list[str]) -> Column:
    return F.lead("changed_at").over(
        Window.partitionBy(*partition_columns).orderBy(*CHANGE_ORDER)
    )


def _add_next_change_time_by_slice(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``valid_to`` within range partitions; each partition's last change looks it up in the next partition.

    Range boundaries are sampled, so the partitions are materialized to keep both reads consistent.
    """
    partitioned = changes.repartitionByRange(*keys, *CHANGE_ORDER)
    materialized = materialize(partitioned.withColumn("_slice", F.spark_partition_id()))
    first_changes = materialized.groupBy("_slice").agg(
        F.min(to_struct([*keys, "changed_at"])).alias("first")
    )
    # The global window is safe here: its input has only one row per partition.
    next_changes = first_changes.withColumn(
        "first", F.lead("first").over(Window.orderBy("_slice"))
    )
    boundaries = next_changes.select("_slice", "first.*").withColumnRenamed(
        "changed_at", "_handover"
    )
    joined = lookup_join(materialized, boundaries, ["_slice", *keys])
    intervals = joined.withColumn(
        "valid_to", F.coalesce(_next_change_time(["_slice", *keys]), "_handover")
    )
    return intervals.drop("_slice", "_handover")
