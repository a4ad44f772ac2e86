"""Track the latest change for each key since a target's last full load."""

from pyspark.sql import DataFrame

from docforge.operators.changes import CHANGE_ORDER
from docforge.operators.joins import Key, key_columns, semi_join
from docforge.operators.keys import deduplicate_by_key
from docforge.sinks.layers import LayeredTable


def record_changes(
    journal: LayeredTable, changes: DataFrame, entity: Key, row_key: Key
) -> LayeredTable:
    """Upsert ``changes`` and return the new journal. Its last layer holds all entries for the changed entities.

    Changes that are already recorded, or older than the recorded one, are ignored. Deletes are retained as
    tombstones, so the same applies to deleted rows.

    Args:
        entity: Columns identifying the documents affected by a change. The journal is clustered by the first.
        row_key: Columns identifying the changed row. Must include the ``entity`` columns.
    """
    entity = key_columns(entity)
    journal = journal.clustered_by(entity[0])
    expected_rows = changes.count()
    if not journal.key:
        return journal.upsert(
            deduplicate_by_key(changes, row_key, CHANGE_ORDER), entity, expected_rows
        )
    # A replaced entry is never newer than its replacement, so deduplication drops it without a join.
    entries = journal.read_matching(changes, replaced_too=True)
    existing = entries.filter("change_id IS NOT NULL").selectExpr("*", "true AS _known")
    combined = existing.unionByName(changes.selectExpr("*", "false AS _known"))
    latest = deduplicate_by_key(combined, row_key, [*CHANGE_ORDER, "_known"])
    return journal.upsert(
        semi_join(latest, latest.filter("NOT _known"), entity).drop("_known"),
        entity,
        expected_rows,
    )
