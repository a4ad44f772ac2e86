"""Compare two sets of documents by key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docforge.functions.serialize import fingerprint
from docforge.operators.frames import union_with_label
from docforge.operators.joins import drop_null_keys

FieldGroups = Mapping[str, Sequence[str]]


def compare_documents(
    old: DataFrame,
    new: DataFrame,
    key: str,
    per_document: FieldGroups,
    per_key: FieldGroups,
) -> DataFrame:
    """Return one row per non-null key that was ``added``, ``removed`` or ``changed``, with a flag per field group.

    The flags are null unless the key is ``changed``. The comparison needs a single shuffle, which carries
    only document digests, partially aggregated to one row per key in each task.

    Args:
        per_document: Field groups compared as multisets, so the number of documents with each value matters.
        per_key: Field groups shared by a key's documents and compared as sets, ignoring duplicates.
    """
    field_groups = {**per_document, **per_key}
    combined = drop_null_keys(union_with_label("_side", {"old": old, "new": new}), key)
    digests = [
        fingerprint(fields).alias(f"_digest_{index}")
        for index, fields in enumerate(field_groups.values())
    ]
    hashed = combined.select(key, F.expr("_side = 'new' AS _is_new"), *digests)

    flags = [
        F.expr(
            (_sets_differ if name in per_key else _multisets_differ)(f"_digest_{index}")
        ).alias(name)
        for index, name in enumerate(field_groups)
    ]
    change = F.expr(
        "CASE WHEN min(_is_new) THEN 'added' WHEN max(_is_new) THEN 'changed' ELSE 'removed' END"
    )
    diff = (
        hashed.groupBy(key)
        .agg(change.alias("change"), *flags)
        .filter(F.array_contains(F.array(*field_groups), True))
    )
    return diff.withColumns(
        {
            name: F.when(F.col("change") == "changed", F.col(name))
            for name in field_groups
        }
    )


def _multisets_differ(digest: str) -> str:
    """Build a SQL predicate that checks whether the old and new digest sums differ, using constant memory."""
    words = [
        f"cast(conv(hex(substring({digest}, {start}, 8)), 16, 10) AS decimal(20, 0))"
        for start in (1, 9, 17, 25)
    ]
    return " OR ".join(f"sum(if(_is_new, {word}, -{word})) <> 0" for word in words)


def _sets_differ(digest: str) -> str:
    """Build a SQL predicate that checks whether any digest occurs on only one side."""
    digest_sets = [
        f"sort_array(collect_set(if({side}, {digest}, NULL)))"
        for side in ("NOT _is_new", "_is_new")
    ]
    return " <> ".join(digest_sets)
