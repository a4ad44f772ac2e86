"""Document shapes that an export can build from its views.

Shapes operate on the source data types. Type conversion happens afterwards, once per document.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame

from docforge.functions.names import quoted
from docforge.operators.fields import FieldNames, rename_columns
from docforge.operators.frames import Frames
from docforge.operators.hierarchy import Hierarchy
from docforge.operators.keys import MissingIdPolicy, deduplicate_documents
from docforge.operators.nesting import (
    Children,
    LastUpdate,
    attach_children,
    with_hot_key_preaggregation,
)


class OutputEstimate(NamedTuple):
    """The expected output of a run, computed from key columns only."""

    has_documents: bool
    rows_without_id: int = 0


class Shape(Protocol):
    id_field: str | None

    def views(self) -> list[str]:
        """Return the names of the views that the shape reads."""

    def build(self, frames: Frames) -> DataFrame:
        """Build one row per document, using the document field names."""

    def forecast(self, frames: Frames) -> OutputEstimate:
        """Check whether any documents would be built, and count the rows dropped for a missing id."""


@dataclass(frozen=True)
class ViewMapping:
    """Maps a view's columns to document ``fields``, including its join ``key`` and ``updated`` timestamp."""

    view: str
    fields: FieldNames
    key: str
    updated: str

    def rows(self, frames: Frames) -> DataFrame:
        return rename_columns(frames[self.view], self.fields)


@dataclass(frozen=True)
class NestedShape:
    """One document per parent row, with an array of its children and the latest update time across both.

    ``unique_parents`` declares that parent keys are unique. ``repeated_children`` indicates whether parents often
    have duplicate children. Each can save a shuffle. ``counted_children`` is set by ``with_frequent_keys_of``.
    """

    parent: ViewMapping
    child: ViewMapping
    nested_fields: Sequence[str]
    array_field: str
    last_update_field: str
    unique_parents: bool = False
    repeated_children: bool = True
    counted_children: str | None = None

    id_field = None

    def views(self) -> list[str]:
        return [self.parent.view, self.child.view]

    def children(self, frames: Frames) -> Children:
        child, array_field = self.child, self.array_field
        has_duplicates = self.repeated_children
        counted_children = self.counted_children
        return Children(
            child.rows(frames),
            child.key,
            self.nested_fields,
            array_field,
            child.updated,
            has_duplicates,
            counted_children,
        )

    def with_frequent_keys_of(self, frames: Frames) -> "NestedShape":
        """Return a copy that pre-aggregates children for the hot keys in ``frames``, without detecting them again."""
        children = with_hot_key_preaggregation(self.children(frames))
        return replace(
            self, repeated_children=children.repeats, counted_children=children.counted
        )

    def build(self, frames: Frames) -> DataFrame:
        return self._attach(frames, with_hot_key_preaggregation(self.children(frames)))

    def build_selection(
        self, frames: Frames, only: DataFrame | None = None
    ) -> DataFrame:
        """Build documents for rows selected by upstream joins, optionally restricted to the keys in ``only``.

        All children are pre-aggregated, since detecting hot keys would recompute those joins.
        """
        return self._attach(frames, self.children(frames), only)

    def _attach(
        self, frames: Frames, children: Children, only: DataFrame | None = None
    ) -> DataFrame:
        parents = self.parent.rows(frames)
        last_update = LastUpdate(self.parent.updated, self.last_update_field)
        return attach_children(
            parents, self.parent.key, children, last_update, self.unique_parents, only
        )

    def forecast(self, frames: Frames) -> OutputEstimate:
        return OutputEstimate(not frames[self.parent.view].isEmpty())


@dataclass(frozen=True)
class HierarchyShape:
    """One flat document per id in a hierarchy's leaf level."""

    hierarchy: Hierarchy
    id_field: str

    def __post_init__(self):
        if self.id_field != self.hierarchy.id_field:
            raise ValueError(
                f"the id {self.id_field!r} is not the key of the bottom level"
            )

    def views(self) -> list[str]:
        return [level.view for level in self.hierarchy.levels]

    def build(self, frames: Frames) -> DataFrame:
        leaf_level = self.hierarchy.levels[-1]
        return self.hierarchy.leaf_documents(
            frames, 0 if leaf_level.unique else frames[leaf_level.view].count()
        )

    def build_selection(self, frames: Frames) -> DataFrame:
        """Build documents for rows selected by an incremental update.

        All leaves are ranked, since detecting duplicate keys would recompute the selection.
        """
        return self.hierarchy.leaf_documents(frames)

    def forecast(self, frames: Frames) -> OutputEstimate:
        rows_with_id, rows_without_id = self.hierarchy.count_ids(frames).first()
        return OutputEstimate(rows_with_id > 0, rows_without_id)


@dataclass(frozen=True)
class FlatShape:
    """One document per row of a view, or one per id if ``id_field`` is given. Suitable for the output of SQL steps.

    Deduplication keeps the row that ranks highest by the SQL expressions in ``prefer``.
    """

    view: str
    fields: FieldNames | None = None
    id_field: str | None = None
    prefer: Sequence[str] = ()
    on_missing_id: MissingIdPolicy = MissingIdPolicy.ERROR

    def views(self) -> list[str]:
        return [self.view]

    def _rows(self, frames: Frames) -> DataFrame:
        return rename_columns(frames[self.view], self.fields or {})

    def build(self, frames: Frames) -> DataFrame:
        df = self._rows(frames)
        return (
            deduplicate_documents(df, self.id_field, self.prefer, self.on_missing_id)
            if self.id_field
            else df
        )

    def forecast(self, frames: Frames) -> OutputEstimate:
        df = self._rows(frames)
        if (
            self.id_field
            and MissingIdPolicy(self.on_missing_id) is MissingIdPolicy.DROP
        ):
            rows_with_id, total_rows = df.selectExpr(
                f"count({quoted(self.id_field)})", "count(*)"
            ).first()
            return OutputEstimate(rows_with_id > 0, total_rows - rows_with_id)
        return OutputEstimate(not df.isEmpty())
