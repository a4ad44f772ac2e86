"""Flatten a fixed-depth hierarchy, such as category, sub-category and path.

One level is the anchor, and all of its rows are preserved. Ancestor and descendant levels are left-joined
to it, so their fields are null where there is no match. Null keys never match.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docforge.functions.names import quoted
from docforge.functions.serialize import fingerprint
from docforge.operators.frames import Frames
from docforge.operators.joins import lookup_join, unmatched, drop_null_keys
from docforge.operators.keys import deduplicate_by_key
from docforge.operators.screens import split_by_bloom_filter

# Below this threshold, deduplicating all leaves is faster than finding the duplicate keys first.
MIN_LEAVES_FOR_BLOOM_FILTER = 100_000


@dataclass(frozen=True)
class Level:
    """One level of a hierarchy.

    Attributes:
        view: Name of the source table or view.
        key: ID column referenced by the child level.
        fields: Ordered mapping of source columns to document field names.
        parent_key: Foreign key to the parent level, or ``None`` for the top level.
        unique: Whether the source guarantees unique keys, which avoids a shuffle.
    """

    view: str
    key: str
    fields: Mapping[str, str]
    parent_key: str | None = None
    unique: bool = False

    def links(self) -> list[str]:
        """Return SQL expressions that alias the join keys to ``_key`` and ``_parent``."""
        parent = quoted(self.parent_key) if self.parent_key else "NULL"
        return [f"{quoted(self.key)} AS _key", f"{parent} AS _parent"]

    def rows(self, frames: Frames) -> DataFrame:
        fields = [
            f"{quoted(column)} AS {quoted(name)}"
            for column, name in self.fields.items()
        ]
        return frames[self.view].selectExpr(*fields, *self.links())


@dataclass(frozen=True)
class Hierarchy:
    """A hierarchy of ``levels`` in top-down order. ``anchor`` is the view name of the anchor level."""

    levels: Sequence[Level]
    anchor: str

    def __post_init__(self):
        if len(self.levels) < 2:
            raise ValueError("a hierarchy needs at least two levels")
        if self.anchor not in (level.view for level in self.levels):
            raise ValueError(f"the anchor {self.anchor!r} is not one of the levels")
        if missing_parent_key := [
            level.view for level in self.levels[1:] if not level.parent_key
        ]:
            raise ValueError(f"levels {missing_parent_key} need a parent_key")

    @property
    def id_field(self) -> str:
        """Name of the document field that holds the leaf level's key."""
        return self.levels[-1].fields[self.levels[-1].key]

    def _is_below_anchor(self, depth: int) -> bool:
        return any(level.view == self.anchor for level in self.levels[:depth])

    def _fields_down_to(self, depth: int) -> list[str]:
        return [
            quoted(name)
            for level in self.levels[: depth + 1]
            for name in level.fields.values()
        ]

    def _join(
        self, parents: DataFrame, level_df: DataFrame, depth: int, padded: bool = True
    ) -> DataFrame:
        """Join one level to its ancestor levels.

        Below the anchor this is a left join from ``parents``, implemented as the union of an inner join and
        an anti join, because Spark cannot split a hot key on the nullable side of an outer join.
        """
        parents = parents.drop("_parent").withColumnRenamed("_key", "_parent")
        if not self._is_below_anchor(depth):
            return lookup_join(level_df, parents, "_parent")
        matched = lookup_join(level_df, parents, "_parent", "inner")
        if not padded:
            return matched
        return matched.unionByName(
            unmatched(parents, level_df, "_parent"), allowMissingColumns=True
        )

    def flatten(self, frames: Frames) -> DataFrame:
        """Join all levels into one row per matching combination. Duplicate keys and rows fan out."""
        flattened = self.levels[0].rows(frames)
        for depth, level in enumerate(self.levels[1:], start=1):
            flattened = self._join(flattened, level.rows(frames), depth)
        return flattened.selectExpr(*self._fields_down_to(len(self.levels)))

    def leaf_documents(self, frames: Frames, expected_leaves: int = 0) -> DataFrame:
        """Return one flattened row per non-null leaf key.

        Duplicates are ranked by parent key (below the anchor only), then by field values, all descending.
        Each level is deduplicated before the next is joined, so duplicate keys never fan out.

        ``expected_leaves`` is the leaf level's row count and affects only performance. For a large leaf level, only
        rows with potentially duplicate keys are shuffled for deduplication, at the cost of rescanning that level.
        """
        deduplicated = None
        for depth, level in enumerate(self.levels):
            use_bloom_filter = (
                depth == len(self.levels) - 1
                and expected_leaves >= MIN_LEAVES_FOR_BLOOM_FILTER
            )
            deduplicated = self._winners(
                deduplicated,
                drop_null_keys(level.rows(frames), "_key"),
                depth,
                use_bloom_filter,
            )
        return deduplicated.drop("_key", "_parent")

    def _winners(
        self,
        parents: DataFrame | None,
        level_df: DataFrame,
        depth: int,
        use_bloom_filter: bool,
    ) -> DataFrame:
        """Join a level to its deduplicated ancestors and keep one row per key."""

        def join_parents(df: DataFrame) -> DataFrame:
            flattened = (
                df if parents is None else self._join(parents, df, depth, padded=False)
            )
            return flattened.selectExpr(*self._fields_down_to(depth), "_key", "_parent")

        def join_and_deduplicate(df: DataFrame) -> DataFrame:
            return deduplicate_by_key(
                join_parents(df),
                "_key",
                ["_parent"] if self._is_below_anchor(depth) else [],
            )

        if self.levels[depth].unique:
            return join_parents(level_df)
        # An implicit cast can make distinct parent keys equal, so the join may duplicate even a unique row.
        if (
            not use_bloom_filter
            or parents.schema["_key"].dataType != level_df.schema["_parent"].dataType
        ):
            return join_and_deduplicate(level_df)
        candidates, unique_rows = split_by_bloom_filter(
            level_df, level_df.groupBy("_key").count().filter("count > 1"), "_key"
        )
        return join_parents(unique_rows).unionByName(join_and_deduplicate(candidates))

    def count_flattened(self, frames: Frames) -> DataFrame:
        """Return partial counts that sum to the ``flatten`` row count per leaf ``key`` and ``parent_key``.

        ``flat_rows`` counts all rows, and ``distinct_rows`` counts rows that differ in any source column.
        """
        measures = ["flat_rows", "distinct_rows"]
        counts = self._multiply(
            [_count_distinct_rows(level, frames[level.view]) for level in self.levels],
            measures,
        )
        return counts.toDF("key", "parent_key", *measures)

    def count_ids(self, frames: Frames) -> DataFrame:
        """Return a single row with the flattened row counts ``with_id`` and ``without_id``, reading only key columns."""
        *ancestors, leaf_level = (
            frames[level.view].selectExpr(*level.links(), "1L AS copies")
            for level in self.levels
        )
        # Union and aggregate instead of joining. groupBy treats nulls as equal, so `orphan` keeps null keys separate.
        parent_counts = self._multiply(ancestors, ["copies"]).selectExpr(
            "_key AS _parent", "false AS orphan", "copies"
        )
        leaves = leaf_level.selectExpr(
            "_parent", "_parent IS NULL AS orphan", "int(_key IS NOT NULL) AS ids"
        )
        sums = [
            F.expr("sum(copies) AS copies"),
            F.expr("sum(ids) AS ids"),
            F.expr("sum(1 - ids) AS nulls"),
        ]
        counts = (
            parent_counts.unionByName(leaves, allowMissingColumns=True)
            .groupBy("_parent", "orphan")
            .agg(*sums)
        )
        preserved_side_column = (
            "copies" if self._is_below_anchor(len(ancestors)) else "ids"
        )
        counts = drop_null_keys(counts, preserved_side_column).fillna(
            {"copies": 1, "ids": 0, "nulls": 1}
        )
        return counts.selectExpr(
            "sum(ids * copies) AS with_id", "sum(nulls * copies) AS without_id"
        ).fillna(0)

    def _multiply(
        self, levels: Sequence[DataFrame], measures: Sequence[str]
    ) -> DataFrame:
        """Compute join cardinality by multiplying counts down the levels, without building the full join."""
        counts = levels[0]
        for depth, level_df in enumerate(levels[1:], start=1):
            parent_counts = counts.groupBy("_key").agg(
                *[F.sum(name).alias(f"upper_{name}") for name in measures]
            )
            products = [
                f"coalesce({name}, 1) * coalesce(upper_{name}, 1) AS {name}"
                for name in measures
            ]
            counts = self._join(parent_counts, level_df, depth).selectExpr(
                "_key", "_parent", *products
            )
        return counts


def _count_distinct_rows(level: Level, df: DataFrame) -> DataFrame:
    hashed = df.withColumn("_content", fingerprint(df.columns)).selectExpr(
        *level.links(), "_content"
    )
    counts = hashed.groupBy("_key", "_parent", "_content").count()
    return counts.selectExpr(
        "_key", "_parent", "count AS flat_rows", "1L AS distinct_rows"
    )
