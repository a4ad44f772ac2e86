import random

import pytest
from pyspark.sql import functions as F

from docforge.operators.hierarchy import MIN_LEAVES_FOR_BLOOM_FILTER, Hierarchy, Level
from docforge.operators.keys import MissingIdPolicy, deduplicate_documents
from docforge.plans.shapes import HierarchyShape
from tests.support import to_multiset, make_df


def make_hierarchy(*views: str, anchor: str) -> Hierarchy:
    levels = [
        Level(view, "id", {"id": view}, "up" if depth else None)
        for depth, view in enumerate(views)
    ]
    return Hierarchy(levels, anchor)


ROLES = make_hierarchy("category", "sub", "path", anchor="sub")


@pytest.fixture
def frames(spark):
    return {
        "category": make_df(spark, "id int", [(1,), (2,), (3,)]),
        "sub": make_df(
            spark, "id int, up int", [(10, 1), (20, 2), (30, 99), (40, None)]
        ),
        "path": make_df(
            spark,
            "id int, up int",
            [(100, 10), (101, 10), (101, 30), (300, 30), (900, 77)],
        ),
    }


def test_flatten_keeps_anchor_rows_and_fills_unmatched_levels_with_nulls(frames):
    assert to_multiset(ROLES.flatten(frames)) == to_multiset(
        [
            (1, 10, 100),
            (1, 10, 101),
            (2, 20, None),
            (None, 30, 101),
            (None, 30, 300),
            (None, 40, None),
        ]
    )


def test_deduplication_keeps_row_with_highest_parent_id(frames):
    expected = to_multiset([(1, 10, 100), (None, 30, 101), (None, 30, 300)])
    assert to_multiset(ROLES.leaf_documents(frames)) == expected
    assert (
        to_multiset(
            deduplicate_documents(
                ROLES.flatten(frames), "path", ["sub"], MissingIdPolicy.DROP
            )
        )
        == expected
    )


def test_deduplication_fails_on_missing_id_by_default(frames):
    with pytest.raises(Exception, match="a document has no path"):
        deduplicate_documents(ROLES.flatten(frames), "path").collect()


def test_rows_without_id_are_counted(frames):
    assert HierarchyShape(ROLES, "path").forecast(frames) == (True, 2)


def test_join_keys_match_across_numeric_types(spark, frames):
    expected = to_multiset(ROLES.flatten(frames))
    frames["sub"] = frames["sub"].withColumn("up", F.col("up").cast("decimal(38, 0)"))
    frames["path"] = frames["path"].withColumn("up", F.col("up").cast("bigint"))
    assert to_multiset(ROLES.flatten(frames)) == expected


@pytest.mark.parametrize(
    ("anchor", "joins"),
    [
        (
            "a",
            "{a} a LEFT JOIN {b} b ON b.up = a.id LEFT JOIN {c} c ON c.up = b.id LEFT JOIN {d} d ON d.up = c.id",
        ),
        (
            "c",
            "{c} c LEFT JOIN {b} b ON c.up = b.id LEFT JOIN {a} a ON b.up = a.id LEFT JOIN {d} d ON d.up = c.id",
        ),
        (
            "d",
            "{d} d LEFT JOIN {c} c ON d.up = c.id LEFT JOIN {b} b ON c.up = b.id LEFT JOIN {a} a ON b.up = a.id",
        ),
    ],
)
def test_deep_hierarchy_matches_sql_left_joins_for_each_anchor(spark, anchor, joins):
    rng, keys = random.Random(3), [None, *range(7)]
    frames = {
        view: make_df(
            spark, "id int, up int", [rng.choices(keys, k=2) for _ in range(12)]
        )
        for view in "abcd"
    }
    hierarchy = make_hierarchy(*"abcd", anchor=anchor)
    expected_df = spark.sql(
        f"SELECT a.id AS a, b.id AS b, c.id AS c, d.id AS d FROM {joins}", **frames
    )
    assert to_multiset(hierarchy.flatten(frames)) == to_multiset(expected_df)
    assert to_multiset(
        hierarchy.count_flattened(frames).groupBy("key").sum("flat_rows")
    ) == to_multiset(expected_df.groupBy("d").count())
    assert to_multiset(hierarchy.count_ids(frames)) == to_multiset(
        expected_df.selectExpr("count(d)", "count_if(d IS NULL)")
    )


@pytest.mark.parametrize("anchor", "abc")
def test_expected_leaf_count_does_not_change_documents(spark, anchor):
    rng = random.Random(5)
    keys = [None, *range(9)]
    frames = {}
    for view, ids, row_count in (
        ("a", keys, 10),
        ("b", keys, 10),
        ("c", [None, None, *range(40)], 60),
    ):
        rows = [
            (rng.choice(ids), rng.choice(keys), rng.choice([None, "x", "y"]))
            for _ in range(row_count)
        ]
        frames[view] = make_df(spark, "id int, up int, text string", rows + rows[:3])
    levels = [
        Level(
            view,
            "id",
            {"id": view, "text": f"{view}_text"},
            None if view == "a" else "up",
        )
        for view in "abc"
    ]
    hierarchy = Hierarchy(levels, anchor)
    assert to_multiset(
        hierarchy.leaf_documents(frames, MIN_LEAVES_FOR_BLOOM_FILTER)
    ) == to_multiset(hierarchy.leaf_documents(frames))


def test_leaf_matching_two_parents_after_cast_produces_one_document(spark):
    frames = {
        "a": make_df(spark, "id string", [("1",), ("01",)]),
        "b": make_df(spark, "id int, up int", [(7, 1)]),
    }
    assert to_multiset(
        make_hierarchy("a", "b", anchor="a").leaf_documents(
            frames, MIN_LEAVES_FOR_BLOOM_FILTER
        )
    ) == to_multiset([("1", 7)])


def test_unknown_anchor_or_missing_parent_key_is_rejected():
    with pytest.raises(ValueError, match="anchor"):
        make_hierarchy("a", "b", anchor="z")
    with pytest.raises(ValueError, match="parent_key"):
        Hierarchy([Level("a", "id", {}), Level("b", "id", {})], "a")
