from dataclasses import replace

import pytest

from docforge.operators.nesting import (
    Children,
    LastUpdate,
    attach_children,
    with_hot_key_preaggregation,
    nest_children,
    nest_in_pages,
)
from tests.support import to_multiset, make_df

LAST_UPDATE = LastUpdate("updated", "newest")


@pytest.fixture(params=[True, False], ids=["as-runs", "row-by-row"])
def tags(request, spark):
    rows = [
        ("c1", "b", 20),
        ("c1", "a", 1),
        ("c1", "a", 2),
        ("c2", "x", 60),
        ("c4", None, None),
    ]
    unmatched_rows = [("c9", "orphan", 99), (None, "keyless", 99)]
    df = make_df(
        spark, "course string, tag string, updated int", rows + unmatched_rows
    ).repartition(3)
    return Children(df, "course", ["tag"], "tags", "updated", repeats=request.param)


def test_attaches_children_and_latest_update_per_key_to_every_parent(spark, tags):
    rows = [
        ("c1", 10),
        ("c1", 30),
        ("c2", 5),
        ("c3", 22),
        ("c4", None),
        (None, 1),
        (None, 44),
    ]
    documents_df = attach_children(
        make_df(spark, "id string, updated int", rows), "id", tags, LAST_UPDATE
    )
    assert to_multiset(documents_df) == to_multiset(
        [
            ("c1", 10, [("a",), ("a",), ("b",)], 30),
            ("c1", 30, [("a",), ("a",), ("b",)], 30),
            ("c2", 5, [("x",)], 60),
            ("c3", 22, None, 22),
            ("c4", None, [(None,)], None),
            (None, 1, None, 44),
            (None, 44, None, 44),
        ]
    )


def test_unique_parent_fast_path_matches_general_path(spark, tags):
    parents_df = make_df(
        spark,
        "updated int, id string",
        [(30, "c1"), (5, "c2"), (22, "c3"), (None, "c4"), (1, None)],
    )
    expected_df = attach_children(parents_df, "id", tags, LAST_UPDATE)
    assert to_multiset(
        attach_children(parents_df, "id", tags, LAST_UPDATE, unique=True)
    ) == to_multiset(expected_df)


def test_last_update_uses_parent_timestamps_when_children_have_none(spark, tags):
    parents_df = make_df(spark, "id string, updated int", [("c2", 5), ("c2", 7)])
    documents_df = attach_children(
        parents_df, "id", replace(tags, updated=None), LAST_UPDATE
    )
    assert to_multiset(documents_df.select("newest")) == to_multiset([(7,), (7,)])


def test_exploding_nested_arrays_restores_child_rows(tags):
    assert to_multiset(
        nest_children(tags).selectExpr("course", "inline(tags)")
    ) == to_multiset(tags.rows.drop("updated"))


@pytest.mark.parametrize("page_size", [1, 4, 100])
def test_pages_respect_page_size_and_cover_all_children(spark, page_size):
    values = [None, None, 1, *[2] * 9, 3, 4, 4, 5]
    children = Children(
        make_df(spark, "k int, v int", [(0, value) for value in values]),
        "k",
        ["v"],
        "items",
    )
    expected = [
        (
            0,
            start // page_size + 1,
            [(value,) for value in values[start : start + page_size]],
        )
        for start in range(0, len(values), page_size)
    ]
    assert to_multiset(
        nest_in_pages(children.rows, "k", children, page_size)
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "counted", ["true", "false", "course <=> 'c1'", "updated <=> 1"]
)
def test_preaggregation_predicate_does_not_change_documents(spark, tags, counted):
    parents_df = make_df(
        spark,
        "id string, updated int",
        [("c1", 10), ("c1", 30), ("c2", 5), ("c4", None), (None, 1)],
    )
    actual_df = attach_children(
        parents_df, "id", replace(tags, counted=counted), LAST_UPDATE
    )
    assert to_multiset(actual_df) == to_multiset(
        attach_children(parents_df, "id", tags, LAST_UPDATE)
    )


@pytest.mark.parametrize("hot", ["0", "NULL"])
def test_preaggregation_selects_hot_key_and_skips_most_others(spark, hot):
    df = spark.range(20_000, numPartitions=4).selectExpr(
        f"if(id % 100 = 0, {hot}, id) AS k", "1 AS v"
    )
    selected_df = df.filter(
        with_hot_key_preaggregation(Children(df, "k", ["v"], "items")).counted
    )
    assert (
        selected_df.filter(f"k <=> {hot}").count() == 200 and selected_df.count() < 1200
    )
