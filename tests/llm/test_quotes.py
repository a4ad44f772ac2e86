"""Tests for quote parsing and reply threading. All messages are synthetic."""

import pytest

from docforge.llm.quotes import (
    format_conversations,
    link_replies,
    parse_message,
    reply_order,
)
from docforge.session import session_settings
from tests.llm.corpora import (
    LONG_TEXT,
    MANY_PARTITIONS_SETTINGS,
    corpus,
    max_partition_fraction,
)
from tests.support import to_multiset

SCHEMA = "conv_id long, turn long, role string, text string"
THREAD = [
    "Which tool cuts glass? I have a thick pane here.",
    "Ann wrote:\n> Which tool cuts glass? I have a thick pane here.\n\nUse a diamond wheel.",
    "> which TOOL cuts\n> glass?\nAsk a glazier.",
    "Thanks!\r\n\r\nOn Monday, Bo wrote:\r\n> Ann wrote:\r\n> > Which tool cuts glass?\r\n> Use a diamond wheel.",
    "You are welcome.",
    "> Something from a book.\nTrue.",
    ">> Ask a glazier.\nThat is dear.",
]


def make_thread(spark, texts):
    roles = ("user", "assistant")
    return corpus(
        spark,
        [(1, 10 * turn, roles[turn % 2], text) for turn, text in enumerate(texts)],
        SCHEMA,
    )


def test_threads_replies_under_quoted_messages_and_strips_quotes(spark):
    (row,) = format_conversations(make_thread(spark, THREAD)).collect()
    assert [(m.position, m.replies_to, m.linked, m.content) for m in row.messages] == [
        (0, None, False, THREAD[0]),
        (1, 0, True, "Use a diamond wheel."),
        (3, 1, True, "Thanks!"),
        (4, 3, False, "You are welcome."),
        (5, 4, False, "True."),
        (2, 0, True, "Ask a glazier."),
        (6, 2, True, "That is dear."),
    ]
    assert (row.n_messages, row.n_linked) == (7, 4)
    assert row.text == "".join(
        f"<|im_start|>{m.role}\n{m.content}<|im_end|>\n" for m in row.messages
    )


def test_splits_long_thread_into_parts_and_preserves_links(spark):
    parts = sorted(
        format_conversations(make_thread(spark, THREAD), part_messages=3).collect()
    )
    assert [[(m.position, m.replies_to) for m in part.messages] for part in parts] == [
        [(0, None), (1, 0), (2, 0)],
        [(3, 1), (4, 3), (5, 4)],
        [(6, 2)],
    ]


def test_ambiguous_quote_links_to_latest_preceding_match(spark):
    linked_df = link_replies(
        make_thread(
            spark, ["> Yes.\nEarly.", "Yes.", "Yes.", "No.", "> Yes.\nWhy?", "Yes."]
        )
    )
    assert to_multiset(
        linked_df.filter("linked").select("position", "replies_to")
    ) == to_multiset([(4, 2)])


def test_edge_case_messages_are_ordered_deterministically(spark):
    rows = [
        (1, 1, "b", "x"),
        (1, 1, "a", "x"),
        (1, 1, "a", "x"),
        (1, None, None, None),
        (2, -4, "user", LONG_TEXT),
    ]
    result_df = format_conversations(
        corpus(spark, [*rows, (2, 0, "user", "> x")], SCHEMA)
    )
    assert to_multiset(
        result_df.select("conv_id", "n_linked", "messages.role", "messages.content")
    ) == to_multiset(
        [
            (1, 0, ["unknown", "a", "a", "b"], ["", "x", "x", "x"]),
            (2, 0, ["user", "user"], [LONG_TEXT, ""]),
        ]
    )
    assert format_conversations(corpus(spark, [], SCHEMA)).isEmpty()


def test_large_thread_is_spread_across_partitions(spark):
    text_expr = "format_string('> note %d\\nnote %d', id div 2, id) AS text"
    messages_df = spark.range(12_000).selectExpr(
        "7 AS conv_id", "id AS turn", "'user' AS role", text_expr
    )
    with session_settings(spark, MANY_PARTITIONS_SETTINGS):
        linked_df = link_replies(messages_df)
        assert max_partition_fraction(linked_df) < 0.1
    assert linked_df.filter("linked AND replies_to = position div 2").count() == 11_999


@pytest.mark.parametrize(
    "text", ["```\n>>> 1 + 1\n2\n```", "if a\n    > b", "She said:\nno > yes"]
)
def test_preserves_angle_brackets_that_are_not_quote_markers(text):
    assert parse_message(text)[0] == text


def test_orders_deep_reply_chain_without_recursion():
    assert reply_order(list(range(-1, 9999))) == list(range(10_000))


def test_links_are_independent_of_part_size(spark):
    unsplit_links, *split_links = (
        to_multiset(link_replies(make_thread(spark, THREAD), size).drop("part"))
        for size in (1000, 1, 2)
    )
    assert split_links == [unsplit_links, unsplit_links]
    with pytest.raises(ValueError, match="part_messages"):
        link_replies(make_thread(spark, THREAD), 0)
