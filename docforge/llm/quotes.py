"""Convert threads with quoted replies into clean chat transcripts in reply order.

Each message is split into its unquoted content and the passages it quotes at each level of ``>`` markers. Quoted
passages are joined to their source messages on a hash of the normalised text, and the message quoted most at the
outermost level becomes the parent. Each conversation is then ordered depth-first, with quotes removed.
"""

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docforge.llm.corpus import column, text_or_empty
from docforge.operators.joins import lookup_join
from docforge.operators.offsets import with_offsets
from docforge.shipping import ship_library
from docforge.storage import materialize

QUOTE_MARKS = re.compile(r" {0,3}>[> \t]*")
ATTRIBUTION = re.compile(r".{0,200}\b(?:wrote|writes|said):\s*")
SENTENCE_END = re.compile(r"(?<=[.!?])\s")
WORD = re.compile(r"\w+")

UNKNOWN_ROLE = "unknown"
PART_KEY = ["conv_id", "part"]
PARSED_MESSAGE_SCHEMA = "struct<content: string, passages: array<struct<level: int, passage: long, weight: int>>>"


def format_conversations(
    messages: DataFrame,
    part_messages: int = 1000,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Return ``conv_id``, ``part``, ``n_messages``, ``n_linked``, ``messages`` and ChatML ``text`` per conversation.

    Each element of ``messages`` has its ``position`` in the thread, ``role``, ``content``, ``replies_to`` (the
    parent's position) and ``linked`` (whether the parent was resolved from a quote). Replies follow their parent,
    and siblings keep their original order. Threads with more than ``part_messages`` messages are split into parts,
    one row each, to bound the row size; reply links can cross parts.

    Nulls, duplicates and other edge cases are handled as in ``link_replies``.
    """
    parts = _aggregate_linked_parts(
        _parse_and_number_messages(
            messages, part_messages, id_col, turn_col, role_col, text_col
        )
    )
    order = F.udf(reply_order, "array<int>", useArrow=True)(
        F.expr(
            "transform(messages, m -> coalesce(m.replies_to - messages[0].position, -1))"
        )
    )
    ordered = parts.withColumn("order", order).withColumn(
        "messages", F.expr("transform(order, i -> messages[i])")
    )
    return ordered.drop("order").withColumn("text", to_chatml(F.col("messages")))


def link_replies(
    messages: DataFrame,
    part_messages: int = 1000,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Return ``conv_id``, ``position``, ``part``, ``role``, ``content``, ``replies_to`` and ``linked`` per message.

    A message that quotes no earlier message in its thread replies to the previous one. Positions are zero-based
    and ordered by turn, with ties broken by role and text. Null turns sort first, in a deterministic order derived
    from their text. Null roles become ``unknown``, null texts become empty, duplicate rows count as separate
    messages, and rows with a null conversation id are dropped. Texts are not truncated, other columns are ignored,
    and empty input returns no rows.
    """
    parts = _aggregate_linked_parts(
        _parse_and_number_messages(
            messages, part_messages, id_col, turn_col, role_col, text_col
        )
    )
    linked = parts.selectExpr("conv_id", "part", "inline(messages)")
    return linked.select(
        "conv_id", "position", "part", "role", "content", "replies_to", "linked"
    )


def to_chatml(messages: Column) -> Column:
    """Render an array of messages with ``role`` and ``content`` as a ChatML string."""
    template = "<|im_start|>%s\n%s<|im_end|>\n"
    return F.array_join(
        F.transform(
            messages, lambda m: F.format_string(template, m["role"], m["content"])
        ),
        "",
    )


def parse_message(text: str) -> tuple[str, list[tuple[int, int, int]]]:
    """Return a message's unquoted content and each passage's quote level (0 if unquoted), hash and length."""
    blocks = [
        (level, [line for _, line in lines])
        for level, lines in groupby(_levels(text), lambda pair: pair[0])
    ]
    unquoted_lines, passages = [], set()
    for (level, lines), (next_level, _) in zip(blocks, [*blocks[1:], (0, [])]):
        lines = "\n".join(lines).strip("\n").split("\n")
        if next_level > level and ATTRIBUTION.fullmatch(lines[-1]):
            lines.pop()
        if level == 0:
            unquoted_lines += lines
        passages.update((level, *passage) for passage in _hash_passages(tuple(lines)))
    return "\n".join(unquoted_lines).strip(), sorted(passages)


def reply_order(parents: list[int]) -> list[int]:
    """Return a forest's node indexes in depth-first order, given each node's parent (negative for roots)."""
    children = defaultdict(list)
    for index, parent in enumerate(parents):
        children[max(parent, -1)].append(index)
    order, stack = [], children[-1][::-1]
    while stack:
        order.append(stack.pop())
        stack += children[order[-1]][::-1]
    return order


def _levels(text: str) -> Iterator[tuple[int, str]]:
    """Yield each line's quote level and its text without quote markers. Markers in fenced code are kept as code."""
    in_code_fence = False
    for line in text.replace("\r\n", "\n").split("\n"):
        in_code_fence ^= line.startswith("```") and line.count("```") == 1
        prefix = None if in_code_fence else QUOTE_MARKS.match(line)
        yield (prefix[0].count(">"), line[prefix.end() :]) if prefix else (0, line)


@lru_cache(maxsize=16)
def _hash_passages(lines: tuple[str, ...]) -> tuple[tuple[int, int], ...]:
    """Return the hash and length of each passage. Cached because the next messages often quote the same lines.

    Both sentences and lines are hashed: sentences survive re-wrapping, and lines cover text without punctuation.
    """
    segments = {*lines, *SENTENCE_END.split(" ".join(lines))}
    passages = {" ".join(WORD.findall(segment.casefold())) for segment in segments} - {
        ""
    }
    return tuple((_hash(passage), len(passage)) for passage in passages)


def _hash(passage: str) -> int:
    return int.from_bytes(
        hashlib.blake2b(passage.encode(), digest_size=8).digest(), "big", signed=True
    )


def _parse_and_number_messages(
    messages: DataFrame,
    part_messages: int,
    id_col: str,
    turn_col: str,
    role_col: str,
    text_col: str,
) -> DataFrame:
    """Materialize the messages with their ``position``, ``part``, unquoted ``content`` and ``passages``."""
    if part_messages < 1:
        raise ValueError(f"part_messages must be positive, not {part_messages}")
    ship_library(messages.sparkSession)
    turns = messages.filter(column(id_col).isNotNull()).select(
        column(id_col).alias("conv_id"),
        column(turn_col).cast("long").alias("turn"),
        F.coalesce(column(role_col).cast("string"), F.lit(UNKNOWN_ROLE)).alias("role"),
        text_or_empty(text_col).alias("text"),
    )
    bucket = F.expr(
        "if(turn IS NULL, shiftleft(-1L, 62) + pmod(xxhash64(text), 1024), shiftright(turn, 10))"
    )
    numbered = with_offsets(
        turns, "conv_id", bucket, ["turn", "role", "text"], F.lit(1)
    )
    parsed = numbered.withColumn(
        "parsed", F.udf(parse_message, PARSED_MESSAGE_SCHEMA, useArrow=True)("text")
    )
    part_expr = f"offset div {part_messages} AS part"
    return materialize(
        parsed.selectExpr(
            "conv_id", "offset AS position", part_expr, "role", "parsed.*"
        )
    )


def _aggregate_linked_parts(messages: DataFrame) -> DataFrame:
    """Aggregate ``n_messages``, ``n_linked`` and position-sorted ``messages`` per part, shuffling texts only once."""
    sorted_messages = F.expr(
        "sort_array(collect_list(struct(position, role, content))) AS written"
    )
    link_map = F.expr(
        "map_from_entries(collect_list(struct(position, quoted))) AS links"
    )
    parts = messages.groupBy(*PART_KEY).agg(
        F.count("*").alias("n_messages"), sorted_messages
    )
    part_links = (
        _resolve_quoted_messages(messages)
        .groupBy(*PART_KEY)
        .agg(F.count("*").alias("n_linked"), link_map)
    )
    message = """struct(m.position AS position, m.role AS role, m.content AS content,
                        coalesce(try_element_at(links, m.position), nullif(m.position - 1, -1)) AS replies_to,
                        try_element_at(links, m.position) IS NOT NULL AS linked)"""
    return parts.join(part_links.hint("shuffle_hash"), PART_KEY, "left").selectExpr(
        *PART_KEY,
        "n_messages",
        "coalesce(n_linked, 0) AS n_linked",
        f"transform(written, m -> {message}) AS messages",
    )


def _resolve_quoted_messages(messages: DataFrame) -> DataFrame:
    """Return the position of the ``quoted`` message for each message with a resolvable quote.

    A passage written in several messages resolves to the latest earlier one in the same part, falling back to the
    first in the thread. Each quote therefore joins to a single source, however often a thread repeats a phrase.
    """
    quotes = lookup_join(
        _latest_authors(messages), _first_authors(messages), ["passage", "conv_id"]
    )
    resolved = quotes.withColumn("quoted", F.coalesce("latest", "first")).filter(
        "quoted < position"
    )
    votes = (
        resolved.repartition(*PART_KEY)
        .groupBy(*PART_KEY, "position", "level", "quoted")
        .agg(F.sum("weight").alias("weight"))
    )
    return votes.groupBy(*PART_KEY, "position").agg(
        F.expr("max(struct(-level, weight, quoted)).quoted AS quoted")
    )


def _latest_authors(messages: DataFrame) -> DataFrame:
    """As-of join each quoted passage, by hash, to its ``latest`` earlier source message in the same part.

    Weights are summed over the passages a message quotes from one source. Unmatched passages keep one row each.
    """
    partitioned = messages.select(*PART_KEY, "position", "passages").repartition(
        *PART_KEY
    )
    passages = partitioned.selectExpr(*PART_KEY, "position", "inline(passages)")
    window = (
        Window.partitionBy("passage", *PART_KEY)
        .orderBy("position")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    latest_source = F.max(F.expr("if(level = 0, position, NULL)")).over(window)
    quotes = passages.withColumn("latest", latest_source).filter("level > 0")
    by_source = quotes.groupBy(
        *PART_KEY,
        "position",
        "level",
        "latest",
        F.expr("nvl2(latest, NULL, passage) AS sought"),
    )
    return by_source.agg(
        F.min("passage").alias("passage"), F.sum("weight").alias("weight")
    ).drop("sought")


def _first_authors(messages: DataFrame) -> DataFrame:
    """Return each passage's ``first`` source message, only for multi-part threads, where quotes can cross parts."""
    multipart_threads = materialize(
        messages.filter("part = 1").select("conv_id").distinct()
    )
    passages = lookup_join(
        messages, multipart_threads, "conv_id", "left_semi"
    ).selectExpr("*", "inline(passages)")
    return (
        passages.filter("level = 0")
        .groupBy("conv_id", "passage")
        .agg(F.min("position").alias("first"))
    )
