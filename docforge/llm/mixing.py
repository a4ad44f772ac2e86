"""Weighted interleaving of sources using proportionate-fair scheduling (Baruah et al., 1996).

Each source's documents are randomly ordered, concatenated and split into blocks. For a source with weight share
``w``, block ``j`` has release slot ``floor(j / w)`` and deadline ``ceil((j + 1) / w)``. Each slot is assigned
the released block with the earliest deadline. No block misses its deadline, so after any ``t`` slots each
source's block count differs from ``w * t`` by less than one.

The schedule repeats with a period equal to the sum of the integer weights. Only one period is computed
iteratively; the slot of every block in the corpus is derived from it with a join and arithmetic.
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docforge.llm.corpus import column, shuffle_partitions, select_texts
from docforge.operators.joins import lookup_join
from docforge.operators.offsets import with_offsets
from docforge.storage import materialize

# Limits the number of sources and the size of the period's slot table, which is broadcast.
MAX_PERIOD = 250_000
WEIGHT_RESOLUTION = 10_000

Weights = Mapping[str | None, float | Fraction]


def mix_sources(
    docs: DataFrame,
    weights: Weights | None = None,
    temperature: float = 2.0,
    block_chars: int = 16_384,
    repeat: bool = True,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return the training order, one row per document piece in a block. Sort the result by ``slot`` and ``place``.

    The other columns are ``source``, ``epoch``, the source's ``block`` with its ``release`` and ``deadline``,
    ``doc_id`` and the piece's character range from ``start`` to ``end``. Each document takes one extra
    character as a separator, and only the last block of an epoch can be partial.

    Args:
        weights: Each source's relative share of the blocks; sources without a weight are excluded. Defaults to
            ``size ** (1 / temperature)``, which upsamples small sources.
        repeat: Whether exhausted sources restart until every document has been used. Otherwise the order ends
            when the first source is exhausted.

    A null source uses the key ``None``. Null or empty texts produce empty pieces, duplicate rows are scheduled
    separately, and rows with a null id are dropped. Deadline ties are broken by source name.
    """
    doc_sizes = select_texts(
        docs, id_col, text_col, column(source_col).cast("string").alias("source")
    ).selectExpr(
        "doc_id",
        "source",
        "length(text) + 1L AS size",
        f"xxhash64({int(seed)}, doc_id) AS draw",
    )
    doc_sizes = materialize(doc_sizes)
    source_sizes = dict(
        doc_sizes.groupBy("source").agg(F.sum("size")).take(MAX_PERIOD + 1)
    )
    if len(source_sizes) > MAX_PERIOD:
        raise ValueError(f"cannot mix more than {MAX_PERIOD} sources")
    int_weights = to_integer_weights(
        temperature_scaled_weights(source_sizes, temperature)
        if weights is None or not source_sizes
        else weights
    )
    if missing := int_weights.keys() - source_sizes.keys():
        raise ValueError(
            f"these sources have a weight but no documents: {sorted(map(str, missing))}"
        )

    range_bucket = F.shiftright("draw", 62 - shuffle_partitions(docs).bit_length())
    doc_offsets = with_offsets(
        doc_sizes, "source", range_bucket, ["draw", "doc_id", "size"], F.col("size")
    )
    block_range = (
        f"sequence(offset div {block_chars}, (offset + size - 1) div {block_chars})"
    )
    pieces = doc_offsets.withColumn("cut", F.explode(F.expr(block_range))).selectExpr(
        "source",
        "cut",
        "doc_id",
        f"greatest(offset - cut * {block_chars}, 0) AS place",
        f"greatest(cut * {block_chars} - offset, 0) AS start",
        f"least((cut + 1) * {block_chars} - offset, size - 1) AS end",
    )
    return _schedule(
        pieces,
        int_weights,
        [-(-source_sizes[source] // block_chars) for source in int_weights],
        repeat,
    )


def with_piece_texts(
    order: DataFrame, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Add each piece's ``text`` to ``order``. For duplicate ids, the longest text is used."""
    full_texts = (
        select_texts(docs, id_col, text_col)
        .groupBy("doc_id")
        .agg(F.expr("max(struct(length(text), text)).text AS text"))
    )
    joined = order.join(full_texts, "doc_id")
    return joined.selectExpr(
        *order.columns, "substring(text, int(start) + 1, int(end - start)) AS text"
    )


def temperature_scaled_weights(
    sizes: Mapping[str | None, int], temperature: float
) -> dict[str | None, int]:
    """Return positive integer weights proportional to ``size ** (1 / temperature)``."""
    scaled_sizes = {source: size ** (1 / temperature) for source, size in sizes.items()}
    total = math.fsum(scaled_sizes.values())
    return {
        source: max(round(WEIGHT_RESOLUTION * value / total), 1)
        for source, value in scaled_sizes.items()
    }


def to_integer_weights(weights: Weights) -> dict[str | None, int]:
    """Reduce the non-zero weights to the smallest integers in the same ratio, sorted by source."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights cannot be negative")
    sources = sorted(
        (source for source in weights if weights[source]),
        key=lambda name: (name is None, name),
    )
    exact_weights = {source: Fraction(str(weights[source])) for source in sources}
    scale = math.lcm(*(weight.denominator for weight in exact_weights.values()))
    divisor = math.gcd(*(int(weight * scale) for weight in exact_weights.values()))
    int_weights = {
        source: int(weight * scale) // divisor
        for source, weight in exact_weights.items()
    }
    if sum(int_weights.values()) > MAX_PERIOD:
        raise ValueError(
            f"weights must be multiples of 1/{MAX_PERIOD} of their sum or coarser; round them"
        )
    return int_weights


def allocate_period_slots(weights: Sequence[int]) -> list[list[int]]:
    """Return each source's slots in one period, using earliest-deadline-first scheduling."""
    period = sum(weights)
    slots = [[] for _ in weights]
    unreleased = [(0, source) for source in range(len(weights))]
    released = []
    for slot in range(period):
        while unreleased and unreleased[0][0] <= slot:
            _, source = heapq.heappop(unreleased)
            deadline = -(-(len(slots[source]) + 1) * period // weights[source])
            heapq.heappush(released, (deadline, source))
        _, source = heapq.heappop(released)
        slots[source].append(slot)
        heapq.heappush(
            unreleased, (len(slots[source]) * period // weights[source], source)
        )
    return slots


def _block_quotas(
    slots: list[list[int]], block_counts: list[int], repeat: bool
) -> list[int]:
    """Return the number of blocks each source contributes to the training order."""
    period = sum(map(len, slots))

    def get_slot(source_slots: list[int], block: int) -> int:
        return (
            block // len(source_slots) * period
            + source_slots[block % len(source_slots)]
        )

    if repeat:
        length = max(
            (
                get_slot(source_slots, count - 1) + 1
                for source_slots, count in zip(slots, block_counts)
            ),
            default=0,
        )
    else:
        length = min(
            (
                get_slot(source_slots, count)
                for source_slots, count in zip(slots, block_counts)
            ),
            default=0,
        )
    return [
        length // period * len(source_slots)
        + bisect_left(source_slots, length % period)
        for source_slots in slots
    ]


def _schedule(
    pieces: DataFrame,
    weights: dict[str | None, int],
    block_counts: list[int],
    repeat: bool,
) -> DataFrame:
    def broadcast_lookup(rows: list[tuple], *int_cols: str) -> DataFrame:
        schema = pa.schema(
            [("source", pa.string()), *((name, pa.int64()) for name in int_cols)]
        )
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        return F.broadcast(pieces.sparkSession.createDataFrame(table))

    period = sum(weights.values())
    slots = allocate_period_slots(list(weights.values()))
    source_rows = list(
        zip(
            weights,
            weights.values(),
            block_counts,
            _block_quotas(slots, block_counts, repeat),
        )
    )
    slot_rows = [
        (source, turn, slot)
        for source, source_slots in zip(weights, slots)
        for turn, slot in enumerate(source_slots)
    ]
    with_quotas = lookup_join(
        pieces,
        broadcast_lookup(source_rows, "weight", "blocks", "quota"),
        "source",
        "inner",
        match_nulls=True,
    )
    repeated = with_quotas.filter("cut < quota").withColumn(
        "block", F.explode(F.expr("sequence(cut, quota - 1, blocks)"))
    )
    repeated = repeated.withColumn("turn", F.expr("block % weight"))
    return lookup_join(
        repeated,
        broadcast_lookup(slot_rows, "turn", "slot"),
        ["source", "turn"],
        match_nulls=True,
    ).selectExpr(
        f"(block div weight) * {period} + slot AS slot",
        "place",
        "source",
        "block div blocks AS epoch",
        "block",
        f"(block * {period}) div weight AS release",
        f"((block + 1) * {period} + weight - 1) div weight AS deadline",
        "doc_id",
        "start",
        "end",
    )
