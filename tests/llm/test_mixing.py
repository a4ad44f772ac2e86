from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docforge.llm.mixing import (
    mix_sources,
    allocate_period_slots,
    to_integer_weights,
    with_piece_texts,
)
from docforge.session import session_settings
from tests.llm.corpora import (
    MANY_PARTITIONS_SETTINGS,
    EDGE_CASE_DOCS,
    corpus,
    max_partition_fraction,
    random_words,
)
from tests.support import to_multiset

SCHEMA = "doc_id long, text string, source string"
SOURCES = ["web"] * 6 + ["books"] * 3 + [None]
DOCS = [
    (doc_id, " ".join(random_words(doc_id % 40, doc_id)), SOURCES[doc_id % 10])
    for doc_id in range(300)
]
WEIGHTS = {"web": 0.35, "books": 0.4, None: 0.25}


def assert_proportional(schedule: list, weights: dict) -> None:
    counts, total = Counter(), sum(weights.values())
    for num_slots, source in enumerate(schedule, start=1):
        counts[source] += 1
        assert all(
            abs(counts[name] * total - weight * num_slots) < total
            for name, weight in weights.items()
        )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 60), min_size=1, max_size=12))
def test_each_source_deviates_from_its_quota_by_less_than_one_block(weights):
    schedule = sorted(
        (slot, source)
        for source, slots in enumerate(allocate_period_slots(weights))
        for slot in slots
    )
    assert [slot for slot, _ in schedule] == list(range(sum(weights)))
    assert_proportional([source for _, source in schedule], dict(enumerate(weights)))


@pytest.mark.parametrize("repeat", [True, False])
def test_blocks_fill_contiguous_slots_within_release_and_deadline(spark, repeat):
    rows = mix_sources(
        corpus(spark, DOCS, SCHEMA), WEIGHTS, block_chars=200, repeat=repeat
    ).collect()
    blocks = sorted({(row.slot, row.source) for row in rows})
    assert [slot for slot, _ in blocks] == list(range(len(blocks)))
    assert_proportional([source for _, source in blocks], to_integer_weights(WEIGHTS))
    assert all(
        row.release <= row.slot < row.deadline
        and row.place + row.end - row.start <= 200
        for row in rows
    )
    truncated = {
        source
        for doc_id, _, source in DOCS
        if doc_id not in {row.doc_id for row in rows}
    }
    repeated = {row.source for row in rows if row.epoch}
    assert (truncated, repeated) == (
        (set(), {"books", None}) if repeat else ({"web", "books"}, set())
    )


def test_first_epoch_pieces_reconstruct_every_text(spark):
    docs = DOCS + [(doc_id, text, "web") for doc_id, text in EDGE_CASE_DOCS]
    docs_df = corpus(spark, [*docs, DOCS[7]], SCHEMA)
    reconstructed = defaultdict(str)
    for piece in sorted(
        with_piece_texts(mix_sources(docs_df), docs_df).filter("epoch = 0").collect()
    ):
        reconstructed[piece.doc_id] += piece.text
    assert reconstructed == {
        doc_id: (text or "") * (2 if doc_id == 7 else 1) for doc_id, text, _ in docs
    }


def test_skewed_source_is_spread_across_partitions_without_changing_order(spark):
    docs_df = spark.range(6000).selectExpr(
        "id AS doc_id", "string(id) AS text", "if(id % 9 = 0, 'a', 'b') AS source"
    )
    expected = to_multiset(mix_sources(docs_df, block_chars=50))
    with session_settings(spark, MANY_PARTITIONS_SETTINGS):
        schedule_df = mix_sources(docs_df, block_chars=50)
        assert (
            max_partition_fraction(schedule_df) < 0.15
            and to_multiset(schedule_df) == expected
        )


def test_weights_convert_to_exact_ratios_and_are_validated(spark):
    assert to_integer_weights({"b": 0.1, "a": Fraction(1, 3), "c": 0}) == {
        "a": 10,
        "b": 3,
    }
    with pytest.raises(ValueError, match="round them"):
        to_integer_weights({"a": 1 / 3, "b": 0.5})
    with pytest.raises(ValueError, match="no documents"):
        mix_sources(corpus(spark, DOCS, SCHEMA), {"absent": 1})
    assert mix_sources(corpus(spark, [], SCHEMA), WEIGHTS).isEmpty()
