import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docforge.llm.fm_index import NO_OWNER, FMIndex
from docforge.llm.substrings import RepeatedPassages
from docforge.llm.words import lengths_to_offsets
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_DOCS, corpus, random_words
from tests.support import to_multiset


def sequences_with_owners(max_token: int):
    sequences = st.lists(st.integers(0, max_token), max_size=25)
    return st.lists(st.tuples(sequences, st.integers(0, 4)), min_size=1, max_size=6)


def as_arrays(owned_sequences: list[tuple[list[int], int]]) -> tuple:
    sequences, owners = zip(*owned_sequences)
    return (
        np.array(sum(sequences, []), np.int64),
        lengths_to_offsets(list(map(len, sequences))),
        np.array(owners),
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    sequences_with_owners(1) | sequences_with_owners(5),
    sequences_with_owners(1) | sequences_with_owners(9),
    st.integers(1, 9),
)
def test_matching_statistics_match_brute_force(indexed, queries, depth):
    def find_longest_match(suffix: list[int], query_owner: int) -> tuple[int, int]:
        for length in range(min(depth, len(suffix)), 0, -1):
            owners = [
                owner
                for tokens, owner in indexed
                if tuple(suffix[:length]) in plain.ngrams(tokens, length)
            ]
            if owners and min(owners) < query_owner:
                return length, min(owners)
        return 0, NO_OWNER

    queries = queries + indexed
    actual = FMIndex(*as_arrays(indexed), depth).matching_statistics(
        *as_arrays(queries)
    )
    expected = [
        find_longest_match(tokens[start:], owner)
        for tokens, owner in queries
        for start in range(len(tokens))
    ]
    assert list(zip(*actual)) == expected


def test_removes_only_full_windows_seen_in_earlier_documents(spark):
    passage = random_words(120, seed=2)
    other_passage = random_words(60, seed=3)
    words_by_id = {
        1: passage + ["and"] + passage,
        2: ["start", *passage[:49], "middle", *passage[60:110], *other_passage],
        3: passage[100:110] + other_passage[:40],
        4: [word.upper() for word in passage],
        5: ["la"] * 400,
        6: ["la"] * 49 + ["di"] + ["la"] * 51,
    }
    docs = [(doc_id, " \n".join(words)) for doc_id, words in words_by_id.items()]
    docs += [*EDGE_CASE_DOCS, docs[1], (1, " ".join(passage)), (2, "same id")]
    expected = plain.remove_repeated_substrings(docs)
    assert to_multiset(RepeatedPassages().remove(corpus(spark, docs))) == to_multiset(
        expected
    )
    assert {row[0]: row[2] for row in expected if row[2]} == {
        2: 50,
        3: 50,
        6: 51,
        2**63 - 1: 400_000,
    }


@pytest.mark.parametrize("crowd", [3, 10**6], ids=["crowded anchors", "no crowd"])
def test_small_vocabulary_matches_brute_force_across_shards(spark, crowd):
    rng = random.Random(4)
    docs = [
        (rng.randrange(10**6), " ".join(random_words(rng.randrange(80), seed, 3)))
        for seed in range(200)
    ]
    deduplicator = RepeatedPassages(
        window=9, anchor_words=4, shard_words=2000, crowd=crowd
    )
    assert to_multiset(deduplicator.remove(corpus(spark, docs))) == to_multiset(
        plain.remove_repeated_substrings(docs, window=9)
    )


class ShardSizeAssertingIndex(RepeatedPassages):
    def _search(self, shard):
        assert len(shard) < 200
        return super()._search(shard)


def test_passage_shared_by_all_documents_does_not_skew_shards(spark):
    passage = random_words(70, seed=5)
    docs = [
        (n, " ".join(random_words(60, 100 + n) + passage + random_words(60, 9000 + n)))
        for n in range(1000)
    ]
    cleaned_df = ShardSizeAssertingIndex(shard_words=3000, crowd=40).remove(
        corpus(spark, docs)
    )
    assert to_multiset(cleaned_df) == to_multiset(
        plain.remove_repeated_substrings(docs)
    )


def test_empty_input_returns_empty_result(spark):
    assert RepeatedPassages().remove(corpus(spark, [])).isEmpty()
