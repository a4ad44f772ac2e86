import random

import numpy as np
import pyarrow as pa
import pytest

from docforge.llm import near_duplicates
from docforge.llm.minhash import MinHash
from docforge.llm.near_duplicates import NearDuplicates
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_DOCS, corpus, mutate_words, random_words
from tests.support import to_multiset


def assign_shuffled_ids(texts: list[list[str]]) -> list[tuple[int, str]]:
    return list(
        zip(
            random.Random(0).sample(range(len(texts)), len(texts)), map(" ".join, texts)
        )
    )


def test_groups_match_reference_for_edge_cases_chains_and_threshold_pairs(spark):
    words = random_words(300, seed=1)
    at_threshold = random_words(44, seed=2)
    below_threshold = random_words(45, seed=3)
    chain = [words[start : start + 100] for start in range(0, 200, 12)]
    docs = assign_shuffled_ids(
        [
            *chain,
            at_threshold,
            at_threshold[:34],
            below_threshold,
            below_threshold[:34],
            ["a", "b"],
            ["A", "", "b"],
            ["a"] * 5,
            ["a"] * 9,
        ]
    )
    expected = plain.find_near_duplicates(docs + EDGE_CASE_DOCS)
    assert to_multiset(
        NearDuplicates().groups(corpus(spark, docs + EDGE_CASE_DOCS + docs[:1]))
    ) == to_multiset(expected + expected[:1])
    components = [row[2] for row in expected[len(chain) :]]
    assert components[0] == components[1] and components[2] != components[3]


def test_small_tiles_preserve_clusters_near_threshold(spark):
    base = random_words(120, seed=4)
    passage = random_words(60, seed=5)
    variants = [mutate_words(base, 2 + i % 3, i) for i in range(150)]
    texts_with_passage = [
        random_words(7 + i % 40, 1000 + i) + passage for i in range(150)
    ]
    docs = assign_shuffled_ids(variants + texts_with_passage)
    expected = plain.find_near_duplicates(docs)
    assert 20 < sum(row[3] for row in expected) < 280
    assert to_multiset(
        NearDuplicates(tile=16).groups(corpus(spark, docs))
    ) == to_multiset(expected)


def test_candidate_sets_stay_small_with_large_cluster_and_shared_passage(
    spark, monkeypatch
):
    max_sizes = []
    original_tiles = near_duplicates._tiles

    def tiles_spy(members, side):
        max_sizes.append(members.groupBy().max("places").first()[0])
        return original_tiles(members, side)

    monkeypatch.setattr(near_duplicates, "_tiles", tiles_spy)
    base = random_words(200, seed=6)
    passage = random_words(80, seed=7)
    variants = [mutate_words(base, 1, i) for i in range(1000)]
    texts_with_passage = [
        random_words(30 + i % 50, 5000 + i) + passage for i in range(2000)
    ]
    component_sizes = to_multiset(
        NearDuplicates(tile=64)
        .groups(corpus(spark, assign_shuffled_ids(variants + texts_with_passage)))
        .select("component_id")
    )
    assert sorted(component_sizes.values()) == [1] * 2000 + [1000]
    assert max(max_sizes) <= 64 + 1


def test_rows_with_same_id_are_treated_as_one_document(spark):
    text_a, text_b = (" ".join(random_words(60, seed)) for seed in (8, 9))
    docs_df = corpus(
        spark,
        [
            (1, text_a + " x"),
            (5, text_a),
            (5, text_b),
            (5, None),
            (9, text_b + " x"),
            (7, None),
        ],
    )
    assert to_multiset(NearDuplicates().drop(docs_df)) == to_multiset(
        docs_df.filter("doc_id IN (1, 7)")
    )


def test_empty_input_has_no_groups(spark):
    assert NearDuplicates().groups(corpus(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "minhash", [MinHash(), MinHash(chunks=6, chunk_symbols=7, chunk_errors=2, bits=4)]
)
def test_signatures_within_max_distance_always_share_a_key(minhash):
    rng = np.random.default_rng(2)
    signatures = rng.integers(
        2**minhash.bits, size=(500, minhash.symbols), dtype=np.uint16
    )
    # Worst case: exceed the error limit by one in every chunk, then revert a single error.
    permutations = rng.random((500, minhash.chunks, minhash.chunk_symbols)).argsort(
        axis=2
    )
    error_mask = (permutations <= minhash.chunk_errors).reshape(500, -1)
    assert not (minhash.keys(signatures) == minhash.keys(signatures ^ error_mask)).any()
    error_mask[
        np.arange(500), (error_mask * rng.random(error_mask.shape)).argmax(axis=1)
    ] = False
    assert (error_mask.sum(axis=1) == minhash.max_distance).all()
    assert (
        (minhash.keys(signatures) == minhash.keys(signatures ^ error_mask))
        .any(axis=1)
        .all()
    )


def test_hamming_distances_at_threshold_are_binomial():
    texts = [
        " ".join(random_words(404, seed)[:length])
        for seed in range(1000)
        for length in (404, 304)
    ]
    signatures = MinHash().signatures(MinHash().shingle_sets(pa.array(texts)))
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert (distances.mean(), distances.var()) == (
        pytest.approx(40, abs=0.7),
        pytest.approx(30, rel=0.15),
    )
