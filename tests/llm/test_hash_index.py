import re

from pyspark.sql import functions as F

from docforge.llm.hash_index import ENTRY_BYTES, HashIndex
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_DOCS, corpus
from tests.support import to_multiset, executed_plan, make_df

# A third of the rows share the same text, creating a hot key.
SKEWED_DOCS = [
    (doc_id, "The Hot text" if doc_id % 3 == 0 else f"Text {doc_id % 700}")
    for doc_id in range(1500)
]


def test_groups_match_reference_for_edge_case_and_duplicate_rows(spark):
    docs = [*EDGE_CASE_DOCS, (910, "One"), (910, "One"), (910, "same id, other text")]
    docs_df = corpus(spark, docs)
    index = HashIndex.build(docs_df)
    expected = plain.find_exact_duplicates(docs)
    assert to_multiset(index.groups()) == to_multiset(expected)
    assert index.distinct_rows().dtypes == docs_df.dtypes
    assert to_multiset(index.distinct_rows()) < to_multiset(docs_df)
    assert to_multiset(index.distinct_rows().select("doc_id")) == to_multiset(
        [row[:1] for row in expected if row[3]]
    )


def test_hash_collisions_are_resolved_by_byte_comparison(spark):
    index = HashIndex.build(corpus(spark, SKEWED_DOCS), bucket_bytes=20_000, key_bits=2)
    assert index.entries.select("key").distinct().count() == 4
    assert to_multiset(index.groups()) == to_multiset(
        plain.find_exact_duplicates(SKEWED_DOCS)
    )


def test_oversized_buckets_split_and_hot_key_overflows_across_files(spark, root):
    HashIndex.build(corpus(spark, SKEWED_DOCS), root, bucket_bytes=4600)
    index = HashIndex(spark, root)
    assert to_multiset(index.groups()) == to_multiset(
        plain.find_exact_duplicates(SKEWED_DOCS)
    )

    slot_counts = to_multiset(index.directory.select("bucket", "local_depth"))
    assert (
        slot_counts.total() == 2**index.depth
        and len({depth for _, depth in slot_counts}) > 1
    )
    assert all(
        count == 2 ** (index.depth - depth) for (_, depth), count in slot_counts.items()
    )
    assert (
        max(
            to_multiset(index.entries.filter("NOT overflows").select("bucket")).values()
        )
        <= 4600 / ENTRY_BYTES
    )
    assert (
        max(
            to_multiset(
                index.entries.filter("overflows").select(F.input_file_name())
            ).values()
        )
        < 50
    )


def test_lookup_prunes_partitions_by_bucket(spark):
    index = HashIndex.build(corpus(spark, SKEWED_DOCS), bucket_bytes=20_000)
    result_df = index.find(
        make_df(
            spark,
            "doc_id long, text string",
            [(1, "the hot TEXT"), (2, "text 1"), (3, "new")],
        )
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*bucket#\d+L (IN|=) ", executed_plan(result_df)
    )
    assert to_multiset(result_df) == to_multiset([(1, 1497), (2, 701), (3, None)])


def test_empty_input_builds_empty_index(spark):
    index = HashIndex.build(corpus(spark, []))
    assert index.groups().isEmpty() and index.distinct_rows().isEmpty()
