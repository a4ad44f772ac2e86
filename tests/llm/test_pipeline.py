import pytest
from pyspark import TaskContext

from corpus_pipeline import STAGES, run
from docforge.llm.hash_index import HashIndex
from docforge.llm.substrings import RepeatedPassages
from docforge.sources.connection import read_table
from docforge.storage import materialize
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_DOCS, corpus
from tests.support import to_multiset, run_sql

SCHEMA = "doc_id long, text string, lang string, source string"


def test_each_stage_consumes_previous_stage_output(spark, sample_dir, sample_docs):
    accepted_df = STAGES[0][1](
        spark, read_table(spark, sample_dir, "documents"), sample_dir
    )
    docs = list(to_multiset(accepted_df.select("doc_id", "text")))
    assert len(docs) >= 0.99 * len(sample_docs)
    benchmark_items = list(to_multiset(run_sql("FROM benchmark", sample_dir)))
    for get_dropped_ids in (
        lambda docs: {
            row[0] for row in plain.find_exact_duplicates(docs) if not row[3]
        },
        lambda docs: {row[0] for row in plain.find_near_duplicates(docs) if not row[3]},
        lambda docs: {
            row[0] for row in plain.find_contamination(docs, benchmark_items)
        },
    ):
        assert (dropped_ids := get_dropped_ids(docs))
        docs = [doc for doc in docs if doc[0] not in dropped_ids]

    reconstructed = {}
    for piece in sorted(run(spark, sample_dir).filter("epoch = 0").collect()):
        reconstructed[piece.doc_id] = reconstructed.get(piece.doc_id, "") + piece.text
    assert reconstructed == dict(docs)


# IDs of the edge-case rows that each stage drops. Row 903 appears twice in the input.
DROPPED_IDS_BY_STAGE = {
    "language_id": [-5, 900, 901, 902],
    "exact_dedup": [-5, 900, 903, 905],
    "near_dedup": [904, 907, 2**63 - 1],
    "decontamination": [],
}


@pytest.mark.parametrize(("name", "stage"), STAGES, ids=[name for name, _ in STAGES])
def test_stage_handles_edge_case_rows_and_empty_input(spark, tiny_dir, name, stage):
    rows = [
        (doc_id, text, *[None if doc_id % 2 else "aa"] * 2)
        for doc_id, text in [*EDGE_CASE_DOCS, (903, "one")]
    ]
    docs_df = corpus(spark, rows, SCHEMA)
    result_df = materialize(stage(spark, docs_df, tiny_dir))
    input_ids = to_multiset([row[:1] for row in rows])
    if name in DROPPED_IDS_BY_STAGE:
        assert result_df.dtypes == docs_df.dtypes and to_multiset(
            result_df
        ) < to_multiset(docs_df)
        assert to_multiset(result_df.select("doc_id")) == input_ids - to_multiset(
            zip(DROPPED_IDS_BY_STAGE[name])
        )
    else:
        assert (
            to_multiset(result_df.filter("epoch = 0 AND start = 0").select("doc_id"))
            == input_ids
        )
    empty_df = stage(spark, docs_df.limit(0), tiny_dir)
    assert empty_df.isEmpty() and empty_df.dtypes == result_df.dtypes


def test_results_are_correct_when_tasks_fail_after_last_row_and_retry(
    spark, sample_dir, sample_docs
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made to fail")

    docs_df = read_table(spark, sample_dir, "documents")
    failing_df = docs_df.mapInArrow(fail_first_attempt, docs_df.schema)
    assert to_multiset(HashIndex.build(failing_df).groups()) == to_multiset(
        plain.find_exact_duplicates(sample_docs)
    )
    assert to_multiset(RepeatedPassages().remove(failing_df)) == to_multiset(
        plain.remove_repeated_substrings(sample_docs)
    )
