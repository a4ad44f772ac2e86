"""Validate the jobs on the sample tables against SQL or pure-Python references, or by held-out accuracy."""

import re
import statistics
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from docforge.llm import jobs, jobs_sql
from tests.llm import plain
from tests.support import assert_matches_sql, to_multiset, run_sql

REFERENCE_SQL = {
    jobs.exact_copies: jobs_sql.EXACT_DUPLICATE_GROUPS,
    jobs.near_copies: jobs_sql.NEAR_DUPLICATE_GROUPS,
    jobs.repeated_passages: jobs_sql.WORDS_AFTER_REMOVING_REPEATS,
}


def fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def sql_results_by_id(sql: str, data_dir: str) -> dict:
    return dict(to_multiset(run_sql(sql, data_dir)).keys())


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_matches_reference_sql(spark, sample_dir, job):
    assert_matches_sql(job(spark, sample_dir), REFERENCE_SQL[job], sample_dir)


def test_benchmark_leaks_match_reference(spark, sample_dir, sample_docs):
    leaked_items = defaultdict(list)
    for doc_id, item_id, *_ in sorted(
        plain.find_contamination(
            sample_docs, sql_results_by_id("FROM benchmark", sample_dir).items()
        )
    ):
        leaked_items[doc_id].append(item_id)
    assert leaked_items
    expected = [
        (doc_id, bool(leaked_items[doc_id]), leaked_items[doc_id])
        for doc_id, _ in sample_docs
    ]
    assert to_multiset(
        jobs.benchmark_leaks(spark, sample_dir).drop("similarity")
    ) == to_multiset(expected)


def test_pii_report_counts_and_hashes_rule_matches(spark, sample_dir, sample_docs):
    rows_by_id = {
        row.doc_id: row
        for row in jobs.personal_data_report(spark, sample_dir).collect()
    }
    for doc_id, text in sample_docs:
        row, spans = rows_by_id.pop(doc_id), plain.find_pii_spans(text)
        serialized, counts = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        ), Counter(s[0] for s in spans)
        assert row[1:6] == (
            *(counts[kind] for kind in plain.PII_PATTERNS),
            plain.sha256(serialized),
        )
        assert row.spans.startswith(serialized) and row.spans.count(":") == 2 * (
            len(spans) + row.n_discovered
        )
    assert not rows_by_id


def test_conversations_without_quotes_preserve_turn_order(spark, sample_dir):
    expected_sql = "SELECT conv_id, list(role ORDER BY turn), list(text ORDER BY turn) FROM conversations GROUP BY ALL"
    result_df = jobs.chat_transcripts(spark, sample_dir).select(
        "conv_id", "messages.role", "messages.content"
    )
    assert to_multiset(result_df) == to_multiset(run_sql(expected_sql, sample_dir))


def test_language_id_meets_held_out_accuracy_without_label_leakage(
    spark, sample_dir, tmp_path
):
    rows = sorted(jobs.document_languages(spark, sample_dir).collect())
    true_labels = sql_results_by_id("SELECT doc_id, lang FROM documents", sample_dir)
    assert all(row.held_out == (fold(row.doc_id, 4) == 2) for row in rows)
    assert (
        statistics.mean(
            row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
        )
        >= 0.98
    )
    masked_lang = f"if(doc_id IN {[row.doc_id for row in rows if row.held_out]}, 'xx', lang) AS lang"
    pq.write_table(
        run_sql(f"SELECT doc_id, text, {masked_lang} FROM documents", sample_dir),
        tmp_path / "documents.parquet",
    )
    assert sorted(jobs.document_languages(spark, str(tmp_path)).collect()) == rows


def test_quality_scores_meet_held_out_accuracy_for_both_labels(spark, sample_dir):
    rows = jobs.quality_scores(spark, sample_dir).collect()
    true_labels = sql_results_by_id("SELECT doc_id, quality FROM labels", sample_dir)
    assert all(
        row.held_out == (fold(row.doc_id, 5) == 0)
        and row.predicted == (row.score >= 0.3)
        for row in rows
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert statistics.mean(row.predicted == label for row in held_out_rows) >= 0.9


def test_training_order_covers_every_character_once_in_first_epoch(
    spark, sample_dir, sample_docs
):
    pieces_df = (
        jobs.training_order(spark, sample_dir)
        .where("epoch = 0")
        .selectExpr("doc_id", "end - start AS size")
    )
    assert to_multiset(pieces_df.groupBy("doc_id").sum("size")) == to_multiset(
        [(doc_id, len(text)) for doc_id, text in sample_docs]
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.exact_copies,
        jobs.benchmark_leaks,
        jobs.personal_data_report,
        jobs.page_texts,
    ],
)
def test_plans_have_no_python_udfs_or_cross_joins(
    spark, tiny_dir, root, monkeypatch, job
):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    job(spark, tiny_dir).write.parquet(root)
    assert len(plans) > 1 and not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )
