"""Tests for jobs without an exact reference query, using error bounds, round trips or held-out accuracy."""

import json
import math
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from docforge.errors import ModelError
from docforge.functions.sampling import is_sampled
from docforge.functions.text import distinct_words
from docforge.jobs import enrichment, enrichment_sql
from docforge.jobs.catalog import sample_catalog_for_testing
from docforge.jobs.common_sql import COURSE_FIELDS
from docforge.jobs.conversion import catalog_json_documents
from docforge.jobs.sizing import approx_field_cardinality
from docforge.jobs.sizing_sql import EXACT_CARDINALITIES
from docforge.learning.subjects import SubjectModel
from docforge.operators.profile import estimate_cardinalities, find_heavy_hitters
from docforge.sources.schemas import TAG_COLUMN
from tests.awkward import write_table
from tests.support import (
    assert_matches_sql,
    to_multiset,
    day,
    make_df,
    run_sql,
    read_stored_files,
)


def test_json_lines_round_trip(spark, data_dir, root):
    rows = catalog_json_documents(spark, data_dir, root).collect()
    expected = run_sql(f"SELECT {COURSE_FIELDS} FROM courses", data_dir)
    parsed = [json.loads(row.document) for row in rows]
    assert to_multiset(parsed) == to_multiset(expected)
    for row, document in zip(rows, parsed):
        assert list(document) == expected.column_names
        assert row.trainingObjectId == document["trainingObjectId"]
        assert row.null_fields == [
            name for name, value in document.items() if value is None
        ]
    written_lines = [
        line.decode()
        for content in read_stored_files(root).values()
        for line in content.splitlines()
    ]
    assert sorted(written_lines) == sorted(row.document for row in rows)


def test_cardinalities_are_within_five_percent(spark, data_dir):
    exact_counts = {
        row[:2]: row[2:] for row in to_multiset(run_sql(EXACT_CARDINALITIES, data_dir))
    }
    for table, column, non_null_count, estimate in approx_field_cardinality(
        spark, data_dir
    ).collect():
        exact_non_null, exact_distinct = exact_counts.pop((table, column))
        assert (
            non_null_count == exact_non_null
            and abs(estimate - exact_distinct) <= 0.05 * exact_distinct
        )
    assert not exact_counts


def test_sketches_merge_across_partitions(spark):
    df = spark.range(300_000, numPartitions=12).selectExpr(
        "string(id % 100000) AS spread",
        "if(id % 100 = 0, NULL, string(if(id >= 297000, -1, id))) AS skewed",
    )
    assert estimate_cardinalities(
        df.select("spread")
    ).first().distinct_estimate == pytest.approx(100_000, rel=0.05)
    assert to_multiset(find_heavy_hitters(df, df.columns, 0.01)) == to_multiset(
        [("skewed", None, 3000)]
    )


def test_sample_keeps_all_rows_per_course_and_preserves_schemas(spark, data_dir, root):
    report = sample_catalog_for_testing(spark, data_dir, root).collect()
    sampled_ids = {row.training_object_id for row in report}
    for table, column in {"courses": "course_rows", "course_tags": "tag_rows"}.items():
        source, sample = (
            run_sql(f"FROM {table}", directory) for directory in (data_dir, root)
        )
        assert sample.schema == source.schema
        assert to_multiset(sample) == to_multiset(
            [
                row
                for row in source.to_pylist()
                if row["training_object_id"] in sampled_ids
            ]
        )
        counts = Counter(sample["training_object_id"].to_pylist())
        assert all(row[column] == counts[row.training_object_id] for row in report)
    ((course_count,),) = to_multiset(
        run_sql("SELECT count(DISTINCT training_object_id) FROM courses", data_dir)
    )
    assert (
        None not in sampled_ids
        and abs(len(report) - course_count / 10) <= 1.5 * math.sqrt(course_count) + 1
    )


def test_sampling_depends_only_on_key_and_seed(spark):
    def sample_ids(size: int, num_partitions: int, seed: int) -> set[int]:
        sampled_df = spark.range(size, numPartitions=num_partitions).filter(
            is_sampled(F.col("id"), 0.1, seed)
        )
        return {row.id for row in sampled_df.collect() if row.id < 500}

    assert (
        sample_ids(500, 1, seed=0)
        == sample_ids(900, 4, seed=0)
        != sample_ids(500, 1, seed=1)
    )


def test_subject_predictions_cover_all_courses_and_beat_majority_baseline(
    spark, data_dir, sample_dir
):
    result_df = enrichment.suggest_course_subject(spark, data_dir)
    assert_matches_sql(
        result_df.drop("suggested_subject"), enrichment_sql.KNOWN_SUBJECTS, data_dir
    )
    rows = result_df.collect()
    train_label_counts = Counter(
        row.known_subject for row in rows if row.known_subject and not row.held_out
    )
    assert all(row.suggested_subject in train_label_counts for row in rows)
    if data_dir == sample_dir:
        held_out = [row for row in rows if row.known_subject and row.held_out]
        baseline = statistics.mean(
            row.known_subject == train_label_counts.most_common(1)[0][0]
            for row in held_out
        )
        assert (
            statistics.mean(
                row.known_subject == row.suggested_subject for row in held_out
            )
            >= baseline + 0.3
        )


def test_training_covers_all_subjects_or_raises(spark):
    def make_examples(num_subjects: int):
        words_expr = "transform(sequence(1, 6), n -> n || ' of ' || id) AS words"
        return spark.range(num_subjects, numPartitions=2).selectExpr(
            "string(id) AS known_subject", words_expr, "1D AS weight"
        )

    model = SubjectModel.train(make_examples(8300))
    assert len(model.subjects) == model.stages.stages[-1].numClasses == 8300
    last_labels_df = model.suggest(make_examples(1000).filter("known_subject >= '98'"))
    assert last_labels_df.filter("suggested_subject <> known_subject").isEmpty()
    with pytest.raises(ModelError, match="does not fit"):
        SubjectModel.train(make_examples(20_000))


def test_hour_estimates_cover_all_courses_and_beat_median_baseline(
    spark, data_dir, sample_dir
):
    result_df = enrichment.estimate_missing_hours(spark, data_dir)
    assert_matches_sql(
        result_df.drop("estimated_hours"), enrichment_sql.KNOWN_HOURS, data_dir
    )
    rows = result_df.collect()
    assert all(0 < row.estimated_hours < math.inf for row in rows)
    if data_dir == sample_dir:
        median = statistics.median(
            row.known_hours for row in rows if row.known_hours and not row.held_out
        )
        held_out = [row for row in rows if row.known_hours and row.held_out]
        baseline_error = sum(
            abs(math.log(median / row.known_hours)) for row in held_out
        )
        assert (
            sum(
                abs(math.log(row.estimated_hours / row.known_hours)) for row in held_out
            )
            <= 0.5 * baseline_error
        )


def test_held_out_courses_do_not_leak_into_training(spark, tiny_dir, tmp_path):
    courses = [
        {"training_object_id": "old", "training_hours": 2},
        {
            "training_object_id": "new",
            "training_hours": 9,
            "creation_date": day("2024-01-01"),
            "training_title": "law",
        },
    ]
    tags = [
        {"training_object_id": "old", TAG_COLUMN: "Subject > Tax"},
        {"training_object_id": "new", TAG_COLUMN: "Subject > Law"},
    ]
    write_table(tmp_path, "courses", courses, tiny_dir)
    write_table(tmp_path, "course_tags", tags, tiny_dir)
    subjects_df = enrichment.suggest_course_subject(spark, str(tmp_path))
    assert {row.suggested_subject for row in subjects_df.collect()} == {"Tax"}
    assert {
        row.estimated_hours
        for row in enrichment.estimate_missing_hours(spark, str(tmp_path)).collect()
    } == {2.0}


def test_distinct_words_handles_unicode_and_strips_markup(spark):
    df = make_df(
        spark,
        "a string, b string",
        [("<p>Tax &amp; TAX-law, 1 < 2</p>", "École 税法"), (None, None)],
    )
    assert to_multiset(df.select(distinct_words("a", "b"))) == to_multiset(
        [(["tax", "law", "1", "2", "école", "税法"],), ([],)]
    )


def test_courses_match_on_title_description_or_tags(spark, tiny_dir, tmp_path):
    tables = {
        "courses": [
            {"training_object_id": "titled", "training_title": "Audit"},
            {
                "training_object_id": "described",
                "training_description2": "How to close a ledger in five easy steps",
            },
            {"training_object_id": "tagged", "training_title": "Module 7"},
            {"training_object_id": "unrelated", "training_title": "Cooking"},
        ],
        "course_tags": [{"training_object_id": "tagged", TAG_COLUMN: "Skill > Audit"}],
        "role_paths": [
            {
                "job_role_path_id": 1,
                "job_role_path_name": "Audit Lead",
                "job_role_path_desc": "Ledger",
            }
        ],
    }
    for table, rows in tables.items():
        write_table(tmp_path, table, rows, tiny_dir)
    matches_df = enrichment.match_courses_to_role_paths(spark, str(tmp_path))
    assert to_multiset(
        matches_df.select("position", "training_object_id", "matched_term")
    ) == to_multiset(
        [(1, "titled", "audit"), (2, "tagged", "tag:audit"), (3, "described", "ledger")]
    )


def test_matching_scores_all_shared_terms_and_includes_other_subjects(
    spark, tiny_dir, tmp_path
):
    titles = [
        ("a", "audit x y"),
        ("b", "audit ledger"),
        ("b", "payroll"),
        ("c", "ledger payroll z"),
        ("d", "contract"),
    ]
    tags = {
        "a": "Subject > Tax",
        "b": "Subject > Tax",
        "c": "Subject > Tax",
        "d": "Subject > Law > Patents",
    }
    tables = {
        "courses": [
            {"training_object_id": course_id, "training_title": title}
            for course_id, title in titles
        ],
        "course_tags": [
            {"training_object_id": course_id, TAG_COLUMN: tag}
            for course_id, tag in tags.items()
        ],
        "role_paths": [
            {"job_role_path_id": 1, "job_role_path_name": "audit ledger payroll"},
            {"job_role_path_id": 1, "job_role_path_desc": "patents"},
        ],
    }
    for table, rows in tables.items():
        write_table(tmp_path, table, rows, tiny_dir)
    matches = sorted(
        enrichment.match_courses_to_role_paths(spark, str(tmp_path)).collect()
    )
    assert [
        row.training_object_id for row in matches if row.training_object_id != "d"
    ] == ["b", "c", "a"]
    assert ("d", "Tax", "tag:patents") in {
        (row.training_object_id, row.subject, row.matched_term) for row in matches
    }


def test_matched_courses_are_distinct_and_mostly_share_path_subject(
    spark, data_dir, sample_dir
):
    matches = enrichment.match_courses_to_role_paths(spark, data_dir).collect()
    subjects = {
        course_id: subject
        for course_id, subject, _ in to_multiset(
            run_sql(enrichment_sql.KNOWN_SUBJECTS, data_dir)
        )
    }
    assert all(
        row.training_object_id in subjects and 1 <= row.position <= 5 for row in matches
    )
    assert len(
        {(row.job_role_path_id, row.training_object_id) for row in matches}
    ) == len(matches)
    if data_dir == sample_dir:
        assert (
            statistics.mean(
                subjects[row.training_object_id] in (None, row.subject)
                for row in matches
            )
            >= 0.6
        )
        # Sub-categories are not a job input, so sibling paths agree on a subject only if it is inferred from the text.
        paths = run_sql("FROM role_paths", data_dir).to_pylist()
        parent_by_path = {
            path["job_role_path_id"]: path["job_role_sub_category_id"] for path in paths
        }
        votes = Counter(
            (parent_by_path[row.job_role_path_id], row.subject)
            for row in matches
            if row.position == 1
        )
        top_subject_counts = {
            parent_id: count for (parent_id, _), count in reversed(votes.most_common())
        }
        assert votes.total() >= 0.95 * len(parent_by_path)
        assert sum(top_subject_counts.values()) >= 0.6 * votes.total()
