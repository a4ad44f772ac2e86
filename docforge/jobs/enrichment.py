"""Jobs that enrich the source data with predicted subjects, estimated durations and course recommendations.

Courses first created on or after ``held_out_from`` are held out of training, so their known values can be
used to evaluate a model on unseen courses.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docforge.functions.text import distinct_words
from docforge.indexes.catalog import COURSE_ID, latest_versions
from docforge.indexes.roles import PATH_ID
from docforge.learning.hours import FEATURE_COLUMNS, with_estimated_hours
from docforge.learning.subjects import SubjectModel, known_subjects
from docforge.operators.joins import lookup_join, drop_null_keys
from docforge.operators.relevance import Ranking, weighted_terms
from docforge.sources.connection import read_table, read_tables
from docforge.sources.schemas import TAG_COLUMN
from docforge.storage import materialize, materialize_with_metric

COURSE_TEXTS = (
    "training_title",
    "training_description1",
    "training_description2",
    "marketing_description",
)
PATH_TEXTS = ("job_role_path_name", "job_role_path_desc")
VERSION_ORDER = ("is_latest_training_version", "update_date")


def _is_held_out(held_out_from: str) -> Column:
    return F.coalesce(
        F.min("creation_date") >= F.lit(held_out_from).cast("date"), F.lit(False)
    )


def suggest_course_subject(
    spark: SparkSession, data_dir: str, held_out_from: str = "2024-01-01"
) -> DataFrame:
    """Predict each course's subject from its text columns, so untagged courses are also searchable by subject.

    The sample weights of a course's versions sum to 1, and the highest-confidence prediction sets its subject.
    """
    tables = read_tables(spark, data_dir, "courses", "course_tags")
    agg_exprs = [
        _is_held_out(held_out_from).alias("held_out"),
        F.expr("1 / count(*) AS weight"),
    ]
    metadata_df = tables["courses"].groupBy(COURSE_ID).agg(*agg_exprs)
    metadata_df = metadata_df.join(
        known_subjects(tables["course_tags"]), COURSE_ID, "left"
    )
    versions_df = lookup_join(
        tables["courses"], metadata_df.hint("merge"), COURSE_ID, "inner"
    )
    versions_df = materialize(
        versions_df.select(
            *metadata_df.columns, distinct_words(*COURSE_TEXTS).alias("words")
        )
    )

    predictions_df = SubjectModel.train(versions_df.filter("NOT held_out")).suggest(
        versions_df
    )
    top_prediction = F.expr(
        "max(struct(confidence, suggested_subject)).suggested_subject AS suggested_subject"
    )
    return predictions_df.groupBy(COURSE_ID, "known_subject", "held_out").agg(
        top_prediction
    )


def estimate_missing_hours(
    spark: SparkSession, data_dir: str, held_out_from: str = "2024-01-01"
) -> DataFrame:
    """Estimate each course's duration from its features, so courses with missing hours match duration filters."""
    versions_df = read_table(spark, data_dir, "courses")
    latest_df = latest_versions(
        versions_df.select(
            COURSE_ID,
            *FEATURE_COLUMNS,
            *VERSION_ORDER,
            "creation_date",
            "training_hours",
        ),
        known_hours=F.expr(
            "double(max(training_hours) FILTER (WHERE training_hours > 0))"
        ),
        held_out=_is_held_out(held_out_from),
    )
    courses_df = materialize(
        latest_df.select(COURSE_ID, "known_hours", "held_out", *FEATURE_COLUMNS)
    )
    return with_estimated_hours(courses_df, courses_df.filter("NOT held_out")).drop(
        *FEATURE_COLUMNS
    )


def match_courses_to_role_paths(
    spark: SparkSession, data_dir: str, ranking: Ranking = Ranking()
) -> DataFrame:
    """Recommend courses for each role path, ranked by weighted term overlap with the course's text and tags.

    The score sums over every shared term, using all rows of a path and all versions of a course. Courses with the
    same subject as the path are boosted. A model trained on the tagged courses predicts the subject for paths and
    for courses without a subject tag. ``matched_term`` is the term that contributed most to the score.
    """
    tables = read_tables(spark, data_dir, "courses", "course_tags", "role_paths")
    versions_df = lookup_join(
        tables["courses"], known_subjects(tables["course_tags"]), COURSE_ID
    )
    versions_df = materialize(
        _tokenize_rows(versions_df, COURSE_ID, COURSE_TEXTS, "known_subject")
    )
    model = SubjectModel.train(versions_df.withColumn("weight", F.lit(1.0)))
    courses_df, course_count = materialize_with_metric(
        _assign_subjects(model, versions_df, "known_subject"), F.count("*")
    )
    tags_df = _tokenize_rows(tables["course_tags"], COURSE_ID, (TAG_COLUMN,))
    terms_df = weighted_terms(versions_df).join(
        weighted_terms(tags_df).toDF("id", "tags", "tag_weights"), "id", "left"
    )
    postings_df = _add_tag_terms(terms_df, "tags", "tag_weights").join(courses_df, "id")

    paths_df = materialize(_tokenize_rows(tables["role_paths"], PATH_ID, PATH_TEXTS))
    path_terms_df = weighted_terms(paths_df).join(
        _assign_subjects(model, paths_df), "id"
    )
    matches_df = ranking.best_matches(
        _add_tag_terms(path_terms_df, "terms", "weights"), postings_df, course_count
    )
    return matches_df.toDF(
        PATH_ID, "position", COURSE_ID, "score", "subject", "matched_term"
    )


def _tokenize_rows(
    df: DataFrame, key: str, text_cols: tuple[str, ...], *extra_cols: str
) -> DataFrame:
    """Tokenize distinct rows into ``id``, ``heading`` and ``words``, deduplicating first to reduce shuffle size."""
    token_cols = [
        distinct_words(text_cols[0]).alias("heading"),
        distinct_words(*text_cols).alias("words"),
    ]
    return (
        df.select(key, *text_cols, *extra_cols)
        .distinct()
        .select(F.col(key).alias("id"), *token_cols, *extra_cols)
    )


def _assign_subjects(
    model: SubjectModel, tokens_df: DataFrame, *label_cols: str
) -> DataFrame:
    """Return each ID's known subject from ``label_cols``, falling back to its highest-confidence prediction."""
    top_prediction = F.expr(
        "max(struct(confidence, suggested_subject)).suggested_subject"
    )
    predictions_df = model.suggest(drop_null_keys(tokens_df, "id"))
    return predictions_df.groupBy("id").agg(
        F.coalesce(*map(F.max, label_cols), top_prediction).alias("topic")
    )


def _add_tag_terms(df: DataFrame, tags_col: str, weights_col: str) -> DataFrame:
    """Append the tokens in ``tags_col`` and their weights, prefixing the tokens so they match only tag terms."""
    tag_exprs = {
        "terms": f"transform({tags_col}, word -> 'tag:' || word)",
        "weights": weights_col,
    }
    return df.withColumns(
        {
            name: F.expr(f"concat({name}, nvl({expr}, array()))")
            for name, expr in tag_exprs.items()
        }
    )
