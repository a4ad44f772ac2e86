"""Text classifier that predicts a subject, trained on courses that have a subject tag."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docforge.errors import ModelError
from docforge.functions.tag_paths import tag_levels
from docforge.indexes.catalog import COURSE_ID
from docforge.operators.joins import drop_null_keys
from docforge.operators.keys import mode_per_key
from docforge.sources.schemas import TAG_COLUMN

# The model is sent to every task and has one weight per subject and hash bucket. This caps its size at 64 MB.
MAX_WEIGHTS = 2**23
MAX_WORD_BUCKETS = 2**16
MIN_WORD_BUCKETS = 2**9


def known_subjects(tags: DataFrame) -> DataFrame:
    """Return the ``known_subject`` of each course with Subject tags: the most frequent second level of those tags."""
    candidate_tags = tags.filter(F.col(TAG_COLUMN).contains("Subject"))
    levels = candidate_tags.select(
        COURSE_ID, tag_levels(F.col(TAG_COLUMN)).alias("levels")
    )
    subjects = levels.selectExpr(
        COURSE_ID,
        "if(get(levels, 0) = 'Subject', get(levels, 1), NULL) AS known_subject",
    )
    return mode_per_key(subjects, COURSE_ID, "known_subject")


@dataclass(frozen=True)
class SubjectModel:
    """Complement naive Bayes (Rennie et al., 2003), which trains in one pass and is robust to class imbalance."""

    subjects: list[str]
    stages: PipelineModel | None = None

    @classmethod
    def train(cls, train_df: DataFrame) -> "SubjectModel":
        """Fit a model that predicts ``known_subject`` from ``words``, using ``weight`` as the sample weight.

        No subjects, labeled rows or words are pruned. The number of hash buckets is reduced as needed to fit
        ``MAX_WEIGHTS``. Raises ``ModelError`` if it would fall below ``MIN_WORD_BUCKETS``.
        """
        train_df = drop_null_keys(train_df, "known_subject")
        counts = (
            train_df.groupBy("known_subject")
            .count()
            .orderBy(F.desc("count"), "known_subject")
        )
        max_subjects = MAX_WEIGHTS // MIN_WORD_BUCKETS
        subjects = [row.known_subject for row in counts.take(max_subjects + 1)]
        if len(subjects) > max_subjects:
            raise ModelError(
                f"a model of more than {max_subjects} subjects does not fit {MAX_WEIGHTS} weights"
            )
        if not subjects:
            return cls(subjects)
        num_buckets = min(MAX_WORD_BUCKETS, MAX_WEIGHTS // len(subjects))
        stages = [
            HashingTF(
                inputCol="_terms",
                outputCol="features",
                numFeatures=num_buckets,
                binary=True,
            ),
            NaiveBayes(modelType="complement", weightCol="weight"),
        ]
        label_indexer = StringIndexerModel.from_labels(
            subjects, "known_subject", "label", handleInvalid="error"
        )
        return cls(
            subjects,
            Pipeline(stages=stages).fit(_with_terms(label_indexer.transform(train_df))),
        )

    def suggest(self, df: DataFrame) -> DataFrame:
        """Add ``suggested_subject`` and ``confidence`` predicted from ``words``, or nulls if the model is untrained."""
        if self.stages is None:
            return df.selectExpr(
                "*", "string(NULL) AS suggested_subject", "double(NULL) AS confidence"
            )
        scored = self.stages.transform(_with_terms(df)).withColumn(
            "_chances", vector_to_array(F.col("probability"))
        )
        top_subject = F.element_at(
            F.lit(self.subjects),
            F.expr("int(array_position(_chances, array_max(_chances)))"),
        )
        confidence = F.array_max("_chances")
        return scored.select(
            *df.columns,
            top_subject.alias("suggested_subject"),
            confidence.alias("confidence"),
        )


def _with_terms(df: DataFrame) -> DataFrame:
    """Add ``_terms``: ``words`` plus an empty token, so fully out-of-vocabulary text still gets a likely subject."""
    return df.withColumn("_terms", F.array_append("words", ""))
